"""The account of a load against the load's own results, and on lines made up for the test."""

import json

from data_folders import data_dir
from tunestar import jobs
from tunestar.plans import accounting, star
from tunestar.sources import json_staging as js


def test_every_line_is_accounted_for(spark):
    d = data_dir("sf0.001")
    account = [r.asDict() for r in jobs.reconcile_load(spark, d).collect()]
    assert {r["file"] for r in account} == {r["file"] for r in spark.read.parquet(f"{d}/log_files.parquet").select("file").distinct().collect()}
    assert all(r["lines"] == r["blank_lines"] + r["rejected_lines"] + r["staged_events"] for r in account)
    assert all(r["matched_plays"] <= min(r["plays"], r["facts"]) for r in account)
    events = js.staged_events(js.parse_event_lines(spark.read.parquet(f"{d}/log_files.parquet"), jobs._paths(spark, d)))
    songs = js.staged_songs(js.parse_song_files(spark.read.parquet(f"{d}/song_files.parquet")))
    assert sum(r["facts"] for r in account) == star.build_songplays(events, songs).count()


def test_counts_per_file(spark):
    play = {"page": "NextSong", "song": "S", "artist": "A"}
    texts = {"one": [play, play, play | {"song": "T"}, {"page": "Home"}, " ", "{broken"], "two": [""]}
    lines = [(f, i, t if isinstance(t, str) else json.dumps(t)) for f, ts in texts.items() for i, t in enumerate(ts)]
    raw = spark.createDataFrame(lines, "file string, line_no int, line string")
    parsed = js.parse_event_lines(raw)
    catalog = spark.createDataFrame([("S", "A"), ("S", "A"), ("T", None)], "title string, artist_name string")
    got = accounting.reconcile_load(raw, js.quarantined_lines(parsed), js.staged_events(parsed), catalog)
    assert sorted(tuple(r) for r in got.collect()) == [("one", 6, 1, 1, 4, 3, 2, 4), ("two", 1, 1, 0, 0, 0, 0, 0)]

"""Profiles over time against a plain version, and tables rewritten or reset."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from data_folders import data_dir
from tunestar import jobs
from tunestar.plans import etl, history, maintenance
from tunestar.plans.star import build_songplays
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location

SCHEMA = (
    "userId int, ts long, arrived_at timestamp, firstName string, lastName string, gender string, level string, "
    "page string, song string, artist string, sessionId int, location string, userAgent string"
)


def made_up_events():
    start = datetime(2025, 11, 30, tzinfo=timezone.utc)
    rows = []
    for i in range(400):  # days apart for some users, and profiles that come back
        user, ts = (None if i % 29 == 0 else i % 7), (None if i % 31 == 0 else i * i % 97 * 7_200_000 + i % 3 * 400)
        level = ["free", "paid", None][(i * i % 97) // 40]
        rows.append((user, ts, start + timedelta(seconds=i % 5), "Ada", None if i % 50 else "Lee", "F", level, "NextSong" if i % 2 else "Home", "s", "a", 1, "x", "y"))
    return rows + rows[:20]


def plain_version(events, facts):
    seconds = defaultdict(list)
    for e in events:
        if e["userId"] is not None and e["ts"] is not None:
            profile = (e["firstName"], e["lastName"], e["gender"], e["level"])
            last = tuple((p is None, (p or "").encode()) for p in profile)
            second = datetime(1970, 1, 1) + timedelta(seconds=int(e["ts"] / 1000))
            seconds[e["userId"], second].append((-e["ts"], -e["arrived_at"].timestamp(), last, profile))
    out = []
    for (user, second), rows in sorted(seconds.items()):
        profile, plays = min(rows)[3], facts[user, second]
        if out and out[-1][0] == user and out[-1][3:7] == profile:
            out[-1] = (*out[-1][:7], out[-1][7] + plays)
            continue
        if out and out[-1][0] == user:
            out[-1] = (*out[-1][:2], second, *out[-1][3:])
        out.append((user, second, None, *profile, plays))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd", None], ids=str)
def test_each_play_meets_one_profile(spark, scale):
    if scale:
        events, catalog = jobs._events(spark, data_dir(scale)), jobs._catalog(spark, data_dir(scale))
    else:
        events = spark.createDataFrame(made_up_events(), SCHEMA)
        catalog = spark.createDataFrame([("s", "a", "S1", "A1"), ("s", "a", "S2", "A1")], "title string, artist_name string, song_id string, artist_id string")
    facts = Counter((r["user_id"], r["start_time"]) for r in build_songplays(events, catalog).collect())
    got = [tuple(r) for r in history.user_history(events, catalog).collect()]
    assert sorted(got, key=lambda r: r[:2]) == plain_version(events.collect(), facts)
    assert sum(r[7] for r in got) == sum(n for (user, second), n in facts.items() if user is not None and second is not None)


def test_compaction_keeps_rows_and_happens_once(spark):
    events, catalog = jobs._events(spark, data_dir("sf0.001")), jobs._catalog(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, fresh_location(spark, "compact"))
    for _ in range(3):
        etl.append_star_table(wh, "songplays", events, catalog)
    before = sorted(map(str, wh.scan("songplays").collect()))
    first = maintenance.compact_tables(wh, ["songplays"]).first()
    folder = wh.folder("songplays")
    second = maintenance.compact_tables(wh, ["songplays"]).first()
    assert sorted(map(str, wh.scan("songplays").collect())) == before
    assert first["files_after"] < first["files_before"] and first["unsorted_files"] == 0
    assert second["files_before"] == second["files_after"] == first["files_after"] and wh.folder("songplays") == folder


def test_reset_leaves_other_tables_alone(spark):
    wh = Warehouse(spark, fresh_location(spark, "reset"))
    events = jobs._events(spark, data_dir("sf0.001"))
    etl.append_star_table(wh, "users", events, None)
    maintenance.upsert_users(wh, events)
    kept = wh.row_count("users_latest")
    report = {r["table_name"]: tuple(r)[1:] for r in etl.reset_report(wh).collect()}
    assert len(report) == 7 and report["users"][0] > 0 and report["time"] == (0, 0)
    assert all(after == 0 for _, after in report.values())
    assert wh.row_count("users_latest") == kept > 0

"""Strict runs over lines and song files made up for the test."""

import json

import pytest

from tunestar import jobs
from tunestar.plans import etl
from tunestar.sources.json_staging import default_paths

PLAY = {"page": "NextSong", "song": "S", "artist": "A", "ts": 1_700_000_000_000, "userId": 1, "level": "free", "sessionId": 5,
        "firstName": "F", "lastName": "L", "gender": "F", "location": "X", "userAgent": "U"}
SONG = {"song_id": "s1", "title": "S", "artist_id": "a1", "artist_name": "A", "duration": 200.5, "year": 2000, "num_songs": 1}


@pytest.mark.parametrize(
    "lines,failed,rejected",
    [([PLAY], None, 0), ([PLAY, "{broken", "[]"], 1, 2), ([PLAY, PLAY | {"userId": None, "ts": None}], 3, 1)],
    ids=["good", "bad lines", "fact without time and user"],
)
def test_first_bad_step_ends_the_run(spark, lines, failed, rejected):
    raw = [("log", i, t if isinstance(t, str) else json.dumps(t)) for i, t in enumerate(lines)]
    wh = jobs.new_warehouse(spark, "strict")
    etl.reset_schema(wh)
    got = etl.strict_etl(
        wh,
        spark.createDataFrame(raw, "file string, line_no int, line string"),
        default_paths(),
        spark.createDataFrame([("song", json.dumps(SONG))], "file string, body string"),
    )
    for r in got.collect():
        before = failed is None or r["step"] < failed
        assert r["status"] == ("loaded" if before else "failed" if r["step"] == failed else "not_run"), r
        assert r["rejected"] == (0 if before else rejected if r["step"] == failed else None)
        assert (r["row_count"] > 0) == before

"""Listening reports against DuckDB, and caseless song matches on rows made up for the test."""

import pytest

from data_folders import data_dir
from oracle import assert_same, duck
from tunestar import jobs
from tunestar.plans import listening

CASES = [
    (jobs.session_lengths, listening.SESSION_LENGTHS_SQL),
    (jobs.user_retention_by_week, listening.USER_RETENTION_BY_WEEK_SQL),
    (jobs.songs_played_together, listening.SONGS_PLAYED_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_suggested_matches_ignore_case_form_and_outer_blanks(spark):
    reported = ["STRASSE ", "café", "cafe", "Straße", "two  words", None]
    events = spark.createDataFrame([("NextSong", s, "ABBA ") for s in [*reported, "café"]], "page string, song string, artist string")
    titles = ["Straße", "Café", "two words"]
    catalog = spark.createDataFrame([(t, "Abba") for t in [*titles, titles[0]]], "title string, artist_name string")
    found = {tuple(r) for r in listening.suggest_song_matches(events, catalog).collect()}
    assert found == {
        ("STRASSE ", "ABBA ", "Straße", "Abba", 1),
        ("Straße", "ABBA ", "Straße", "Abba", 1),
        ("café", "ABBA ", "Café", "Abba", 2),
    }


def test_pairs_of_songs_are_counted_without_their_texts(spark):
    """A session has many more pairs than songs, so pairs move as numbers until they are counted."""
    found = jobs.songs_played_together(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(" not in plan and "Aggregate [a#" in plan

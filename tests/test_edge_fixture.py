"""Run the whole ETL on the edge fixture and check every table and report by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from edge_fixture import EDGE_EVENTS, EDGE_SONGS, default_paths, lines_df, song_files_df
from tunestar.operators.checks import RuleViolation
from tunestar.plans import analytics, etl
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location


def run(spark, events=EDGE_EVENTS, songs=EDGE_SONGS):
    wh = Warehouse(spark, fresh_location(spark, "edge"))
    etl.reset_schema(wh)
    counts = etl.run_etl(wh, lines_df(spark, events), default_paths(), song_files_df(spark, songs))
    return wh, {r["table_name"]: r["row_count"] for r in counts.collect()}


@pytest.fixture(scope="module")
def edge(spark):
    return run(spark)


def test_fact_rows(edge):
    wh, counts = edge
    facts = wh.scan("songplays").collect()
    assert sorted((r["user_id"], r["song_id"] or "") for r in facts) == [(1, "SO1"), (1, "SO3"), (2, ""), (2, "SO2"), (2, "SO2")]
    assert sorted(r["songplay_id"] for r in facts) == [0, 1, 2, 3, 4]
    first = [r for r in facts if r["song_id"] == "SO1"][0]
    assert first["start_time"] == dt.datetime(2018, 11, 11, 2, 33, 56)


def test_dimensions(edge):
    wh, counts = edge
    assert sorted((r["user_id"], r["level"]) for r in wh.scan("users").collect()) == [
        (1, "free"), (1, "paid"), (2, "free"), (3, "free")
    ]
    assert sorted((r["song_id"], r["duration"]) for r in wh.scan("songs").collect()) == [
        ("SO1", 219.0), ("SO2", 201.0), ("SO3", 99.0)
    ]
    assert sorted((r["artist_id"], "<null>" if r["location"] is None else r["location"]) for r in wh.scan("artists").collect()) == [
        ("AR1", ""), ("AR1", "Oslo"), ("AR2", "<null>")
    ]
    time = {r["start_time"]: r for r in wh.scan("time").collect()}
    assert len(time) == 5
    nov = time[dt.datetime(2018, 11, 11, 2, 36, 0)]
    assert (nov["week"], nov["weekday"], nov["hour"]) == (45, 0, 2)
    dec = time[dt.datetime(2018, 12, 31, 23, 59, 59)]
    assert (dec["week"], dec["year"], dec["weekday"]) == (1, 2018, 1)
    jan = time[dt.datetime(2021, 1, 1, 0, 0, 0)]
    assert (jan["week"], jan["year"], jan["weekday"]) == (53, 2021, 5)
    assert counts == {"staging_events": 7, "staging_songs": 5, "songplays": 5, "users": 4, "songs": 3,
                      "artists": 3, "time": 5}


def test_reports(edge):
    wh, _ = edge
    sp, users, songs, time = (wh.scan(n) for n in ("songplays", "users", "songs", "time"))
    assert sorted(tuple(r) for r in analytics.top_songs(sp, songs).collect()) == [("Alpha", 2), ("Beta", 2)]
    assert [tuple(r) for r in analytics.daily_plays(sp, time).collect()] == [
        (dt.date(2018, 11, 11), 2), (dt.date(2018, 12, 31), 2), (dt.date(2021, 1, 1), 1)
    ]
    assert [(r["user_id"], r["play_count"]) for r in analytics.most_active_users(sp, users).collect()] == [(1, 4), (2, 3)]
    rows = [(r["user_id"], r["title"]) for r in analytics.songs_by_user(sp, users, songs).collect()]
    assert rows == [(1, "Alpha")] * 4 + [(2, "Beta")] * 2


def test_second_run_without_reset_appends(spark):
    wh, first = run(spark)
    again = etl.run_etl(wh, lines_df(spark, EDGE_EVENTS), default_paths(), song_files_df(spark, EDGE_SONGS))
    second = {r["table_name"]: r["row_count"] for r in again.collect()}
    assert second["staging_events"] == 2 * first["staging_events"]
    assert second["songplays"] == 5 * first["songplays"]
    for dim in ("users", "songs", "artists", "time"):
        assert second[dim] == 2 * first[dim]
    ids = [r["songplay_id"] for r in wh.scan("songplays").collect()]
    assert sorted(ids) == list(range(len(ids)))


def _event(**changes):
    e = dict(EDGE_EVENTS[0])
    e.update(changes)
    return e


@pytest.mark.parametrize(
    "events,songs,table",
    [
        (EDGE_EVENTS + [_event(userId="")], EDGE_SONGS, "songplays"),
        (EDGE_EVENTS + [_event(ts=None)], EDGE_SONGS, "songplays"),
        (EDGE_EVENTS + [_event(page="Home", firstName=None)], EDGE_SONGS, "users"),
        (EDGE_EVENTS, EDGE_SONGS + [dict(EDGE_SONGS[0], song_id="SO9", artist_id=None)], "songs"),
        (EDGE_EVENTS, EDGE_SONGS + [dict(EDGE_SONGS[0], artist_id="AR9", artist_name=None)], "artists"),
    ],
    ids=["empty-user-id", "null-ts", "null-first-name", "song-without-artist", "artist-without-name"],
)
def test_rule_violation_fails_that_write(spark, events, songs, table):
    wh = Warehouse(spark, fresh_location(spark, "edge-fail"))
    etl.reset_schema(wh)
    with pytest.raises(RuleViolation, match=table):
        etl.run_etl(wh, lines_df(spark, events), default_paths(), song_files_df(spark, songs))
    assert wh.row_count(table) == 0


@pytest.mark.parametrize(
    "bad_line,reason",
    [
        (json.dumps(_event(userAgent="x" * 257)), "too_long"),
        (json.dumps(_event(userAgent="é" * 129)), "too_long"),
        (json.dumps(_event(gender="MF")), "too_long"),
        (json.dumps(_event(sessionId="abc")), "bad_value"),
        (json.dumps(_event(sessionId=2147483648)), "bad_value"),
        (json.dumps(_event())[:40], "not_json"),
        (json.dumps(_event()) + json.dumps(_event()), "not_json"),
    ],
    ids=["257-bytes", "129-two-byte-chars", "gender-MF", "session-abc", "session-overflow", "truncated", "two-objects"],
)
def test_bad_lines_are_quarantined_or_fail_a_strict_load(spark, bad_line, reason):
    wh = Warehouse(spark, fresh_location(spark, "edge-bad"))
    etl.reset_schema(wh)
    lines = lines_df(spark, EDGE_EVENTS + [bad_line, "   "])
    good, bad = etl.load_event_log(wh, lines, default_paths())
    assert (good, bad) == (7, 1)
    assert [r["reason"] for r in wh.scan("quarantine_log_lines").collect()] == [reason]
    strict = Warehouse(spark, fresh_location(spark, "edge-strict"))
    etl.reset_schema(strict)
    with pytest.raises(etl.LoadRejected):
        etl.load_event_log(strict, lines, default_paths(), strict=True)
    assert strict.row_count("staging_events") == 0


def test_create_and_drop_twice_and_reattach(spark):
    wh = Warehouse(spark, fresh_location(spark, "lifecycle"))
    for _ in range(2):
        etl.reset_schema(wh)
        etl.reset_schema(wh)
        assert all(wh.exists(n) and wh.row_count(n) == 0 for n in ("staging_events", "songplays", "time"))
        for n in ("songplays", "users"):
            wh.drop(wh.spec(n))
            assert not wh.exists(n)
        wh.create(wh.spec("songplays"))
        wh.create(wh.spec("songplays"))
        assert wh.exists("songplays")
    etl.run_etl(wh, lines_df(spark, EDGE_EVENTS), default_paths(), song_files_df(spark, EDGE_SONGS))
    again = Warehouse.open(spark, wh.location)
    assert again.row_count("songplays") == 5
    assert again.row_count("time") == 5


def test_fact_match_is_byte_exact(spark):
    """Trailing blanks, case and Unicode normalisation form all prevent a match."""
    import unicodedata

    from tunestar.plans import star

    nfc = unicodedata.normalize("NFC", "Ålpha")
    nfd = unicodedata.normalize("NFD", "Ålpha")
    assert nfc != nfd
    # Made-up plays and catalogue records for the test.
    events = spark.createDataFrame(
        [("NextSong", nfc, "Ann", 1000, 1), ("NextSong", nfd, "Ann", 2000, 2), ("NextSong", "Alpha ", "Ann", 3000, 3),
         ("NextSong", "alpha", "Ann", 4000, 4), ("nextsong", "Alpha", "Ann", 5000, 5), ("NextSong", "Alpha", "Ann", 6000, 6),
         ("NextSong", None, "Ann", 7000, 7)],
        "page string, song string, artist string, ts bigint, userId int",
    )
    for c in ("level", "location", "userAgent"):
        events = events.withColumn(c, F.lit(None).cast("string"))
    events = events.withColumn("sessionId", F.lit(1))
    catalog = spark.createDataFrame(
        [(nfc, "Ann", "SO1", "AR1"), ("Alpha", "Ann", "SO2", "AR1"), ("Alpha", "Ann", "SO3", "AR1"), (None, "Ann", "SO4", "AR1")],
        "title string, artist_name string, song_id string, artist_id string",
    )
    for broadcast_limit in (64 * 1024 * 1024, 0):
        facts = star.build_songplays(events, catalog, max_broadcast_bytes=broadcast_limit, salt_buckets=3)
        got = sorted((r["user_id"], r["song_id"]) for r in facts.collect())
        assert got == [(1, "SO1"), (6, "SO2"), (6, "SO3")]

"""Identity keys, salted joins, plans of the layouts, approximate reports and the user upsert."""

import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tunestar import jobs
from tunestar.functions.dates import epoch_ms_to_timestamp, event_date
from tunestar.operators.joins import hot_groups, salted_equi_join, sized_equi_join
from tunestar.operators.keys import with_identity
from tunestar.plans import analytics, star

D = data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_identity_is_dense_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("dup", F.lit("x")).repartition(5)
    numbered = with_identity(spark.createDataFrame(df.collect(), df.schema).repartition(9), "rid", 100)
    ids = sorted(r["rid"] for r in numbered.collect())
    assert ids == list(range(100, 1100))


def test_salted_join_equals_plain_join(spark):
    events = spark.read.parquet(f"{D}/play_log.parquet")
    catalog = spark.read.parquet(f"{D}/song_catalog.parquet")
    broadcasted = star.build_songplays(events, catalog)
    salted = star.build_songplays(events, catalog, max_broadcast_bytes=0, salt_buckets=5)
    assert "BroadcastHashJoin" not in _plan(salted)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, broadcasted.collect()), key=str)
    plays = events.where("page = 'NextSong'").select("song", "artist")
    keys = catalog.select("title", "artist_name").distinct()
    anti_salted = salted_equi_join(plays, keys, ["song", "artist"], ["title", "artist_name"], "left_anti", 3)
    anti_plain = sized_equi_join(plays, keys, ["song", "artist"], ["title", "artist_name"], 600, "left_anti")
    assert anti_salted.count() == anti_plain.count()


def test_only_hot_keys_are_repeated(spark):
    """Rows of the small side move once, but for those that meet a hot key."""
    big = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    small = spark.range(1_000).select(F.col("id").cast("int").alias("key"))  # another type of number
    assert len(hot_groups(big, ["k"])) == 1
    joined = salted_equi_join(big, small, ["k"], ["key"], "inner", 16)
    assert joined.count() == 10_000 + 500
    assert salted_equi_join(big, small, ["k"], ["key"], "left_anti", 16).count() == 20_000 - 10_500
    moved = salted_equi_join(small.withColumn("n", F.lit(1)), small.withColumnRenamed("key", "other"), ["key"], ["other"])
    assert "Generate" not in _plan(moved)


def test_epoch_conversion_ignores_the_session_zone(spark):
    rows = spark.createDataFrame([(1764547199001,), (1764547199999,), (-1500,), (None,)], "ts bigint")
    got = rows.select(epoch_ms_to_timestamp("ts").alias("t"), event_date("ts").alias("d")).collect()
    assert [r["t"] for r in got] == [
        dt.datetime(2025, 11, 30, 23, 59, 59), dt.datetime(2025, 11, 30, 23, 59, 59), dt.datetime(1969, 12, 31, 23, 59, 59), None
    ]
    assert got[0]["d"] == dt.date(2025, 11, 30)


def _shuffles(plan: str) -> int:
    """Shuffle exchanges in a plan (broadcasts are not shuffles)."""
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_colocated_join_moves_no_rows(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.join_colocated(spark, D)
        plan = _plan(joined)
        assert "SortMergeJoin" in plan
        assert _shuffles(plan) == 0
        joined.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_replicated_join_keeps_the_fact_partitioning(spark):
    plan = _plan(jobs.layout_replicated(spark, D))
    assert plan.count("BroadcastHashJoin") == 2
    assert _shuffles(plan) == 0


def test_sorted_files(spark):
    rows = {r["table_name"]: r for r in jobs.layout_sorted(spark, D).collect()}
    assert set(rows) == {"songplays", "time", "songs", "artists"}
    assert all(r["unsorted_files"] == 0 and r["files"] >= 1 for r in rows.values())


def test_even_parts(spark):
    r = jobs.layout_even(spark, D).first()
    assert (r["parts"], r["max_rows"] - r["min_rows"]) == (8, 0 if r["total_rows"] % 8 == 0 else 1)
    assert r["min_rows"] == r["total_rows"] // 8


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.filter_equals(spark, D))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    between = _plan(jobs.songs_released_between(spark, D))
    assert "GreaterThanOrEqual(year,1990)" in between


def test_approximate_reports_within_their_error(spark):
    exact = {r["event_date"]: r["active_users"] for r in jobs.daily_active_users(spark, D).collect()}
    approx = {r["event_date"]: r["active_users_estimate"] for r in jobs.approx_daily_active_users(spark, D).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    plays = spark.read.parquet(f"{D}/play_log.parquet").where("page = 'NextSong' AND ts IS NOT NULL AND length IS NOT NULL")
    lengths = plays.select(event_date("ts").alias("d"), "length").toPandas()
    for r in jobs.approx_play_length_quantiles(spark, D).collect():
        values = sorted(lengths.loc[lengths["d"] == r["event_date"], "length"])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

    exact_titles = {r["title"]: r["play_count"] for r in analytics.top_songs(
        jobs._facts(spark, D), star.build_songs(jobs._catalog(spark, D)), k=10_000).collect()}
    tenth = sorted(exact_titles.values(), reverse=True)[9]
    top = jobs.approx_top_songs(spark, D).collect()
    assert len(top) == 10
    for r in top:
        assert abs(r["play_count_estimate"] - exact_titles[r["title"]]) <= 0.01 * exact_titles[r["title"]]
        assert exact_titles[r["title"]] >= 0.98 * tenth
    must = {t for t, n in exact_titles.items() if n > 1.02 * tenth}
    assert must <= {r["title"] for r in top}


def test_active_users_of_two_periods_within_their_error(spark):
    events = spark.read.parquet(f"{D}/play_log.parquet").where("userId IS NOT NULL AND ts IS NOT NULL")
    users = {}
    for day, user in events.select(event_date("ts"), "userId").distinct().collect():
        users.setdefault(day, set()).add(user)

    def between(last, most, least):
        return set().union(*(u for day, u in users.items() if least <= (last - day).days <= most))

    got = jobs.active_users_between(spark, D).collect()
    assert {r["last_day"] for r in got} == set(users)
    for r in got:
        assert (r["last_day"] - r["first_day"]).days == 29
        now, before = between(r["last_day"], 29, 0), between(r["last_day"], 59, 30)
        assert abs(r["active_users"] - len(now)) <= 0.05 * len(now)
        assert abs(r["returning_users"] - len(now & before)) <= 0.05 * len(now | before)


def test_user_upsert_equals_one_pass(spark):
    got = {r["user_id"]: r for r in jobs.merge_users_latest(spark, D).collect()}
    events = spark.read.parquet(f"{D}/play_log.parquet").where("userId IS NOT NULL AND ts IS NOT NULL")
    pdf = events.select("userId", "firstName", "lastName", "gender", "level", "ts", F.unix_micros("arrived_at").alias("arr")).toPandas()
    pdf = pdf.sort_values(["userId", "ts", "arr"])
    assert set(got) == set(pdf["userId"])
    for uid, g in pdf.groupby("userId"):
        last = g.iloc[-1]
        tied = g[(g["ts"] == last["ts"]) & (g["arr"] == last["arr"])]
        options = {tuple(None if pd.isna(v) else v for v in row) for row in tied[["firstName", "lastName", "gender", "level"]].itertuples(index=False)}
        r = got[uid]
        assert (r["first_name"], r["last_name"], r["gender"], r["level"]) in options
        assert r["last_seen"] == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(last["ts"]) // 1000)

"""Ids, progress and stored state survive changes of splits, sessions and stops."""

import json

import pytest
from pyspark.sql import functions as F

from edge_fixture import EDGE_EVENTS, EDGE_SONGS, default_paths, lines_df, song_files_df
from tunestar.functions.values import to_decimal0, to_double
from tunestar.operators.keys import number_stored
from tunestar.plans import etl, maintenance
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location
from tunestar.sources import json_staging as js


def test_ids_do_not_depend_on_file_splits(spark):
    path = fresh_location(spark, "splits")
    spark.range(5000).repartition(3).write.option("parquet.block.size", 4096).parquet(path)
    numbered = number_stored(spark.read.parquet(path), "rid", 7)
    first = {r["id"]: r["rid"] for r in numbered.collect()}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        again = {r["id"]: r["rid"] for r in number_stored(spark.read.parquet(path), "rid", 7).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert again == first
    assert sorted(first.values()) == list(range(7, 5007))


def test_restart_in_a_new_session_redoes_no_finished_step(spark):
    location = fresh_location(spark, "reopened")
    events, songs = [e for e in EDGE_EVENTS if e["ts"]], [s for s in EDGE_SONGS if s["song_id"]]
    args = lines_df(spark, events), default_paths(), song_files_df(spark, songs)

    def stop(step):
        if step == "build_users":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        etl.restart_etl(Warehouse.open(spark, location), *args, on_step=stop)
    steps = []
    counts = etl.restart_etl(Warehouse.open(spark, location), *args, on_step=steps.append)
    assert steps == ["build_users", "build_songs", "build_artists", "build_time"]
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["staging_events"] == len(events)


def test_incremental_load_in_a_new_session_skips_loaded_files(spark):
    location, lines = fresh_location(spark, "reopened"), lines_df(spark, EDGE_EVENTS)
    staged, _ = etl.load_new_log_files(Warehouse.open(spark, location), lines, default_paths())
    assert staged > 0
    assert etl.load_new_log_files(Warehouse.open(spark, location), lines, default_paths()) == (0, 0)


def test_stopped_upsert_leaves_the_earlier_users(spark, monkeypatch):
    columns = "userId int, ts bigint, arrived_at timestamp, firstName string, lastName string, gender string, level string"
    events = spark.createDataFrame([(1, 1000, None, "Ada", "Lee", "F", "free")], columns)
    location = fresh_location(spark, "upsert")
    wh = Warehouse.open(spark, location)
    maintenance.upsert_users(wh, events)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "attach", stop)
    with pytest.raises(KeyboardInterrupt):
        maintenance.upsert_users(wh, events.withColumn("userId", F.lit(2)))
    monkeypatch.undo()
    for reopened in (wh, Warehouse.open(spark, location)):
        assert [r["user_id"] for r in reopened.scan("users_latest").collect()] == [1]


def test_only_one_whole_json_object_is_accepted(spark):
    good = json.dumps(EDGE_EVENTS[0])
    bad = [good + "]", good + "] junk", good + ",0]}", good + good, good + "," + good, "{'page': 'x'}", "[" + good + "]", good[:-1]]
    parsed = js.parse_event_lines(lines_df(spark, [good, " " + good + " ", *bad]))
    assert [r["json_ok"] for r in parsed.orderBy("line_no").collect()] == [True, True] + [False] * len(bad)


def test_numbers_are_numbers_and_round_once(spark):
    values = ["12d", "12f", "NaN", "Infinity", "0x10", "1.5e3", "200.5", "-200.5", "200.49999999999"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    double, ok = to_double(F.col("v"))
    assert [r["ok"] for r in df.select(ok.alias("ok")).collect()] == [False] * 5 + [True] * 4
    assert [r["v"] for r in df.select(to_decimal0(F.col("v"))[0].alias("v")).collect()][5:] == [1500, 201, -201, 200]

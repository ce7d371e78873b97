"""Restartable, incremental and streaming loads end as one clean run."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from data_folders import data_dir
from tunestar import jobs
from tunestar.plans import etl
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location
from tunestar.sources import json_staging as js
from tunestar.tables import STAGING_EVENTS

D = data_dir("sf0.01")


class Stop(RuntimeError):
    pass


def _inputs(spark):
    lines = spark.read.parquet(f"{D}/log_files.parquet")
    paths = js.paths_from_table(spark.read.parquet(f"{D}/log_paths.parquet"))
    songs = spark.read.parquet(f"{D}/song_files.parquet")
    return lines, paths, songs


@pytest.fixture(scope="module")
def clean_counts(spark):
    return {r["table_name"]: r["row_count"] for r in jobs.run_etl(spark, D).collect()}


def test_restart_after_a_stop_at_every_step(spark, clean_counts):
    lines, paths, songs = _inputs(spark)
    wh = Warehouse(spark, fresh_location(spark, "restart"))
    steps = [s for s, _ in etl.RESTART_STEPS]
    for stop_at in steps:
        def stop(step, stop_at=stop_at):
            if step == stop_at:
                raise Stop(step)

        with pytest.raises(Stop):
            etl.restart_etl(wh, lines, paths, songs, on_step=stop)
    final = {r["table_name"]: r["row_count"] for r in etl.restart_etl(wh, lines, paths, songs).collect()}
    assert final == clean_counts
    again = {r["table_name"]: r["row_count"] for r in etl.restart_etl(wh, lines, paths, songs).collect()}
    assert again == clean_counts
    ids = [r[0] for r in wh.scan("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_restart_after_a_stop_inside_a_write(spark, clean_counts):
    """A step that dies after writing part of its rows is redone in a fresh folder."""
    lines, paths, songs = _inputs(spark)
    wh = Warehouse(spark, fresh_location(spark, "restart-mid-write"))
    original = wh.append
    calls = {"n": 0}

    def flaky_append(name, df, **kw):
        original(name, df, **kw)
        if name == "songplays" and calls["n"] == 0:
            calls["n"] += 1
            raise Stop("after the fact rows were written")

    wh.append = flaky_append
    with pytest.raises(Stop):
        etl.restart_etl(wh, lines, paths, songs)
    wh.append = original
    final = {r["table_name"]: r["row_count"] for r in etl.restart_etl(wh, lines, paths, songs).collect()}
    assert final == clean_counts


def _staged(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_incremental_load_in_any_grouping_equals_one_load(spark):
    lines, paths, _ = _inputs(spark)
    expected = _staged(jobs.load_event_log(spark, D).collect())
    wh = Warehouse(spark, fresh_location(spark, "incremental"))
    day = F.regexp_extract("file", r"(\d{4}-\d{2}-\d{2})", 1)
    # Odd days, then everything up to December (seen again in part), then all files.
    etl.load_new_log_files(wh, lines.where(F.dayofmonth(F.to_date(day)) % 2 == 1), paths)
    etl.load_new_log_files(wh, lines.where(day < "2025-12-01"), paths)
    etl.load_new_log_files(wh, lines, paths)
    etl.load_new_log_files(wh, lines, paths)
    assert _staged(etl.staged_event_rows(wh).collect()) == expected
    assert jobs.incremental_log_load(spark, D).count() == len(expected)


def test_incremental_load_recovers_a_half_finished_load(spark):
    lines, paths, _ = _inputs(spark)
    expected = _staged(jobs.load_event_log(spark, D).collect())
    wh = Warehouse(spark, fresh_location(spark, "incremental-recover"))
    original = wh.append

    def dies_before_done(name, df, **kw):
        if name == "loaded_log_files" and df.where("state = 'done'").limit(1).count():
            raise Stop("before the load was marked done")
        original(name, df, **kw)

    wh.append = dies_before_done
    with pytest.raises(Stop):
        etl.load_new_log_files(wh, lines, paths)
    wh.append = original
    etl.load_new_log_files(wh, lines, paths)
    assert _staged(etl.staged_event_rows(wh).collect()) == expected


def _arrivals(spark, folder, chunks, parts=4):
    """Write chunks of the event log, in arrival order, as one Parquet folder each."""
    events = spark.read.parquet(f"{D}/play_log.parquet")
    ranked = events.withColumn("chunk", F.ntile(parts).over(Window.orderBy("arrived_at")))
    for i in chunks:
        ranked.where(F.col("chunk") == i).drop("chunk").coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))


def test_stream_staging_equals_batch_load(spark):
    assert sorted(map(tuple, jobs.stream_load_event_log(spark, D).collect()), key=str) == sorted(
        map(tuple, jobs.load_event_log(spark, D).select(*STAGING_EVENTS.names).collect()), key=str
    )

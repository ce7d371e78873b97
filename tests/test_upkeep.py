"""Incremental star loads, erasure and recommendations; read errors that must not pass for an empty store."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tunestar import jobs
from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.plans import etl, maintenance, recommend, star, upkeep
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location
from tunestar.tables import STAR


@pytest.fixture(scope="module")
def raw(spark):
    folder = data_dir("sf0.001")
    return jobs.read_table(spark, folder, "log_files"), jobs._paths(spark, folder), jobs.read_table(spark, folder, "song_files")


@pytest.fixture(scope="module")
def full_load(spark, raw):
    wh = Warehouse(spark, fresh_location(spark, "full"))
    etl.run_etl(wh, *raw)
    return star_rows(wh)


def star_rows(wh):
    return {s.name: Counter(map(tuple, wh.scan(s.name).drop("songplay_id").collect())) for s in STAR}


def test_loads_by_folder_end_as_one_full_load(spark, raw, full_load):
    location = fresh_location(spark, "by-folder")
    report = upkeep.load_by_folder(Warehouse(spark, location), *raw).collect()
    assert [r["folder"] for r in report] == sorted({r["file"].rpartition("/")[0] for r in raw[0].collect()})
    again = Warehouse.open(spark, location)  # as a later session would
    assert star_rows(again) == full_load
    assert sum(r["songplays_added"] for r in report) == full_load["songplays"].total()
    ids = {r["songplay_id"]: r["start_time"] for r in again.scan("songplays").collect()}
    assert sorted(ids) == [*range(len(ids))]
    assert upkeep.update_star(again, *raw[:2]) == upkeep.Added()
    assert {r["songplay_id"]: r["start_time"] for r in again.scan("songplays").collect()} == ids


@pytest.mark.parametrize("step", ["songplays", "users", "loaded_log_files"])
def test_a_stopped_update_is_completed_by_the_next(spark, raw, full_load, monkeypatch, step):
    wh = Warehouse(spark, fresh_location(spark, "stopped"))
    upkeep.load_catalog(wh, raw[2])
    append = wh.append

    def stop(name, df, **how):
        append(name, df, **how)
        if name == step and (step != "loaded_log_files" or df.where(F.col("state") == "done").count()):
            raise KeyboardInterrupt

    monkeypatch.setattr(wh, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        upkeep.update_star(wh, *raw[:2])
    monkeypatch.setattr(wh, "append", append)
    upkeep.update_star(wh, *raw[:2])
    assert star_rows(wh) == full_load


def test_erased_users_are_in_no_file(spark):
    location = fresh_location(spark, "erase")
    events = jobs._events(spark, data_dir("sf0.01"))
    gone = [r[0] for r in maintenance.cancelled_users(events).collect()]
    wh = Warehouse(spark, location)
    for name in ("users", "songplays", "songs"):
        etl.append_star_table(wh, name, events, jobs._catalog(spark, data_dir("sf0.01")))
    ids = {r["songplay_id"] for r in wh.scan("songplays").where(~F.col("user_id").isin(gone)).collect()}
    report = {r["table_name"]: r for r in maintenance.erase_users(wh, maintenance.cancelled_users(events)).collect()}
    assert gone and report["songplays"]["rows_erased"] > 0 and report["users"]["rows_erased"] > 0 and report["songs"]["rows_erased"] == 0
    assert {r["songplay_id"] for r in wh.scan("songplays").collect()} == ids
    for name in ("users", "songplays"):
        files = spark.read.schema("user_id int").option("recursiveFileLookup", True).parquet(f"{location}/{name}")
        assert files.where(F.col("user_id").isin(gone)).count() == 0
    assert "BUCKET" in spark.sql(f"SHOW CREATE TABLE {wh.table('songplays')}").first()[0]
    later = Warehouse.open(spark, location)
    assert all(r["rows_erased"] == 0 for r in maintenance.erase_users(later, maintenance.cancelled_users(events)).collect())
    one = later.scan("users").select("user_id").limit(1)
    left = {r["table_name"]: r["folder_to_purge"] for r in maintenance.erase_users(later, one).collect()}
    assert left["users"] and left["songs"] is None  # written by another object, so it stays for its owner to purge


def test_recommended_songs_fit_the_listeners_taste(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS_PER_BLOCK", 7)
    monkeypatch.setattr(recommend, "SONGS_PER_BLOCK", 9)
    # Two tastes, made up: even users play songs a.., odd users play songs b..
    heard = [(u, f"{'ab'[u % 2]}{s}", 1 + s % 3) for u in range(40) for s in range(20) if (u * 7 + s * 3) % 5]
    found = recommend.recommend_songs(spark.createDataFrame(heard, "user_id int, song_id string, plays long"), 3).collect()
    known = {(u, s) for u, s, _ in heard}
    assert len({(r["user_id"], r["song_id"]) for r in found}) == len(found) == 40 * 3
    assert not known & {(r["user_id"], r["song_id"]) for r in found}
    assert all(r["song_id"][0] == "ab"[r["user_id"] % 2] for r in found)
    assert Counter(r["rank"] for r in found) == {1: 40, 2: 40, 3: 40}
    assert recommend.recommend_songs(spark.createDataFrame([], "user_id int, song_id string, plays long")).count() == 0


def test_best_songs_of_all_blocks_are_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS_PER_BLOCK", 7)
    monkeypatch.setattr(recommend, "SONGS_PER_BLOCK", 9)
    monkeypatch.setattr(recommend, "USERS_AT_ONCE", 3)
    draw = random.Random(5)
    users = [(u, [draw.random() for _ in range(3)], draw.sample(range(45), 6)) for u in range(20)]
    items = [(i, [draw.random() for _ in range(3)], i) for i in range(40)]
    found = recommend._best_of(
        spark.createDataFrame(users, "user_id int, features array<double>, heard array<int>"),
        spark.createDataFrame(items, "item int, features array<double>, position long"), 40, 4,
    ).collect()
    assert len(found) <= 20 * 5 * 4  # the best four of each of five blocks
    for user, taste, heard in users:
        fits = {i: sum(a * b for a, b in zip(taste, song)) for i, song, _ in items if i not in heard}
        best = sorted((r for r in found if r["user_id"] == user), key=lambda r: -r["fit"])[:4]
        assert [r["item"] for r in best] == sorted(fits, key=fits.get, reverse=True)[:4]


def test_late_songs_get_the_facts_of_earlier_plays(spark):
    folder = data_dir("sf0.001")
    rows = jobs.backfill_late_songs(spark, folder).collect()
    counts = Counter(r["delivery"] for r in rows)
    assert min(counts.values()) > 0 and len(counts) == 2
    assert sorted(r["songplay_id"] for r in rows) == list(range(len(rows)))
    assert max(r["songplay_id"] for r in rows if r["delivery"] == 1) == counts[1] - 1

    wh = jobs.new_warehouse(spark, "one-load")
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("log_files", "song_files", "song_catalog")}
    etl.load_staging(wh, tables["log_files"], jobs._paths(spark, folder), tables["song_files"])
    both = wh.scan("staging_songs").select("title", "artist_name", "song_id", "artist_id").unionByName(
        tables["song_catalog"].select("title", "artist_name", "song_id", "artist_id")
    )
    want = star.build_songplays(wh.scan("staging_events"), both)
    assert Counter(tuple(r)[1:-1] for r in rows) == Counter(map(tuple, want.collect()))


def test_evenly_spread_rows_are_stored_where_they_are_read(spark):
    wh = Warehouse(spark, fresh_location(spark, "even"))
    spec = wh.spec("staging_events")
    events = jobs._as_staged(jobs._events(spark, data_dir("sf0.001")))
    assert "Exchange" not in wh.laid_out(events, spec)._jdf.queryExecution().executedPlan().toString()
    wh.append("staging_events", events.repartition(7), check=False, materialize=False)
    assert (wh.files("staging_events"), wh.row_count("staging_events")) == (1, events.count())


def test_events_that_stay_when_users_are_erased_are_not_moved(spark):
    wh = Warehouse(spark, fresh_location(spark, "erased"))
    events = jobs._as_staged(jobs._events(spark, data_dir("sf0.001")))
    kept = sized_equi_join(events, maintenance.cancelled_users(events), ["userId"], ["user_id"], row_bytes(4), "left_anti")
    assert "RoundRobin" not in wh.laid_out(kept, wh.spec("staging_events"))._jdf.queryExecution().executedPlan().toString()

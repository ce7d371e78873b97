"""Shards of nearly equal size, and maps that change little when they are edited."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tunestar.llm import sharding
from tunestar.session import fresh_location

SCHEMA = "doc_id long, text string, shard string, size string"


def rows():
    out = [(i, "é" * (i * 37 % 400) if i % 11 else None, "clash", None) for i in range(900)]
    return out + [(None, f"no id {i}", None, None) for i in range(300)] + [out[1]] * 3


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(4)


def test_every_row_has_its_place_in_shards_of_equal_size(spark, docs):
    got = sharding.shard_documents(docs, fresh_location(spark, "maps"), shards=7).collect()
    raw = [(i, (t or "").encode()) for i, t, *_ in rows()]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in raw)
    positions, sizes = defaultdict(list), Counter()
    for r in got:
        positions[r["shard"]].append(r["position"])
        sizes[r["shard"]] += r["size"]
    assert set(positions) == set(range(7))
    assert all(sorted(p) == [*range(len(p))] for p in positions.values())
    assert max(sizes.values()) - min(sizes.values()) < 20


def test_maps_are_edited_not_made_anew(spark, docs):
    maps = fresh_location(spark, "maps")
    sharding.shard_documents(docs, maps, shards=7)
    first = sharding.latest_map(spark, maps)
    more = docs.unionByName(docs.limit(40).withColumn("doc_id", F.col("doc_id") + 5000))
    sharding.shard_documents(more, maps, shards=7)
    second = sharding.latest_map(spark, maps)
    sharding.shard_documents(more, maps, shards=8)
    third = sharding.latest_map(spark, maps)
    assert (first.version, second.version, third.version) == (1, 2, 3)
    assert spark.read.parquet(maps).select("version").distinct().count() == 3
    stayed = [sum(a == b for a, b in zip(x.shards, y.shards, strict=True)) / sharding.SLOTS for x, y in ((first, second), (second, third))]
    assert stayed[0] > 0.5 and stayed[1] > 0.5
    with pytest.raises(ValueError, match="slots"):
        sharding.shard_documents(docs, maps, slots=64)


def test_slots_move_only_from_shards_over_the_mean():
    sizes = [(7 * i) % 50 + 1 for i in range(1000)]
    before = sharding.balanced(sizes, 10)
    after = sharding.balanced(sizes, 11, before)
    held = Counter()
    for size, shard in zip(sizes, after, strict=True):
        held[shard] += size
    assert max(held.values()) - min(held.values()) <= max(sizes)
    moved = sum(size for size, a, b in zip(sizes, before, after, strict=True) if a != b)
    assert moved < sum(sizes) * 0.1  # a new shard needs an eleventh


def test_written_shards_hold_all_rows(spark, docs):
    maps, folder = fresh_location(spark, "maps"), fresh_location(spark, "shards")
    placed = sharding.shard_documents(docs, maps, shards=3)
    sharding.write_shards(docs, maps, folder)
    stored = spark.read.parquet(folder)
    assert Counter(map(tuple, stored.select("doc.*").collect())) == Counter(rows())
    assert Counter(r["shard"] for r in stored.collect()) == Counter(r["shard"] for r in placed.collect())


def test_no_documents(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA), fresh_location(spark, "maps")).count() == 0
    with pytest.raises(ValueError, match="no map"):
        sharding.write_shards(spark.createDataFrame([], SCHEMA), fresh_location(spark, "maps"), fresh_location(spark, "shards"))

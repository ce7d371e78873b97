"""Spread documents over shards through a fixed number of slots and a stored map from slots to shards."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import reliable_checkpoint

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int, bytes long, rows long"


@dataclass
class SlotMap:
    """One version of the map: ``shards[slot]`` is the shard that a slot lies in."""

    version: int
    shards: list[int]


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a document, for good: it depends on its id and text alone."""
    return F.pmod(F.xxhash64(doc_id.cast("long"), F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


def balanced(sizes: list[int], shards: int, before: list[int] | None = None) -> list[int]:
    """A shard for each slot, so that the shards' sums of ``sizes`` come close to each other.

    Slots stay where they were ``before`` as far as their shard isn't over the
    mean.  The others go, largest first, to the shard that has least.
    """
    mean = sum(sizes) / shards
    held, found, moving = [0] * shards, [-1] * len(sizes), []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        old = before[slot] if before else shards
        if old < shards and held[old] + sizes[slot] <= mean:
            held[old] += sizes[slot]
            found[slot] = old
        else:
            moving.append(slot)
    lightest = [(size, shard) for shard, size in enumerate(held)]
    heapq.heapify(lightest)
    for slot in moving:
        size, shard = lightest[0]
        found[slot] = shard
        heapq.heapreplace(lightest, (size + sizes[slot], shard))
    return found


def latest_map(spark: SparkSession, maps: str) -> SlotMap | None:
    """The newest version in the folder ``maps``, or None where the folder doesn't exist yet."""
    try:
        stored = spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(maps)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = stored.agg(F.max("version")).first()[0]
    rows = stored.where(F.col("version") == version).select("slot", "shard").collect()
    return SlotMap(version, [shard for _, shard in sorted(rows)])


def rebalance(records: DataFrame, maps: str, shards: int, slots: int = SLOTS) -> SlotMap:
    """Edit the map so that ``records`` (``virtual_slot, size``) spread evenly over ``shards``, and store the next version.

    Bytes are summed per slot.  Only these sums, as many as there are slots,
    reach the driver.  Earlier versions stay readable in the folder.
    """
    spark = records.sparkSession
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    loads = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in sums.collect()}
    before = latest_map(spark, maps)
    if before and len(before.shards) != slots:
        raise ValueError(f"the stored map has {len(before.shards)} slots, not {slots}")
    chosen = balanced([loads.get(s, (0, 0))[0] for s in range(slots)], shards, before and before.shards)
    edited = SlotMap(before.version + 1 if before else 1, chosen)
    rows = [(slot, shard, *loads.get(slot, (0, 0))) for slot, shard in enumerate(chosen)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{maps}/version={edited.version}")
    return edited


def shard_documents(docs: DataFrame, maps: str, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Give every document a shard, so that the shards' sizes are nearly equal.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (bytes of the text
    plus one), ``text_crc32``, ``shard``, ``position`` (rows of a shard count
    from 0 without a gap), ``virtual_slot`` and ``map_version``.  ``maps`` is
    the folder of the stored maps: the newest is edited to fit these documents,
    so that few of those placed earlier move.  NULL texts are empty, NULL ids
    are told apart by their text, and other columns are ignored.  Rows that
    repeat both id and text share a slot.
    """
    raw = F.encode(F.coalesce(docs["text"], F.lit("")), "UTF-8")
    records = reliable_checkpoint(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"),
            (F.octet_length(raw) + F.lit(1)).cast("long").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            slot_of(docs["doc_id"], docs["text"], slots).alias("virtual_slot"),
        )
    )
    made = rebalance(records, maps, shards, slots)
    stored = docs.sparkSession.read.parquet(f"{maps}/version={made.version}")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored.select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begins")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    placed = records.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(begins), "virtual_slot")  # one row per slot
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("begins") + F.col("place")).alias("position"),
        "virtual_slot",
        F.lit(made.version).alias("map_version"),
    )


def write_shards(docs: DataFrame, maps: str, folder: str) -> None:
    """Store the rows of ``docs`` in a folder for each shard of the newest map, as a struct ``doc``.

    ``folder`` must be new.  The rows of a slot travel together, so a shard has
    as many files as tasks write its slots.
    """
    spark = docs.sparkSession
    newest = latest_map(spark, maps)
    if newest is None:
        raise ValueError(f"no map in {maps}")
    shards = spark.createDataFrame(enumerate(newest.shards), "virtual_slot int, shard int")
    slim = docs.select(slot_of(docs["doc_id"], docs["text"], len(newest.shards)).alias("virtual_slot"), F.struct(*docs.columns).alias("doc"))
    placed = slim.join(F.broadcast(shards), "virtual_slot")
    placed.hint("rebalance", "shard").select("shard", "doc").write.partitionBy("shard").parquet(folder)

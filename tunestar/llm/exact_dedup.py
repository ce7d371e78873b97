"""Exact de-duplication with a keyed streaming state on disk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.rows import located, without_places
from tunestar.session import fresh_location, reliable_checkpoint

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATE_MB = 128
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalized(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL is empty."""
    return F.coalesce(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def retain_originals(spark: SparkSession, digests: str) -> DataFrame:
    """Stream a folder of digests through a state that remembers every digest's best row.

    The state lives in RocksDB on the executors' disks, with its changes logged
    in the shared folder, so that a task can go on elsewhere.  It has no
    watermark: a digest is remembered however long its copies are apart.
    Returns per ``digest`` the ``original``, the row of the largest doc_id, and
    ``group_size``.
    """
    retained = fresh_location(spark, "originals")
    session = spark.newSession()  # the state's settings stay out of the caller's session
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # many small stores
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")  # for all stores of an executor
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", str(STATE_MB))
    arriving = session.readStream.schema(spark.read.parquet(digests).schema).parquet(digests)
    state = arriving.groupBy("digest").agg(
        F.max(F.struct("doc_id", "place")).alias("original"), F.count("*").alias("group_size")
    )

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{retained}/batch={batch}")

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", fresh_location(spark, "digest-state"))
        .trigger(availableNow=True)
        .foreachBatch(store)
        .start()
    )
    query.awaitTermination()
    schema = "digest string, original struct<doc_id: long, place: struct<file: string, position: long>>, group_size long, batch int"
    updates = spark.read.schema(schema).option("basePath", retained).parquet(retained)
    newest = updates.groupBy("digest").agg(F.max(F.struct("group_size", "original")).alias("last"))
    return newest.select("digest", "last.original", "last.group_size")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find for every document the one that stays of all with the same normalised text.

    Returns one row per row of ``docs``: its ``place`` in storage, ``doc_id``,
    ``keep_id`` (the largest doc_id of its group, which stays), ``group_size``,
    ``kept`` and ``text_sha256``.  Rows that repeat the largest doc_id are told
    apart by their place, so that exactly one row per text is kept; rows without
    a doc_id stay only where no copy has one.  NULL texts are equal to empty
    ones.  Other columns are ignored.

    Documents meet by ``digest``.  Their full texts are compared as well, and
    should different texts share a digest, each is grouped by itself.
    """
    spark = docs.sparkSession
    docs, place = located(docs)
    text = normalized(docs["text"])
    columns = [docs["doc_id"].cast("long").alias("doc_id"), place.alias("place"), digest(text).cast("string").alias("digest")]
    stored = reliable_checkpoint(docs.select(*columns, sha256(text).alias("text_sha256")))
    originals = reliable_checkpoint(retain_originals(spark, stored.inputFiles()[0].rpartition("/")[0]))

    full = docs.select(*columns, text.alias("full_text"))
    different = full.groupBy("digest", "full_text").agg(F.count("*").alias("copies"))  # copies meet before they move
    clashes = reliable_checkpoint(different.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1"))
    results = stored.join(originals, "digest")
    if clashes.isEmpty():
        return _decide(results, F.col("original"), F.col("group_size"))

    hits = full.join(clashes, "digest").join(originals, "digest")
    first = hits.where(F.col("place") == F.col("original.place")).select("digest", F.col("full_text").alias("first_text"))
    others = reliable_checkpoint(
        hits.join(first, "digest").where("full_text != first_text").select("digest", "doc_id", "place", "full_text")
    )
    own = others.groupBy("digest", "full_text").agg(
        F.max(F.struct("doc_id", "place")).alias("own_original"), F.count("*").alias("own_size")
    )
    regrouped = others.join(own, ["digest", "full_text"]).select("place", "own_original", "own_size")
    strangers = others.groupBy("digest").agg(F.count("*").alias("strangers"))

    results = results.join(strangers, "digest", "left").join(regrouped, "place", "left")
    size = F.coalesce("own_size", F.col("group_size") - F.coalesce("strangers", F.lit(0)))
    return _decide(results, F.coalesce("own_original", "original"), size)


def _decide(rows: DataFrame, original: Column, size: Column) -> DataFrame:
    return rows.select(
        "place",
        "doc_id",
        original["doc_id"].alias("keep_id"),
        size.alias("group_size"),
        (F.col("place") == original["place"]).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: that of the largest doc_id.

    Texts are equal if they differ in the case of A-Z only; NULL is an empty
    text.  Of rows that share the largest doc_id one stays, and a row without an
    id only where no copy has one.  All columns are kept, whatever their names.
    """
    docs, place = located(docs)
    return without_places(docs, place, exact_duplicates(docs).where("NOT kept"))

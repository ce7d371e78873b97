"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (
    exact_dedup,
    fill_middle,
    language,
    licences,
    mixing,
    packing,
    page_text,
    private_data,
    sharding,
    simhash,
    source_audit,
    spot_signatures,
    warc,
)
from tunestar.session import fresh_location


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of each document so that the sources meet their target weights."""
    return mixing.mix_documents(_table(spark, data_dir, "documents")).drop("place")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of equal normalised text, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents")).drop("place")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    return language.predict_languages(_table(spark, data_dir, "documents"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the documents that declare or contain a known licence."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers in every document."""
    return private_data.find_private_data(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back from them."""
    folder = fresh_location(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("url")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))


def compare_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how close edited copies and neighbours come to them."""
    return spot_signatures.compare_edits(_table(spark, data_dir, "documents"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words set each apart."""
    return source_audit.audit_sources(_table(spark, data_dir, "documents"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents turned into fill-in-the-middle examples, with checksums of these and of the texts rebuilt from them."""
    made = fill_middle.rearrange(_table(spark, data_dir, "documents"))
    texts = {"output_sha256": F.col("output"), "restored_sha256": fill_middle.restored(F.col("output"), F.col("form"))}
    return made.withColumns({name: exact_dedup.sha256(text) for name, text in texts.items()}).drop("output")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents spread over sixteen shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), fresh_location(spark, "shard-maps"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )

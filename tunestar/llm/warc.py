"""Write web pages to WARC archives and read them back."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.rows import range_bounds, range_of

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = "file string, records long, bytes long"
RANGE_BYTES = 128 << 20  # of html that one task writes
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(uri: str):
    """The file system and path of a folder: local, HDFS or an object store."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def _urn(page_id: int | None, digest: str, copy: int = 0) -> str:
    """Id of a record: its page and payload, and a number where a page repeats."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:32]}{f':{copy}' if copy else ''}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, copy: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member of its own; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _urn(refers_to, digest)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Roll:
    """Files of one range, each closed once it has reached its size.

    A file is written under a temporary name of the task attempt and gets its
    own name when complete, so a lost or repeated task leaves no half archive.
    """

    def __init__(self, folder: str, part: int, most_bytes: int):
        self.fs, self.path = _store(folder)
        self.part, self.most_bytes, self.number, self.out = part, most_bytes, 0, None

    def write(self, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.temporary = f"{self.path}/_attempt-{TaskContext.get().taskAttemptId()}-{self.part:05}-{self.number:05}"
            self.out, self.records, self.size = self.fs.open_output_stream(self.temporary), 0, 0
        self.out.write(record)
        self.records, self.size = self.records + 1, self.size + len(record)
        if self.size >= self.most_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.part:05}-{self.number:05}.warc.gz"
            self.fs.move(self.temporary, f"{self.path}/{name}")
            self.out, self.number = None, self.number + 1
            yield name, self.records, self.size


def write_archives(
    pages: DataFrame, folder: str, most_bytes: int = 64 << 20, least_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html`` and return the manifest of files.

    Records are sorted by page_id over all files.  Of equal payloads of at least
    ``least_revisit_bytes``, the smallest page_id's is stored and the others are
    revisits that refer to it.  Equal pages, settings and partition counts give
    equal files; ``date`` is the capture time written to every record.  NULL
    html is an empty payload; rows without a page_id come first and are stored
    in full; of repeated rows the first is stored.  ``folder`` must be new.
    Only files named in its ``manifest`` belong to the archive.
    """
    fs, path = _store(folder)
    fs.create_dir(path, recursive=True)
    html = F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8")
    ids = pages["page_id"].cast("long").alias("page_id")
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    parts = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    bounds = range_bounds(pages, "page_id", parts)

    digests = pages.where(F.octet_length(html) >= least_revisit_bytes).select(ids, F.sha2(html, 256).alias("digest")).dropna()
    copied = digests.groupBy("digest").agg(F.min("page_id").alias("stored_at"), F.count("*").alias("n")).where("n > 1")
    # A note on each copy travels ahead of its page, so that pages move once.
    notes = digests.join(copied, "digest").select("page_id", F.lit(0).alias("turn"), "digest", "stored_at")
    rows = pages.select(ids, F.lit(1).alias("turn"), pages["url"].alias("url"), html.alias("payload"))
    sorted_rows = (
        rows.unionByName(notes, allowMissingColumns=True)
        .withColumn("part", range_of(F.col("page_id"), bounds))
        .repartitionById(parts, F.col("part").cast("int"))
        .sortWithinPartitions("part", "page_id", "turn", "payload", "url")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roll, page, stored_at, stored, copies = None, None, {}, set(), Counter()
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                if roll is None or roll.part != row.part:
                    done += roll.close() if roll else []
                    roll = _Roll(folder, row.part, most_bytes)
                if page_id != page:
                    page, stored_at, stored, copies = page_id, {}, set(), Counter()
                if row.turn == 0:
                    stored_at[row.digest] = int(row.stored_at)
                    continue
                payload = bytes(row.payload)
                digest = hashlib.sha256(payload).hexdigest()
                refers_to = stored_at.get(digest)
                if refers_to == page_id and digest not in stored:
                    refers_to = None
                    stored.add(digest)
                done += roll.write(_record(page_id, row.url, payload, digest, copies[digest], refers_to, date))
                copies[digest] += 1
            yield pd.DataFrame(done, columns=["file", "records", "bytes"])
        if roll:
            yield pd.DataFrame([*roll.close()], columns=["file", "records", "bytes"])

    sorted_rows.mapInPandas(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").partition(":")[0]
    return int(digits) if digits else None


def read_file(stream) -> Iterator[tuple]:
    """The records of one archive; fails where a payload doesn't match its digest."""
    with io.BufferedReader(gzip.GzipFile(fileobj=stream)) as unpacked:
        while unpacked.readline():
            head = _fields(unpacked)
            block = io.BytesIO(unpacked.read(int(head["content-length"])))
            unpacked.read(4)
            size = int(_fields(block)["content-length"]) if block.readline() else 0
            digest, kind = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"]
            if kind == "response":
                if hashlib.sha256(block.read()).hexdigest() != digest:
                    raise ValueError(f"damaged record {head['warc-record-id']}")
            yield _number(head["warc-record-id"]), head["warc-target-uri"], size, digest, kind, _number(head.get("warc-refers-to"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all files in the manifest, each file read by one task."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = _store(folder)
        names = RECORD_SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        for batch in batches:
            for file in batch["file"]:
                with fs.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    table = pd.DataFrame([*read_file(stream)], columns=names)
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(read, RECORD_SCHEMA)

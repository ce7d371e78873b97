"""Source comparison against its SQL over the same rows, and with digests that collide."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tunestar.llm import jobs, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, digest string, code int"


def rows():
    # Invented texts: letters beyond ASCII, one source that holds most rows, copies, and groups without terms.
    rng = random.Random(5)
    words = "rain Rain río Fluß brot bread été ÉTÉ it's x".split()
    out = [(i, " ".join(rng.choices(words, range(1, 11), k=i % 40)), rng.choice(["en", "de", None]), f"s{max(0, i % 9 - 5)}", "clash", i) for i in range(300)]
    return out + [(300, None, "en", None, None, None), (301, "12 !?", "xx", "a", None, None), (302, "", "xx", "b", None, None), (303, "Wort", "yy", "only", None, None)] + out[:3]


def expected(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')")
    return sorted(con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("digest", [F.xxhash64, F.length], ids=["hash", "digest that collides"])
def test_audit_equals_its_sql(spark, tmp_path, digest):
    numbered = [(i, *row[1:]) for i, row in enumerate(rows())]  # the SQL tells documents apart by their id
    spark.createDataFrame(numbered, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = source_audit.audit_sources(spark.read.parquet(f"{tmp_path}/documents.parquet"), digest=digest).collect()
    assert sorted(map(tuple, found)) == expected(tmp_path)


def test_audit_of_stored_documents(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(folder, 'documents.parquet')}')")
    assert sorted(map(tuple, jobs.audit_sources(spark, folder).collect())) == sorted(con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall())


def test_audit_of_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_leave_memory_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_audit, "TERMS_HELD", 2)
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 4)
    texts = [b"one two three two", b"two", b""]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 3), pa.array(["a", "a", "b"]), pa.array(texts)], ["lang", "source", "text"])
    parts = [row for part in source_audit._count(iter([batch, batch])) for row in part.to_pylist()]
    assert len(parts) > 5
    assert sum(p["n"] for p in parts if p["term"] == "two") == 6
    assert sum(p["docs"] for p in parts if p["term"] == "two") == 4
    assert all(p["n"] == sum(u["n"] for u in p["uses"]) for p in parts)
    assert {u["source"] for p in parts if p["term"] is None for u in p["uses"]} == {"a", "b"}


def test_kept_terms_are_found_without_sorting_all_counts(spark):
    counted = spark.createDataFrame([("en", "rain", 2, 2, 7), ("en", "rain", 1, 1, 7), ("en", "fog", 9, 2, 7), ("en", None, 0, 0, None)], "lang string, term string, n long, docs long, digest long")
    kept = source_audit.kept_terms(counted, 3)
    assert "Sort" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in kept.collect()] == [("en", 7, "rain", 3)]

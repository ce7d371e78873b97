"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ["play_log", "song_catalog", "log_files", "song_files", "log_paths"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return int(v.timestamp() * 1_000_000)
    return v


def spark_rows(df) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(df, con, sql: str, ordered_by: list[str] | None = None):
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        got_keys = [tuple(r[i] for i in idx) for r in got]
        exp_keys = [tuple(r[i] for i in idx) for r in expected]
        assert got_keys == exp_keys

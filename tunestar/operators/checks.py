"""Table rules: NOT NULL, byte length and primary-key reports.

Parquet tables accept ``NOT NULL`` in DDL and then store NULLs, and they reject
primary keys, so the declared rules of a :class:`~tunestar.tables.TableSpec`
are checked here.  NOT NULL and length rules are counted in one aggregate pass
over the table (one ``count_if`` per rule) and any violation fails the write;
primary keys are reported, never enforced: the tables keep repeated keys by
design (a dimension row per distinct tuple) and the reports make them visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.values import byte_length
from tunestar.tables import TableSpec


class RuleViolation(ValueError):
    """Raised when a table's NOT NULL or length rule fails before a write; ``rows`` break a rule."""

    rows = 0


def _rule_exprs(spec: TableSpec, lengths: str = "limited") -> list[tuple[str, str, int | None, object]]:
    rules = []
    for name in spec.not_null:
        rules.append(("not_null", name, None, F.count_if(F.col(name).isNull())))
    for c in spec.limited:
        rules.append(("length", c.name, c.max_bytes, F.count_if(byte_length(F.col(c.name)) > c.max_bytes)))
    return rules


def _breaks_a_rule(spec: TableSpec):
    missing = [F.col(name).isNull() for name in spec.not_null]
    long = [F.coalesce(byte_length(F.col(c.name)) > c.max_bytes, F.lit(False)) for c in spec.limited]
    return F.array_contains(F.array(F.lit(False), *missing, *long), True)


def _unpivot(df: DataFrame, spec: TableSpec, rules, with_limit: bool) -> DataFrame:
    """Run the rule counts as one aggregate and turn them into one row per rule."""
    if not rules:
        schema = "table_name string, rule string, column_name string, max_bytes int, violations bigint"
        return df.sparkSession.createDataFrame([], schema)
    agg = df.agg(*[expr.alias(f"r{i}") for i, (_, _, _, expr) in enumerate(rules)])
    entries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(col).alias("column_name"),
            F.lit(limit).cast("int").alias("max_bytes"),
            F.col(f"r{i}").cast("bigint").alias("violations"),
        )
        for i, (rule, col, limit, _) in enumerate(rules)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(spec.name).alias("table_name"), "e.rule", "e.column_name", "e.max_bytes", "e.violations"
    )


def rule_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL and length rules of ``spec`` over ``df``: one row per rule, zero counts included."""
    return _unpivot(df, spec, _rule_exprs(spec), True)


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, null_count) for every NOT NULL column of ``spec``."""
    rules = [r for r in _rule_exprs(spec) if r[0] == "not_null"]
    return _unpivot(df, spec, rules, False).select(
        "table_name", "column_name", F.col("violations").alias("null_count")
    )


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, max_bytes, violations) for every string column with a byte limit."""
    rules = [r for r in _rule_exprs(spec) if r[0] == "length"]
    return _unpivot(df, spec, rules, True).select("table_name", "column_name", "max_bytes", "violations")


def key_value_text(spec: TableSpec, key: str):
    c = F.col(key)
    if spec.column(key).dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values found in more than one row, plus one row for a NULL key.

    (table_name, key_value, row_count); ``key_value`` is the key as text and
    NULL on the row counting NULL keys.  The grouping is a partial then final
    hash aggregate, so a hot key costs one row per map task in the shuffle.
    """
    key = spec.key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull()).select(
        F.lit(spec.name).alias("table_name"),
        key_value_text(spec, key).alias("key_value"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def key_rule_count(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: rows whose key is NULL or shared with another row."""
    key = spec.key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.where((F.col("n") > 1) | F.col(key).isNull())
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(spec.name).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        "violations",
    )


def validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """All rules of one table: (table_name, rule, column_name, violations)."""
    rules = rule_report(df, spec).select("table_name", "rule", "column_name", "violations")
    if spec.key is None:
        return rules
    return rules.unionByName(key_rule_count(df, spec))


def enforce(df: DataFrame, spec: TableSpec) -> None:
    """Fail with :class:`RuleViolation` if any NOT NULL or length rule is broken.

    One aggregate action over ``df``; callers pass a materialised DataFrame so
    the check does not recompute its inputs.
    """
    bad = [r for r in rule_report(df, spec).collect() if r["violations"]]
    if bad:
        detail = ", ".join(f"{r['rule']} {r['column_name']}: {r['violations']}" for r in bad)
        violation = RuleViolation(f"{spec.name}: {detail}")
        violation.rows = df.where(_breaks_a_rule(spec)).count()
        raise violation


# Reference SQL (DuckDB) for the rule reports over the star tables, generated
# from the specs; ``tables_sql`` supplies the CTEs that define the tables.
def _sql_table(spec: TableSpec) -> str:
    return "time_dim" if spec.name == "time" else spec.name


def not_null_report_sql(specs, tables_sql: str) -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count "
        f"FROM {_sql_table(s)}"
        for s in specs
        for c in s.not_null
    ]
    return f"WITH {tables_sql}\n" + "\nUNION ALL\n".join(parts)


def _key_text_sql(spec: TableSpec) -> str:
    if spec.column(spec.key).dtype.startswith("timestamp"):
        return f"strftime({spec.key}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({spec.key} AS VARCHAR)"


def key_report_sql(specs, tables_sql: str, unique_keys=("songplays",)) -> str:
    """Repeated or NULL keys; tables in ``unique_keys`` get generated distinct ids and report nothing."""
    parts = [
        f"SELECT '{s.name}' AS table_name, {_key_text_sql(s)} AS key_value, COUNT(*) AS row_count "
        f"FROM {_sql_table(s)} GROUP BY {s.key} HAVING COUNT(*) > 1 OR {s.key} IS NULL"
        for s in specs
        if s.name not in unique_keys
    ]
    return f"WITH {tables_sql}\n" + "\nUNION ALL\n".join(parts)


def validate_report_sql(specs, tables_sql: str, unique_keys=("songplays",)) -> str:
    parts = []
    for s in specs:
        t = _sql_table(s)
        for c in s.not_null:
            parts.append(
                f"SELECT '{s.name}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS violations FROM {t}"
            )
        for c in s.limited:
            parts.append(
                f"SELECT '{s.name}', 'length', '{c.name}', COUNT(*) FILTER (WHERE strlen(\"{c.name}\") > {c.max_bytes}) FROM {t}"
            )
        if s.name in unique_keys:
            parts.append(f"SELECT '{s.name}', 'primary_key', '{s.key}', CAST(0 AS BIGINT)")
        else:
            parts.append(
                f"SELECT '{s.name}', 'primary_key', '{s.key}', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
                f"(SELECT COUNT(*) AS n FROM {t} GROUP BY {s.key} HAVING COUNT(*) > 1 OR {s.key} IS NULL)"
            )
    return f"WITH {tables_sql}\n" + "\nUNION ALL\n".join(parts)

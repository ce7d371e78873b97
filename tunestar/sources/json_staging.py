"""Parse raw JSON into typed staging rows, and name the reason for every rejection.

Event-log lines and song files go through the same three tests, in order; the
first that fails is the reason a row is quarantined:

``not_json``
    The text is not exactly one JSON object: truncated text, two objects on a
    line, a bare array or number.  ``json_array_length('[' || text || ']')``
    is 1 only for a single JSON value, and the value must open with ``{``.
``bad_value``
    A value does not convert to its column's type (see
    :mod:`tunestar.functions.values`): ``sessionId`` ``"abc"`` or 2147483648.
``too_long``
    A string is longer than its column's byte limit: 256 UTF-8 bytes, 1 for
    ``gender``.

Event-log lines that are empty or white space are skipped and counted nowhere;
a song file must always hold an object.  Values are taken from the JSON by
path (event log: the paths table, one path per staging column) or by column
name (catalogue).  Keys match case-sensitively, a missing key or JSON ``null``
gives NULL, extra keys are ignored, and string escapes are decoded.

Parsing is one ``from_json`` per row when every path names a top-level key,
else one ``get_json_object`` per column, plus one validity test; it all runs in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.values import byte_length, to_decimal0, to_double, to_whole
from tunestar.tables import STAGING_EVENTS, STAGING_SONGS, TableSpec

NOT_JSON = "not_json"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

# JSON paths naming one top-level key: $['key'], $["key"] or $.key
_TOP_LEVEL = [re.compile(r"^\$\['([^'\\]*)'\]$"), re.compile(r'^\$\["([^"\\]*)"\]$'), re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$")]


def top_level_key(path: str) -> str | None:
    for pattern in _TOP_LEVEL:
        m = pattern.match(path.strip())
        if m:
            return m.group(1)
    return None


def default_paths(spec: TableSpec = STAGING_EVENTS) -> dict[str, str]:
    """``$['<column>']`` for every declared event column."""
    return {c: f"$['{c}']" for c in spec.names if c not in ("file", "line_no")}


def paths_from_table(paths: DataFrame, spec: TableSpec = STAGING_EVENTS) -> dict[str, str]:
    """Column -> JSON path from a (col_no, column_name, json_path) table.

    The table has one row per staging column, so it is bounded by the table's
    width and read on the driver.  Every declared column needs exactly one path.
    """
    rows = paths.select("col_no", "column_name", "json_path").orderBy("col_no").collect()
    mapping = {r["column_name"]: r["json_path"] for r in rows}
    expected = [c for c in spec.names if c not in ("file", "line_no")]
    if len(rows) != len(expected) or sorted(mapping) != sorted(expected):
        raise ValueError(f"paths table must give one path per column of {spec.name}: {sorted(mapping)}")
    return mapping


# Characters JSON allows between tokens, plus vertical tab and form feed, which
# a line made only of white space may hold.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _one_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    The strict parser rejects single quotes but reads the first value only.
    Text after it shows in arrays that go on behind ``text``: each added element
    counts only if ``text`` doesn't close the array itself, for which it needs a
    bracket.
    """

    def length(added: str) -> Column:
        return F.call_function("json_array_length", F.concat(F.lit("["), text, F.lit(added + "]")))

    single = (length(",0") == 2) & (~text.contains("]") | (length(",0,0") == 3))
    opens_object = F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{")
    return F.coalesce(opens_object & F.try_parse_json(text).isNotNull() & single, F.lit(False))


def is_blank(text: Column) -> Column:
    """True for an empty line or one of white space only."""
    return F.trim(text, F.lit(WHITE_SPACE)) == ""


def _parsed_struct(text: Column, paths: dict[str, str]) -> tuple[Column, dict[str, str]]:
    """One struct column holding every path's raw value as text, and the field of each column.

    With only top-level keys this is a single ``from_json``; otherwise a
    struct of one ``get_json_object`` per column.  Keeping it as one column
    lets later projections read its fields without parsing the text again.
    """
    keys = {col: top_level_key(p) for col, p in paths.items()}
    if all(k is not None for k in keys.values()):
        fields = list(dict.fromkeys(keys.values()))
        schema = ", ".join(f"`{k}` string" for k in fields)
        return F.from_json(text, schema), keys
    return F.struct(*[F.get_json_object(text, p).alias(col) for col, p in paths.items()]), {c: c for c in paths}


def _convert(raw: Column, dtype: str) -> tuple[Column, Column]:
    if dtype in ("int", "bigint"):
        return to_whole(raw, dtype)
    if dtype == "double":
        return to_double(raw)
    if dtype.startswith("decimal"):
        return to_decimal0(raw)
    return raw, F.lit(True)


def _all(flags: list[Column]) -> Column:
    out = F.lit(True)
    for f in flags:
        out = out & F.coalesce(f, F.lit(False))
    return out


def parse_json_rows(df: DataFrame, text_col: str, spec: TableSpec, paths: dict[str, str], keep: list[str]) -> DataFrame:
    """Typed columns of ``spec`` from JSON text, plus ``json_ok``, ``values_ok``, ``lengths_ok`` and ``reason``.

    ``keep`` columns of ``df`` (lineage, raw text) are carried through.  The
    per-column raw values stay available as ``_raw_<column>``.
    """
    text = F.col(text_col)
    struct, fields = _parsed_struct(text, paths)
    parsed = df.select(*keep, _one_object(text).alias("json_ok"), struct.alias("_json"))
    staged = parsed.select(
        *keep, "json_ok", *[F.col("_json").getField(fields[c]).alias(f"_raw_{c}") for c in paths]
    )
    json_ok = F.col("json_ok")
    raw_cols = {c: F.col(f"_raw_{c}") for c in paths}
    typed, oks, longs = {}, [], []
    for col in paths:
        c = spec.column(col)
        value, ok = _convert(raw_cols[col], c.dtype)
        typed[col] = value
        oks.append(ok)
        if c.max_bytes is not None:
            longs.append(F.coalesce(byte_length(raw_cols[col]) <= c.max_bytes, F.lit(True)))
    values_ok = _all(oks)
    lengths_ok = _all(longs)
    reason = (
        F.when(~json_ok, F.lit(NOT_JSON))
        .when(~values_ok, F.lit(BAD_VALUE))
        .when(~lengths_ok, F.lit(TOO_LONG))
    )
    return staged.select(
        *keep,
        *[typed[c].alias(c) for c in paths],
        *[raw_cols[c] for c in paths],
        json_ok.alias("json_ok"),
        values_ok.alias("values_ok"),
        lengths_ok.alias("lengths_ok"),
        reason.alias("reason"),
    )


# --- event log ---------------------------------------------------------------------


def parse_event_lines(lines: DataFrame, paths: dict[str, str] | None = None) -> DataFrame:
    """Parse (file, line_no, line) rows; blank lines are dropped, every other line kept.

    Returns the staging columns, the raw values, the test flags and ``reason``
    (NULL for a good line).
    """
    paths = paths or default_paths()
    non_blank = lines.where(~is_blank(F.col("line")))
    return parse_json_rows(non_blank, "line", STAGING_EVENTS, paths, ["file", "line_no", "line"])


def staged_events(parsed: DataFrame) -> DataFrame:
    """Good lines as ``staging_events`` rows, in declared column order."""
    return parsed.where(F.col("reason").isNull()).select(*STAGING_EVENTS.names)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines: (file, line_no, reason, line) with the text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "line")


NUMBER_COLUMNS = ["itemInSession", "length", "registration", "sessionId", "status", "ts", "userId"]


def coerce_report(parsed: DataFrame) -> DataFrame:
    """For lines holding one JSON object: the converted number columns and ``ok``.

    ``ok`` is false when a non-empty number value fails to convert; such values
    are NULL here.
    """
    convert = {c: _convert(F.col(f"_raw_{c}"), STAGING_EVENTS.column(c).dtype) for c in NUMBER_COLUMNS}
    return parsed.where("json_ok").select(
        "file",
        "line_no",
        *[convert[c][0].alias(c) for c in NUMBER_COLUMNS],
        _all([convert[c][1] for c in NUMBER_COLUMNS]).alias("ok"),
    )


def length_report(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, max_bytes, violations) over rows holding one JSON object.

    One aggregate pass; one row per string column with a byte limit, zero
    counts included.
    """
    limited = [c for c in spec.limited if f"_raw_{c.name}" in parsed.columns]
    agg = parsed.where("json_ok").agg(
        *[F.count_if(byte_length(F.col(f"_raw_{c.name}")) > c.max_bytes).alias(f"v{i}") for i, c in enumerate(limited)]
    )
    entries = [
        F.struct(
            F.lit(c.name).alias("column_name"),
            F.lit(c.max_bytes).cast("int").alias("max_bytes"),
            F.col(f"v{i}").cast("bigint").alias("violations"),
        )
        for i, c in enumerate(limited)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(spec.name).alias("table_name"), "e.column_name", "e.max_bytes", "e.violations"
    )


# --- song files --------------------------------------------------------------------


def song_paths() -> dict[str, str]:
    """Catalogue columns take the JSON key of the same name."""
    return {c: f"$['{c}']" for c in STAGING_SONGS.names if c != "file"}


def parse_song_files(files: DataFrame) -> DataFrame:
    """Parse (file, body) rows: one JSON object per file, possibly over several lines."""
    return parse_json_rows(files, "body", STAGING_SONGS, song_paths(), ["file", "body"])


def staged_songs(parsed: DataFrame) -> DataFrame:
    """Good files as ``staging_songs`` rows, in declared column order."""
    return parsed.where(F.col("reason").isNull()).select(*STAGING_SONGS.names)


def quarantined_files(parsed: DataFrame) -> DataFrame:
    """Bad files: (file, reason, body) with the text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "reason", "body")

"""Specifications of the warehouse's seven tables.

A :class:`TableSpec` carries what the warehouse's DDL declares: column names
and types, which columns must not be NULL, the byte limit of each string
column, the declared primary key, and the storage layout (even spread, bucketed
by a key, or small enough to copy whole to every task) with an optional sort
column.  Parquet tables store NULLs even under a ``NOT NULL`` declaration and
reject primary keys, so the rules are enforced by :mod:`tunestar.operators.checks`
before every write instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Byte limit of every VARCHAR column, and of the one CHAR(1) column.
VARCHAR_BYTES = 256
CHAR1_BYTES = 1


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    not_null: bool = False
    max_bytes: int | None = None


@dataclass(frozen=True)
class Even:
    """Spread rows evenly over storage parts, regardless of values.

    With ``parts`` unset the number of parts follows the data: tasks store the
    rows they have read, and few rows are stored by few tasks.
    """

    parts: int | None = None


@dataclass(frozen=True)
class ByKey:
    """Store rows in ``buckets`` buckets of ``column`` so equal keys sit together."""

    column: str
    buckets: int = 16


@dataclass(frozen=True)
class Replicated:
    """A small table, joined by copying it whole to every task when proven small.

    With ``files`` unset, adaptive execution sizes the written files (one for
    a small table, more as it grows); each file is sorted by the sort column.
    """

    files: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: str | None = None
    layout: Even | ByKey | Replicated = field(default_factory=Even)
    sort_key: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, _parse_datatype_string(c.dtype), True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def limited(self) -> list[Col]:
        return [c for c in self.columns if c.max_bytes is not None]

    def with_layout(self, layout) -> "TableSpec":
        return TableSpec(self.name, self.columns, self.key, layout, self.sort_key)


def _v(name: str, not_null: bool = False) -> Col:
    return Col(name, "string", not_null, VARCHAR_BYTES)


# The staged event log: two lineage columns (source file and line number),
# then the 18 declared columns in declared order.
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Col("file", "string"),
        Col("line_no", "int"),
        _v("artist"),
        _v("auth"),
        _v("firstName"),
        Col("gender", "string", False, CHAR1_BYTES),
        Col("itemInSession", "int"),
        _v("lastName"),
        Col("length", "double"),
        _v("level"),
        _v("location"),
        _v("method"),
        _v("page"),
        Col("registration", "double"),
        Col("sessionId", "int"),
        _v("song"),
        Col("status", "int"),
        Col("ts", "bigint"),
        _v("userAgent"),
        Col("userId", "int"),
    ),
    layout=Even(),
)

# The 18 declared event columns, without lineage.
EVENT_COLUMNS = [c.name for c in STAGING_EVENTS.columns[2:]]

# The staged catalogue: the source file, then the 10 declared columns.
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Col("file", "string"),
        Col("num_songs", "int"),
        _v("artist_id"),
        Col("artist_latitude", "double"),
        Col("artist_longitude", "double"),
        _v("artist_location"),
        _v("artist_name"),
        _v("song_id"),
        _v("title"),
        Col("duration", "decimal(18,0)"),
        Col("year", "int"),
    ),
    layout=Even(),
)

CATALOG_COLUMNS = [c.name for c in STAGING_SONGS.columns[1:]]

SONGPLAYS = TableSpec(
    "songplays",
    (
        Col("songplay_id", "bigint"),
        Col("start_time", "timestamp_ntz", True),
        Col("user_id", "int", True),
        _v("level"),
        _v("song_id"),
        _v("artist_id"),
        Col("session_id", "int"),
        _v("location"),
        _v("user_agent"),
    ),
    key="songplay_id",
    layout=ByKey("song_id", 16),
    sort_key="start_time",
)

USERS = TableSpec(
    "users",
    (
        Col("user_id", "int"),
        _v("first_name", True),
        _v("last_name", True),
        Col("gender", "string", False, CHAR1_BYTES),
        _v("level"),
    ),
    key="user_id",
    layout=Replicated(),
)

SONGS = TableSpec(
    "songs",
    (
        _v("song_id"),
        _v("title", True),
        _v("artist_id", True),
        Col("year", "int"),
        Col("duration", "double"),
    ),
    key="song_id",
    layout=ByKey("song_id", 16),
    sort_key="year",
)

ARTISTS = TableSpec(
    "artists",
    (
        _v("artist_id"),
        _v("name", True),
        _v("location"),
        Col("latitude", "double"),
        Col("longitude", "double"),
    ),
    key="artist_id",
    layout=ByKey("artist_id", 16),
    sort_key="name",
)

TIME = TableSpec(
    "time",
    (
        Col("start_time", "timestamp_ntz"),
        Col("hour", "int", True),
        Col("day", "int", True),
        Col("week", "int", True),
        Col("month", "int", True),
        Col("year", "int", True),
        Col("weekday", "int", True),
    ),
    key="start_time",
    layout=Replicated(),
    sort_key="start_time",
)

STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR

# Rejected raw input, with the reason of the first failed test.
QUARANTINE_LINES = TableSpec(
    "quarantine_log_lines",
    (Col("file", "string"), Col("line_no", "int"), Col("reason", "string"), Col("line", "string")),
    layout=Replicated(),
)
QUARANTINE_FILES = TableSpec(
    "quarantine_song_files",
    (Col("file", "string"), Col("reason", "string"), Col("body", "string")),
    layout=Replicated(),
)

# Paths of event-log files already staged, with the state of their load.
LOADED_FILES = TableSpec(
    "loaded_log_files",
    (Col("file", "string"), Col("state", "string"), Col("load_id", "string")),
    layout=Replicated(),
)

# Steps of a restartable ETL run that completed, with the folder they wrote.
ETL_LEDGER = TableSpec(
    "etl_ledger",
    (Col("run_id", "string"), Col("step", "string"), Col("table_name", "string"), Col("folder", "string")),
    layout=Replicated(),
)

# Updates of the star by newly staged files: the first fact id each was to use, and whether it is complete.
STAR_UPDATES = TableSpec(
    "star_updates",
    (Col("load_id", "string"), Col("state", "string"), Col("first_id", "bigint")),
    layout=Replicated(),
)

SUPPORT_TABLES = (QUARANTINE_LINES, QUARANTINE_FILES, LOADED_FILES, ETL_LEDGER, STAR_UPDATES)
# One current profile per user, kept by upserts.
LATEST_USERS = TableSpec(
    "users_latest",
    USERS.columns
    + (Col("last_seen", "timestamp_ntz"), Col("last_ts", "bigint"), Col("last_arrived_at", "timestamp")),
    key="user_id",
    layout=Replicated(),
)

# Every profile a user had, with the time it was valid.
USER_HISTORY = TableSpec(
    "user_history",
    (
        Col("user_id", "int", True),
        Col("valid_from", "timestamp_ntz", True),
        Col("valid_to", "timestamp_ntz"),
        _v("first_name"),
        _v("last_name"),
        Col("gender", "string", False, CHAR1_BYTES),
        _v("level"),
        Col("plays", "bigint", True),
    ),
    key="user_id",
    layout=Replicated(),
)

BY_NAME = {t.name: t for t in [*ALL_TABLES, *SUPPORT_TABLES, LATEST_USERS, USER_HISTORY]}

"""Table maintenance: rebuild one day of facts, keep the latest profile per user, erase users.

All write every new state into its own folder and re-point the catalog table
at it only when the write has finished, or overwrite exactly the partitions
they rebuild; a failed run leaves the previous state readable and nothing is
deleted by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.dates import epoch_ms_to_timestamp
from tunestar.operators import layout
from tunestar.operators.checks import enforce
from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.operators.keys import number_stored
from tunestar.plans.star import FACT_COLUMNS, build_songplays
from tunestar.session import reliable_checkpoint
from tunestar.tables import SONGPLAYS, Col, TableSpec

# --- facts partitioned by day -----------------------------------------------------

DAILY_FACTS = TableSpec(
    "songplays_by_day",
    SONGPLAYS.columns + (Col("play_date", "date"),),
    key="songplay_id",
)


def _day_bounds_ms(day: dt.date) -> tuple[int, int]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def create_daily_facts(wh, name: str = "songplays_by_day") -> str:
    """Register an empty fact table partitioned by play_date; returns its catalog name."""
    folder = f"{wh.location}/{name}"
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.table(name)} ({DAILY_FACTS.ddl}) USING parquet "
        f"PARTITIONED BY (play_date) LOCATION '{folder}'"
    )
    return wh.table(name)


def _numbered_facts(wh, table: str, facts: DataFrame) -> DataFrame:
    rows = reliable_checkpoint(facts.select(*FACT_COLUMNS))
    enforce(rows, TableSpec("songplays", SONGPLAYS.columns[1:]))
    top = wh.spark.table(table).agg(F.max("songplay_id")).first()[0]
    numbered = number_stored(rows, "songplay_id", 0 if top is None else int(top) + 1)
    return numbered.withColumn("play_date", F.col("start_time").cast("date"))


def append_daily_facts(wh, table: str, facts: DataFrame) -> None:
    """Check, number and append facts to the day-partitioned table."""
    _numbered_facts(wh, table, facts).write.insertInto(table)


def replace_day(wh, table: str, events: DataFrame, catalog: DataFrame, day: dt.date) -> None:
    """Rebuild ``day``'s facts from every event of that day and overwrite only that day's partition.

    The events are selected by a ``ts`` range, which reaches the Parquet scan
    as a pushed filter.  Other days' partitions are not touched (dynamic
    partition overwrite), and running it again gives the same rows.
    """
    lo, hi = _day_bounds_ms(day)
    day_events = events.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    facts = build_songplays(day_events, catalog).where(F.col("start_time").cast("date") == F.lit(day))
    numbered = _numbered_facts(wh, table, facts)
    if numbered.isEmpty():
        wh.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (play_date = DATE '{day.isoformat()}')")
        return
    conf = wh.spark.conf
    previous = conf.get("spark.sql.sources.partitionOverwriteMode")
    conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        numbered.write.insertInto(table, overwrite=True)
    finally:
        conf.set("spark.sql.sources.partitionOverwriteMode", previous)


# --- latest user profile ---------------------------------------------------------------

PROFILE = ["first_name", "last_name", "gender", "level"]


def latest_profiles(events: DataFrame) -> DataFrame:
    """One row per user from their latest event (greatest ts, then latest arrival).

    ``max_by`` is a partial aggregate, so a user holding a tenth of all events
    is reduced inside each map task before the shuffle.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    order = F.struct(F.col("ts"), F.col("arrived_at"))
    payload = F.struct(
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
        F.col("ts").alias("last_ts"),
        F.col("arrived_at").alias("last_arrived_at"),
    )
    latest = known.groupBy(F.col("userId").alias("user_id")).agg(F.max_by(payload, order).alias("p"))
    return latest.select(
        "user_id",
        *[F.col(f"p.{c}").alias(c) for c in PROFILE],
        epoch_ms_to_timestamp("p.last_ts").alias("last_seen"),
        F.col("p.last_ts").alias("last_ts"),
        F.col("p.last_arrived_at").alias("last_arrived_at"),
    )


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by user_id: an update wins only when its (ts, arrival) is later than the stored one."""
    c, u = current.alias("c"), updates.alias("u")
    joined = c.join(u, F.col("c.user_id") == F.col("u.user_id"), "full_outer")
    newer = F.col("c.user_id").isNull() | (
        F.col("u.user_id").isNotNull()
        & (F.struct(F.col("u.last_ts"), F.col("u.last_arrived_at")) > F.struct(F.col("c.last_ts"), F.col("c.last_arrived_at")))
    )
    cols = ["user_id", *PROFILE, "last_seen", "last_ts", "last_arrived_at"]
    return joined.select(*[F.when(newer, F.col(f"u.{x}")).otherwise(F.col(f"c.{x}")).alias(x) for x in cols])


def upsert_users(wh, batch: DataFrame) -> None:
    """Merge one batch of events into ``users_latest``: new users inserted, changed ones updated.

    The merged state is written to a new folder, and the table points there
    only once it is complete; a stop before that leaves the earlier state.
    """
    if not wh.exists("users_latest"):
        wh.create(wh.spec("users_latest"))
    merged = merge_latest(wh.scan("users_latest"), latest_profiles(batch))
    wh.replace("users_latest", merged)


# --- erasure ---------------------------------------------------------------------------

CANCELLED_PAGE = "Cancellation Confirmation"
# Tables with personal data and their user column.  The event log comes last: it
# tells who cancelled, so a run that was stopped can start again.
PERSONAL_TABLES = {"users_latest": "user_id", "users": "user_id", "songplays": "user_id", "staging_events": "userId"}


def cancelled_users(events: DataFrame) -> DataFrame:
    """Distinct ``user_id`` of the users who confirmed that they cancel their account."""
    gone = events.where((F.col("page") == CANCELLED_PAGE) & F.col("userId").isNotNull())
    return gone.select(F.col("userId").alias("user_id")).distinct()


def erase_users(wh, users: DataFrame) -> DataFrame:
    """Delete all rows of ``users`` (``user_id``) from every table that holds personal data.

    A table with such rows is rewritten in its layout to a new folder, and then
    points there; ids and all other rows stay as they are.  Returns one row per
    table of the warehouse: ``table_name, rows_before, rows_erased, rows_after``
    and ``folder_to_purge``.  The files a table leaves behind are erased if this
    warehouse object has written them.  Otherwise their folder is returned, and
    whoever keeps the storage has to purge it.
    """
    users = reliable_checkpoint(users.select("user_id").distinct())
    rows = []
    for name, column in PERSONAL_TABLES.items():
        if not wh.exists(name):
            continue
        stored = wh.scan(name)
        before = stored.count()
        kept = sized_equi_join(stored, users, [column], ["user_id"], row_bytes(4), "left_anti")
        erased, folder = before - kept.count(), None
        if erased:
            left = wh.rewrite(name, kept, in_place=True)
            folder = None if wh.empty_folder(left) else left
        rows.append((name, before, erased, before - erased, folder))
    for name in wh.specs:
        if name not in PERSONAL_TABLES and wh.exists(name):
            count = wh.row_count(name)
            rows.append((name, count, 0, count, None))
    return wh.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint, folder_to_purge string"
    )


# --- compaction ------------------------------------------------------------------------


def compact_tables(wh, names: list[str]) -> DataFrame:
    """Rewrite tables that many small loads left in many files as one load would store them.

    Rows, ids and layouts stay.  A table that wouldn't have fewer files is left
    alone, so a second run changes nothing.  Returns one row per table:
    ``table_name, row_count, files_before, files_after`` and ``unsorted_files``,
    those out of the order of the table's sort column.
    """
    rows = []
    for name in names:
        before = wh.files(name)
        wh.rewrite(name, wh.scan(name), only_if_fewer_files=True)
        key = wh.spec(name).sort_key
        unsorted = layout.sorted_report(wh.scan(name), name, key).first()["unsorted_files"] if key else 0
        rows.append((name, wh.row_count(name), before, wh.files(name), unsorted))
    return wh.spark.createDataFrame(
        rows, "table_name string, row_count bigint, files_before int, files_after int, unsorted_files int"
    )


# Reference SQL (DuckDB): facts from rows that arrived before the cut-off for
# every other date, and from all rows for the rebuilt date.
REPLACE_DAY_FACTS_SQL = """WITH cut AS (SELECT * FROM play_log WHERE arrived_at < TIMESTAMPTZ '2025-11-16 00:00:00+00'),
facts_cut AS (
    SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
           e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM cut e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'),
facts_all AS (
    SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
           e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong')
SELECT * FROM facts_cut WHERE CAST(start_time AS DATE) <> DATE '2025-11-15'
UNION ALL
SELECT * FROM facts_all WHERE CAST(start_time AS DATE) = DATE '2025-11-15'"""

"""Reports over the staged event log and song catalogue.

Operational and data-quality views that read the staging tables directly:
activity per day, page and session, duplicate deliveries, missing values, and
plays that the catalogue cannot match.  All are single aggregations that Spark
runs as a partial (map-side) then final hash aggregate, so a hot user, session
or song is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.dates import calendar_parts, epoch_ms_to_timestamp, event_date
from tunestar.operators.joins import DEFAULT_BROADCAST_BYTES, row_bytes, sized_equi_join
from tunestar.plans.star import PLAY_PAGE, START_TIME_SQL, plays
from tunestar.session import reliable_checkpoint
from tunestar.tables import VARCHAR_BYTES


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def events_per_user_level(events: DataFrame) -> DataFrame:
    """Events per (userId, level); rows without a user form one group per level."""
    return events.groupBy("userId", "level").agg(_count("event_count"))


GROUP_COUNT_SQL = "SELECT userId, level, COUNT(*) AS event_count FROM play_log GROUP BY userId, level"


def events_per_date(events: DataFrame) -> DataFrame:
    """Events per calendar date of their start time; NULL ``ts`` forms a NULL-date group."""
    return events.groupBy(event_date("ts").alias("event_date")).agg(_count("event_count"))


GROUP_BY_EXPRESSION_SQL = f"""SELECT CAST({START_TIME_SQL} AS DATE) AS event_date, COUNT(*) AS event_count
FROM play_log GROUP BY event_date"""


def top_sessions(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most events (ties broken by session id)."""
    counts = events.groupBy(F.col("sessionId").alias("session_id")).agg(_count("event_count"))
    return counts.orderBy(F.desc("event_count"), F.asc_nulls_last("session_id")).limit(k)


TOP_K_SQL = """SELECT sessionId AS session_id, COUNT(*) AS event_count FROM play_log
GROUP BY sessionId ORDER BY event_count DESC, session_id NULLS LAST LIMIT 10"""


def distinct_seconds(events: DataFrame) -> DataFrame:
    """Each distinct non-NULL ``ts`` once."""
    return events.where(F.col("ts").isNotNull()).select("ts").distinct()


def ts_to_start_time(events: DataFrame) -> DataFrame:
    """(ts, start_time) for each distinct ``ts``."""
    return distinct_seconds(events).select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))


EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT DISTINCT ts, {START_TIME_SQL} AS start_time FROM play_log WHERE ts IS NOT NULL"


def ts_date_parts(events: DataFrame) -> DataFrame:
    """(ts, hour, day, week, month, year, weekday) for each distinct ``ts``."""
    return distinct_seconds(events).select("ts", *calendar_parts(epoch_ms_to_timestamp("ts")))


DATE_PARTS_SQL = f"""SELECT ts, CAST(hour(st) AS INT) AS hour, CAST(day(st) AS INT) AS day, CAST(week(st) AS INT) AS week,
       CAST(month(st) AS INT) AS month, CAST(year(st) AS INT) AS year, CAST(dayofweek(st) AS INT) AS weekday
FROM (SELECT DISTINCT ts, {START_TIME_SQL} AS st FROM play_log WHERE ts IS NOT NULL)"""


def ts_to_date(events: DataFrame) -> DataFrame:
    """(ts, event_date) for each distinct ``ts``."""
    return distinct_seconds(events).select("ts", event_date("ts").alias("event_date"))


CAST_TO_DATE_SQL = f"SELECT DISTINCT ts, CAST({START_TIME_SQL} AS DATE) AS event_date FROM play_log WHERE ts IS NOT NULL"


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct known users per calendar date of their events."""
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    pairs = known.select(event_date("ts").alias("event_date"), "userId").distinct()
    return pairs.groupBy("event_date").agg(_count("active_users"))


DAILY_ACTIVE_USERS_SQL = f"""SELECT CAST({START_TIME_SQL} AS DATE) AS event_date, COUNT(DISTINCT userId) AS active_users
FROM play_log WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY event_date"""


def page_counts_by_day(events: DataFrame) -> DataFrame:
    """Events per (calendar date, page), pages compared exactly."""
    return events.where(F.col("ts").isNotNull()).groupBy(event_date("ts").alias("event_date"), "page").agg(_count("events"))


PAGE_COUNTS_BY_DAY_SQL = f"""SELECT CAST({START_TIME_SQL} AS DATE) AS event_date, page, COUNT(*) AS events
FROM play_log WHERE ts IS NOT NULL GROUP BY event_date, page"""


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: events, plays, and first and last start time among rows with ``ts``."""
    st = epoch_ms_to_timestamp("ts")
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        _count("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min(st).alias("first_event"),
        F.max(st).alias("last_event"),
    )


SESSION_SUMMARY_SQL = f"""SELECT sessionId AS session_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       min({START_TIME_SQL}) AS first_event, max({START_TIME_SQL}) AS last_event
FROM play_log GROUP BY sessionId"""


# A row's hash in a table of hashes.
DIGEST_BYTES = 40


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Rows occurring more than once (all columns equal, NULL equal to NULL), with their count.

    Hashes of rows are counted first, which takes little memory; only rows whose
    hash repeats are compared whole.
    """
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    repeated = reliable_checkpoint(df.groupBy(digest.alias("_repeated")).agg(_count("n")).where("n > 1").select("_repeated"))
    alike = sized_equi_join(df.withColumn("_digest", digest), repeated, ["_digest"], ["_repeated"], DIGEST_BYTES, "left_semi")
    return alike.groupBy(*df.columns).agg(_count(count_name)).where(F.col(count_name) > 1)


def duplicate_event_report_sql(columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"SELECT {cols}, COUNT(*) AS copies FROM play_log GROUP BY ALL HAVING COUNT(*) > 1"


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows and NULL values, in one aggregate pass (NaN and '' are not NULL)."""
    agg = df.agg(_count("_total"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return agg.select(F.col("_total").alias("total_rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "total_rows", F.col("e.null_count").cast("bigint").alias("null_count")
    )


def null_profile_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM play_log"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


CATALOG_KEY_BYTES = row_bytes(VARCHAR_BYTES, VARCHAR_BYTES)


def unmatched_plays(events: DataFrame, catalog: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Plays matching no catalogue record, per reported (song, artist); NULL is a value of its own.

    Plays are counted per pair first, so the anti-join sees one row per pair.
    """
    per_pair = plays(events).groupBy("song", "artist").agg(_count("plays"))
    keys = catalog.select("title", "artist_name").where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    keys = keys.distinct()
    return sized_equi_join(
        per_pair, keys, ["song", "artist"], ["title", "artist_name"], CATALOG_KEY_BYTES, "left_anti", max_broadcast_bytes, salt_buckets=1
    )


UNMATCHED_PLAYS_SQL = """SELECT song, artist, COUNT(*) AS plays FROM play_log e
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist)
GROUP BY song, artist"""


def catalog_fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) pairs of plays matching two or more catalogue records, with both counts."""
    records = (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("title", "artist_name")
        .agg(_count("records"))
        .where(F.col("records") >= 2)
    )
    per_pair = (
        plays(events)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist")
        .agg(_count("plays"))
    )
    joined = per_pair.join(
        records, (per_pair["song"] == records["title"]) & (per_pair["artist"] == records["artist_name"])
    )
    return joined.select("song", "artist", "records", "plays")


CATALOG_FANOUT_SQL = """WITH r AS (SELECT title, artist_name, COUNT(*) AS records FROM song_catalog
           GROUP BY title, artist_name HAVING COUNT(*) >= 2),
p AS (SELECT song, artist, COUNT(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY song, artist)
SELECT p.song, p.artist, r.records, p.plays FROM p JOIN r ON p.song = r.title AND p.artist = r.artist_name"""


def user_level_changes(events: DataFrame) -> DataFrame:
    """Users seen at more than one subscription level, with when each level was first and last seen.

    Such users have one ``users`` row per level, so every join of the fact
    table to ``users`` counts their plays once per level; this report lists
    them with the span of each level, for checking upgrades and downgrades.
    One partial aggregate per (user, level), then one per user.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    st = epoch_ms_to_timestamp("ts")
    per_level = known.groupBy("userId", "level").agg(F.min(st).alias("first_seen"), F.max(st).alias("last_seen"))
    levels = per_level.groupBy("userId").agg(
        F.count(F.lit(1)).alias("levels"),
        F.min(F.when(F.col("level") == "paid", F.col("first_seen"))).alias("first_paid"),
        F.max(F.when(F.col("level") == "free", F.col("last_seen"))).alias("last_free"),
    )
    return levels.where(F.col("levels") > 1).select(
        F.col("userId").alias("user_id"), "levels", "first_paid", "last_free"
    )


USER_LEVEL_CHANGES_SQL = f"""WITH per_level AS (
    SELECT userId, level, min({START_TIME_SQL}) AS first_seen, max({START_TIME_SQL}) AS last_seen
    FROM play_log WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY userId, level)
SELECT userId AS user_id, COUNT(*) AS levels,
       min(first_seen) FILTER (WHERE level = 'paid') AS first_paid,
       max(last_seen) FILTER (WHERE level = 'free') AS last_free
FROM per_level GROUP BY userId HAVING COUNT(*) > 1"""

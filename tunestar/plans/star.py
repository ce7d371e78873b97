"""Star-schema builds: one fact table and four dimensions from the staged data.

Every build is a pure ``DataFrame -> DataFrame`` function over the staged event
log (camelCase columns of ``staging_events``) and the staged song catalogue
(columns of ``staging_songs``).  The rules, including their surprises:

* Facts pair every ``NextSong`` event with *every* catalogue record of the same
  title and artist name, compared byte for byte.  Unmatched plays vanish and
  repeated records multiply plays; ``song_id`` may be NULL.
* Dimensions are ``SELECT DISTINCT`` over the whole projected tuple, not over
  the declared key.  A user seen at two subscription levels has two ``users``
  rows, which multiplies that user's plays in any join to ``users``.
* ``time`` holds one row per distinct event second over *all* events with a
  timestamp, not only plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.dates import calendar_parts, epoch_ms_to_timestamp
from tunestar.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_SALT_BUCKETS,
    row_bytes,
    sized_equi_join,
)
from tunestar.tables import VARCHAR_BYTES

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]

# The page value that marks a song play; compared exactly (case and blanks matter).
PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Song-play events: rows whose page is exactly ``NextSong``."""
    return events.where(F.col("page") == PLAY_PAGE)


def match_plays(
    events: DataFrame,
    catalog: DataFrame,
    play_columns: list[str],
    record_columns: list[str],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Inner join of plays to catalogue records on song = title and artist = artist_name.

    Many-to-many and exact; NULL keys match nothing.  The catalogue side is
    broadcast when its size is proven small, else both sides shuffle with the
    plays' hot titles salted (see :mod:`tunestar.operators.joins`).
    """
    p = plays(events).select(*dict.fromkeys(["song", "artist", *play_columns]))
    p = p.where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    r = catalog.select(*dict.fromkeys(["title", "artist_name", *record_columns]))
    r = r.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    width = row_bytes(*([VARCHAR_BYTES] * len(r.columns)))
    joined = sized_equi_join(
        p, r, ["song", "artist"], ["title", "artist_name"], width, "inner", max_broadcast_bytes, salt_buckets
    )
    return joined


def build_songplays(
    events: DataFrame,
    catalog: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Fact rows without ``songplay_id``: one per (play, matching record) pair."""
    joined = match_plays(
        events,
        catalog,
        ["ts", "userId", "level", "sessionId", "location", "userAgent"],
        ["song_id", "artist_id"],
        max_broadcast_bytes,
        salt_buckets,
    )
    return joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def build_users(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over every event with a user."""
    return (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def whole_seconds(duration) -> object:
    """A duration rounded half away from zero to whole seconds, as a double."""
    return duration.cast("decimal(18,0)").cast("double")


def build_songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) with duration in whole seconds."""
    return (
        catalog.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", whole_seconds(F.col("duration")).alias("duration"))
        .distinct()
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude) where artist_id is set."""
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def build_time(events: DataFrame) -> DataFrame:
    """One row per distinct event second with hour, day, ISO week, month, year, weekday.

    DISTINCT runs on the timestamp alone and the parts are derived after it;
    they depend only on the timestamp, so the result is the same and the
    shuffle carries one column.
    """
    seconds = events.where(F.col("ts").isNotNull()).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))


def build_star(events: DataFrame, catalog: DataFrame, **join_opts) -> dict[str, DataFrame]:
    """All five star tables (facts without ids) keyed by table name."""
    return {
        "songplays": build_songplays(events, catalog, **join_opts),
        "users": build_users(events),
        "songs": build_songs(catalog),
        "artists": build_artists(catalog),
        "time": build_time(events),
    }


# Reference SQL (DuckDB dialect) for the five builds over the tables
# ``play_log`` and ``song_catalog``; the reports compose these CTEs.  The time
# dimension is named ``time_dim`` because ``time`` is a type name in DuckDB.
START_TIME_SQL = "make_timestamp((ts // 1000) * 1000000)"

SONGPLAYS_CTE_SQL = """songplays AS (
    SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level,
           s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong')"""

USERS_CTE_SQL = """users AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM play_log WHERE userId IS NOT NULL)"""

SONGS_CTE_SQL = """songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, CAST(CAST(duration AS DECIMAL(18,0)) AS DOUBLE) AS duration
    FROM song_catalog WHERE song_id IS NOT NULL)"""

ARTISTS_CTE_SQL = """artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL)"""

TIME_CTE_SQL = """time_dim AS (
    SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
           CAST(week(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
           CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
    FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM play_log WHERE ts IS NOT NULL))"""

STAR_CTES_SQL = ",\n".join([SONGPLAYS_CTE_SQL, USERS_CTE_SQL, SONGS_CTE_SQL, ARTISTS_CTE_SQL, TIME_CTE_SQL])

BUILD_USERS_SQL = f"WITH {USERS_CTE_SQL} SELECT * FROM users"
BUILD_SONGS_SQL = f"WITH {SONGS_CTE_SQL} SELECT * FROM songs"
BUILD_ARTISTS_SQL = f"WITH {ARTISTS_CTE_SQL} SELECT * FROM artists"
BUILD_TIME_SQL = f"WITH {TIME_CTE_SQL} SELECT * FROM time_dim"

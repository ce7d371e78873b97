"""Ready-made jobs over a folder of tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``play_log.parquet``, ``song_catalog.parquet``,
``log_files.parquet``, ``song_files.parquet``, ``log_paths.parquet``), and
returns a DataFrame.  ``play_log`` and ``song_catalog`` are the staged event
log and catalogue; ``log_files``, ``song_files`` and ``log_paths`` are the raw
JSON lines, raw song files and the JSON-path mapping the loaders take.

Jobs that store tables write below the session's shared folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder, and return what
they stored as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.dates import epoch_ms_to_timestamp
from tunestar.operators import checks, layout
from tunestar.operators.keys import with_identity
from tunestar.plans import (
    accounting,
    analytics,
    approximate,
    etl,
    event_reports,
    history,
    listening,
    maintenance,
    misspelt,
    recommend,
    related,
    star,
    upkeep,
)
from tunestar.plans.star import build_songplays, build_time, build_users, match_plays, plays
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location, reliable_checkpoint
from tunestar.sources import json_staging as js
from tunestar.streaming import event_stream
from tunestar.tables import SONGPLAYS, STAGING_EVENTS, STAR


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "play_log")


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "song_catalog")


# --- star builds (in memory) --------------------------------------------------


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs dimension built in memory from the catalogue."""
    return star.build_songs(_catalog(spark, data_dir))


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists dimension built in memory from the catalogue."""
    return star.build_artists(_catalog(spark, data_dir))


def users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension built in memory from the event log."""
    return build_users(_events(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension built in memory from the event log."""
    return build_time(_events(spark, data_dir))


def _facts(spark, data_dir):
    return build_songplays(_events(spark, data_dir), _catalog(spark, data_dir))


# --- analytics over the star ---------------------------------------------------


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played song titles (facts joined to songs, counted per title)."""
    return analytics.top_songs(_facts(spark, data_dir), star.build_songs(_catalog(spark, data_dir)))


def daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per calendar day, in date order."""
    return analytics.daily_plays(_facts(spark, data_dir), build_time(_events(spark, data_dir)))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most plays (facts joined to users)."""
    return analytics.most_active_users(_facts(spark, data_dir), build_users(_events(spark, data_dir)))


def songs_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its user's name and song title, ordered by user and title."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    users, songs = reliable_checkpoint(build_users(events)), reliable_checkpoint(star.build_songs(catalog))
    return analytics.songs_by_user(build_songplays(events, catalog), users, songs)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the most fact rows, with their names."""
    return analytics.top_artists(_facts(spark, data_dir), star.build_artists(_catalog(spark, data_dir)))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per hour of the day over the whole period."""
    return analytics.plays_by_hour(_facts(spark, data_dir), build_time(_events(spark, data_dir)))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day of the week (0 = Sunday) over the whole period."""
    return analytics.plays_by_weekday(_facts(spark, data_dir), build_time(_events(spark, data_dir)))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day and subscription level."""
    return analytics.plays_by_level(_facts(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs dimension ordered by release year, then title."""
    return analytics.sort_songs(star.build_songs(_catalog(spark, data_dir)))


# --- event-log reports -----------------------------------------------------------


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user and subscription level."""
    return event_reports.events_per_user_level(_events(spark, data_dir))


def group_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per calendar date of their epoch-millisecond timestamp."""
    return event_reports.events_per_date(_events(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sessions with the most events."""
    return event_reports.top_sessions(_events(spark, data_dir), 10)


def epoch_ms_to_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event timestamp with its zone-free start time in whole seconds."""
    return event_reports.ts_to_start_time(_events(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event timestamp with hour, day, ISO week, month, year and weekday."""
    return event_reports.ts_date_parts(_events(spark, data_dir))


def cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event timestamp with its calendar date."""
    return event_reports.ts_to_date(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known users with any event, per calendar day."""
    return event_reports.daily_active_users(_events(spark, data_dir))


def page_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per page per calendar day."""
    return event_reports.page_counts_by_day(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: events, plays, first and last event time."""
    return event_reports.session_summary(_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows delivered more than once, with their number of copies."""
    return event_reports.duplicate_rows(_events(spark, data_dir), "copies")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-log column: rows and missing values."""
    return event_reports.null_profile(_events(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays the catalogue cannot match, per reported song and artist."""
    return event_reports.unmatched_plays(_events(spark, data_dir), _catalog(spark, data_dir))


def catalog_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song/artist pairs matching several catalogue records, which multiply facts."""
    return event_reports.catalog_fanout(_events(spark, data_dir), _catalog(spark, data_dir))


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen at more than one subscription level."""
    return event_reports.user_level_changes(_events(spark, data_dir))


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from first to last play per session, ranked among sessions of its level."""
    return listening.session_lengths(_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most songs playing at the same time and when that was."""
    return listening.peak_concurrent_plays(_events(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All artists ranked by how close their audience is to that of the artist with the most listeners."""
    return related.related_artists(related.audiences(_events(spark, data_dir), _catalog(spark, data_dir)))


def user_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration week's users with a play in every later week."""
    return listening.user_retention_by_week(_events(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs heard in the same sessions, and how much more often than chance."""
    return listening.songs_played_together(_events(spark, data_dir))


# Recommendations are made as of this instant, from earlier plays alone.
RECOMMENDED_AT = "TIMESTAMP '2025-12-15 00:00:00 UTC'"


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for every listener that they haven't played yet, learned from all plays until mid-December 2025."""
    earlier = _events(spark, data_dir).where(F.col("ts") < F.expr(f"unix_millis({RECOMMENDED_AT})"))
    return recommend.recommend_songs(recommend.songs_heard(earlier, _catalog(spark, data_dir)))


def suggest_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs meant by plays whose text differs only in case, form or outer blanks."""
    return listening.suggest_song_matches(_events(spark, data_dir), _catalog(spark, data_dir))


def misspelt_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs within two typing errors of plays that match no record."""
    return misspelt.misspelt_songs(_events(spark, data_dir), _catalog(spark, data_dir))


def artist_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist split into paid and free listeners."""
    return analytics.artist_plays_by_level(_facts(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed from the catalogue, whole rows compared."""
    return _catalog(spark, data_dir).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM song_catalog"


# --- projections, filters and joins ------------------------------------------------


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event columns renamed from the log's camel case to the star schema's names."""
    return _events(spark, data_dir).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("sessionId").alias("session_id"),
        F.col("userAgent").alias("user_agent"),
    )


PROJECT_RENAME_SQL = """SELECT userId AS user_id, firstName AS first_name, lastName AS last_name,
       sessionId AS session_id, userAgent AS user_agent FROM play_log"""


def project_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """A derived start_time reused in the same projection for its hour."""
    derived = _events(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "ts", epoch_ms_to_timestamp("ts").alias("start_time")
    )
    return derived.select("ts", "start_time", F.hour("start_time").alias("hour"))


PROJECT_DERIVED_SQL = f"""SELECT ts, {star.START_TIME_SQL} AS start_time, CAST(hour({star.START_TIME_SQL}) AS INT) AS hour
FROM play_log WHERE ts IS NOT NULL"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play events: page exactly ``NextSong``."""
    return plays(_events(spark, data_dir))


FILTER_EQUALS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a known user, projected to the user attributes."""
    return (
        _events(spark, data_dir)
        .where(F.col("userId").isNotNull())
        .select("userId", "firstName", "lastName", "gender", "level")
    )


FILTER_NOT_NULL_SQL = "SELECT userId, firstName, lastName, gender, level FROM play_log WHERE userId IS NOT NULL"


def join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays joined to catalogue records on title and artist name (many-to-many, exact)."""
    joined = match_plays(
        _events(spark, data_dir), _catalog(spark, data_dir), ["ts", "userId"], ["song_id", "artist_id", "duration"]
    )
    return joined.select("ts", "userId", "song", "artist", "song_id", "artist_id", "duration")


JOIN_COMPOSITE_SQL = """SELECT e.ts, e.userId, e.song, e.artist, s.song_id, s.artist_id, s.duration
FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'"""


def join_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to the users dimension on user_id, users copied to every task."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    facts = build_songplays(events, catalog).select("start_time", "user_id", F.col("level").alias("fact_level"))
    users = reliable_checkpoint(build_users(events)).select(
        F.col("user_id").alias("u_user_id"), "first_name", "last_name", F.col("level").alias("user_level")
    )
    joined = analytics.sized_equi_join(facts, users, ["user_id"], ["u_user_id"], analytics.USERS_ROW_BYTES)
    return joined.select("start_time", "user_id", "fact_level", "first_name", "last_name", "user_level")


JOIN_REPLICATED_SQL = f"""WITH {star.STAR_CTES_SQL}
SELECT sp.start_time, sp.user_id, sp.level AS fact_level, u.first_name, u.last_name, u.level AS user_level
FROM songplays sp JOIN users u ON sp.user_id = u.user_id"""


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to users on user_id and to songs on song_id."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    facts = build_songplays(events, catalog).select("start_time", "user_id", F.col("song_id").alias("fact_song_id"))
    users = reliable_checkpoint(build_users(events)).select(F.col("user_id").alias("u_user_id"), "first_name", "last_name")
    songs = reliable_checkpoint(star.build_songs(catalog)).select("song_id", "title", "year")
    with_users = analytics.sized_equi_join(facts, users, ["user_id"], ["u_user_id"], analytics.USERS_ROW_BYTES)
    with_songs = analytics.sized_equi_join(with_users, songs, ["fact_song_id"], ["song_id"], analytics.SONGS_ROW_BYTES)
    return with_songs.select("start_time", "user_id", "first_name", "last_name", "song_id", "title", "year")


JOIN_STAR_SQL = f"""WITH {star.STAR_CTES_SQL}
SELECT sp.start_time, sp.user_id, u.first_name, u.last_name, s.song_id, s.title, s.year
FROM songplays sp JOIN users u ON sp.user_id = u.user_id JOIN songs s ON sp.song_id = s.song_id"""


# --- stored tables ---------------------------------------------------------------------



def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder below the session's shared folder."""
    return Warehouse(spark, fresh_location(spark, purpose))


def _stored(spark, data_dir, name: str) -> DataFrame:
    """Build star table ``name``, check it, append it to a fresh warehouse, read it back."""
    wh = new_warehouse(spark, f"build-{name}")
    etl.append_star_table(wh, name, _events(spark, data_dir), _catalog(spark, data_dir))
    return wh.scan(name)


def build_songplays_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check, number and store the fact table; the stored rows."""
    return _stored(spark, data_dir, "songplays")


def build_users_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the users dimension; the stored rows."""
    return _stored(spark, data_dir, "users")


def build_songs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the songs dimension; the stored rows."""
    return _stored(spark, data_dir, "songs")


def build_artists_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the artists dimension; the stored rows."""
    return _stored(spark, data_dir, "artists")


def build_time_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the time dimension; the stored rows."""
    return _stored(spark, data_dir, "time")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows numbered 0..n-1 without a global sort."""
    return with_identity(_facts(spark, data_dir), "songplay_id")


def star_in_memory(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five star tables as built, facts numbered, before any write.

    Only the facts are materialised (their ids need a stable partitioning);
    a report that reads a dimension twice in one query shares its shuffle
    through Spark's exchange reuse instead of rebuilding it.
    """
    tables = star.build_star(_events(spark, data_dir), _catalog(spark, data_dir))
    tables["songplays"] = with_identity(tables["songplays"], "songplay_id")
    return tables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every NOT NULL column of the five star tables, before any write."""
    tables = star_in_memory(spark, data_dir)
    return _union([checks.null_violations(tables[s.name], s) for s in STAR])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values repeated or NULL in each star table's declared key."""
    tables = star_in_memory(spark, data_dir)
    return _union([checks.key_violations(tables[s.name], s) for s in STAR])


def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules of all star tables in one report: NOT NULL, byte length, primary key."""
    tables = star_in_memory(spark, data_dir)
    return _union([checks.validate(tables[s.name], s) for s in STAR])


def append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two fact batches (by arrival) appended to one table; ids continue from the stored maximum."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    cut = F.expr("TIMESTAMP '2025-11-20 00:00:00 UTC'")
    wh = new_warehouse(spark, "append-songplays")
    wh.create(SONGPLAYS)
    wh.append("songplays", build_songplays(events.where(F.col("arrived_at") < cut), catalog), identity="songplay_id")
    first_batch_rows = wh.next_id(SONGPLAYS)
    wh.append("songplays", build_songplays(events.where(~(F.col("arrived_at") < cut)), catalog), identity="songplay_id")
    return wh.scan("songplays").withColumn(
        "batch", F.when(F.col("songplay_id") < first_batch_rows, 1).otherwise(2).cast("int")
    )


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the raw logs against the song files, then those of songs that came later, in ``song_catalog``."""
    wh = new_warehouse(spark, "backfill-late-songs")
    etl.load_staging(wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir), read_table(spark, data_dir, "song_files"))
    etl.append_star_table(wh, "songplays", wh.scan("staging_events"), wh.scan("staging_songs"))
    first_late = upkeep.backfill(wh, _catalog(spark, data_dir))
    return wh.scan("songplays").withColumn("delivery", F.when(F.col("songplay_id") < first_late, 1).otherwise(2))


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty users table and append build_users twice, by column position."""
    wh = new_warehouse(spark, "insert-select")
    wh.create(wh.spec("users"))
    users = build_users(_events(spark, data_dir))
    wh.append("users", users)
    wh.append("users", users)
    return wh.scan("users")


INSERT_SELECT_SQL = f"WITH {star.USERS_CTE_SQL} SELECT * FROM users UNION ALL SELECT * FROM users"

SCAN_TABLE_SQL = "SELECT * FROM play_log"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log read through the catalog, unchanged."""
    wh = new_warehouse(spark, "scan-table")
    path = f"{data_dir.rstrip('/')}/play_log.parquet"
    spark.sql(f"CREATE TABLE {wh.table('play_log')} USING parquet LOCATION '{path}'")
    return wh.scan("play_log")


def _stored_star(spark, data_dir, names: list[str], purpose: str) -> Warehouse:
    wh = new_warehouse(spark, purpose)
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    for n in names:
        etl.append_star_table(wh, n, events, catalog)
    return wh


def join_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts joined to stored songs on song_id; both bucketed alike, so no rows move."""
    wh = _stored_star(spark, data_dir, ["songplays", "songs"], "join-colocated")
    return layout.colocated_join(wh.scan("songplays"), wh.scan("songs"), "song_id", analytics.SONGS_ROW_BYTES).select(
        "start_time", "user_id", "song_id", "title", "year", "duration"
    )


JOIN_COLOCATED_SQL = f"""WITH {star.STAR_CTES_SQL}
SELECT sp.start_time, sp.user_id, s.song_id, s.title, s.year, s.duration
FROM songplays sp JOIN songs s ON sp.song_id = s.song_id"""


def songs_released_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs released in the 1990s, read from the stored table sorted by year."""
    wh = _stored_star(spark, data_dir, ["songs"], "songs-between")
    return analytics.songs_released_between(wh.scan("songs"), 1990, 1999)


def artist_lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose name starts with 'The ', read from the stored table sorted by name."""
    wh = _stored_star(spark, data_dir, ["artists"], "artist-lookup")
    return analytics.artist_lookup_by_name(wh.scan("artists"), "The ")


def plays_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the first week of December 2025, read from the stored table sorted by start time."""
    wh = _stored_star(spark, data_dir, ["songplays"], "plays-between")
    return analytics.plays_between(wh.scan("songplays"), "2025-12-01 00:00:00", "2025-12-08 00:00:00")


# --- raw JSON loads --------------------------------------------------------------------


def _paths(spark, data_dir) -> dict[str, str]:
    return js.paths_from_table(read_table(spark, data_dir, "log_paths"))


def _parsed_lines(spark, data_dir) -> DataFrame:
    return js.parse_event_lines(read_table(spark, data_dir, "log_files"), _paths(spark, data_dir))


def _parsed_songs(spark, data_dir) -> DataFrame:
    return js.parse_song_files(read_table(spark, data_dir, "song_files"))


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines staged into staging_events (bad lines quarantined); the staged rows."""
    wh = new_warehouse(spark, "load-event-log")
    etl.load_event_log(wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir))
    return wh.scan("staging_events")


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files staged into staging_songs (bad files quarantined); the staged rows."""
    wh = new_warehouse(spark, "load-song-catalog")
    etl.load_song_catalog(wh, read_table(spark, data_dir, "song_files"))
    return wh.scan("staging_songs")


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines the staging load rejects, with the reason."""
    wh = new_warehouse(spark, "quarantine-log-lines")
    etl.load_event_log(wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir))
    return wh.scan("quarantine_log_lines")


def quarantine_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files the staging load rejects, with the reason."""
    wh = new_warehouse(spark, "quarantine-song-files")
    etl.load_song_catalog(wh, read_table(spark, data_dir, "song_files"))
    return wh.scan("quarantine_song_files")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number columns of every raw log line holding one JSON object, converted, with an ok flag."""
    return js.coerce_report(_parsed_lines(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw string values over their staging byte limit, per staging column."""
    events = js.length_report(_parsed_lines(spark, data_dir), js.STAGING_EVENTS)
    songs = js.length_report(_parsed_songs(spark, data_dir), js.STAGING_SONGS)
    return events.unionByName(songs)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw datasets loaded into staging; rows staged and rejected per table."""
    wh = new_warehouse(spark, "load-staging")
    return etl.load_staging(
        wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir), read_table(spark, data_dir, "song_files")
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the schema, load raw logs and songs into staging, build and store the star."""
    wh = new_warehouse(spark, "run-etl")
    etl.reset_schema(wh)
    return etl.run_etl(
        wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir), read_table(spark, data_dir, "song_files")
    )


def reset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven tables of a full load dropped and created anew; their rows before and after."""
    wh = new_warehouse(spark, "reset-schema")
    etl.run_etl(wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir), read_table(spark, data_dir, "song_files"))
    return etl.reset_report(wh)


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line accounted for after a load, file by file."""
    wh = new_warehouse(spark, "reconcile-load")
    lines = read_table(spark, data_dir, "log_files")
    etl.load_staging(wh, lines, _paths(spark, data_dir), read_table(spark, data_dir, "song_files"))
    return accounting.reconcile_load(
        lines, wh.scan("quarantine_log_lines"), wh.scan("staging_events"), wh.scan("staging_songs")
    )


def strict_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full load with no tolerance for bad input; what became of each table."""
    wh = new_warehouse(spark, "strict-etl")
    etl.reset_schema(wh)
    return etl.strict_etl(
        wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir), read_table(spark, data_dir, "song_files")
    )


def restart_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restartable run from empty tables; same rows as run_etl."""
    wh = new_warehouse(spark, "restart-etl")
    return etl.restart_etl(
        wh, read_table(spark, data_dir, "log_files"), _paths(spark, data_dir), read_table(spark, data_dir, "song_files")
    )


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log files month by month of arrival, then the first month again; the staged rows."""
    wh = new_warehouse(spark, "incremental-log-load")
    lines = read_table(spark, data_dir, "log_files")
    paths = _paths(spark, data_dir)
    month = F.regexp_extract("file", r"^log_data/(\d{4}/\d{2})/", 1)
    months = [r[0] for r in lines.select(month.alias("m")).distinct().orderBy("m").collect()]
    for m in months + months[:1]:
        etl.load_new_log_files(wh, lines.where(month == m), paths)
    return etl.staged_event_rows(wh)


def incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star kept up to date folder by folder of the event log; rows each run added."""
    return upkeep.load_by_folder(
        new_warehouse(spark, "incremental-etl"),
        read_table(spark, data_dir, "log_files"),
        _paths(spark, data_dir),
        read_table(spark, data_dir, "song_files"),
    )


# --- layouts -----------------------------------------------------------------------------

EVEN_PARTS = 8


def layout_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log stored in 8 parts spread by row position; part sizes differ by at most one."""
    location = fresh_location(spark, "layout-even")
    layout.write_even(_events(spark, data_dir), location, EVEN_PARTS)
    return layout.part_sizes(spark.read.parquet(location), EVEN_PARTS)


def layout_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and songs stored in 16 buckets of song_id: where each song_id landed in both."""
    wh = _stored_star(spark, data_dir, ["songplays", "songs"], "layout-by-key")
    facts = wh.scan("songplays").select("song_id", layout.bucket_of_rows().alias("bucket"))
    songs = wh.scan("songs").select("song_id", layout.bucket_of_rows().alias("bucket"))
    fact_buckets = facts.groupBy("song_id").agg(
        F.min("bucket").alias("fact_bucket"), F.count(F.lit(1)).alias("fact_rows")
    )
    song_buckets = songs.groupBy("song_id").agg(F.min("bucket").alias("song_bucket"))
    return fact_buckets.join(song_buckets, "song_id").select(
        "song_id", "fact_bucket", "song_bucket", F.col("fact_rows").cast("bigint")
    )


def layout_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to users and time copied whole to every task; the facts are not reshuffled."""
    wh = _stored_star(spark, data_dir, ["songplays", "users", "time"], "layout-replicated")
    facts = wh.scan("songplays").select("user_id", "start_time")
    users = wh.scan("users").select("user_id", "first_name", "level")
    time = wh.scan("time").select("start_time", "hour", "weekday")
    with_users = layout.replicated_join(facts, users, "user_id", analytics.USERS_ROW_BYTES)
    with_time = layout.replicated_join(with_users, time, "start_time", TIME_ROW_BYTES)
    return with_time.select("user_id", "first_name", "level", "start_time", "hour", "weekday")


TIME_ROW_BYTES = 8 + 6 * 4 + 64

LAYOUT_REPLICATED_SQL = f"""WITH {star.STAR_CTES_SQL}
SELECT u.user_id, u.first_name, u.level, t.start_time, t.hour, t.weekday
FROM songplays sp JOIN users u ON sp.user_id = u.user_id JOIN time_dim t ON sp.start_time = t.start_time"""

CHECK_NOT_NULL_SQL = checks.not_null_report_sql(STAR, star.STAR_CTES_SQL)
CHECK_PRIMARY_KEY_SQL = checks.key_report_sql(STAR, star.STAR_CTES_SQL)
VALIDATE_STAR_SQL = checks.validate_report_sql(STAR, star.STAR_CTES_SQL)


def layout_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star tables stored sorted on their sort keys, and the count of stored files out of order."""
    wh = _stored_star(spark, data_dir, ["songplays", "time", "songs", "artists"], "layout-sorted")
    reports = [
        layout.sorted_report(wh.scan(n), n, wh.spec(n).sort_key) for n in ["songplays", "time", "songs", "artists"]
    ]
    return _union(reports)


# --- maintenance ---------------------------------------------------------------------------

# Arrival instant splitting the event log into a first and a second batch.
BATCH_CUT = "TIMESTAMP '2025-11-20 00:00:00 UTC'"
# The day whose facts are rebuilt, and the arrival cut-off of the first build.
REPLACED_DAY = dt.date(2025, 11, 15)
REPLACE_CUT = "TIMESTAMP '2025-11-16 00:00:00 UTC'"


def replace_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts built from rows that arrived before the cut-off, then one day rebuilt from all rows."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    wh = new_warehouse(spark, "replace-day-facts")
    table = maintenance.create_daily_facts(wh)
    arrived = events.where(F.col("arrived_at") < F.expr(REPLACE_CUT))
    maintenance.append_daily_facts(wh, table, build_songplays(arrived, catalog))
    maintenance.replace_day(wh, table, events, catalog, REPLACED_DAY)
    return spark.table(table).select(*star.FACT_COLUMNS)


def merge_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile per user, upserted from two arrival batches."""
    events = _events(spark, data_dir)
    wh = new_warehouse(spark, "merge-users-latest")
    first = F.col("arrived_at") < F.expr(BATCH_CUT)
    maintenance.upsert_users(wh, events.where(first))
    maintenance.upsert_users(wh, events.where(~first))
    return wh.scan("users_latest").select("user_id", *maintenance.PROFILE, "last_seen")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's successive profiles with the time each was valid and the plays in it, as stored beside users."""
    wh = new_warehouse(spark, "user-history")
    wh.append("user_history", history.user_history(_events(spark, data_dir), _catalog(spark, data_dir)))
    return wh.scan("user_history")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log and its facts loaded month by month of arrival, then stored as one load would store them."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    wh = new_warehouse(spark, "compact-tables")
    month = F.date_format(F.to_utc_timestamp(F.col("arrived_at"), F.current_timezone()), "yyyy-MM")
    for name in sorted(r[0] for r in events.select(month).distinct().collect()):
        loaded = events.where(month == name)
        wh.append("staging_events", _as_staged(loaded), check=False, materialize=False)
        etl.append_star_table(wh, "songplays", loaded, catalog)
    return maintenance.compact_tables(wh, ["staging_events", "songplays"])


def _as_staged(events: DataFrame) -> DataFrame:
    """The event log with the columns of staging_events; its rows come from no file."""
    return events.withColumns({"file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}).select(*STAGING_EVENTS.names)


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled erased from the stored event log, facts and users; rows before and after per table."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    wh = new_warehouse(spark, "erase-users")
    wh.append("staging_events", _as_staged(events), check=False, materialize=False)
    for name in etl.STAR_ORDER:
        etl.append_star_table(wh, name, events, catalog)
    return maintenance.erase_users(wh, maintenance.cancelled_users(wh.scan("staging_events"))).drop("folder_to_purge")


# --- approximate reports ---------------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known users per day, estimated with HyperLogLog++ (1% standard error)."""
    return approximate.approx_daily_active_users(_events(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of played length per day, approximated."""
    return approximate.approx_play_length_quantiles(_events(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played titles estimated in bounded memory."""
    return approximate.approx_top_songs(_facts(spark, data_dir), star.build_songs(_catalog(spark, data_dir)))


def active_users_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's active users of the last 30 days and how many of them returned, from stored daily sketches."""
    return approximate.active_users(reliable_checkpoint(approximate.summarise_days(_events(spark, data_dir))))


# --- streaming -------------------------------------------------------------------------------


def _stream_folder(spark, purpose):
    base = fresh_location(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log read as a stream of arriving files; running plays per date."""
    sink, checkpoint = _stream_folder(spark, "stream-daily-plays")
    events = event_stream.parquet_stream(spark, f"{data_dir.rstrip('/')}/play_log.parquet")
    event_stream.start_daily_plays(events, _catalog(spark, data_dir), sink, checkpoint).awaitTermination()
    return event_stream.daily_plays_total(spark, sink)


def stream_hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known users per hour of event time, over the event log read as a stream."""
    sink, checkpoint = _stream_folder(spark, "stream-hourly-users")
    events = event_stream.parquet_stream(spark, f"{data_dir.rstrip('/')}/play_log.parquet")
    event_stream.start_hourly_active_users(events, sink, checkpoint).awaitTermination()
    return event_stream.hourly_active_users_total(spark, sink)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows built continuously from the event log read as a stream."""
    sink, checkpoint = _stream_folder(spark, "stream-songplays")
    events = event_stream.parquet_stream(spark, f"{data_dir.rstrip('/')}/play_log.parquet")
    event_stream.start_songplays(events, _catalog(spark, data_dir), sink, checkpoint).awaitTermination()
    return event_stream.songplays_total(spark, sink)


def stream_load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines read as a stream of arriving files, staged through the ledger of loaded files."""
    wh = new_warehouse(spark, "stream-load-event-log")
    _, checkpoint = _stream_folder(spark, "stream-load-event-log")
    lines = event_stream.parquet_stream(spark, f"{data_dir.rstrip('/')}/log_files.parquet")
    event_stream.start_log_staging(lines, wh, _paths(spark, data_dir), checkpoint, lines_given=True).awaitTermination()
    return etl.staged_event_rows(wh)

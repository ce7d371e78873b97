"""How people listen: session lengths, returning users, songs heard together, and misspelt plays."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.dates import epoch_ms_to_timestamp, event_date
from tunestar.operators.keys import with_identity
from tunestar.plans.event_reports import unmatched_plays
from tunestar.plans.star import START_TIME_SQL, plays
from tunestar.session import reliable_checkpoint

# The characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def session_lengths(events: DataFrame) -> DataFrame:
    """Per session with a play: its first and last play, its length, and how it ranks at its level.

    ``length_share`` is the share of the sessions of the same level that are at
    most as long.  It comes from the number of sessions per distinct length, so
    no window holds all sessions of a level.
    """
    started = epoch_ms_to_timestamp("ts")
    seconds = F.call_function("div", F.col("ts"), F.lit(1000))
    sessions = (
        plays(events)
        .where(F.col("ts").isNotNull())
        .groupBy(F.col("sessionId").alias("session_id"))
        .agg(
            F.min(F.struct("ts", "level"))["level"].alias("level"),
            F.min(started).alias("first_play"),
            F.max(started).alias("last_play"),
            (F.max(seconds) - F.min(seconds)).alias("length_seconds"),
            F.count("*").alias("plays"),
        )
    )
    lengths = sessions.groupBy("level", "length_seconds").agg(F.count("*").alias("n"))
    level = Window.partitionBy("level")
    share = F.sum("n").over(level.orderBy("length_seconds")) / F.sum("n").over(level)
    ranks = lengths.select(F.col("level").alias("of_level"), F.col("length_seconds").alias("of_length"), share.alias("length_share"))
    same = F.col("level").eqNullSafe(F.col("of_level")) & (F.col("length_seconds") == F.col("of_length"))
    return sessions.join(ranks, same).drop("of_level", "of_length")


SESSION_LENGTHS_SQL = f"""WITH sessions AS (
    SELECT sessionId AS session_id, first(level ORDER BY ts, level) AS level,
           min({START_TIME_SQL}) AS first_play, max({START_TIME_SQL}) AS last_play,
           max(ts // 1000) - min(ts // 1000) AS length_seconds, COUNT(*) AS plays
    FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY sessionId)
SELECT *, cume_dist() OVER (PARTITION BY level ORDER BY length_seconds) AS length_share FROM sessions"""


HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# No play is taken to last longer than this; it only keeps broken lengths within a bigint.
LONGEST_PLAY_SECONDS = 10**12


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per date with a play: the most songs sounding at one moment, and the first such moment.

    Repeated rows count once; a song has ended at the moment its last second is over.

    Starts add one and ends take one away.  These changes are summed per moment,
    then per hour; running totals over the hours, one row each, give every hour
    its opening number, so that hours are worked on apart from each other.
    """
    played = plays(events).where("ts IS NOT NULL AND length > 0 AND length < double('Infinity')").distinct()
    seconds = F.ceil(F.least("length", F.lit(float(LONGEST_PLAY_SECONDS))))
    midnight = F.col("ts") - F.pmod("ts", F.lit(DAY_MS))
    change = lambda moment, by, starts: F.struct(moment.alias("moment"), F.lit(by).alias("by"), F.lit(starts).alias("starts"))
    changes = F.array(change(F.col("ts"), 1, 1), change(F.col("ts") + seconds * 1000, -1, 0), change(midnight, 0, 0))
    moments = played.select(F.inline(changes)).groupBy("moment").agg(F.sum("by").alias("by"), F.sum("starts").alias("starts"))
    moments = reliable_checkpoint(moments.withColumn("hour", F.floor(F.col("moment") / HOUR_MS)))
    per_hour = moments.groupBy("hour").agg(F.sum("by").alias("by"))
    opening = per_hour.select("hour", (F.sum("by").over(Window.orderBy("hour")) - F.col("by")).alias("opening"))
    so_far = F.sum("by").over(Window.partitionBy("hour").orderBy("moment"))
    sounding = moments.withColumn("so_far", so_far).join(opening, "hour").withColumn("n", F.col("opening") + F.col("so_far"))
    peak = F.max(F.struct("n", (-F.col("moment")).alias("back"))).alias("peak")
    days = sounding.groupBy(event_date("moment").alias("play_date")).agg(peak, F.sum("starts").alias("starts")).where("starts > 0")
    return days.select("play_date", F.col("peak.n").alias("peak_plays"), epoch_ms_to_timestamp(-F.col("peak.back")).alias("peak_time"))


PEAK_CONCURRENT_PLAYS_SQL = """WITH played AS (
    SELECT DISTINCT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND isfinite(length)),
changes AS (
    SELECT ts AS moment, 1 AS change FROM played
    UNION ALL SELECT ts + CAST(ceil(length) AS BIGINT) * 1000, -1 FROM played
    UNION ALL SELECT ts - ts % 86400000, 0 FROM played),
sounding AS (SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment)
SELECT CAST(epoch_ms(moment) AS DATE) AS play_date, CAST(MAX(n) AS BIGINT) AS peak_plays,
       date_trunc('second', epoch_ms(arg_min(moment, (-n, moment)))) AS peak_time
FROM sounding GROUP BY play_date
HAVING play_date IN (SELECT CAST(epoch_ms(ts) AS DATE) FROM played)"""


def week_start(epoch_ms: Column) -> Column:
    """The Monday (UTC) of the week that holds an instant."""
    days = F.floor(epoch_ms / 86_400_000)  # 1970-01-01 was a Thursday
    return F.date_add(F.lit("1969-12-29").cast("date"), (F.floor((days + 3) / 7) * 7).cast("int"))


def user_retention_by_week(events: DataFrame) -> DataFrame:
    """Per registration week and later week with plays: how many of the users still played.

    A user with several registrations counts by the earliest.  Weeks without
    active users stay.  Only lists of weeks are combined with each other; they
    grow with the calendar and not with the log.
    """
    registered = events.where("userId IS NOT NULL AND registration IS NOT NULL").groupBy("userId").agg(F.min("registration").alias("at"))
    registered = registered.select("userId", week_start(F.col("at")).alias("registration_week"))
    active = plays(events).where("ts IS NOT NULL").select("userId", week_start(F.col("ts")).alias("play_week")).distinct()
    grid = (
        registered.groupBy("registration_week")
        .agg(F.count("*").alias("registered_users"))
        .join(F.broadcast(active.select("play_week").distinct()), F.col("play_week") > F.col("registration_week"))
    )
    came_back = registered.join(active, "userId").groupBy("registration_week", "play_week").agg(F.count("*").alias("came_back"))
    active_users = F.coalesce("came_back", F.lit(0).cast("long"))
    return grid.join(came_back, ["registration_week", "play_week"], "left").select(
        "registration_week",
        "play_week",
        F.call_function("div", F.datediff("play_week", "registration_week"), F.lit(7)).cast("int").alias("weeks_later"),
        "registered_users",
        active_users.alias("active_users"),
        (active_users / F.col("registered_users")).alias("retention"),
    )


USER_RETENTION_BY_WEEK_SQL = """WITH registered AS (
    SELECT userId, CAST(date_trunc('week', make_timestamp(CAST(floor(min(registration)) AS BIGINT) * 1000)) AS DATE) AS registration_week
    FROM play_log WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY userId),
active AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS play_week
    FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL),
cohorts AS (SELECT registration_week, COUNT(*) AS registered_users FROM registered GROUP BY ALL),
came_back AS (SELECT registration_week, play_week, COUNT(*) AS n FROM registered JOIN active USING (userId) GROUP BY ALL)
SELECT registration_week, play_week, (play_week - registration_week) // 7 AS weeks_later, registered_users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / registered_users AS retention
FROM cohorts JOIN (SELECT DISTINCT play_week FROM active) ON play_week > registration_week
LEFT JOIN came_back USING (registration_week, play_week)"""


def songs_played_together(events: DataFrame) -> DataFrame:
    """Pairs of songs heard in the same session, and how much more often than chance.

    A song counts once per session.  ``lift`` is 1 where two songs meet as
    often as they would if sessions picked their songs independently.  Pairs are
    counted by the songs' places in the order of all songs; texts join the
    finished counts.
    """
    heard = plays(events).where("song IS NOT NULL AND artist IS NOT NULL")
    heard = reliable_checkpoint(heard.select("sessionId", "song", "artist").distinct())
    uses = heard.groupBy("song", "artist").agg(F.count("*").alias("sessions"))
    # Files are numbered in their order, so places are in the order of the texts.
    songs = reliable_checkpoint(with_identity(uses.orderBy("song", "artist"), "place"))
    placed = reliable_checkpoint(heard.join(songs, ["song", "artist"]).select("sessionId", "place"))
    a, b = placed.withColumnRenamed("place", "a"), placed.withColumnRenamed("place", "b")
    together = a.join(b, "sessionId").where("a < b").groupBy("a", "b").agg(F.count("*").alias("sessions_together"))
    counted = together.join(songs.toDF("a", "song_a", "artist_a", "sessions_a"), "a").join(songs.toDF("b", "song_b", "artist_b", "sessions_b"), "b")
    everything = F.broadcast(heard.agg(F.count_distinct("sessionId").alias("n")))  # one row
    return counted.join(everything).select(
        "song_a",
        "artist_a",
        "song_b",
        "artist_b",
        "sessions_together",
        "sessions_a",
        "sessions_b",
        (F.col("sessions_together") * F.col("n").cast("double") / (F.col("sessions_a") * F.col("sessions_b"))).alias("lift"),
    )


SONGS_PLAYED_TOGETHER_SQL = """WITH heard AS (
    SELECT DISTINCT sessionId, song, artist FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
uses AS (SELECT song, artist, COUNT(*) AS sessions FROM heard GROUP BY ALL),
together AS (
    SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b, COUNT(*) AS sessions_together
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song < b.song OR (a.song = b.song AND a.artist < b.artist))
    GROUP BY ALL)
SELECT t.*, a.sessions AS sessions_a, b.sessions AS sessions_b,
       sessions_together * (SELECT COUNT(DISTINCT sessionId) FROM heard)::DOUBLE / (a.sessions * b.sessions) AS lift
FROM together t JOIN uses a ON a.song = song_a AND a.artist = artist_a JOIN uses b ON b.song = song_b AND b.artist = artist_b"""


def caseless(text: str) -> str:
    """A key that texts share if they differ only in case, normalisation form and white space at their ends."""
    decomposed = unicodedata.normalize("NFD", text.strip(UNICODE_WHITE_SPACE))
    return unicodedata.normalize("NFD", decomposed.casefold())


def suggest_song_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """For reported songs without a catalogue record, the records that differ only in case or form.

    One row per reported (song, artist) and distinct catalogue (title,
    artist_name) alike, with the plays lost.  Python folds the texts, as Spark
    has no full case folding; it sees each distinct pair once.
    """

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(caseless)

    lost = unmatched_plays(events, catalog).where("song IS NOT NULL AND artist IS NOT NULL")
    known = catalog.select("title", "artist_name").where("title IS NOT NULL AND artist_name IS NOT NULL").distinct()
    lost = lost.select("*", folded("song").alias("song_key"), folded("artist").alias("artist_key"))
    known = known.select("*", folded("title").alias("song_key"), folded("artist_name").alias("artist_key"))
    return lost.join(known, ["song_key", "artist_key"]).select("song", "artist", "title", "artist_name", "plays")

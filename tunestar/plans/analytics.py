"""Analytics reports over the star schema.

Each report takes built (or stored) star tables.  Counting reports aggregate
the fact table *before* joining a dimension -- per song, per user or per
second -- so the join sees one row per key instead of one per play, and a
song or user holding a third of all plays costs one pre-aggregated row per
map task rather than a skewed join partition.  The results equal counting the
joined rows: a key with ``k`` dimension rows contributes ``k`` times its plays,
exactly as the plain join does.

Top-k reports order ties by their group keys so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.joins import DEFAULT_BROADCAST_BYTES, row_bytes, sized_equi_join
from tunestar.plans.star import STAR_CTES_SQL
from tunestar.tables import VARCHAR_BYTES


def _count(name: str = "play_count"):
    return F.count(F.lit(1)).alias(name)


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played titles; different songs sharing a title are merged."""
    per_song = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(_count("n"))
    joined = per_song.join(songs.select("song_id", "title"), "song_id")
    per_title = joined.groupBy("title").agg(F.sum("n").cast("bigint").alias("play_count"))
    return per_title.orderBy(F.desc("play_count"), F.asc_nulls_last("title")).limit(k)


TOP_SONGS_SQL = f"""WITH {STAR_CTES_SQL}
SELECT s.title, COUNT(*) AS play_count
FROM songplays sp JOIN songs s ON sp.song_id = s.song_id
GROUP BY s.title ORDER BY play_count DESC, s.title NULLS LAST LIMIT 10"""


def _per_second(songplays: DataFrame, time: DataFrame, parts: list[str]) -> DataFrame:
    per_second = songplays.groupBy("start_time").agg(_count("n"))
    return per_second.join(time.select("start_time", *parts), "start_time")


def daily_plays(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays per calendar date of ``time.start_time``, in date order; empty days absent."""
    joined = _per_second(songplays, time, [])
    per_day = joined.groupBy(F.col("start_time").cast("date").alias("play_date")).agg(
        F.sum("n").cast("bigint").alias("play_count")
    )
    return per_day.orderBy("play_date")


DAILY_PLAYS_SQL = f"""WITH {STAR_CTES_SQL}
SELECT CAST(t.start_time AS DATE) AS play_date, COUNT(*) AS play_count
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
GROUP BY play_date ORDER BY play_date"""


def plays_by_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays per hour of the day (0 to 23) over the whole period."""
    joined = _per_second(songplays, time, ["hour"])
    return joined.groupBy("hour").agg(F.sum("n").cast("bigint").alias("play_count"))


PLAYS_BY_HOUR_SQL = f"""WITH {STAR_CTES_SQL}
SELECT t.hour, COUNT(*) AS play_count
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time GROUP BY t.hour"""


def plays_by_weekday(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays per weekday, 0 for Sunday to 6 for Saturday."""
    joined = _per_second(songplays, time, ["weekday"])
    return joined.groupBy("weekday").agg(F.sum("n").cast("bigint").alias("play_count"))


PLAYS_BY_WEEKDAY_SQL = f"""WITH {STAR_CTES_SQL}
SELECT t.weekday, COUNT(*) AS play_count
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time GROUP BY t.weekday"""


def plays_by_level(songplays: DataFrame) -> DataFrame:
    """Plays per (calendar date, subscription level of the play); NULL level is its own group."""
    return songplays.groupBy(F.col("start_time").cast("date").alias("play_date"), "level").agg(_count())


PLAYS_BY_LEVEL_SQL = f"""WITH {STAR_CTES_SQL}
SELECT CAST(start_time AS DATE) AS play_date, level, COUNT(*) AS play_count
FROM songplays GROUP BY play_date, level"""


def most_active_users(songplays: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (user_id, first_name, last_name) groups with most joined plays.

    A user with several ``users`` rows (seen at two levels, say) counts each
    play once per row, as joining the fact table to ``users`` does.
    """
    per_user = songplays.groupBy("user_id").agg(_count("n"))
    joined = per_user.join(users.select("user_id", "first_name", "last_name"), "user_id")
    grouped = joined.groupBy("user_id", "first_name", "last_name").agg(F.sum("n").cast("bigint").alias("play_count"))
    return grouped.orderBy(
        F.desc("play_count"), F.asc_nulls_last("user_id"), F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name")
    ).limit(k)


MOST_ACTIVE_USERS_SQL = f"""WITH {STAR_CTES_SQL}
SELECT u.user_id, u.first_name, u.last_name, COUNT(*) AS play_count
FROM songplays sp JOIN users u ON sp.user_id = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name
ORDER BY play_count DESC, u.user_id NULLS LAST, u.first_name NULLS LAST, u.last_name NULLS LAST LIMIT 10"""

USERS_ROW_BYTES = row_bytes(4, VARCHAR_BYTES, VARCHAR_BYTES, 1, VARCHAR_BYTES)
SONGS_ROW_BYTES = row_bytes(VARCHAR_BYTES, VARCHAR_BYTES, VARCHAR_BYTES, 4, 8)


def join_users(songplays: DataFrame, users: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Facts joined to ``users`` on user_id; ``users`` is copied to every task when proven small."""
    return sized_equi_join(songplays, users, ["user_id"], ["user_id"], USERS_ROW_BYTES, "inner", max_broadcast_bytes)


def songs_by_user(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Every (play, users row, songs row) as user_id, names and title, ordered by user and title."""
    facts = songplays.select("user_id", F.col("song_id").alias("fact_song_id"))
    with_users = sized_equi_join(
        facts,
        users.select("user_id", "first_name", "last_name").withColumnRenamed("user_id", "u_user_id"),
        ["user_id"],
        ["u_user_id"],
        USERS_ROW_BYTES,
        "inner",
        max_broadcast_bytes,
    )
    with_songs = sized_equi_join(
        with_users,
        songs.select("song_id", "title"),
        ["fact_song_id"],
        ["song_id"],
        SONGS_ROW_BYTES,
        "inner",
        max_broadcast_bytes,
    )
    return with_songs.select("user_id", "first_name", "last_name", "title").orderBy(
        F.asc_nulls_last("user_id"), F.asc_nulls_last("title")
    )


SONGS_BY_USER_SQL = f"""WITH {STAR_CTES_SQL}
SELECT u.user_id, u.first_name, u.last_name, s.title
FROM songplays sp JOIN users u ON sp.user_id = u.user_id JOIN songs s ON sp.song_id = s.song_id
ORDER BY u.user_id NULLS LAST, s.title NULLS LAST"""


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artist_ids with most fact rows, named by their smallest name in ``artists``."""
    per_artist = songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(_count())
    top = per_artist.orderBy(F.desc("play_count"), F.asc("artist_id")).limit(k)
    names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    named = top.join(names, "artist_id", "left")
    return named.select("artist_id", "name", "play_count").orderBy(F.desc("play_count"), F.asc("artist_id"))


TOP_ARTISTS_SQL = f"""WITH {STAR_CTES_SQL},
top AS (SELECT artist_id, COUNT(*) AS play_count FROM songplays WHERE artist_id IS NOT NULL
        GROUP BY artist_id ORDER BY play_count DESC, artist_id LIMIT 10),
names AS (SELECT artist_id, min(name) AS name FROM artists GROUP BY artist_id)
SELECT t.artist_id, n.name, t.play_count FROM top t LEFT JOIN names n ON t.artist_id = n.artist_id
ORDER BY t.play_count DESC, t.artist_id"""


def plays_between(songplays: DataFrame, start: str, end: str) -> DataFrame:
    """Facts with ``start <= start_time < end`` (timestamps without zone), without ids.

    On a stored fact table sorted by start_time the range prunes row groups by
    their min/max statistics.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    return songplays.where((F.col("start_time") >= lo) & (F.col("start_time") < hi)).select(*cols)


PLAYS_BETWEEN_SQL = f"""WITH {STAR_CTES_SQL}
SELECT * FROM songplays
WHERE start_time >= TIMESTAMP '2025-12-01 00:00:00' AND start_time < TIMESTAMP '2025-12-08 00:00:00'"""


def songs_released_between(songs: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Songs with ``first_year <= year <= last_year``: a range read on the songs sort key."""
    return songs.where(F.col("year").between(first_year, last_year))


SONGS_RELEASED_BETWEEN_SQL = f"""WITH {STAR_CTES_SQL}
SELECT * FROM songs WHERE year BETWEEN 1990 AND 1999"""


def artist_lookup_by_name(artists: DataFrame, prefix: str) -> DataFrame:
    """Artists whose name starts with ``prefix`` (case-sensitive): a lookup on the sort key."""
    return artists.where(F.col("name").startswith(prefix))


ARTIST_LOOKUP_BY_NAME_SQL = f"""WITH {STAR_CTES_SQL}
SELECT * FROM artists WHERE starts_with(name, 'The ')"""


def sort_songs(songs: DataFrame) -> DataFrame:
    """song_id, title, year ordered by year, then title in binary order, NULLs last."""
    return songs.select("song_id", "title", "year").orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("title"))


SORT_ROWS_SQL = f"""WITH {STAR_CTES_SQL}
SELECT song_id, title, year FROM songs ORDER BY year NULLS LAST, title NULLS LAST"""


def artist_plays_by_level(songplays: DataFrame) -> DataFrame:
    """Plays per artist_id split by the subscription level of the play.

    Shows how much of each artist's listening comes from paying listeners;
    counted straight from the fact table (partial then final aggregate, so a
    hugely popular artist costs one row per map task in the shuffle).
    """
    facts = songplays.where(F.col("artist_id").isNotNull())
    return facts.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_if(F.col("level") == "free").alias("free_plays"),
    )


ARTIST_PLAYS_BY_LEVEL_SQL = f"""WITH {STAR_CTES_SQL}
SELECT artist_id, COUNT(*) AS plays, COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays,
       COUNT(*) FILTER (WHERE level = 'free') AS free_plays
FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id"""

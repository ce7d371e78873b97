"""Artists related by their listeners, ranked by a random walk from one artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.operators.keys import number_stored
from tunestar.plans.star import match_plays
from tunestar.session import reliable_checkpoint
from tunestar.tables import VARCHAR_BYTES

# Tables of numbers up to this size are copied to every task: some three million artists or listeners.
COPIED_BYTES = 256 << 20


def audiences(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id, artist_id``, once for each user who played a song of the artist."""
    heard = match_plays(events, catalog, ["userId"], ["artist_id"]).select(F.col("userId").alias("user_id"), "artist_id")
    return heard.where("user_id IS NOT NULL AND artist_id IS NOT NULL").distinct()


def related_artists(heard: DataFrame, start: str | None = None, restart: float = 0.15, error: float = 1e-9) -> DataFrame:
    """How close each artist's audience is to that of ``start``, by default the artist with the most listeners.

    ``heard`` holds distinct ``user_id, artist_id`` pairs.  A walker goes from an
    artist to one of its listeners and on to one of that listener's artists, and
    returns to the start with chance ``restart`` at each move.  ``score`` is the
    share of moves that end at the artist; ``lift`` compares it with the
    artist's share of all pairs.  Artists out of reach have 0.

    The score sums the walker's places after 0, 1, 2, ... moves since the last
    return.  These places settle soon; from then on the last one stands for all
    later ones.  The loop ends once that changes the scores by less than
    ``error`` in total.

    The pairs are stored once, by listener and with numbers for artists.  A move
    looks up what artists pass on, then what listeners do, and shuffles only sums
    per listener and artist while a table of either is small enough to be copied.
    """
    heard = reliable_checkpoint(heard.select("user_id", "artist_id"))
    sizes = reliable_checkpoint(heard.groupBy("artist_id").agg(F.count("*").alias("listeners")))
    if start is None:
        first = sizes.orderBy(F.desc("listeners"), "artist_id").first()
        start = first["artist_id"] if first else ""
    artists = reliable_checkpoint(number_stored(sizes, "artist"))
    names = artists.select("artist", F.col("artist_id").alias("id"))
    numbered = sized_equi_join(heard, names, ["artist_id"], ["id"], row_bytes(VARCHAR_BYTES, 8))
    pairs = reliable_checkpoint(numbered.select("user_id", "artist").repartition("user_id"))

    at_start = (F.col("artist_id") == start).cast("double")
    places = artists.select("artist", "listeners", at_start.alias("here"), F.lit(0.0).alias("score"))
    left, change = 1.0, 1.0
    while left * change > error:
        passed = places.select("artist", (F.col("here") / F.col("listeners")).alias("passed"))
        users = reliable_checkpoint(_looked_up(pairs, passed, "artist").groupBy("user_id").agg(F.avg("passed").alias("passed")))
        moved = _looked_up(pairs, users, "user_id").groupBy("artist").agg(F.sum("passed").alias("next"))
        score = F.col("score") + restart * left * F.col("here")
        gone = F.abs(F.col("next") - F.col("here")).alias("change")
        places = reliable_checkpoint(places.join(moved, "artist").select("artist", "listeners", F.col("next").alias("here"), score.alias("score"), gone))
        change = places.agg(F.sum("change")).first()[0] or 0.0
        left *= 1 - restart

    total = heard.count()
    scored = places.join(names, "artist").select(F.col("id").alias("artist_id"), "listeners", (F.col("score") + left * F.col("here")).alias("score"))
    return scored.withColumn("lift", F.col("score") * total / F.col("listeners"))


def _looked_up(pairs: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """The pairs with what ``values`` has for their ``key``."""
    return sized_equi_join(pairs, values.withColumnRenamed(key, "of"), [key], ["of"], row_bytes(8, 8), max_broadcast_bytes=COPIED_BYTES)

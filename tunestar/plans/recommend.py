"""Songs for each listener that they haven't played yet, learned from what all listeners play."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.keys import with_identity
from tunestar.plans.star import match_plays
from tunestar.session import reliable_checkpoint

FACTORS = 16
ROUNDS = 8
USERS_PER_BLOCK = 2_000
SONGS_PER_BLOCK = 20_000
USERS_AT_ONCE = 100


def songs_heard(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often (``plays``) each known user played each song of the catalogue."""
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    heard = match_plays(known, catalog, ["userId"], ["song_id"]).where(F.col("song_id").isNotNull())
    return heard.groupBy(F.col("userId").alias("user_id"), "song_id").agg(F.count(F.lit(1)).alias("plays"))


def recommend_songs(heard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs that fit each user of ``heard`` (``user_id, song_id, plays``) best among those not heard.

    Users and songs get factors by alternating least squares over play counts.
    Songs are tried from the largest factors down, in blocks of bounded size
    that meet blocks of users.  A user is done once no song left can fit better
    than the ``k`` found, which for most is soon.  Returns ``user_id, rank, song_id``; a user who
    has heard almost all songs gets fewer.
    """
    heard = reliable_checkpoint(heard)
    songs = reliable_checkpoint(with_identity(heard.select("song_id").distinct(), "item"))
    ratings = reliable_checkpoint(heard.join(songs, "song_id").select("user_id", F.col("item").cast("int").alias("item"), F.log1p("plays").alias("liking")))
    if ratings.isEmpty():
        return heard.select("user_id", F.lit(1).alias("rank"), "song_id")
    als = ALS(rank=FACTORS, maxIter=ROUNDS, implicitPrefs=True, alpha=10.0, regParam=0.1, userCol="user_id", itemCol="item", ratingCol="liking", seed=1)
    model = als.fit(ratings)

    known = ratings.groupBy("user_id").agg(F.collect_list("item").alias("heard"))
    size = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)).alias("size")
    users = reliable_checkpoint(model.userFactors.join(known, F.col("id") == F.col("user_id")).select("user_id", "features", "heard", size))
    # Files are numbered in their order, so the position is the rank by size.
    items = model.itemFactors.select(F.col("id").alias("item"), "features", size).orderBy(F.desc("size"), "item")
    items = reliable_checkpoint(with_identity(items, "position"))

    order = Window.partitionBy("user_id").orderBy(F.desc("fit"), "item")
    best, start, end, total = None, 0, SONGS_PER_BLOCK, items.count()
    while start < total:
        found = _best_of(users, items.where(F.col("position").between(start, end - 1)), end - start, k)
        found = found if best is None else found.unionByName(best)
        best = reliable_checkpoint(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))
        largest = items.where(F.col("position") == end).select("size").first()
        if not largest:
            break
        # No fit exceeds the product of both sizes; the margin is for rounding.
        worst = best.groupBy("user_id").agg(F.when(F.count("*") == k, F.min("fit")).alias("worst"))
        hopeful = F.col("worst").isNull() | (F.col("size") * largest["size"] * 1.0001 >= F.col("worst"))
        users = reliable_checkpoint(users.join(worst, "user_id", "left").where(hopeful).drop("worst"))
        if users.isEmpty():
            break
        start, end = end, end + 4 * (end - start)
    ranked = best.withColumn("rank", F.row_number().over(order))
    return ranked.join(songs, "item").select("user_id", "rank", "song_id")


def _best_of(users: DataFrame, items: DataFrame, count: int, k: int) -> DataFrame:
    """``user_id, item, fit``: for each user the ``k`` best of every block of the ``count`` items, but for those heard."""
    user_blocks = 1 + users.count() // USERS_PER_BLOCK
    song_blocks = -(-count // SONGS_PER_BLOCK)
    users = users.select(
        "user_id", "features", "heard", F.pmod(F.hash("user_id"), F.lit(user_blocks)).alias("users"),
        F.explode(F.sequence(F.lit(0), F.lit(song_blocks - 1))).alias("songs"),
    )
    items = items.select(
        "item", "features", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("users"),
        F.pmod("position", F.lit(song_blocks)).cast("int").alias("songs"),
    )

    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "item": [], "fit": []})
        items = items.sort_values("item")
        ids, factors = items["item"].to_numpy(), np.stack(items["features"].to_numpy()).astype(float).T
        rows = []
        for at in range(0, len(users), USERS_AT_ONCE):
            some = users.iloc[at : at + USERS_AT_ONCE]
            fit = np.stack(some["features"].to_numpy()).astype(float) @ factors
            for row, heard in zip(fit, some["heard"]):
                row[_places(ids, np.asarray(heard))] = -np.inf
            top = np.argpartition(-fit, min(k, len(ids)) - 1, axis=1)[:, :k]
            fits = np.take_along_axis(fit, top, axis=1)
            rows.append(pd.DataFrame({"user_id": np.repeat(some["user_id"].to_numpy(), top.shape[1]), "item": ids[top].ravel(), "fit": fits.ravel()}))
        rows = pd.concat(rows)
        return rows[np.isfinite(rows["fit"])]

    return users.groupBy("users", "songs").cogroup(items.groupBy("users", "songs")).applyInPandas(best, "user_id int, item int, fit double")


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where those of the ``wanted`` ids stand that are among the sorted ``ids``."""
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return at[ids[at] == wanted]

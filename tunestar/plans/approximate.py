"""Approximate reports with stated error, in bounded memory.

* Distinct users per day: HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, so the 5% tolerance is five standard
  deviations.
* Play-length percentiles per day: ``percentile_approx`` (Greenwald-Khanna)
  with accuracy 10 000, a rank error of at most 0.01% of each day's plays;
  every returned value is one of the day's lengths.
* Top titles: ``approx_top_k``, which tracks a fixed number of titles.
* Active users of any period: one theta sketch of users per day, stored once
  and merged for the period asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.dates import event_date
from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.plans.star import plays
from tunestar.tables import VARCHAR_BYTES

HLL_RELATIVE_SD = 0.01
PERCENTILE_ACCURACY = 10_000
TRACKED_TITLES = 500_000
SKETCH_LOG2 = 14  # a sketch keeps up to two to this power hashes of users


def approx_daily_active_users(events: DataFrame, rsd: float = HLL_RELATIVE_SD) -> DataFrame:
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy(event_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("active_users_estimate")
    )


def approx_play_length_quantiles(events: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    rows = plays(events).where(F.col("ts").isNotNull() & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    per_day = rows.groupBy(event_date("ts").alias("event_date")).agg(q.alias("q"))
    return per_day.select("event_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10, tracked: int = TRACKED_TITLES) -> DataFrame:
    """Estimated ``k`` most played titles, each play counted once per ``songs`` row of its song_id.

    A count is off by at most about ``3 / tracked`` of all plays.
    """
    facts, titles = songplays.select("song_id"), songs.select(F.col("song_id").alias("id"), "title")
    joined = sized_equi_join(facts, titles, ["song_id"], ["id"], row_bytes(VARCHAR_BYTES, VARCHAR_BYTES))
    top = joined.agg(F.expr(f"approx_top_k(title, {k}, {tracked})").alias("top")).select(F.inline("top"))
    named = top.select(F.col("item").alias("title"), F.col("count").cast("double").alias("play_count_estimate"))
    return named.orderBy(F.desc("play_count_estimate"), F.asc_nulls_last("title"))


def summarise_days(events: DataFrame) -> DataFrame:
    """``event_date, users``: a sketch of each day's distinct known users, at most 128 KiB however many they are."""
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy(event_date("ts").alias("event_date")).agg(F.theta_sketch_agg("userId", SKETCH_LOG2).alias("users"))


def active_users(days: DataFrame, period: int = 30) -> DataFrame:
    """Active users of the ``period`` days up to each day, and those of them also active in the ``period`` before.

    ``days`` comes from :func:`summarise_days`; the event log isn't read again.
    Only days with events get a row.  Errors have a standard deviation of 0.8%
    of the users of both periods together.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(2 * period - 1))).alias("later")
    seen = days.select("event_date", "users", later).withColumn("last_day", F.date_add("event_date", F.col("later")))
    both = seen.groupBy("last_day").agg(
        F.theta_union_agg(F.when(F.col("later") < period, F.col("users")), SKETCH_LOG2).alias("now"),
        F.theta_union_agg(F.when(F.col("later") >= period, F.col("users")), SKETCH_LOG2).alias("before"),
        F.min("later").alias("since"),
    )
    return both.where("since = 0").select(
        F.date_sub("last_day", period - 1).alias("first_day"),
        "last_day",
        F.theta_sketch_estimate("now").cast("double").alias("active_users"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).cast("double").alias("returning_users"),
    )

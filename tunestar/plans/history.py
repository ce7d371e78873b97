"""User profiles over time.

``users`` holds one row for every profile a user ever had, so a join to it
counts the plays of a user who changed level twice.  The history says when each
profile was valid: every play meets exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.dates import epoch_ms_to_timestamp
from tunestar.plans.star import build_songplays
from tunestar.session import reliable_checkpoint

# The profile's columns in the event log, and their names in the star.
PROFILE = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}


def carried(seconds: DataFrame, value: Column, upto: int) -> DataFrame:
    """``seconds`` with ``carried``: each user's latest ``value`` that isn't NULL up to the row ``upto`` rows away.

    Windows run over one day of a user at a time; between days travels one row
    per user and day.  So a user with a great part of all events is spread over
    many tasks.
    """
    rows = seconds.withColumns({"day": F.col("start_time").cast("date"), "value": value})
    within = Window.partitionBy("user_id", "day").orderBy("start_time").rowsBetween(Window.unboundedPreceding, upto)
    days = rows.groupBy("user_id", "day").agg(F.max_by("value", F.when(F.col("value").isNotNull(), F.col("start_time"))).alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    found = rows.withColumn("within", F.last("value", ignorenulls=True).over(within)).join(days, ["user_id", "day"])
    return found.withColumn("carried", F.coalesce("within", "earlier")).drop("day", "value", "within", "earlier")


def user_history(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each unbroken time a user had a profile: ``user_id, valid_from, valid_to``, the profile and its ``plays``.

    A second's profile is that of its latest event, by ``ts``, then arrival,
    then the smallest profile.  ``valid_to`` is NULL for a user's last profile.
    ``plays`` counts the fact rows within.  Events without a user or time are
    left out; NULLs in a profile are values like any other.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    profile = F.struct(*(F.col(c).alias(name) for c, name in PROFILE.items()))
    smallest = [x for c in PROFILE for x in (F.col(c).isNull(), F.col(c))]
    order = F.struct(-F.col("ts"), -F.unix_micros("arrived_at"), *smallest)
    seconds = known.groupBy(F.col("userId").alias("user_id"), epoch_ms_to_timestamp("ts").alias("start_time")).agg(
        F.min_by(profile, order).alias("profile")
    )
    facts = build_songplays(known, catalog).groupBy("user_id", "start_time").agg(F.count(F.lit(1)).alias("plays"))
    seconds = reliable_checkpoint(seconds.join(facts, ["user_id", "start_time"], "left").na.fill(0, ["plays"]))

    changed = ~F.col("profile").eqNullSafe(F.col("carried"))
    marked = carried(seconds, F.col("profile"), -1).withColumn("begins", F.when(changed, F.col("start_time"))).drop("carried")
    runs = carried(marked, F.col("begins"), 0).groupBy("user_id", F.col("carried").alias("valid_from")).agg(
        F.sum("plays").alias("plays"), F.min_by("profile", "start_time").alias("profile")
    )
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return runs.select("user_id", "valid_from", following.alias("valid_to"), "profile.*", "plays")

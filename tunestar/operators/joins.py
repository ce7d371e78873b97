"""Join helpers: broadcast a side only behind a proven size bound.

A side is copied to every task only when its row count times a per-row byte
bound (strings are capped at their declared byte limits) fits under
``max_bytes``.  Otherwise the join shuffles, with the larger side's hot keys
spread by a deterministic salt: their rows in the small side are repeated once
per salt value and those in the large side pick their salt from a hash of their
own columns, so a key holding a third of all rows is split over
``salt_buckets`` tasks.  All other keys move once.  Spark's adaptive skew-join
handling stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32
# Keys are counted in so many groups; one with more than this share of all rows is hot.
KEY_GROUPS = 65_536
HOT_SHARE = 1 / 200


def fits_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``count(df) * row_bytes`` is within ``max_bytes`` (one count action)."""
    if max_bytes <= 0:
        return False
    limit_rows = max_bytes // max(row_bytes, 1)
    # Count at most limit_rows + 1 rows: enough to decide, cheap when the side is huge.
    return df.limit(limit_rows + 1).count() <= limit_rows


def _join_on(big: DataFrame, small: DataFrame, big_keys, small_keys, how: str) -> DataFrame:
    """Join two aliased sides and keep big's columns then small's (none for semi/anti joins)."""
    left, right = big.alias("_l"), small.alias("_r")
    cond: Column | None = None
    for bk, sk in zip(big_keys, small_keys):
        term = F.col(f"_l.`{bk}`") == F.col(f"_r.`{sk}`")
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, how)
    keep = [F.col(f"_l.`{c}`") for c in big.columns if c != "_salt"]
    if how not in ("left_anti", "left_semi"):
        keep += [F.col(f"_r.`{c}`") for c in small.columns if c != "_salt"]
    return joined.select(*keep)


def salted_equi_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    how: str = "inner",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Equi-join spreading each hot key of ``big`` over ``salt_buckets`` tasks.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``: the small side's rows
    of a hot key are repeated once per salt value, so each big row still meets
    every small row of its key exactly once.  The salt is a hash of the big
    row's own columns, deterministic across task retries.  Where ``big`` has no
    key twice, ``salt_buckets=1`` saves the search for hot keys.
    """
    hot = hot_groups(big, big_keys) if salt_buckets > 1 else []
    if hot:
        salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int")
        every_salt = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
        repeats = F.when(key_group(big, big_keys, small_keys).isin(hot), every_salt).otherwise(F.array(F.lit(0)))
        small = small.withColumn("_salt", F.explode(repeats))
        big = big.withColumn("_salt", F.when(key_group(big, big_keys).isin(hot), salt_of_row).otherwise(0))
        big_keys, small_keys = ["_salt", *big_keys], ["_salt", *small_keys]
    # The small side was not proven small: keep the planner from copying it to every task.
    return _join_on(big, small.hint("merge"), big_keys, small_keys, how)


def key_group(df: DataFrame, keys: list[str], names: list[str] | None = None) -> Column:
    """The group in which a row's key is counted: a hash of ``names`` in the types that ``keys`` have in ``df``."""
    values = [F.col(f"`{name}`").cast(df.schema[key].dataType) for name, key in zip(names or keys, keys)]
    return F.pmod(F.xxhash64(*values), F.lit(KEY_GROUPS)).cast("int")


def hot_groups(df: DataFrame, keys: list[str]) -> list[int]:
    """The groups of keys with over ``HOT_SHARE`` of all rows, so at most ``1 / HOT_SHARE`` of them."""
    counts = df.groupBy(key_group(df, keys).alias("group")).agg(F.count("*").alias("n"))
    everything = F.sum("n").over(Window.partitionBy())  # at most KEY_GROUPS rows
    return [r["group"] for r in counts.withColumn("total", everything).where(F.col("n") > F.col("total") * HOT_SHARE).collect()]


def sized_equi_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    small_row_bytes: int,
    how: str = "inner",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Broadcast ``small`` when its size is proven small, else a salted shuffle join."""
    if fits_broadcast(small, small_row_bytes, max_broadcast_bytes):
        return _join_on(big, F.broadcast(small), big_keys, small_keys, how)
    return salted_equi_join(big, small, big_keys, small_keys, how, salt_buckets)


def row_bytes(*widths: int, overhead: int = 64) -> int:
    """Bound of one row's in-memory size from its columns' byte widths."""
    return sum(widths) + overhead

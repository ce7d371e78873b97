"""Row identity and range splitting shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.session import reliable_checkpoint

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE_SPACE}]+"


def located(df: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` and a column that tells its rows apart: the file and position each is stored at.

    The locator is the same in every pass over the data, whatever the tasks,
    splits and executors, and works for repeated rows and NULL keys.  A frame
    that isn't a plain read of files is stored in the shared folder first.
    """
    for _ in range(2):
        try:
            meta = df.metadataColumn("_metadata")
            place = F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("position"))
            df.select(place).schema
            return df, place
        except AnalysisException:
            df = reliable_checkpoint(df)
    raise ValueError("the stored copy of the rows has no file positions")


def without_places(docs: DataFrame, place: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``place`` is in ``dropped``; no column name can clash."""
    nested = docs.select(F.struct("*").alias("doc"), place.alias("place"))
    return nested.join(dropped.select("place"), "place", "left_anti").select("doc.*")


def range_bounds(df: DataFrame, key: str, parts: int, per_part: int = 64) -> list[int]:
    """At most ``parts - 1`` split points that cut the integer column ``key`` into even ranges.

    The points are quantiles of a sample picked by a hash of the key itself, so
    equal input gives equal bounds in every run.  Only the sample, about
    ``parts * per_part`` keys, reaches the driver.
    """
    rows = df.where(F.col(key).isNotNull()).count()
    every = max(1, rows // (parts * per_part))
    picked = df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(every)) == 0)).select(key).distinct()
    keys = sorted(r[0] for r in picked.collect())
    step = max(1, -(-len(keys) // parts))
    return keys[step::step]


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of the range that ``key`` falls in; NULL keys are in range 0."""
    if not bounds:
        return F.lit(0)
    points = F.array(*[F.lit(b).cast("long") for b in bounds])
    return F.coalesce(F.size(F.filter(points, lambda b: b <= key)), F.lit(0))

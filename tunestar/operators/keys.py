"""Identity keys: dense ids 0..n-1 without a global sort or a single-task window.

An identity column numbers the rows of each insert from the table's current
maximum plus one.  A global ``row_number()`` window would pull every row into
one task, so rows are numbered by where they are stored: their position in
their file plus the rows of all earlier files.  Neither depends on how files
are split into tasks, so executors may come and go between passes.  The counts
are one small row per file, which is what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import reliable_checkpoint


def number_stored(stored: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Prepend a bigint column ``name`` numbering the rows ``start``, ``start+1``, ...

    ``stored`` must be a plain, unfiltered read of Parquet files.
    """
    place = stored.metadataColumn("_metadata")
    placed = stored.withColumns({"_file": place["file_path"], "_row": place["row_index"]})
    counts = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ident = (F.lit(start).cast("bigint") + F.col("_offset") + F.col("_row")).alias(name)
    return placed.join(F.broadcast(offsets), "_file").select(ident, *stored.columns)


def with_identity(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Store ``df`` in the shared folder and number its rows as :func:`number_stored` does."""
    return number_stored(reliable_checkpoint(df), name, start)

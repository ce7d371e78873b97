"""What became of every raw log line: blank, rejected, staged, played, matched, turned into facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.plans.star import PLAY_PAGE, plays
from tunestar.sources.json_staging import is_blank
from tunestar.tables import VARCHAR_BYTES

COUNTS = ["lines", "blank_lines", "rejected_lines", "staged_events", "plays", "matched_plays", "facts"]


def reconcile_load(lines: DataFrame, rejected: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per raw log file with its lines counted at each step of the load.

    ``lines`` are the raw lines, ``rejected`` and ``events`` what the load made
    of them, both with their ``file``, and ``catalog`` the staged songs.  Plays
    are counted per file and song and records per song before they meet, so no
    fact is built.
    """
    raw = lines.groupBy("file").agg(F.count("*").alias("lines"), F.count_if(is_blank(F.col("line"))).alias("blank_lines"))
    bad = rejected.groupBy("file").agg(F.count("*").alias("rejected_lines"))
    staged = events.groupBy("file").agg(F.count("*").alias("staged_events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))
    played = plays(events).where("song IS NOT NULL AND artist IS NOT NULL").groupBy("file", "song", "artist").agg(F.count("*").alias("n"))
    records = catalog.where("title IS NOT NULL AND artist_name IS NOT NULL").groupBy("title", "artist_name").agg(F.count("*").alias("records"))
    met = sized_equi_join(played, records, ["song", "artist"], ["title", "artist_name"], row_bytes(VARCHAR_BYTES, VARCHAR_BYTES, 8))
    matched = met.groupBy("file").agg(F.sum("n").alias("matched_plays"), F.sum(F.col("n") * F.col("records")).alias("facts"))
    report = raw.join(bad, "file", "left").join(staged, "file", "left").join(matched, "file", "left")
    return report.select("file", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])

"""Mix sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.rows import WHITE_SPACE, WORD, located
from tunestar.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
DOCS_PER_BLOCK = 512
NEWTON_STEPS = 40
RATE_UNITS = 1 << 20

# Each source's size and target, for engines with SQL windows.  The share of a
# source is its weight times one common level; a source whose cap lies below
# that takes its cap, and the level rises for the others.
SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
  SELECT source, coalesce(sum(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))), 0)::DOUBLE AS source_size
  FROM documents GROUP BY source),
weighted AS (
  SELECT *, [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight FROM sizes),
levels AS (
  SELECT *, (1.5 * sum(source_size) OVER () - coalesce(sum(2 * source_size) OVER before, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER before, 0)) AS level
  FROM weighted
  WINDOW before AS (ORDER BY 2 * source_size / weight, source NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, source_size::BIGINT AS source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM levels
"""


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Target words of each ``source_key``: ``share`` of all words, split by repeating weights.

    No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight.  The windows run over one row per source.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = sources.withColumn("weight", weight).withColumn("level", left / weights_left)
    target = F.least(cap, F.col("weight") * F.max("level").over(everything))
    return leveled.select("source_key", "source_size", "docs", target.alias("target"))


def _rate(tilt: Column, feature: Column, most: float) -> Column:
    """Copies expected of a document: an exponential tilt of the neutral rate, bounded by ``most``."""
    return F.lit(float(most)) / (1 + F.exp(-F.least(F.greatest(tilt * feature, F.lit(-500.0)), F.lit(500.0))))


def balance(sizes: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Each source's ``tilt``: the multiplier with which its expected words meet the target.

    Among all rates between 0 and ``most``, those of largest entropy that keep
    the token constraint are a logistic function of size times one multiplier
    per source.  The dual is convex and is solved for all sources at once;
    each Newton step is a grouped sum over the distinct sizes of a source.
    A source at its cap has no finite multiplier and gets none.
    """
    feature = F.col("size") * F.col("docs") / F.col("source_size")
    counted = sizes.where("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n"))
    points = counted.join(targets, "source_key").where(F.col("target") < most * F.col("source_size"))
    points = reliable_checkpoint(points.select("source_key", "size", "n", "target", "source_size", feature.alias("x")))
    duals = reliable_checkpoint(points.select("source_key").distinct().withColumn("tilt", F.lit(0.0)))
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("tilt"), F.col("x"), most)
        words = F.col("n") * F.col("size")
        moments = points.join(duals, "source_key").groupBy("source_key", "tilt").agg(
            (F.sum(words * rate) - F.first("target")).alias("gap"),
            F.sum(words * F.col("x") * rate * (1 - rate / most)).alias("slope"),
            F.first("source_size").alias("source_size"),
        )
        step = F.greatest(F.least(F.col("gap") / F.greatest("slope", F.lit(1e-9)), F.lit(4.0)), F.lit(-4.0))
        duals = reliable_checkpoint(
            moments.select("source_key", (F.col("tilt") - step).alias("tilt"), (F.abs("gap") / F.col("source_size")).alias("off"))
        )
        if (duals.agg(F.max("off")).first()[0] or 0) < 1e-7:
            break
    return duals.select("source_key", F.round("tilt", 6).alias("tilt"))


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Decide how many words the mix takes of every document.

    Returns one row per row of ``docs``: its place in storage, ``doc_id``,
    ``size`` in words, its source's ``source_size`` and ``target``, and
    ``taken``, at most ``most`` times the size.  NULL texts have no words, NULL
    is a source like any other, and other columns are ignored.

    Rates become whole copies: within blocks of documents of one source, in
    order of size, a copy is due whenever the summed rates pass a whole number.
    What a source then still lacks or has too much is settled on one of its
    documents, whose last copy is cut.
    """
    docs, place = located(docs)
    key = F.when(docs["source"].isNull(), "1").otherwise(F.concat(F.lit("0"), docs["source"]))
    size = F.when(docs["text"].isNull(), 0).otherwise(F.regexp_count(docs["text"], F.lit(WORD))).cast("long")
    # Rows are told apart by what they hold.  Their place only decides between equal ones, where either will do.
    tie = F.xxhash64(docs["text"])
    sizes = reliable_checkpoint(docs.select(place.alias("place"), "doc_id", tie.alias("tie"), key.alias("source_key"), size.alias("size")))
    targets = reliable_checkpoint(source_targets(sizes, weights, share, most))
    tilts = balance(sizes, targets, most)

    rated = sizes.join(targets.join(tilts, "source_key", "left"), "source_key")
    rate = F.when(F.col("tilt").isNull(), float(most)).otherwise(
        _rate(F.col("tilt"), F.col("size") * F.col("docs") / F.col("source_size"), most)
    )
    block = F.struct("source_key", F.pmod(F.xxhash64("doc_id", "tie"), F.ceil(F.col("docs") / DOCS_PER_BLOCK)).alias("turn"))
    # One column, so that the rows of a large source are dealt anew and not left where they met its target.
    so_far = Window.partitionBy("block").orderBy("size", "doc_id", "tie", "place")
    units = F.sum("units").over(so_far)
    copies = F.floor((units + RATE_UNITS // 2) / RATE_UNITS) - F.floor((units - F.col("units") + RATE_UNITS // 2) / RATE_UNITS)
    rounded = reliable_checkpoint(
        rated.withColumn("block", block)
        .withColumn("units", F.round(rate * RATE_UNITS).cast("long"))
        .withColumn("taken", F.least(copies, F.lit(most)) * F.col("size"))
        .drop("units", "block", "tilt", "docs")
    )
    room = F.col("size") * most - F.col("taken")
    gaps = rounded.groupBy("source_key").agg(
        (F.round(F.first("target")).cast("long") - F.sum("taken")).alias("gap"),
        F.max(F.struct(room.alias("by"), "doc_id", "tie", "place")).alias("up"),
        F.max(F.struct(F.col("taken").alias("by"), "doc_id", "tie", "place")).alias("down"),
    )
    chosen = F.when(F.col("gap") > 0, F.col("up")).otherwise(F.col("down"))
    change = F.least(F.abs("gap"), chosen["by"]) * F.signum(F.col("gap")).cast("long")
    changes = gaps.where("gap != 0").select(chosen["place"].alias("place"), change.alias("change"))
    return rounded.join(changes, "place", "left").select(
        "place", "doc_id", "size", "source_size", "target", (F.col("taken") + F.coalesce("change", F.lit(0))).alias("taken")
    )


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as the mix takes it.

    A cut copy keeps the text's first words, joined by single blanks, and its
    ``n_chars``, where there is such a column, is counted anew.  Documents
    without words are never in the mix.
    """
    docs, place = located(docs)
    decided = mix_documents(docs, weights, share, most).where("taken > 0")
    whole, cut = F.floor(F.col("taken") / F.col("size")).cast("int"), (F.col("taken") % F.col("size")).cast("int")
    due = F.concat(F.array_repeat(F.lit(0), whole), F.when(cut > 0, F.array(cut)).otherwise(F.array().cast("array<int>")))
    # One row for each copy: 0 for a whole one, else the words that are left of it.
    nested = docs.select(F.struct("*").alias("doc"), place.alias("place"))
    mixed = nested.join(decided.select("place", due.alias("due")), "place").select("doc", F.explode("due").alias("words"))
    words = F.split(F.trim(F.regexp_replace("doc.text", f"[{WHITE_SPACE}]+", " ")), " ")
    left = F.array_join(F.slice(words, 1, F.greatest("words", F.lit(1))), " ")
    text = F.when(F.col("words") > 0, left).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.when(F.col("words") > 0, F.length(text)).otherwise(F.col("doc")["n_chars"]) if "n_chars" in docs.columns else None}
    return mixed.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])

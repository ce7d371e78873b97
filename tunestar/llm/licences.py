"""Find licence texts and declarations in documents by the Dice coefficient of word pairs."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.licence_texts import TEMPLATES
from tunestar.session import reliable_checkpoint

LEAST_DICE = 0.8
MOST_BREAKS = 4  # edits that shift the words of a passage, each so that the rest votes for another place
# ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words; ASCII punctuation separates them."""
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def pairs(word: Column) -> Column:
    """Neighbouring words, repeats included; the text's ends count as neighbours too."""
    end = F.array(F.lit(""))
    return F.zip_with(F.concat(end, word), F.concat(word, end), lambda a, b: F.concat_ws(" ", a, b))


def telling_words(templates: list[list[str]], reach: float) -> list[str]:
    """Words of which a text needs at least one to be like any of the templates.

    A text that is alike shares a ``reach`` of a template's pairs or more.
    Words are picked until, for each template, the pairs without them are fewer;
    long words that many templates use come first.
    """
    picked: set[str] = set()

    def open_templates() -> list[list[str]]:
        left = [sum(not picked & {a, b} for a, b in zip(["", *t], [*t, ""], strict=True)) for t in templates]
        return [t for t, n in zip(templates, left, strict=True) if n >= reach * (len(t) + 1)]

    while rest := open_templates():
        uses = Counter(w for t in rest for w in set(t) - picked)
        picked.add(max(sorted(uses), key=lambda w: uses[w] * len(w) ** 2))
    return sorted(picked)


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Passages of ``docs`` that are at least ``least`` like a licence template, wherever in a text they stand.

    Returns ``doc_id, licence, template, dice, passage`` (the passage's words).
    Where passages overlap, the one most like its template counts, of equals the
    longest, then the first template.  Repeated rows count each for themselves,
    NULL and empty texts have none, and other columns are ignored.

    Word pairs that a text and a template share vote for the place where the
    template would begin.  A place with enough votes gives a passage of the
    template's length, whose pairs are compared.  Two texts can't be alike unless
    their sizes are, so templates too long for what is left of the text are
    passed over, and so are texts without any of the :func:`telling_words`.
    ``templates`` is a given list and small, which is why it is broadcast.
    """
    reach = least / (2 - least)
    listed = docs.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string")
    listed = listed.select("template", "licence", words(F.col("text")).alias("words"))
    telling = telling_words([r["words"] for r in listed.select("words").collect()], reach)
    placed = listed.select("template", "licence", F.size("words").alias("length"), F.posexplode(pairs(F.col("words"))).alias("at", "pair"))
    known = placed.groupBy("template", "pair").agg(F.count("*").alias("uses"))

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text", F.lower("text").alias("lower"))
    rows = rows.where(reduce(Column.__or__, [F.contains("lower", F.lit(w)) for w in telling]))
    worded = reliable_checkpoint(rows.select("doc_id", "row", words(F.col("text")).alias("words")))
    begin = (F.col("place") - F.col("at")).alias("begin")
    votes = (
        worded.select("doc_id", "row", "words", F.posexplode(pairs(F.col("words"))).alias("place", "pair"))
        .select("doc_id", "row", F.size("words").alias("n"), "place", "pair")
        .join(F.broadcast(placed), "pair")
        .groupBy("doc_id", "row", "n", "template", "licence", "length", begin).agg(F.count("*").alias("votes"))
    )
    fits = F.least(F.col("n"), F.col("begin") + F.col("length")) - F.greatest("begin", F.lit(0)) + 1 >= (F.col("length") + 1) * reach
    places = votes.where(fits & (F.col("votes") >= (F.col("length") + 1) * reach / MOST_BREAKS)).drop("votes", "n")

    first = F.greatest("begin", F.lit(0))
    window = F.slice("words", first + 1, F.col("length") + F.col("begin") - first)
    passages = places.join(worded.select("row", "words"), "row").withColumn("words", window)
    passage = ["doc_id", "row", "template", "licence", "length", "begin", "words"]
    met = passages.select(*passage, F.explode(pairs(F.col("words"))).alias("pair")).join(F.broadcast(known), ["template", "pair"])
    shared = met.groupBy(*passage, "pair").agg(F.least(F.count("*"), F.first("uses")).alias("both"))
    dice = (2 * F.sum("both") / (F.size("words") + F.col("length") + 2)).alias("dice")
    alike = shared.groupBy(*passage).agg(dice).where(F.col("dice") >= least)

    before = Window.partitionBy("row").orderBy("begin", "template").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("begin") >= F.coalesce(F.max(F.col("begin") + F.col("length")).over(before), F.col("begin"))
    order = F.struct("dice", "length", (-F.col("template")).alias("order"), (-F.col("begin")).alias("first"), "licence", "words")
    best = alike.withColumn("apart", apart).withColumn("stretch", F.sum(F.col("apart").cast("int")).over(Window.partitionBy("row").orderBy("begin", "template")))
    best = best.groupBy("doc_id", "row", "stretch").agg(F.max(order).alias("best"))
    return best.select("doc_id", "best.licence", (-F.col("best.order")).alias("template"), "best.dice", F.array_join("best.words", " ").alias("passage"))

"""Document fingerprints made of the words that follow common words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.rows import range_bounds, range_of

# The most frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was "
    "le la les de des et en un une que "
    "der die das und zu den von mit ist nicht "
    "el los las y del se por con una para"
).split()
# ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_ID = -(1 << 63)
RANGE_BYTES = 64 << 20  # of text that one task compares
# One in so many of all other words is an anchor too.
PICKED = 8


def sign(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with the distinct signatures of a text column, sorted, as an array of integers.

    A signature is a hash of the two content words after a common word, other
    common words between them skipped.  Case and ASCII punctuation don't count.
    One in ``PICKED`` of all other words, chosen by its hash, is an anchor as well,
    so that lists and texts in further languages have signatures all along; so
    is the start of a text. A text with fewer than two content words
    has one of all its words, and a text without words has none.
    """
    words = df.withColumn("words_", F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != ""))
    steps = F.zip_with(
        F.concat(F.array(F.lit("the")), "words_"),
        "words_",
        lambda before, word: F.struct((before.isin(COMMON_WORDS) | (F.pmod(F.hash(before), F.lit(PICKED)) == 0)).alias("anchored"), word.alias("word")),
    )
    content = F.filter(steps, lambda s: s["word"].isNotNull() & ~s["word"].isin(COMMON_WORDS))
    chained = words.withColumn("content_", content).withColumn("words_", F.when(F.size("content_") < 2, F.col("words_")))
    chains = F.zip_with(
        "content_",
        F.slice("content_", 2, F.greatest(F.size("content_"), F.lit(1))),
        lambda word, following: F.when(word["anchored"] & following.isNotNull(), F.hash(word["word"], following["word"])),
    )
    short = F.when(F.size("words_") == 0, F.array().cast("array<int>")).otherwise(F.array(F.hash("words_")))
    signed = F.when(F.size("content_") < 2, short).otherwise(F.array_sort(F.array_distinct(F.array_compact(chains))))
    return chained.withColumn(into, signed).drop("words_", "content_")


def fingerprint(signed: Column) -> Column:
    """The signatures as one string of eight hex digits each."""
    return F.array_join(F.transform(signed, lambda s: F.lpad(F.lower(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature arrays, or 0 where it can't reach ``least``.

    The set lengths alone bound it from above; the sets are only intersected
    where that bound suffices.  Two empty sets are alike.
    """
    longest = F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (F.size(a) + F.size(b) - shared)
    return (
        F.when(longest == 0, 1.0)
        .when((F.least(F.size(a), F.size(b)) == 0) | (F.least(F.size(a), F.size(b)) < least * longest), 0.0)
        .otherwise(exact)
    )


def similar_pairs(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different signature sets that are at least ``least`` alike.

    ``signed`` has ``doc_id, signatures``.  Documents of one set count once, by
    their smallest doc_id; sets without signatures or ids are left out.
    Returns ``a, b, likeness`` with a < b.

    Sets are partitioned by length so that only neighbouring partitions can
    hold partners, and meet there by their rarest signatures alone: sets that
    are alike share one of the few rarest.
    """
    sets = signed.where("size(signatures) > 0").groupBy("signatures").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    each = sets.select("id", F.size("signatures").alias("n"), F.explode("signatures").alias("s"))
    ranked = each.join(each.groupBy("s").agg(F.count("*").alias("uses")), "s")
    prefix = F.col("n") - F.ceil(F.col("n") * least) + 1
    rarest = ranked.groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "s"))).alias("order"))
    keys = rarest.select(
        "id", F.floor(F.log(F.col("n")) / -math.log(least)).alias("part"), F.explode(F.slice("order", 1, prefix.cast("int"))).alias("key")
    ).select("id", "part", "key.s")
    longer = keys.toDF("other", "part", "s")
    shorter = keys.select("id", F.explode(F.array("part", F.col("part") + 1)).alias("part"), "s")
    met = shorter.join(longer, ["part", "s"]).where("id != other")
    pairs = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    found = pairs.join(sets.toDF("of_a", "a"), "a").join(sets.toDF("of_b", "b"), "b")
    return found.select("a", "b", likeness(F.col("of_a"), F.col("of_b"), least).alias("likeness")).where(F.col("likeness") >= least)


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is the start of the next document.

    The next document is that of the next larger doc_id, after the last the
    first; rows without an id come first.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint`` and the likeness of the
    document to its edited copy and to the next document, one row per row of
    ``docs``.  NULL texts are empty; other columns are ignored.
    """
    key = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))
    slim = docs.select("doc_id", key.alias("key"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    bounds = range_bounds(slim, "key", parts)
    in_range = range_of(F.col("key"), bounds)

    # Each range gets the first document of the next one as a guest at its end.
    # There are as many first ids as ranges.
    first = slim.groupBy(in_range.alias("range")).agg(F.min("key").alias("key")).orderBy("range").collect()
    hosts = {r["key"]: first[i - 1]["range"] for i, r in enumerate(first)}
    host = F.element_at(F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair]), F.col("key")) if hosts else F.lit(None)
    own = F.struct(in_range.cast("int").alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(host.cast("int").alias("range"), F.lit(True).alias("guest"))
    seats = F.explode(F.when(host.isNull(), F.array(own)).otherwise(F.array(own, visit))).alias("seat")
    order = Window.partitionBy("range").orderBy("guest", "key", "tie")

    seated = slim.select("doc_id", "key", "text", F.xxhash64("text").alias("tie"), seats)
    seated = seated.select("doc_id", "key", "text", "tie", "seat.range", "seat.guest").repartitionById(parts, "range")
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    both = seated.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
    both = sign(both.select("doc_id", "key", "tie", "range", "guest", n.cast("long").alias("n_chars"), edited.alias("edited"), "text"), "text", "own")
    own = both.drop("text").withColumn("next", F.lead("own").over(order)).where("NOT guest")
    return sign(own, "edited", "changed").select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )

"""How the sources of each language differ in their words."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.session import reliable_checkpoint

# Bytes of a text as terms and blanks: letters and everything beyond ASCII count, A-Z in lower case.
FOLDED = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
BLOCK_BYTES = 1 << 20
TERMS_HELD = 400_000
CELLS_AT_ONCE = 1 << 18
COUNT_SCHEMA = "lang string, term string, n long, docs long, uses array<struct<source: string, n: long>>"
# Share of a term in a group of texts, in billionths and smoothed by one.
SHARE = "1 + CAST(1000000000 * CAST({n} + 1 AS DECIMAL(19)) div CAST({all} + {kinds} AS DECIMAL(19)) AS BIGINT)"

# The same figures for engines with 128-bit integers, straight from the texts.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
uses AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n) AS size FROM kept GROUP BY lang),
pairs AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT lang, source, coalesce(size, 0) AS size
  FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN (SELECT lang, source, sum(n) AS size FROM pairs GROUP BY ALL) USING (lang, source)),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(p.n, 0) AS n,
         (1 + 1000000000::HUGEINT * (coalesce(p.n, 0) + 1) // (g.size + l.v))::HUGEINT AS p,
         (1 + 1000000000::HUGEINT * (k.n + 1) // (l.size + l.v))::HUGEINT AS q
  FROM groups g JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN pairs p ON p.lang = g.lang AND p.source = g.source AND p.term = k.term),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""


def _blocks(text: bytes) -> Iterator[bytes]:
    """The folded text in pieces of bounded size that end between terms."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _rows(lang: str, uses: dict[str, Counter], docs: Counter) -> pa.RecordBatch:
    """One row for each term of a language, and one without a term that lists all its sources."""
    sizes = [len(terms) for terms in uses.values()]
    met = pa.array(itertools.chain.from_iterable(uses.values()), pa.binary()).dictionary_encode()
    code = met.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    n = np.fromiter(itertools.chain.from_iterable(terms.values() for terms in uses.values()), np.int64, sum(sizes))[order]
    starts = np.cumsum([0, *np.bincount(code)]) if len(code) else np.zeros(1, np.int64)
    totals = np.add.reduceat(n, starts[:-1]) if len(n) else n
    in_docs = np.fromiter(map(docs.__getitem__, met.dictionary.to_pylist()), np.int64, len(totals))

    source = np.r_[np.repeat(np.arange(len(uses)), sizes)[order], np.arange(len(uses))]
    each = pa.StructArray.from_arrays([pa.array(uses, pa.string()).take(pa.array(source)), pa.array(np.r_[n, np.zeros(len(uses), np.int64)])], ["source", "n"])
    columns = {
        "lang": pa.array([lang] * (len(totals) + 1), pa.string()),
        "term": pa.concat_arrays([met.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
        "n": pa.array(np.r_[totals, 0], pa.int64()),
        "docs": pa.array(np.r_[in_docs, 0], pa.int64()),
        "uses": pa.ListArray.from_arrays(pa.array(np.r_[starts, len(source)], pa.int32()), each),
    }
    return pa.RecordBatch.from_pydict(columns)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    docs: dict[str, Counter] = defaultdict(Counter)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            mine = uses[lang][source]
            held -= len(mine)
            own: set[bytes] = set()
            for block in _blocks(text.translate(FOLDED)):
                terms = block.split()
                mine.update(terms)
                own.update(terms)
            docs[lang].update(own)
            held += len(mine)
            if held > TERMS_HELD:
                yield from (_rows(name, uses[name], docs[name]) for name in uses)
                uses.clear()
                docs.clear()
                held = 0
    yield from (_rows(name, uses[name], docs[name]) for name in uses)


def count_terms(docs: DataFrame) -> DataFrame:
    """Uses ``n``, ``docs`` and the ``uses`` by source of every term in each language, as far as one task counts together.

    One row without a term lists the sources.  NULLs are empty strings.
    """
    lang, source, text = (F.coalesce(docs[c].cast("string"), F.lit("")) for c in ("lang", "source", "text"))
    slim = docs.select(lang.alias("lang"), source.alias("source"), F.encode(text, "UTF-8").alias("text"))
    return slim.mapInArrow(_count, COUNT_SCHEMA)


def kept_terms(counted: DataFrame, least_docs: int) -> DataFrame:
    """Each language's terms in at least ``least_docs`` documents: ``lang, digest, term, total``."""
    # A text as a grouping key is hashed; its minimum would have all counts sorted.
    terms = counted.where("term IS NOT NULL").groupBy("lang", "digest", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
    return terms.where(F.col("docs") >= least_docs).drop("docs")


def count_uses(counted: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The terms in at least ``least_docs`` documents of each language with their ``total`` uses, and these uses by source.

    Uses are found by digest.  Where other terms have the digest of a kept one,
    the language has more uses than its kept terms; digests of several terms are
    then split: their terms get others, until the sums agree.
    """
    for seed in itertools.count(1):
        terms = counted.where("term IS NOT NULL")
        kept = reliable_checkpoint(kept_terms(counted, least_docs))
        met = terms.select("lang", "digest", "uses").join(kept.drop("term"), ["lang", "digest"])
        each = met.select("lang", "digest", "total", F.inline("uses"))
        used = reliable_checkpoint(each.groupBy("lang", "digest", "total", "source").agg(F.sum("n").alias("n")))
        found = used.groupBy("lang").agg(F.sum("n").alias("found"))
        if kept.groupBy("lang").agg(F.sum("total").alias("total")).join(found, "lang").where("found != total").isEmpty():
            return kept, used
        clashes = terms.groupBy("lang", "digest").agg(F.min("term").alias("first"), F.max("term").alias("last"))
        clashes = clashes.where("first != last").select("lang", "digest", F.lit(True).alias("clash"))
        other = F.when(F.col("clash"), F.xxhash64("term", F.lit(seed))).otherwise(F.col("digest"))
        counted = reliable_checkpoint(counted.join(clashes, ["lang", "digest"], "left").withColumn("digest", other).drop("clash"))
    raise AssertionError


def _differences(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums over a block of terms for all pairs of sources of one language."""
    groups = groups.sort_values("code")
    row, distinct = pd.factorize(terms["digest"])
    shares = np.tile(groups["unseen"].to_numpy(np.int64), (len(distinct), 1))
    shares[row, terms["code"].to_numpy() - 1] = terms["p"]
    names = groups["source"].to_numpy()
    found = []
    for i, name in enumerate(names):
        apart = shares[:, [i]] - shares
        found.append(pd.DataFrame({"source": name, "item": names, "value": (apart * apart // shares).sum(axis=0)})[names != name])
    return pd.concat(found).assign(lang=groups["lang"].iloc[0])


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Compare the word use of each source with the other sources of its language, and with the whole language.

    A term's share in a group is counted in billionths, smoothed by one, over
    the terms that at least ``least_docs`` documents of the language use.  The
    difference of shares p and q is (p - q)² / q, rounded down.  Returns ``lang,
    source, part, item, value, rank``:

    * part ``pair``: every other source of the language, by the sum of differences;
    * part ``term``: the ``top`` terms that the source uses more than its language does.

    Ranks count from 1 for each source and part; equal values go by item.  NULL
    texts, languages and sources are empty strings, repeated rows count each,
    and other columns are ignored.

    Uses are counted by source under a digest of fixed width.  The terms' text is
    read to find those that are kept, and joined to the terms that are returned.
    """
    counted = reliable_checkpoint(count_terms(docs).withColumn("digest", digest("term").cast("long")))
    vocabulary, used = count_uses(counted, least_docs)

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("total").alias("lang_size"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    of_lang = Window.partitionBy("lang")
    groups = (
        counted.where("term IS NULL").select("lang", F.explode("uses.source").alias("source")).distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
        .na.fill(0, ["kinds", "lang_size", "size"])
        .withColumn("code", F.row_number().over(of_lang.orderBy("source")))
        .withColumn("blocks", F.ceil((F.col("kinds") * F.count("*").over(of_lang) + 1) / CELLS_AT_ONCE))
        .withColumn("unseen", F.expr(f"CASE WHEN kinds = 0 THEN 1 ELSE {SHARE.format(n=0, all='size', kinds='kinds')} END"))
    )
    groups = reliable_checkpoint(groups)
    width = groups.agg(F.max(F.octet_length("lang") + F.octet_length("source"))).first()[0] or 0
    rated = sized_equi_join(used, groups.withColumnsRenamed({"lang": "lang_", "source": "source_"}), ["lang", "source"], ["lang_", "source_"], row_bytes(width, 64))
    rated = rated.withColumn("p", F.expr(SHARE.format(n="n", all="size", kinds="kinds")))

    blocks = groups.select("lang", "source", "code", "unseen", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    terms = rated.select("lang", F.col("code").alias("code"), "digest", "p", F.pmod("digest", "blocks").alias("block"))
    sums = (
        terms.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block"))
        .applyInPandas(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    q = F.expr(SHARE.format(n="total", all="lang_size", kinds="kinds"))
    more = rated.withColumn("q", q).where("p > q").selectExpr("lang", "source", "digest", "(p - q) * (p - q) div q AS value")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = reliable_checkpoint(more.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top).drop("rank"))
    best = best.withColumnRenamed("lang", "lang_").withColumnRenamed("digest", "digest_")
    named = sized_equi_join(vocabulary.select("lang", "digest", "term"), best, ["lang", "digest"], ["lang_", "digest_"], row_bytes(width, 32))

    ranked = F.row_number().over(by_value.orderBy(F.desc("value"), "item"))
    pairs = sums.withColumn("rank", ranked)
    listed = named.withColumnRenamed("term", "item").withColumn("rank", ranked).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(listed.withColumn("part", F.lit("term")).select(*columns))

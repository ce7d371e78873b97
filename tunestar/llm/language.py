"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
GRAMS = (2, 3)
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
_MIX = np.uint32(0x9E3779B1)


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the lower-cased text's character pairs and triples, in blocks of bounded size."""
    text = f" {text.lower()} "
    for at in range(0, len(text), CHARS_AT_ONCE):
        block = text[at : at + CHARS_AT_ONCE + max(GRAMS) - 1]
        points = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in GRAMS:
            ends = min(CHARS_AT_ONCE, len(points) - n + 1)
            mixed = np.full(max(0, ends), n, np.uint32)
            for i in range(n):
                mixed = (mixed ^ points[i : i + len(mixed)]) * _MIX
            yield mixed >> np.uint32(17)


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.pmod(F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")), F.lit(folds)) == fold


def learn(labelled: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and their matrix of log-probabilities, one row per language.

    ``labelled`` has ``doc_id, text, lang``.  Up to about ``per_language``
    documents of each language, picked by a hash of their id, are read whole;
    where there are fewer, all are.  The matrix has a fixed number of buckets,
    so its size depends on the number of languages alone.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((0, BUCKETS), np.float32)
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in grams(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    sums = labelled.where(picked).select("lang", "text").mapInPandas(count, "lang string, bucket long, n long")
    table = sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.full((len(languages), BUCKETS), 0.5)
    seen[np.searchsorted(languages, table["lang"].to_numpy(str)), table["bucket"].to_numpy(int)] += table["n"].to_numpy(float)
    return languages, np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's posterior probability.

    Whole texts count.  Texts that are NULL or have no letter are ``und`` with
    score 0, and so is everything where no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not languages or text is None or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0))
                continue
            scores = np.zeros(len(languages))
            for buckets in grams(text):
                scores += [row[buckets].sum(dtype=np.float64) for row in shared.value]
            best = int(scores.argmax())
            rows.append((languages[best], float(1 / np.exp(scores - scores[best]).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    named = docs.withColumn("language_found", classify(docs["text"]))
    return named.withColumns({"lang_pred": F.col("language_found.lang_pred"), "score": F.col("language_found.score")}).drop(
        "language_found"
    )


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents and predict the language of all.

    Returns ``doc_id, held_out, lang_pred, score`` for every row, repeated ones
    included.  Predictions see the text alone; NULL texts are ``und``.  Rows
    without a ``lang`` or text teach nothing, rows without an id are not held
    out, and other columns are ignored.  Equal scores go to the language that
    sorts first.
    """
    languages, weights = learn(docs.where(~held_out(docs["doc_id"])).select("doc_id", "text", "lang"))
    slim = docs.select("doc_id", "text", held_out(docs["doc_id"]).alias("held_out"))
    return identify(slim, languages, weights).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language; a missing ``lang`` is filled with the predicted one.

    Texts that are NULL or have no letter are in no language.  Where no document
    has a ``lang`` to learn from, only they go.  Repeated rows are judged each
    for itself, and all columns are kept, whatever their names.
    """
    languages, weights = learn(docs.select("doc_id", "text", "lang"))
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    slim = docs.select(F.struct("*").alias("doc"), "text")
    found = identify(slim, languages, weights).where(F.col("lang_pred") != UNKNOWN)
    lang = F.coalesce(F.col("doc.lang"), F.col("lang_pred")).alias("lang")
    return found.select(*[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])

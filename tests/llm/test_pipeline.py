"""The corpus pipeline's stages, each against a plain version over the same documents."""

import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from data_folders import data_dir
from tunestar.llm import exact_dedup, language, mixing, simhash
from tunestar.session import fresh_location, reliable_checkpoint

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def stages(spark):
    """What each stage gives, the documents first."""
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    found = [docs]
    for _, stage in corpus_pipeline.STAGES:
        found.append(reliable_checkpoint(stage(spark, found[-1], data_dir("sf0.001"))))
    return found


def by_id(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_only_documents_that_should_go_are_gone(stages):
    docs, named, single, apart = map(by_id, stages[:4])
    assert named == {i: t for i, t in docs.items() if any(map(str.isalpha, t or ""))}
    last = {re.sub("[A-Z]", lambda m: m[0].lower(), t): i for i, t in sorted(named.items())}
    assert set(single) == set(last.values())
    prints = {i: simhash.fingerprint(t) for i, t in single.items()}
    left = set()
    unseen = set(prints)
    while unseen:
        group = {min(unseen)}
        while more := {i for i in unseen - group if any((prints[i] ^ prints[j]).bit_count() <= 3 for j in group)}:
            group |= more
        left.add(min(group))
        unseen -= group
    assert set(apart) == left


def test_mix_and_packing_hold_the_words_due(spark, stages):
    kept, mixed, packed = stages[3:]
    assert mixed.columns == stages[0].columns
    texts = kept.toPandas()
    con = duckdb.connect()
    con.register("documents", texts)
    targets = {source: target for source, _, target in con.execute(mixing.SOURCE_TARGETS_SQL).fetchall()}
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(WORDS.findall(r["text"]))
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = sum(len(tokenizer.encode(r["text"], add_special_tokens=False).ids) + 1 for r in mixed.collect())
    pieces = defaultdict(int)
    for p in packed.collect():
        pieces[p["sequence_id"]] += p["length"]
    assert sum(pieces.values()) == tokens and max(pieces.values()) <= 2048


def test_filters_keep_columns_of_any_name(spark):
    names = ["copy_place", "place", "doc", "mix_words", "words", "due", "lang_pred", "a.b"]
    text = "one house stands at the end of the street"
    docs = spark.createDataFrame(
        [(i, text if i % 2 else f"{text} {i}", "en", "s", *names) for i in range(6)], ["doc_id", "text", "lang", "source", *names]
    )
    for stage in (language.keep_identified, exact_dedup.drop_copies, simhash.keep_one_each, mixing.take_mix):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {tuple(r)[4:] for r in kept.collect()} == {tuple(names)}


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ"), (2, "½ a"), (3, "ß")], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, t, g) for i in range(9) for t, g in (("ab ab", "en"), ("ß", "de"))], "doc_id long, text string, lang string")
    found = language.identify(docs, *language.learn(labelled)).collect()
    assert [r["lang_pred"] == "und" for r in sorted(found)] == [True, False, False]


def test_the_mix_is_the_same_wherever_the_documents_lie(spark):
    made = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 97 + 1).cast("int")).alias("text"), (F.col("id") % 3).cast("string").alias("source")
    )
    mixes = []
    for parts in (2, 5):
        folder = fresh_location(spark, "documents")
        made.repartition(parts).write.parquet(folder)
        mixes.append(sorted((r["doc_id"], r["taken"]) for r in mixing.mix_documents(spark.read.parquet(folder)).collect()))
    assert mixes[0] == mixes[1]

"""Near-duplicate documents by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunestar.llm.components import connected_components
from tunestar.llm.rows import located, without_places
from tunestar.session import reliable_checkpoint

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
PRINTS_PER_TASK = 20_000  # each becomes more than a hundred keys


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text shorter than a shingle counts as one; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64).astype(">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Column of :func:`fingerprint` values."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def ball_keys(print_: Column, max_distance: int) -> Column:
    """Array of keys that any two fingerprints within ``max_distance`` bits share at least one of.

    Each side moves half the distance: it emits every variant with up to
    ``max_distance // 2`` bits flipped, and the two sets meet in the middle.  An
    odd distance has one bit left over.  It is covered by leaving out, in turn,
    each third of the bits: one of the thirds holds a differing bit, and the
    others then differ in an even distance at most.
    """
    if max_distance % 2:
        kept = [sum(1 << b for b in range(BITS) if b * 3 // BITS != third) for third in range(3)]
    else:
        kept = [(1 << BITS) - 1]
    keys = []
    for mask in kept:
        flips = [0]
        for _ in range(max_distance // 2):
            flips = sorted({f ^ (1 << b) for f in flips for b in range(BITS) if mask >> b & 1} | set(flips))
        keys += [print_.bitwiseAND(_signed(mask)).bitwiseXOR(_signed(f)) for f in flips]
    return F.array(*keys)


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _spanning_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that join what is within the distance, directly or through others; fewer than the prints."""
    rest = prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue[-1]) <= max_distance
            at = queue.pop()
            yield from ((at, x) for x in rest[near])
            queue += list(rest[near])
            rest = rest[~near]


def _collisions(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Verified links among the fingerprints of each key; rows come sorted by key."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def linked(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pair = starts[sizes == 2]
        a, b = prints[pair], prints[pair + 1]
        near = np.bitwise_count(a ^ b) <= max_distance
        links = [np.stack([a[near], b[near]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            links.append(np.array([*_spanning_links(prints[start : start + size], max_distance)], np.uint64).reshape(-1, 2))
        return pd.DataFrame(np.concatenate(links).view(np.int64), columns=["a", "b"]).drop_duplicates()

    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
        last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # its run may go on in the next batch
        if last:
            yield linked(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
    if len(keys):
        yield linked(keys, prints)


def near_prints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct bigint ``prints`` within the distance.

    Every print is sent to the keys of its ball; what meets at a key is
    compared there.  A key's prints are linked as a tree, never as all pairs.
    """
    column = prints.columns[0]
    emitted = prints.select(F.col(column).alias("print"), F.explode(ball_keys(F.col(column), max_distance)).alias("key"))
    return (
        emitted.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(lambda batches: _collisions(batches, max_distance), "a long, b long")
    )


def _grouped(docs: DataFrame, keep: list[str], shingle_words: int, max_distance: int) -> DataFrame:
    """The columns ``keep`` of every row, with its ``print``, its group's ``root`` print and ``component_id``."""
    printed = reliable_checkpoint(docs.select(*keep, fingerprints(docs["text"], shingle_words).alias("print")))
    smallest = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    spread = smallest.select("print").repartition(1 + printed.count() // PRINTS_PER_TASK, "print")
    roots = connected_components(near_prints(spread, max_distance))
    placed = smallest.join(roots, smallest["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    components = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(components, "root").select("print", "root", "component_id")
    return printed.join(groups, "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_distance`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id reachable over links,
    NULL where the whole group has no ids.  A NULL text counts as empty; empty
    texts share fingerprint 0.  Other columns are ignored.
    """
    return _grouped(docs, ["doc_id"], shingle_words, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest doc_id.

    Of rows that share this id, the first in storage stays; a row without an id
    stays only where its whole group has none.  NULL texts count as empty, and
    all columns are kept, whatever their names.
    """
    docs, place = located(docs)
    slim = docs.select("doc_id", place.alias("place"), "text")
    groups = reliable_checkpoint(_grouped(slim, ["doc_id", "place"], shingle_words, max_distance).drop("print"))
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = groups.where(smallest).groupBy("root").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeats = groups.where(smallest).join(first.where("n > 1"), "root").where("place != first")
    return without_places(docs, place, groups.where(~smallest).select("place").union(repeats.select("place")))

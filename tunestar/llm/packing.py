"""Pack tokenized documents into training sequences under several limits at once."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 1
ID_BYTES = 4
KNOWN_WORDS = 600_000
TEXTS_AT_ONCE = 500
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "loss_tokens long"
)
ENDINGS = ".,;:!?$%&#*"
# Lower-case letters that are neither composed nor split any further.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before kept in memory.

    For vocabularies in which white space ends a word and case doesn't count,
    so that a text's ids are its words' ids in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        # How the model's vocabulary spells the letters beyond ASCII.
        accented = [chr(i) for i in range(ord("ß"), ord("ÿ") + 1) if _PLAIN.fullmatch(chr(i))]
        self.spelling = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accented})

    @staticmethod
    def split(text: str) -> list[str]:
        # Lower-casing first makes more words equal.  A capital sigma's lower
        # case depends on its place, a dotted capital I becomes two characters,
        # and special tokens are spelled exactly.
        if "Σ" not in text and "İ" not in text and "<|" not in text:
            text = text.lower()
        return text.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")

    def learn(self, words: set[str]) -> None:
        """Look up what isn't known yet, plain words apart from the punctuation that ends them."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        new = words.difference(self.words)
        ended = {w: core for w in new if (core := w.rstrip(ENDINGS)) != w and core.lower().isalpha()}
        parts = {w[len(core) :] for w, core in ended.items()}.union(ended.values())
        missing = []
        for word in new.difference(ended).union(parts.difference(self.words)):
            if _PLAIN.fullmatch(word):  # nothing to normalise or split
                spelt = word if word.isascii() else word.translate(self.spelling)
                self.words[word] = np.array([t.id for t in self.tokenizer.model.tokenize(spelt)], "<u4").tobytes()
            else:
                missing.append(word)
        for word, found in zip(missing, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False), strict=True):
            self.words[word] = np.array(found.ids, "<u4").tobytes()
        for word, core in ended.items():
            self.words[word] = self.words[core] + self.words[word[len(core) :]]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            split = [self.split(t) for t in texts[i : i + TEXTS_AT_ONCE]]
            self.learn(set().union(*split))
            for words in split:
                yield b"".join([self.words[w] for w in words])


@cache
def tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
    return WordTokenizer(path)


@dataclass
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Vector bin packing of a stream of examples.

    Some hundred examples wait at a time.  A sequence takes, again and again,
    the waiting example whose needs have the largest dot product with what is
    still free, all measured in parts of the limits.  When none fits any more,
    the longest is cut to fill the rest.
    """

    def __init__(self, limits: Limits, waiting: int = 512):
        self.limits, self.waiting = limits, waiting
        self.scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.needs = np.zeros((2 * waiting, 3))  # tokens, segments, loss-bearing tokens
        self.examples: list[list] = []  # [document, ids, first id not placed yet, ids without loss]
        self.sequence = 0

    def add(self, document: tuple, ids: bytes, silent: int = 0) -> Iterator[tuple]:
        n = len(ids) // ID_BYTES
        self.needs[len(self.examples)] = n, 1, max(0, n - silent)
        self.examples.append([document, ids, 0, silent])
        while len(self.examples) > self.waiting:
            yield from self.fill(self.limits.tokens)

    def finish(self) -> Iterator[tuple]:
        """The last examples fill whole sequences, then ones as long as powers of two, which need no padding."""
        while self.examples:
            left = int(self.needs[: len(self.examples), 0].sum())
            yield from self.fill(self.limits.tokens if left >= self.limits.tokens else 1 << (left.bit_length() - 1))

    def fill(self, tokens: int) -> Iterator[tuple]:
        free = np.array([tokens, self.limits.segments, self.limits.loss_tokens], float)
        at = 0
        while self.examples and free[0] >= 1 and free[1] >= 1:
            needs = self.needs[: len(self.examples)]
            fits = (needs <= free).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, (needs / self.scale) @ (free / self.scale), -1)))
                length = int(needs[best, 0])
            else:
                best = int(np.argmax(needs[:, 0]))
                _, _, start, silent = self.examples[best]
                length = int(min(free[0], needs[best, 0], max(0, silent - start) + free[2]))
                if not length:
                    break
            yield self.place(best, length, at, free)
            at += length
        self.sequence += 1

    def place(self, i: int, length: int, at: int, free: np.ndarray) -> tuple:
        document, ids, start, silent = self.examples[i]
        end = start + length
        loss = max(0, end - max(start, silent))
        free -= length, 1, loss
        piece = (start, length, zlib.crc32(ids[start * ID_BYTES : end * ID_BYTES]), len(ids) // ID_BYTES, self.sequence, at, loss)
        if end * ID_BYTES < len(ids):
            self.examples[i][2] = end
            self.needs[i] -= length, 0, loss
        else:  # the last one moves into its place
            last = self.examples.pop()
            if i < len(self.examples):
                self.examples[i], self.needs[i] = last, self.needs[len(self.examples)]
        return (document, *piece)


def pack_documents(docs: DataFrame, tokenizer_file: str, limits: Limits | None = None, prompt: str | None = None) -> DataFrame:
    """Cut and pack every document's tokens into sequences, each task packing what it reads.

    A document is its text's ids and an end id.  ``prompt`` may name a string
    column to put before the text; its tokens bear no loss.  Returns one row
    per piece: the document and where in it the piece starts, its length, a
    CRC-32 of its ids, the document's token count, and the sequence and offset
    it lies at, with its loss-bearing tokens.  A NULL text is empty and still
    has its end id; repeated rows are packed each for itself; other columns are
    ignored.  Sequences are full but where a limit other than the token limit
    stops them, and but for those that end a task, which are cut to powers of two.
    """
    limits = limits or Limits()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, packer = tokenizer(tokenizer_file), Packer(limits)
        first = TaskContext.get().partitionId() << 40
        end = np.array([END_ID], "<u4").tobytes()

        def table(pieces: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(pieces, columns=PIECES_SCHEMA.replace(" long", "").split(", "))
            return out.assign(sequence_id=out["sequence_id"] + first, doc_id=out["doc_id"].astype("Int64"))

        for batch in batches:
            pieces: list[tuple] = []
            prompts = known.ids(list(batch["prompt"]))
            for doc, asked, ids in zip(batch["doc_id"], prompts, known.ids(list(batch["text"])), strict=True):
                doc = None if pd.isna(doc) else int(doc)
                pieces += packer.add(doc, asked + ids + end, len(asked) // ID_BYTES)
            yield table(pieces)
        yield table([*packer.finish()])
        known.words.clear()  # the worker may serve tasks that need the memory

    text = F.coalesce(docs["text"], F.lit("")).alias("text")
    asked = F.coalesce(docs[prompt], F.lit("")) if prompt else F.lit("")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text, asked.alias("prompt")).mapInPandas(pack, PIECES_SCHEMA)

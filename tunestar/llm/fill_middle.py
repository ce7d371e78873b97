"""Fill-in-the-middle examples: cut a document in three and move its middle to the end."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
STRIDE = 16


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a word with the white space before it, or white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    last = ~space
    last[:-1] &= space[1:]
    if len(points):
        last[-1] = True
    return np.diff(np.flatnonzero(last) + 1, prepend=0)


class SkipList:
    """Indexable skip list over the units of a text.

    The lowest lane has a link for each unit.  A link of an express lane spans
    ``STRIDE`` links of the lane below.  All links carry how many units and how
    many code points they span.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(widths := self.lanes[-1][1]) > STRIDE:
            starts = np.arange(0, len(widths), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))

    def code_points(self, rank: int) -> int:
        """Code points of the first ``rank`` units: follow each lane while its links don't pass the rank, then go down."""
        at = units = points = 0
        for unit_links, point_links in reversed(self.lanes):
            at *= STRIDE
            while at < len(unit_links) and units + unit_links[at] <= rank:
                units += int(unit_links[at])
                points += int(point_links[at])
                at += 1
        return points


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Turn about ``percent`` of the documents into fill-in-the-middle examples.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` units, the ``form``,
    the code points of prefix and middle (NULL if plain), and ``output``:

    * ``plain``: the text as it is, also where it is empty or has one of the marks;
    * ``psm``: prefix, suffix and middle, each behind its mark;
    * ``spm``: suffix, prefix and middle, each behind its mark.

    The two cuts are drawn evenly among all places between units.  All draws
    come from a hash of seed and doc_id, so every run and every copy of a row
    gives the same; rows without an id share one draw.  A NULL text is empty;
    other columns are ignored.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(ids, texts, strict=True):
            widths = unit_widths(text)
            digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
            one, two, drawn, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
            if not text or drawn % 100 >= percent or any(mark in text for mark in MARKS):
                rows.append((len(widths), "plain", None, None, text))
                continue
            units = SkipList(widths)
            start, end = (units.code_points(r) for r in sorted((one % (len(widths) + 1), two % (len(widths) + 1))))
            prefix, middle, suffix = text[:start], text[start:end], text[end:]
            if order % 100 < suffix_first_percent:
                rows.append((len(widths), "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
            else:
                rows.append((len(widths), "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
        made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    doc_id = F.coalesce(docs["doc_id"].cast("string"), F.lit(""))
    made = docs.select("doc_id", cut(doc_id, F.coalesce(docs["text"], F.lit(""))).alias("made"))
    return made.select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "|".join(MARKS))
    first, second, middle = (F.element_at(parts, i) for i in (2, 3, 4))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)

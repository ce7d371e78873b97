"""Find personal data: exact rules, and boosted trees over a wider set of candidates."""

from __future__ import annotations

import re
import zlib
from functools import reduce

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started before it.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Candidates: anything in which digits prevail, and addresses that are spelled out.
NUMBERS = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,}(?![0-9A-Za-z])")
AT, DOT = (rf" ?(?:{sign}|\({word}\)|\[{word}\]|\{{{word}\}}) ?" for sign, word in (("@", "at"), (r"(?<! )\.(?! )", "dot")))
SPELLED = re.compile(rf"[\w.+-]{{1,64}}{AT}[\w-]{{1,64}}(?:{DOT}[\w-]{{1,64}}){{0,4}}", re.I)
HINTS = {
    "email": re.compile(r"e-?mail|contact|write to|address", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|master|credit|pay", re.I),
    "phone": re.compile(r"phone|tel\b|tel\.|call|mobile|fax|cell", re.I),
}
CONTEXT_CHARS = 24
PRECISION = 0.99
# Scores are told apart in so many steps, which bounds the table that thresholds are read from.
SCORE_STEPS = 10_000
SPAN = "struct<start: int, kind: int, end: int>"


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Sure cases as ``start, kind, end``, per kind from left to right without overlaps."""
    spans, free = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[free : m.start()]
        start = free + len(before.rstrip(LOCAL_PART))
        if start < m.start():
            spans.append((start, 0, m.end()))
            free = m.end()
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 12 <= m.end() - m.start() <= 37 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a candidate and what stands around it."""
    inside = text[start:end]
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    groups = re.findall("[0-9]+", inside)
    count = [float(inside.count(c)) for c in "@.-+( /"]
    shape = [len(inside), sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0)]
    around = [before[-1:].isspace(), before[-1:].isalnum(), after[:1].isspace(), after[:1].isalnum(), "(at)" in inside.lower()]
    return [float(x) for x in (*count, *shape, *around, *(bool(h.search(before)) for h in HINTS.values()))]


def refuted(written: str, kind: int) -> bool:
    """Whether a number can't be of its kind, by its length, checksum or parts."""
    digits = "".join(DIGIT.findall(written))
    if kind == 1:
        return any(int(part) > 255 for part in re.findall("[0-9]+", written))
    if kind == 2:
        return not (12 <= len(digits) <= 19 and luhn(digits))
    return kind == 3 and len(digits) > 15


def candidates(text: str, sure: list[tuple[int, int, int]]) -> list[tuple[int, int, int, bool, bool, list[float]]]:
    """All that may be personal data, sure or not: ``start, kind, end, sure, refuted, features``."""
    found = {s: True for s in sure}
    for m in NUMBERS.finditer(text) if DIGIT.search(text) else ():
        digits = len(DIGIT.findall(m[0]))
        abroad = "+" in m[0] or m[0].lstrip("(").startswith("00")
        kind = 1 if m[0].count(".") == 3 and digits <= 12 else 2 if digits >= 12 and not abroad else 3
        found.setdefault((m.start(), kind, m.end()), False)
    for m in SPELLED.finditer(text) if "@" in text or re.search(r"[(\[{]at[)\]}]", text, re.I) else ():
        found.setdefault((m.start(), 0, m.end()), False)
    return [(*s, known, not known and refuted(text[s[0] : s[2]], s[1]), features(text, s[0], s[2])) for s, known in sorted(found.items())]


def looser(kind: int, written: str) -> list[str]:
    """Other ways to write personal data that the exact rules don't know."""
    if kind == 0:
        name, host = written.rsplit("@", 1)
        return [f"{name} (at) {host}", f"{name} @ {host}", *(f"{name}{at}{host.replace('.', dot)}" for at, dot in ((" (at) ", " (dot) "), ("[at]", "[dot]")))]
    groups = re.findall("[0-9]+", written)
    if kind == 1:
        return [" . ".join(groups)]
    if kind == 2:
        fours = re.findall("[0-9]{1,4}", "".join(groups))
        return [".".join(fours), "/".join(fours)]
    area, *rest = groups[1:] if len(groups) > 2 else re.findall("[0-9]{3,4}", "".join(groups)[2:])
    return [f"({area}) {'-'.join(rest)}", *(mark.join([area, *rest]) for mark in " -."), f"0{area} {''.join(rest)}"]


def harmless(seed: int, word: str) -> list[str]:
    """Dates, periods, sums, counts and prices: what else looks like the candidates."""
    year, month, day = 1900 + seed % 130, 1 + seed % 12, 1 + seed % 27
    date = f"{year}-{month:02}-{day:02}"
    dates = [date, f"{date} - {year}-{month:02}-{day + 1:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}", f"{year}-{year + 9}"]
    return [*dates, f"{10**6 + seed:,}".replace(",", " "), str(10**6 + seed), f"{day} @ {month}.50", f"{word} @ {word}"]


def lessons(text: str, sure: list[tuple[int, int, int]]) -> list[tuple[int, float, list[float]]]:
    """Examples to learn from, as ``kind, label, features``.

    Each sure span is written in looser forms where it stands; as many harmless
    numbers are put between two words elsewhere in the text.
    """
    out = []
    for start, kind, end in sure:
        seed = zlib.crc32(text[start:end].encode())
        gap = text.find(" ", seed % len(text)) + 1
        word = text[gap : gap + CONTEXT_CHARS].split(" ")[0]
        forms = [(form, 1.0, start, end) for form in looser(kind, text[start:end])]
        forms += [(f"{form} ", 0.0, gap, gap) for form in harmless(seed, word)]
        for form, label, left, right in forms:
            before = text[max(0, left - CONTEXT_CHARS) : left]
            near = before + form + text[right : right + CONTEXT_CHARS]
            for a, of_kind, b, known, wrong, seen in candidates(near, base_spans(near)):
                if not known and not wrong and a < len(before + form.rstrip()) and b > len(before):
                    out.append((of_kind, label, seen))
    return out


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_private_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers in whole texts.

    Returns per row of ``docs`` its ``doc_id``, the number of sure spans of each
    kind, ``base_sha256`` of their list, and ``spans``, the list of all:
    ``kind:start:end`` in code points, end exclusive.  NULL texts are empty;
    other columns are ignored.

    Candidates from loose patterns may overlap.  Boosted trees tell by their
    format and surroundings which of them are personal data in a looser form,
    such as a phone number without its country code or an address with ``(at)``.
    They learn from all sure spans rewritten in such forms and from dates, sums
    and the like put into the same texts; the examples of every fourth row, by
    hash, are kept from training.  Each kind's threshold is the lowest score at
    which a share of ``precision`` of all kept examples that score as high is
    personal.  Spans that overlap a sure one aren't added, nor are numbers that
    an exact check rules out.
    """

    example = "kind: int, label: double, features: array<double>"
    loose = "start: int, kind: int, end: int, features: array<double>"

    @F.pandas_udf(f"sure array<{SPAN}>, loose array<struct<{loose}>>, lessons array<struct<{example}>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        sure = [base_spans(t) for t in texts]
        both = list(zip(texts, sure, strict=True))
        open_ones = [[(*c[:3], c[5]) for c in candidates(t, s) if not c[3] and not c[4]] for t, s in both]
        return pd.DataFrame({"sure": sure, "loose": open_ones, "lessons": [lessons(t, s) for t, s in both]})

    found = docs.select("doc_id", search(F.coalesce(docs["text"], F.lit(""))).alias("found"))
    stored = reliable_checkpoint(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"))
    added = _score(stored, precision)
    if added is None:
        every = stored.withColumn("more", F.array().cast(f"array<{SPAN}>"))
    else:
        more = added.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
        every = stored.join(more, "row", "left")
    spans = F.array_sort(F.concat("sure", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    counts = [_count(F.col("sure"), i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return every.select("doc_id", *counts, F.sha2(_written(F.col("sure")), 256).alias("base_sha256"), _written(spans).alias("spans"))


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def thresholds(scored: pd.DataFrame, precision: float) -> dict[int, float]:
    """Each kind's lowest score from which on the share of sure rows is ``precision`` or more.

    ``scored`` has ``kind, score, label, weight``.  Rows of one score are taken
    or left together; kinds that never reach the share are left out.
    """
    sums = scored.assign(sure=scored["label"] * scored["weight"]).groupby(["kind", "score"])[["sure", "weight"]].sum()
    above = sums.sort_index(ascending=False).groupby("kind").cumsum()
    enough = above[above["sure"] >= precision * above["weight"]].reset_index()
    return {int(kind): float(score) for kind, score in enough.groupby("kind")["score"].min().items()}


def _score(stored: DataFrame, precision: float) -> DataFrame | None:
    """Candidates the trees add to the sure ones, or None where there is nothing to learn from or to tell apart."""
    clear = ~F.exists("sure", lambda s: (s["start"] < F.col("c.end")) & (F.col("c.start") < s["end"]))
    open_ones = stored.select("row", "sure", F.explode("loose").alias("c")).where(clear).select("row", "c.*")
    if open_ones.isEmpty():
        return None
    test = (F.pmod(F.xxhash64("row"), F.lit(4)) == 0).alias("test")
    every = stored.select(test, F.explode("lessons").alias("l")).select("test", "l.*")
    # Equal examples are learned as one that weighs as much as all of them.
    weighed = every.groupBy("test", "kind", "label", "features").agg(F.count("*").cast("double").alias("weight"))
    examples = reliable_checkpoint(weighed.withColumn("features", array_to_vector("features")))
    if examples.where("NOT test").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=7, weightCol="weight").fit(examples.where("NOT test"))
    score = F.floor(F.get(vector_to_array("probability"), F.lit(1)) * SCORE_STEPS) / SCORE_STEPS
    scored = model.transform(examples.where("test")).groupBy("kind", score.alias("score"), "label").agg(F.sum("weight").alias("weight"))
    least = thresholds(scored.toPandas(), precision)
    if not least:
        return None
    enough = reduce(Column.__or__, [(F.col("kind") == kind) & (score >= lowest) for kind, lowest in least.items()])
    return model.transform(open_ones.withColumn("features", array_to_vector("features"))).where(enough)

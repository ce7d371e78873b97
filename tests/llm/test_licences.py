"""Licences within longer documents: found again after edits, with the Dice values of a plain version."""

import random
import re
from collections import Counter

import pytest

from tunestar.llm import licences
from tunestar.llm.licence_texts import NOTICE_APACHE, TEMPLATES

PROSE = "the old house at the end of this street had a garden that nobody of the town had ever seen behind its wall".split()


def plain_words(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower()) if w]


def plain_dice(a, b):
    one, two = (Counter(zip(["", *w], [*w, ""])) for w in (a, b))
    return 2 * (one & two).total() / (one.total() + two.total())


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(11)

    def prose(n):
        return " ".join(rng.choices(PROSE, k=n))

    out = []
    for i, (licence, text) in enumerate(TEMPLATES * 3):
        told = text.strip().split()
        for _ in range(len(told) // 25):  # a few words changed, left out or put in
            at = rng.randrange(len(told))
            told[at : at + rng.choice([0, 1, 1])] = [rng.choice(PROSE)] if rng.random() < 0.7 else []
        out.append((i, f"{prose(i * 7 % 90)}\n\n{' '.join(told[: len(told) // 2])}\n\n{' '.join(told[len(told) // 2 :])} {prose(i * 11 % 70)}", licence))
    return out + [(1000 + i, prose(200) + " license software copyright conditions", None) for i in range(20)]


def test_planted_licences_are_found_and_nothing_else(spark, planted):
    found = licences.scan_licences(spark.createDataFrame(planted, "doc_id long, text string, licence string")).collect()
    due = {(i, licence) for i, _, licence in planted if licence}
    got = {(r["doc_id"], r["licence"]) for r in found}
    assert len(got & due) >= 0.9 * len(due)
    assert not {i for i, _ in got if i >= 1000}
    for r in found:
        assert r["dice"] == pytest.approx(plain_dice(r["passage"].split(), plain_words(TEMPLATES[r["template"]][1])))
        assert r["dice"] >= licences.LEAST_DICE


def test_declaration_within_a_line_and_odd_rows(spark):
    texts = [
        "This project is licensed under the MIT License - see the LICENSE file for details",
        f"{NOTICE_APACHE}\nThen prose. {NOTICE_APACHE}",
        None,
        "",
        "license " * 3000,
    ]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (0, texts[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, template int")
    found = licences.scan_licences(docs).collect()
    assert Counter((r["doc_id"], r["licence"], r["dice"]) for r in found) == {(0, "MIT", 1.0): 2, (None, "MIT", 1.0): 1, (1, "Apache-2.0", 1.0): 2}
    assert licences.scan_licences(docs.limit(0)).count() == 0

"""Fill-in-the-middle examples against the rule written with regular expressions and lists."""

import hashlib
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tunestar.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form string, output string"


def plain_version(doc_id, text):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_version_and_give_back_the_text(spark):
    texts = ["", None, " ", "a", " a ", "one two\n\nthree ", "a<P>b", "<<P", " x y é 𝒳 z", "w " * 3000, "\t\n", "x" * 9000]
    rows = [(i, texts[i % len(texts)], "clash", "clash") for i in range(240)]
    rows += [rows[5], (None, "no id here", None, None), (None, "nor here", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    made = fill_middle.rearrange(docs)
    got = made.withColumn("back", fill_middle.restored(made["output"], made["form"])).collect()
    assert Counter(map(tuple, got)) == Counter((i, *plain_version(i, t or ""), t or "") for i, t, *_ in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.rearrange(spark.createDataFrame([], SCHEMA)).count() == 0


@given(st.text(alphabet=" \t\r\x0b\x1fab é𝒳", max_size=400))
def test_skip_list_reaches_every_rank(text):
    units = UNIT.findall(text)
    widths = fill_middle.unit_widths(text)
    assert widths.tolist() == [*map(len, units)]
    skips = fill_middle.SkipList(widths)
    assert [skips.code_points(r) for r in range(len(units) + 1)] == [len("".join(units[:r])) for r in range(len(units) + 1)]


def test_skip_list_has_express_lanes():
    skips = fill_middle.SkipList(fill_middle.unit_widths("ab " * 5000))
    assert len(skips.lanes) > 2
    assert skips.code_points(4321) == len("ab " * 4321) - 1

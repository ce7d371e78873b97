"""Day replacement is idempotent and local; value conversion follows its rules on any text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from data_folders import data_dir
from tunestar import jobs
from tunestar.functions.values import to_double, to_whole
from tunestar.plans import maintenance
from tunestar.plans.star import FACT_COLUMNS, build_songplays

D = data_dir("sf0.01")


def test_replacing_a_day_twice_changes_nothing_else(spark):
    events, catalog = jobs._events(spark, D), jobs._catalog(spark, D)
    wh = jobs.new_warehouse(spark, "replace-twice")
    table = maintenance.create_daily_facts(wh)
    arrived = events.where(F.col("arrived_at") < F.expr(jobs.REPLACE_CUT))
    maintenance.append_daily_facts(wh, table, build_songplays(arrived, catalog))
    before = spark.table(table).where(F.col("play_date") != F.lit(jobs.REPLACED_DAY)).select(*FACT_COLUMNS, "songplay_id")
    before_rows = sorted(map(tuple, before.collect()), key=str)
    maintenance.replace_day(wh, table, events, catalog, jobs.REPLACED_DAY)
    once = sorted(map(tuple, spark.table(table).select(*FACT_COLUMNS).collect()), key=str)
    maintenance.replace_day(wh, table, events, catalog, jobs.REPLACED_DAY)
    twice = sorted(map(tuple, spark.table(table).select(*FACT_COLUMNS).collect()), key=str)
    assert once == twice
    after = spark.table(table).where(F.col("play_date") != F.lit(jobs.REPLACED_DAY)).select(*FACT_COLUMNS, "songplay_id")
    assert sorted(map(tuple, after.collect()), key=str) == before_rows
    ids = [r[0] for r in spark.table(table).select("songplay_id").collect()]
    assert len(ids) == len(set(ids))


def _python_whole(text, lo, hi):
    if text is None or text.strip() == "":
        return None, True
    s = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+", s) and lo <= int(s) <= hi:
        return int(s), True
    return None, False


WHOLE_TEXT = st.one_of(
    st.none(),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.text(alphabet=" +-0123456789.eE", max_size=14),
    st.sampled_from(["", "  ", " 12 ", "2147483647", "2147483648", "-2147483648", "-2147483649", "abc", "1.0"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(WHOLE_TEXT, min_size=1, max_size=60))
def test_whole_number_conversion_matches_its_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    value, ok = to_whole(F.col("v"), "int")
    got = [(r[0], r[1]) for r in df.select(value, ok).collect()]
    assert got == [_python_whole(t, -(2**31), 2**31 - 1) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False).map(repr), st.sampled_from(["", " ", "x", "1e3", " 2.5 "])), min_size=1, max_size=40))
def test_double_conversion_keeps_numbers_and_flags_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    value, ok = to_double(F.col("v"))
    for t, (v, good) in zip(texts, [(r[0], r[1]) for r in df.select(value, ok).collect()]):
        if t is None or t.strip() == "":
            assert (v, good) == (None, True)
        elif t.strip() == "x":
            assert (v, good) == (None, False)
        else:
            assert good and v == float(t)


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=12), st.integers(min_value=0, max_value=10**6))
def test_identity_ids_are_dense_for_any_partitioning(spark, rows, parts, start):
    from tunestar.operators.keys import with_identity

    df = spark.range(rows).repartition(parts).select(F.lit("same").alias("v"))
    path = jobs.fresh_location(spark, "identity-property")
    df.write.parquet(path)
    numbered = with_identity(spark.read.parquet(path), "rid", start)
    assert sorted(r["rid"] for r in numbered.collect()) == list(range(start, start + rows))

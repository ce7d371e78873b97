"""Rows delivered more than once."""

from tunestar.plans.event_reports import duplicate_rows


def test_repeated_rows_are_found_by_their_hashes(spark):
    """Whole rows are grouped only where their hash repeats."""
    rows = [(None, 1, 0.0), (None, 1, -0.0), (1, None, 0.0), ("x", 2, float("nan")), ("x", 2, float("nan")), ("y", 2, 1.0)]
    found = duplicate_rows(spark.createDataFrame([(None if a is None else str(a), b, c) for a, b, c in rows], "a string, b int, c double"))
    assert sorted((r["a"] or "", r["b"], r["copies"]) for r in found.collect()) == [("", 1, 2), ("x", 2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()

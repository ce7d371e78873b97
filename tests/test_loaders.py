"""The JSON staging loaders against a plain-Python reading of the same raw rows."""

import json
import re

import pytest

from data_folders import data_dir
from tunestar import jobs
from tunestar.sources import json_staging as js
from tunestar.tables import STAGING_EVENTS, STAGING_SONGS

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _whole(v, dtype):
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        lo, hi = INT_RANGE[dtype]
        return (lo <= v <= hi), (v if lo <= v <= hi else None)
    if isinstance(v, str):
        s = v.strip()
        if s == "":
            return True, None
        if re.fullmatch(r"[+-]?[0-9]+", s):
            n = int(s)
            lo, hi = INT_RANGE[dtype]
            return (lo <= n <= hi), (n if lo <= n <= hi else None)
    return False, None


def _double(v):
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str):
        s = v.strip()
        if s == "":
            return True, None
        try:
            return True, float(s)
        except ValueError:
            return False, None
    return False, None


def _decimal0(v):
    ok, d = _double(v)
    if d is None:
        return ok, None
    from decimal import ROUND_HALF_UP, Decimal

    return True, Decimal(str(v).strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def brute_parse(text, spec, keys):
    """(reason, values) of one raw JSON text under the loaders' rules."""
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    values, ok_all, long = {}, True, False
    for col, key in keys.items():
        c = spec.column(col)
        v = obj.get(key)
        if v is None:
            values[col] = None
            continue
        if c.dtype in ("int", "bigint"):
            ok, values[col] = _whole(v, c.dtype)
        elif c.dtype == "double":
            ok, values[col] = _double(v)
        elif c.dtype.startswith("decimal"):
            ok, values[col] = _decimal0(v)
        else:
            ok, values[col] = True, v if isinstance(v, str) else json.dumps(v)
        ok_all = ok_all and ok
        if c.max_bytes is not None:
            raw = v if isinstance(v, str) else json.dumps(v)
            long = long or len(raw.encode("utf-8")) > c.max_bytes
    if not ok_all:
        return "bad_value", None
    if long:
        return "too_long", None
    return None, values


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_event_log_load_matches_plain_python(spark, scale):
    d = data_dir(scale)
    paths = js.paths_from_table(spark.read.parquet(f"{d}/log_paths.parquet"))
    keys = {col: js.top_level_key(p) for col, p in paths.items()}
    raw = spark.read.parquet(f"{d}/log_files.parquet").collect()
    want_good, want_bad = [], []
    for r in raw:
        if re.fullmatch(r"\s*", r["line"]):
            continue
        reason, values = brute_parse(r["line"], STAGING_EVENTS, keys)
        if reason:
            want_bad.append((r["file"], r["line_no"], reason, r["line"]))
        else:
            want_good.append(tuple([r["file"], r["line_no"]] + [_norm(values[c]) for c in STAGING_EVENTS.names[2:]]))
    staged = jobs.load_event_log(spark, d).collect()
    bad = jobs.quarantine_log_lines(spark, d).collect()
    got_good = [tuple(_norm(v) for v in row) for row in staged]
    assert sorted(got_good, key=str) == sorted(want_good, key=str)
    assert sorted(map(tuple, bad)) == sorted(want_bad)
    # Every non-blank line is either staged or quarantined, exactly once.
    non_blank = sum(1 for r in raw if not re.fullmatch(r"\s*", r["line"]))
    assert len(staged) + len(bad) == non_blank


def test_song_file_load_matches_plain_python(spark, scale):
    d = data_dir(scale)
    keys = {c: c for c in STAGING_SONGS.names[1:]}
    raw = spark.read.parquet(f"{d}/song_files.parquet").collect()
    want_good, want_bad = [], []
    for r in raw:
        reason, values = brute_parse(r["body"], STAGING_SONGS, keys)
        if reason:
            want_bad.append((r["file"], reason, r["body"]))
        else:
            want_good.append(tuple([r["file"]] + [_norm(values[c]) for c in STAGING_SONGS.names[1:]]))
    staged = jobs.load_song_catalog(spark, d).collect()
    bad = jobs.quarantine_song_files(spark, d).collect()
    got_good = [tuple(_norm(v) for v in row) for row in staged]
    assert sorted(got_good, key=str) == sorted(want_good, key=str)
    assert sorted(map(tuple, bad)) == sorted(want_bad)
    assert len(staged) + len(bad) == len(raw)


def test_load_staging_counts(spark):
    d = data_dir("sf0.01")
    rows = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in jobs.load_staging(spark, d).collect()}
    events = jobs.load_event_log(spark, d).count()
    songs = jobs.load_song_catalog(spark, d).count()
    assert rows["staging_events"] == (events, jobs.quarantine_log_lines(spark, d).count())
    assert rows["staging_songs"] == (songs, jobs.quarantine_song_files(spark, d).count())


def test_coerce_and_length_reports(spark):
    d = data_dir("sf0.01")
    coerced = jobs.coerce_types(spark, d)
    bad_values = {(r["file"], r["line_no"]) for r in jobs.quarantine_log_lines(spark, d).where("reason = 'bad_value'").collect()}
    not_ok = {(r["file"], r["line_no"]) for r in coerced.where("NOT ok").collect()}
    assert not_ok == bad_values
    lengths = jobs.check_length(spark, d).collect()
    assert len(lengths) == 16
    assert {r["table_name"] for r in lengths} == {"staging_events", "staging_songs"}
    assert all(r["violations"] >= 0 for r in lengths)
    gender = [r for r in lengths if r["column_name"] == "gender"][0]
    assert gender["max_bytes"] == 1


def test_nested_and_index_paths(spark):
    """Paths that are not top-level keys go through one JSON path lookup per column."""
    # Made-up events for the test: the user id and song sit inside nested objects and arrays.
    lines = [
        '{"user": {"id": "7", "name": ["Ada", "Lee"]}, "play": {"page": "NextSong", "track": {"title": "Alpha"}}, "ts": 1}',
        '{"user": {"id": 8}, "play": {"page": "Home"}}',
        '{"user": {"id": "x"}}',
        "   ",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file string, line_no int, line string")
    paths = js.default_paths()
    paths.update({
        "userId": "$.user.id",
        "firstName": "$.user.name[0]",
        "lastName": "$.user.name[1]",
        "page": "$['play']['page']",
        "song": "$.play.track.title",
    })
    parsed = js.parse_event_lines(df, paths)
    good = {r["line_no"]: r for r in js.staged_events(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in js.quarantined_lines(parsed).collect()}
    assert set(good) == {1, 2} and bad == {3: "bad_value"}
    assert (good[1]["userId"], good[1]["firstName"], good[1]["lastName"], good[1]["page"], good[1]["song"]) == (
        7, "Ada", "Lee", "NextSong", "Alpha"
    )
    assert (good[2]["userId"], good[2]["page"], good[2]["song"]) == (8, "Home", None)


def test_length_report_counts_bytes_not_characters(spark):
    # Made-up lines for the test: 129 two-byte characters are 258 bytes.
    lines = [
        json.dumps({"userAgent": "é" * 129, "gender": "F"}),
        json.dumps({"userAgent": "e" * 256, "gender": "MF"}),
        json.dumps({"userAgent": "e" * 257}),
        '{"userAgent": "' + "x" * 300,
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file string, line_no int, line string")
    report = {r["column_name"]: (r["max_bytes"], r["violations"])
              for r in js.length_report(js.parse_event_lines(df, js.default_paths()), STAGING_EVENTS).collect()}
    assert report["userAgent"] == (256, 2)
    assert report["gender"] == (1, 1)
    assert report["artist"] == (256, 0)

"""ETL runs: staging loads, the star build, and their restartable and incremental forms.

The order: reset the schema, load the event log, then the
song catalogue, into staging; then build and append ``songplays``, ``users``,
``songs``, ``artists`` and ``time``, each checked before it is written.

* :func:`run_etl` appends, exactly as SQL ``INSERT INTO`` does: a second run
  without :func:`reset_schema` doubles staging, so it appends four times the
  first run's fact pairs and a second copy of every dimension.
* :func:`restart_etl` records each completed step in a ledger table and writes
  every step into a fresh folder of its table, registered only once the step
  has finished; a stop at any point followed by a restart resumes at the first
  step not recorded and ends with exactly one clean run's rows.
* :func:`load_new_log_files` stages only event-log files whose path is not yet
  in the ledger of loaded files.  A load is recorded as started before and done
  after its appends; files of a started-but-unfinished load are re-staged with
  the rows already stored for them filtered out, so no line is staged twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.checks import RuleViolation
from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.plans import star
from tunestar.plans.warehouse import Warehouse
from tunestar.session import reliable_checkpoint
from tunestar.sources import json_staging as js
from tunestar.tables import ALL_TABLES, STAGING_EVENTS


class LoadRejected(ValueError):
    """Raised by a strict load when any raw line or file is bad; ``rows`` are."""

    rows = 0


def reset_schema(wh: Warehouse, names: list[str] | None = None) -> None:
    """Drop, then create, the seven tables (and the quarantine tables): all empty."""
    wh.reset(names or [t.name for t in ALL_TABLES] + ["quarantine_log_lines", "quarantine_song_files"])


def reset_report(wh: Warehouse) -> DataFrame:
    """Reset the seven tables; ``table_name, rows_before, rows_after`` for each, a missing table counting as empty."""
    names = [t.name for t in ALL_TABLES]
    before = {n: wh.row_count(n) if wh.exists(n) else 0 for n in names}
    reset_schema(wh, names)
    rows = [(n, before[n], wh.row_count(n)) for n in names]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# --- staging ---------------------------------------------------------------------


def load_event_log(wh: Warehouse, lines: DataFrame, paths: dict[str, str], strict: bool = False) -> tuple[int, int]:
    """Stage (file, line_no, line) rows; bad lines go to ``quarantine_log_lines``.

    Returns (rows staged, rows rejected).  With ``strict``, any bad line fails
    the load after the bad lines are quarantined, and nothing is staged.
    """
    parsed = reliable_checkpoint(js.parse_event_lines(lines, paths))
    return _stage(wh, parsed, "staging_events", js.staged_events, "quarantine_log_lines", js.quarantined_lines, strict)


def load_song_catalog(wh: Warehouse, files: DataFrame, strict: bool = False) -> tuple[int, int]:
    """Stage (file, body) song files; bad files go to ``quarantine_song_files``."""
    parsed = reliable_checkpoint(js.parse_song_files(files))
    return _stage(wh, parsed, "staging_songs", js.staged_songs, "quarantine_song_files", js.quarantined_files, strict)


def _stage(wh, parsed, table, good_rows, quarantine, bad_rows, strict) -> tuple[int, int]:
    tally = parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("good"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    ).first()
    wh.append(quarantine, bad_rows(parsed), check=False, materialize=False)
    if strict and tally["bad"]:
        rejection = LoadRejected(f"{table}: {tally['bad']} rejected rows; see {quarantine}")
        rejection.rows = int(tally["bad"])
        raise rejection
    # The parser has already applied the length rules; staging has no NOT NULL rule.
    wh.append(table, good_rows(parsed), check=False, materialize=False)
    return int(tally["good"]), int(tally["bad"])


def load_staging(
    wh: Warehouse, lines: DataFrame, paths: dict[str, str], song_files: DataFrame, strict: bool = False
) -> DataFrame:
    """Load events, then songs; one row per staging table with rows loaded and rejected."""
    ev = load_event_log(wh, lines, paths, strict)
    so = load_song_catalog(wh, song_files, strict)
    return wh.spark.createDataFrame(
        [("staging_events", ev[0], ev[1]), ("staging_songs", so[0], so[1])],
        "table_name string, rows_loaded bigint, rows_rejected bigint",
    )


# --- star ------------------------------------------------------------------------


def append_star_table(wh: Warehouse, name: str, events: DataFrame, catalog: DataFrame) -> None:
    """Build star table ``name`` from staged events and catalogue, check it and append it."""
    if name == "songplays":
        wh.append("songplays", star.build_songplays(events, catalog), identity="songplay_id")
    elif name == "users":
        wh.append("users", star.build_users(events))
    elif name == "songs":
        wh.append("songs", star.build_songs(catalog))
    elif name == "artists":
        wh.append("artists", star.build_artists(catalog))
    elif name == "time":
        wh.append("time", star.build_time(events))
    else:
        raise KeyError(name)


STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]


def run_etl(
    wh: Warehouse, lines: DataFrame, paths: dict[str, str], song_files: DataFrame, strict: bool = False
) -> DataFrame:
    """Load staging, then build and append the five star tables; (table_name, row_count) for all seven.

    With ``strict``, the first load that meets bad input ends the run.
    """
    load_staging(wh, lines, paths, song_files, strict)
    events, catalog = wh.scan("staging_events"), wh.scan("staging_songs")
    for name in STAR_ORDER:
        append_star_table(wh, name, events, catalog)
    return wh.counts([t.name for t in ALL_TABLES])


def strict_etl(wh: Warehouse, lines: DataFrame, paths: dict[str, str], song_files: DataFrame) -> DataFrame:
    """Load and build table by table; the first step with anything bad ends the run.

    Returns one row per table: ``step, table_name, status`` (``loaded``,
    ``failed`` or ``not_run``), ``rejected`` and ``row_count``.  A failed step
    stores nothing but the quarantined lines or files; earlier tables stay.
    """
    steps, failed = [], False
    for step, table in enumerate(["staging_events", "staging_songs", *STAR_ORDER], 1):
        if failed:
            steps.append((step, table, "not_run", None))
            continue
        rejected = 0
        try:
            if table == "staging_events":
                load_event_log(wh, lines, paths, strict=True)
            elif table == "staging_songs":
                load_song_catalog(wh, song_files, strict=True)
            else:
                append_star_table(wh, table, wh.scan("staging_events"), wh.scan("staging_songs"))
        except (LoadRejected, RuleViolation) as bad:
            rejected, failed = bad.rows, True
        steps.append((step, table, "failed" if failed else "loaded", rejected))
    report = wh.spark.createDataFrame(steps, "step int, table_name string, status string, rejected bigint")
    counts = wh.counts([table for _, table, *_ in steps])
    return report.join(counts, "table_name").select("step", "table_name", "status", "rejected", "row_count")


# --- restartable run -------------------------------------------------------------

RESTART_STEPS = [
    ("load_events", ["staging_events", "quarantine_log_lines"]),
    ("load_songs", ["staging_songs", "quarantine_song_files"]),
    *[(f"build_{n}", [n]) for n in STAR_ORDER],
]


def _completed(wh: Warehouse) -> dict[tuple[str, str], str]:
    if not wh.exists("etl_ledger"):
        return {}
    return {(r["step"], r["table_name"]): r["folder"] for r in wh.scan("etl_ledger").collect()}


def restart_etl(
    wh: Warehouse,
    lines: DataFrame,
    paths: dict[str, str],
    song_files: DataFrame,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the whole load and build so that a stop anywhere, then a restart, ends as one clean run.

    The ledger (``etl_ledger``, one row per finished step and table, with the
    folder written) is read on the driver: it has one row per step.  A step
    not in the ledger starts by registering its tables at fresh folders, so
    rows of an interrupted attempt are never read; a recorded step only
    re-attaches its folders.  ``on_step`` is called with each step's name
    before it runs.
    """
    if not wh.exists("etl_ledger"):
        wh.create(wh.spec("etl_ledger"))
    done = _completed(wh)
    run_id = uuid.uuid4().hex[:12]
    for step, tables in RESTART_STEPS:
        if all((step, t) in done for t in tables):
            for t in tables:
                if not wh.exists(t) or wh.folder(t).rstrip("/").split("/")[-1] != done[(step, t)].rstrip("/").split("/")[-1]:
                    wh.attach(t, done[(step, t)])
            continue
        if on_step:
            on_step(step)
        folders = {t: wh.renew(t) for t in tables}
        if step == "load_events":
            load_event_log(wh, lines, paths)
        elif step == "load_songs":
            load_song_catalog(wh, song_files)
        else:
            append_star_table(wh, tables[0], wh.scan("staging_events"), wh.scan("staging_songs"))
        ledger_rows = [(run_id, step, t, folders[t]) for t in tables]
        wh.spark.createDataFrame(ledger_rows, wh.spec("etl_ledger").schema).coalesce(1).write.insertInto(
            wh.table("etl_ledger")
        )
    return wh.counts([t.name for t in ALL_TABLES])


# --- incremental load ------------------------------------------------------------

STARTED, DONE = "started", "done"
PATH_BYTES = 1024


def load_new_log_files(wh: Warehouse, lines: DataFrame, paths: dict[str, str]) -> tuple[int, int]:
    """Stage the lines of files not yet loaded; returns (rows staged, rows rejected).

    ``lines`` is (file, line_no, line) for any set of whole files, possibly
    including files seen before.  The ledger ``loaded_log_files`` holds one row
    per file and state, so it grows with the number of files, not lines; the
    anti-join against it is a broadcast when its size is proven small.
    """
    for name in ("loaded_log_files", "staging_events", "quarantine_log_lines"):
        if not wh.exists(name):
            wh.create(wh.spec(name))
    ledger = wh.scan("loaded_log_files")
    done = ledger.where(F.col("state") == DONE).select("file").distinct()
    pending = ledger.where(F.col("state") == STARTED).select("file").distinct().join(done, "file", "left_anti")
    new = sized_equi_join(lines, done, ["file"], ["file"], row_bytes(PATH_BYTES), "left_anti")
    # Parsing takes longest, so its tasks get equal shares of the lines, however many files they come in.
    fresh = reliable_checkpoint(new.repartition("file", "line_no"))
    files = fresh.select("file").distinct()
    if files.isEmpty():
        return 0, 0
    unfinished = reliable_checkpoint(pending.join(files, "file", "left_semi"))  # before this load's own marks
    load_id = uuid.uuid4().hex[:12]
    marks = files.select("file", F.lit(STARTED).alias("state"), F.lit(load_id).alias("load_id"))
    wh.append("loaded_log_files", marks, check=False, materialize=False)

    parsed = js.parse_event_lines(fresh, paths)
    # Lines of a load that stopped half-way may already be stored: skip them.
    # Only the files of that load are looked up, so the usual case reads no
    # stored rows at all.
    if not unfinished.isEmpty():
        stored = (
            wh.scan("staging_events").select("file", "line_no")
            .unionByName(wh.scan("quarantine_log_lines").select("file", "line_no"))
            .join(unfinished, "file", "left_semi")
        )
        parsed = parsed.join(stored, ["file", "line_no"], "left_anti")
    parsed = reliable_checkpoint(parsed)
    result = _stage(wh, parsed, "staging_events", js.staged_events, "quarantine_log_lines", js.quarantined_lines, False)
    wh.append("loaded_log_files", marks.withColumn("state", F.lit(DONE)), check=False, materialize=False)
    return result


def staged_event_rows(wh: Warehouse) -> DataFrame:
    return wh.scan("staging_events").select(*STAGING_EVENTS.names)

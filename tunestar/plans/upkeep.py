"""Keep a stored star schema up to date as log files arrive.

A run stages the files it hasn't seen and adds what they bring, so that any
number of runs ends with the rows of one full load:

* ``songplays`` gets the pairs of newly staged plays and catalogue records, with
  ids that go on from the stored ones;
* ``users`` and ``time``, which hold distinct rows, get those they lack.

A run may stop anywhere.  The next one first completes what is staged but not
yet in the star.  Before facts are written, their first id is noted; if the
stored ids have passed it, the facts are in, and are not written again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.joins import row_bytes, sized_equi_join
from tunestar.plans import star
from tunestar.plans.etl import DONE, PATH_BYTES, STARTED, append_star_table, load_new_log_files, load_song_catalog
from tunestar.plans.warehouse import Warehouse
from tunestar.session import reliable_checkpoint
from tunestar.tables import SONGPLAYS

IN_STAR = "in_star"


@dataclass
class Added:
    """Rows that one run has added."""

    staged_events: int = 0
    rejected_lines: int = 0
    songplays: int = 0
    users: int = 0
    time: int = 0


def load_catalog(wh: Warehouse, song_files: DataFrame) -> None:
    """Stage the song catalogue and build ``songs`` and ``artists`` from it; do this once per warehouse."""
    load_song_catalog(wh, song_files)
    catalog = wh.scan("staging_songs")
    wh.append("songs", star.build_songs(catalog))
    wh.append("artists", star.build_artists(catalog))


def update_star(wh: Warehouse, lines: DataFrame, paths: dict[str, str]) -> Added:
    """Stage the files among ``lines`` that weren't loaded before, and add their rows to the star.

    ``lines`` is (file, line_no, line) with whole files.  Loading a file again
    adds nothing.
    """
    wh.create_all([wh.spec(n) for n in ("staging_events", "loaded_log_files", "star_updates", "songplays", "users", "time")])
    added = Added()
    _add_staged(wh, added)
    added.staged_events, added.rejected_lines = load_new_log_files(wh, lines, paths)
    _add_staged(wh, added)
    return added


def _add_staged(wh: Warehouse, added: Added) -> None:
    """Bring the events of all files that are staged, but not in the star yet, into the star."""
    ledger = wh.scan("loaded_log_files")
    in_star = ledger.where(F.col("state") == IN_STAR).select("file")
    files = reliable_checkpoint(ledger.where(F.col("state") == DONE).select("file").distinct().join(in_star, "file", "left_anti"))
    if files.isEmpty():
        return
    events = reliable_checkpoint(
        sized_equi_join(wh.scan("staging_events"), files, ["file"], ["file"], row_bytes(PATH_BYTES), "left_semi")
    )

    updates = wh.scan("star_updates")
    complete = updates.where(F.col("state") == DONE).select("load_id")
    stopped = updates.where(F.col("state") == STARTED).join(complete, "load_id", "left_anti").first()
    if stopped:
        load_id, first_id = stopped["load_id"], stopped["first_id"]
    else:
        load_id, first_id = uuid.uuid4().hex[:12], wh.next_id(SONGPLAYS)
        _note(wh, load_id, STARTED, first_id)
    if wh.next_id(SONGPLAYS) == first_id:
        append_star_table(wh, "songplays", events, wh.scan("staging_songs"))
    added.songplays += wh.next_id(SONGPLAYS) - first_id
    added.users += wh.append_missing("users", star.build_users(events))
    added.time += wh.append_missing("time", star.build_time(events))
    marks = files.select("file", F.lit(IN_STAR).alias("state"), F.lit(load_id).alias("load_id"))
    wh.append("loaded_log_files", marks, check=False, materialize=False)
    _note(wh, load_id, DONE, first_id)


def _note(wh: Warehouse, load_id: str, state: str, first_id: int) -> None:
    row = wh.spark.createDataFrame([(load_id, state, first_id)], wh.spec("star_updates").schema)
    wh.append("star_updates", row, check=False, materialize=False)


def load_by_folder(wh: Warehouse, lines: DataFrame, paths: dict[str, str], song_files: DataFrame) -> DataFrame:
    """Load the catalogue, then each folder of log files by a run of its own, in order of their names.

    Returns one row per folder: ``folder, staged_events, rejected_lines,
    songplays_added, users_added, time_added``.  A folder is one run, so their
    list is as long as this function's own loop.
    """
    load_catalog(wh, song_files)
    folder = F.expr("left(file, length(file) - length(substring_index(file, '/', -1)) - 1)")
    folders = sorted((r[0] for r in lines.select(folder).distinct().collect()), key=str.encode)
    rows = []
    for name in folders:
        new = update_star(wh, lines.where(folder == name), paths)
        rows.append((name, new.staged_events, new.rejected_lines, new.songplays, new.users, new.time))
    return wh.spark.createDataFrame(
        rows, "folder string, staged_events bigint, rejected_lines bigint, songplays_added bigint, users_added bigint, time_added bigint"
    )


def backfill(wh: Warehouse, late: DataFrame) -> int:
    """Append the facts that the staged events have with ``late``, newly delivered catalogue records.

    Stored facts aren't rewritten; returns the id from which the new ones count.
    A play that already has facts of earlier records gets those of the late ones too.
    """
    first = wh.next_id(SONGPLAYS)
    append_star_table(wh, "songplays", wh.scan("staging_events"), late)
    return first

"""Raw readers: writing the raw tables out as files and reading them back is exact."""

import os

from data_folders import data_dir
from tunestar import jobs
from tunestar.plans import etl
from tunestar.plans.warehouse import Warehouse
from tunestar.session import fresh_location
from tunestar.tables import STAGING_EVENTS

D = data_dir("sf0.01")


def _write_log_files(spark, root):
    rows = spark.read.parquet(f"{D}/log_files.parquet").orderBy("file", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r["file"], []).append(r["line"])
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return rows


def test_command_line_etl_and_report(spark, tmp_path, capsys):
    from tunestar.__main__ import main

    logs, songs = str(tmp_path / "logs"), str(tmp_path / "songs")
    _write_log_files(spark, logs)
    for r in spark.read.parquet(f"{D}/song_files.parquet").collect():
        path = os.path.join(songs, r["file"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    warehouse = fresh_location(spark, "command-line")
    assert main(["reset", "--warehouse", warehouse]) == 0
    assert main(["etl", "--warehouse", warehouse, "--logs", logs, "--songs", songs,
                 "--paths", f"{D}/log_paths.parquet"]) == 0
    again = Warehouse.open(spark, warehouse)
    counts = {r["table_name"]: r["row_count"] for r in jobs.run_etl(spark, D).collect()}
    assert again.row_count("staging_events") == counts["staging_events"]
    assert again.row_count("songplays") == counts["songplays"]
    assert main(["report", "top_songs", "--data", D, "--rows", "3"]) == 0
    assert "play_count" in capsys.readouterr().out

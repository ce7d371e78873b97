"""Command line: reset the warehouse, run the ETL from raw JSON, or run a report.

    python -m tunestar reset   --warehouse PATH
    python -m tunestar etl     --warehouse PATH --logs PATH --songs PATH [--paths TABLE] [--buckets N] [--restart | --strict]
    python -m tunestar report  NAME --data DIR [--rows N]

``etl`` reads every JSON file below ``--logs`` and ``--songs`` (nested folders
included); ``--paths`` names a Parquet table of (col_no, column_name,
json_path) mapping log keys to staging columns, by default each column's own
key.  ``--restart`` runs the restartable form, which resumes after a stop;
``--strict`` ends the run at the first step with bad input, with exit code 1.
``report`` runs one of the jobs of :mod:`tunestar.jobs` over a folder of
Parquet tables and shows its first rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tunestar import jobs
from tunestar.plans import etl
from tunestar.plans.warehouse import Warehouse
from tunestar.session import configure
from tunestar.sources.json_staging import default_paths, paths_from_table
from tunestar.sources.raw import read_log_files, read_song_files


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tunestar")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("reset", help="drop and re-create the seven tables, empty")
    r.add_argument("--warehouse", required=True)
    e = sub.add_parser("etl", help="load raw JSON into staging and build the star schema")
    e.add_argument("--warehouse", required=True)
    e.add_argument("--logs", required=True)
    e.add_argument("--songs", required=True)
    e.add_argument("--paths")
    e.add_argument("--buckets", type=int)
    mode = e.add_mutually_exclusive_group()
    mode.add_argument("--restart", action="store_true")
    mode.add_argument("--strict", action="store_true")
    q = sub.add_parser("report", help="run one report over a folder of Parquet tables")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName("tunestar").config("spark.ui.enabled", "false")
    spark = configure(builder).getOrCreate()
    if args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or not callable(job):
            print(f"no report named {args.name}", file=sys.stderr)
            return 2
        job(spark, args.data).show(args.rows, truncate=False)
        return 0
    wh = Warehouse.open(spark, args.warehouse, buckets=getattr(args, "buckets", None))
    if args.command == "reset":
        etl.reset_schema(wh)
        return 0
    paths = paths_from_table(spark.read.parquet(args.paths)) if args.paths else default_paths()
    lines, songs = read_log_files(spark, args.logs), read_song_files(spark, args.songs)
    if args.strict:
        steps = etl.strict_etl(wh, lines, paths, songs)
        steps.orderBy("step").show(truncate=False)
        return int(not steps.where("status = 'failed'").isEmpty())
    counts = etl.restart_etl(wh, lines, paths, songs) if args.restart else etl.run_etl(wh, lines, paths, songs)
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

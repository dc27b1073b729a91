"""Command line: run the whole ETL, or apply batches incrementally.

    python -m orderlake run INPUT_ROOT OUTPUT_ROOT [--database NAME]
        [--csv [--file SOURCE=FILE ...] [--time-layout LAYOUT]]
    python -m orderlake incremental STATE_ROOT BATCH_ROOT [BATCH_ROOT ...]

Both print the row count of every published table. With ``--csv`` the sources
are CSV exports, by default ``<source>.csv``. The Spark session comes
from the environment (``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderlake.config import tune_session
from orderlake.plans import incremental, pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="run the whole ETL")
    run.add_argument("input_root")
    run.add_argument("output_root")
    run.add_argument("--database", default=None)
    run.add_argument("--csv", action="store_true", help="read CSV exports")
    run.add_argument("--file", action="append", default=[], metavar="SOURCE=FILE", help="file name of a CSV source")
    run.add_argument("--time-layout", default=None, help="layout of the times in CSV exports, such as dd/MM/yyyy HH:mm")
    run.add_argument("--large-scale", action="store_true", help="apply the settings for very large runs")
    inc = commands.add_parser("incremental", help="apply batches not yet applied")
    inc.add_argument("state_root")
    inc.add_argument("batch_roots", nargs="+")
    inc.add_argument("--large-scale", action="store_true", help="apply the settings for very large runs")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlake-{args.command}").getOrCreate()
    tune_session(spark, large_scale=args.large_scale)
    if args.command == "run" and args.csv:
        names = dict(pair.split("=", 1) for pair in args.file)
        counts = pipeline.run_csv_etl(spark, args.input_root, args.output_root, names, args.database, args.time_layout)
    elif args.command == "run":
        counts = pipeline.run_etl(spark, args.input_root, args.output_root, args.database)
    else:
        counts = incremental.apply_batches(spark, args.batch_roots, args.state_root)
    counts.show(truncate=False)


if __name__ == "__main__":
    main()

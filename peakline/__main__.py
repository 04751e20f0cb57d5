"""Run one job of the catalog and write its result.

    python -m peakline JOB DATA_FOLDER OUTPUT [--format parquet|csv|json] [--mode error|overwrite]
    python -m peakline --list

``DATA_FOLDER`` holds the input tables (``quotes.parquet``,
``holdings.parquet``, ...). The job's rows are written to ``OUTPUT``; by
default the write fails if ``OUTPUT`` exists. Under ``spark-submit`` the
session comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from peakline import catalog


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m peakline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="error", choices=["error", "overwrite"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip()}")
        return 0
    if not (args.job and args.data_folder and args.output):
        parser.error("JOB, DATA_FOLDER and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"peakline-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_folder)
    writer = result.write.mode("errorifexists" if args.mode == "error" else "overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Start one of the streaming jobs and keep it running.

    python -m peakline.streaming current_quotes QUOTES_DIR TABLE CHECKPOINT
    python -m peakline.streaming monthly_series QUOTES_DIR OUT_DIR CHECKPOINT
    python -m peakline.streaming ingest PRICE_FILES_DIR PRICE_LINES_DIR OUT_DIR CHECKPOINT

Input folders receive new Parquet files; the job adds each batch to its tables
and resumes from CHECKPOINT after a stop. ``--available-now`` processes what is
there and stops. Read the tables with the functions of
``peakline.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from peakline.streaming import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m peakline.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["current_quotes", "monthly_series", "ingest"])
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--max-files", type=int, default=None)
    args = parser.parse_args(argv)
    needed = {"current_quotes": 3, "monthly_series": 3, "ingest": 4}[args.job]
    if len(args.paths) != needed:
        parser.error(f"{args.job} takes {needed} paths")
    spark = SparkSession.builder.appName(f"peakline-stream-{args.job}").getOrCreate()
    options = {"available_now": args.available_now, "max_files": args.max_files}
    if args.job == "current_quotes":
        source, table, checkpoint = args.paths
        query = jobs.start_current_quotes(spark, source, table, checkpoint, **options)
    elif args.job == "monthly_series":
        source, out, checkpoint = args.paths
        query = jobs.start_monthly_series(spark, source, f"{out}/daily", f"{out}/series", checkpoint, **options)
    else:
        files, lines, out, checkpoint = args.paths
        query = jobs.start_ingest(spark, files, lines, out, checkpoint, **options)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

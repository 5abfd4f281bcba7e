"""Run one starmart job from the command line.

    python -m starmart JOB SOURCE_DIR [--out PATH] [--rows N]
    spark-submit --py-files starmart.zip starmart/__main__.py JOB SOURCE_DIR --out PATH

SOURCE_DIR holds the input tables as Parquet.
Without --out the first rows of the result are shown; with --out the result
is written as Parquet to a new folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart.plans import closing, customer_history, jobs, sales_history
from starmart.streaming import alerts, extraction_days, sales_stream

# Jobs that keep tables of their own from export to export.
LASTING_JOBS = {job.__name__: job for job in (
    sales_stream.sales_stream_load, sales_stream.stream_daily_sales, extraction_days.stream_extraction_days,
    alerts.stream_price_alerts, alerts.stream_quiet_customers, customer_history.customer_history,
    sales_history.sales_history_compaction, closing.month_end_close)}


def available_jobs() -> dict:
    """Job name to function of (spark, source_dir)."""
    found = {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if fn.__module__ == jobs.__name__ and not name.startswith("_")
             and name not in ("built_star", "forget_star")
             and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}
    found.update(LASTING_JOBS)
    return found


def main(argv=None) -> int:
    """Parse the command line, run the job, and show or write its result."""
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = known[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Rows per day of extraction, while the exports are still arriving.

A day is closed once a row has come that was extracted more than 24 hours after the
day's end.  Rows of a closed day are late: they still count, and are reported apart, so
that a day that swells after it was thought complete shows.

Each micro-batch adds its rows to the totals so far and commits the result under the
batch's own name.  The totals have one row per day and are all that is remembered; a
batch that is repeated after a stop finds its commit and adds nothing.  Whether a day
is closed is judged by earlier batches, so the order of rows within one is irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import utc_date
from starmart.plans import cleaning
from starmart.sources import commits
from starmart.sources.raw import table_path
from starmart.sources.workspace import input_version, job_folder, new_run_id
from starmart.streaming.sales_stream import line_stream

TOTALS = "extraction_days"
TOTALS_SCHEMA = "extracted_on date, row_count long, bad_rows long, late_rows long, newest timestamp"
# Days after the start of a day when a row closes it: the day itself and 24 hours.
CLOSED_AFTER_DAYS = 2


def extraction_days(spark: SparkSession, base: str) -> DataFrame:
    """The totals under ``base``, with the newest extraction of each day."""
    try:
        _, segments = commits.latest_segments(spark, base)
    except FileNotFoundError:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(*(s.path for s in segments))


def add_rows(spark: SparkSession, base: str, run_id: str, rows: DataFrame) -> None:
    """Add export rows to the totals under ``base``, once per ``run_id``.  Later ids sort higher."""
    if commits.is_committed(spark, base, run_id):
        return
    before = extraction_days(spark, base)
    newest = before.agg(F.max("newest")).first()[0]
    assessed = cleaning.assess_lines(rows.withColumn("extracted_on", utc_date("extracted_at")))
    days = assessed.groupBy("extracted_on").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("reason").isNotNull()).alias("bad_rows"),
        F.max("extracted_at").alias("newest"))
    end = F.unix_date("extracted_on") + CLOSED_AFTER_DAYS
    closed = F.unix_micros(F.lit(newest).cast("timestamp")) > end.cast("long") * 86_400_000_000
    late = F.when(closed, F.col("row_count")).otherwise(0).alias("late_rows")
    both = before.unionByName(days.select("*", late))
    path = f"{base}/runs/{run_id}-{new_run_id()}"
    counts = [F.sum(c).alias(c) for c in ("row_count", "bad_rows", "late_rows")]
    both.groupBy("extracted_on").agg(*counts, F.max("newest").alias("newest")).coalesce(1).write.parquet(path)
    commits.commit(spark, base, run_id, [commits.Segment(TOTALS, path, None)])


def watch_extractions(spark: SparkSession, path: str, base: str, place: int = 0, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start the stream over the export files in ``path``, or resume it after a stop.

    Streams that feed the same totals one after the other get ascending places.  With
    ``available_now`` it ends when everything present is counted.
    """
    query = (line_stream(spark, [path], max_files_per_trigger).writeStream
             .foreachBatch(lambda rows, batch: add_rows(spark, base, f"{place:04d}-{batch:012d}", rows))
             .option("checkpointLocation", f"{base}/_checkpoint-{place:04d}"))
    started = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        started.awaitTermination()
    return started


def stream_extraction_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export, then the delta export: rows, faulty rows and late rows per day."""
    paths = [table_path(source_dir, name) for name in ("sales_export", "sales_delta")]
    base = job_folder(spark, "extraction_days", source_dir, input_version(spark, *paths))
    for place, path in enumerate(paths):
        watch_extractions(spark, path, base, place)
    return extraction_days(spark, base).drop("newest")


# ---------------------------------------------------------------------------
# The same in SQL (DuckDB dialect).

STREAM_EXTRACTION_DAYS_SQL = f"""WITH rows AS (
  SELECT *, false AS late FROM sales_export
  UNION ALL
  SELECT *, date_trunc('day', extracted_at) + INTERVAL {CLOSED_AFTER_DAYS} DAY < (SELECT max(extracted_at) FROM sales_export)
  FROM sales_delta),
trimmed AS (SELECT *, trim(order_date, {cleaning.sql_whitespace()}) AS day FROM rows)
SELECT CAST(extracted_at AS DATE) AS extracted_on, count(*) AS row_count,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(day, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                              AND try_strptime(day, '%m/%d/%Y') IS NOT NULL
                              AND quantity > 0 AND net_price > 0 AND NOT isnan(net_price), false)) AS bad_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM trimmed GROUP BY 1"""

"""The sales-line stream: exact-repeat removal across the whole stream,
cleaning, an append-only table of clean lines, a quarantine, and daily totals.

How repeats are found.  Within a micro-batch, rows equal in the 18 business columns
keep the smallest line number.  Beside the lines, every batch commits the digests of
the rows it saw first, and later batches leave out rows whose digest is known.  A repeat
may come at any time, so digests are kept forever: 16 bytes per distinct business
line in files, and nothing in the memory of the executors between batches.

Exactly-once output.  Each micro-batch writes its clean lines, quarantined
lines and per-day partial totals into folders of its own, then records the
batch in a commit log.  A batch replayed after a failure finds its commit
and writes nothing, so output rows are never lost or repeated; a partially
written attempt is never committed and therefore never read.  Daily totals
are the sum of the committed per-batch partials, so late lines simply add to
the day they belong to.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_SUM, to_money
from starmart.operators.dedup import gather_first_of_equal_rows, row_digest
from starmart.plans import cleaning
from starmart.sources import commits
from starmart.sources.raw import table_path
from starmart.sources.schemas import BUSINESS_COLUMNS, SALES_CLEAN, SALES_EXPORT
from starmart.sources.workspace import input_version, job_folder

LINES, SEEN, QUARANTINE, DAILY, CUSTOMER_DAYS = "lines", "seen_rows", "quarantine", "daily", "customer_days"
SEEN_SCHEMA = "digest struct<a: bigint, b: bigint>"
QUARANTINE_SCHEMA = "line_no bigint, reason string"
DAILY_SCHEMA = "order_date date, lines bigint, sales decimal(28,2)"
CUSTOMER_DAYS_SCHEMA = "customer_key bigint, order_date date, sales decimal(28,2)"


def file_pattern(path: str) -> str:
    """A glob for a location: patterns stay as given; a plain path becomes a
    glob matching exactly it (file streams take a glob or a folder, not a
    single file path)."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def line_stream(spark: SparkSession, paths: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of export rows from the given locations (declared schema).

    A location is a Parquet file, a folder of Parquet files, or a glob such
    as ``landing/*`` for a landing folder that receives new sub-folders."""
    reader = spark.readStream.schema(SALES_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    streams = [reader.parquet(file_pattern(p)) for p in paths]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def first_sightings(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """The first of each distinct business line in ``rows`` that no committed batch has
    seen, with its ``digest``."""
    firsts = gather_first_of_equal_rows(rows, BUSINESS_COLUMNS, "line_no").withColumn("digest", row_digest(BUSINESS_COLUMNS))
    seen = commits.segments_of(spark, base, SEEN)
    return firsts.join(spark.read.schema(SEEN_SCHEMA).parquet(*seen), "digest", "left_anti") if seen else firsts


def _process_batch(spark: SparkSession, base: str, rows: DataFrame, batch_id: int) -> None:
    run_id = f"batch-{batch_id:012d}"
    if commits.is_committed(spark, base, run_id):
        return
    assessed = cleaning.assess_lines(first_sightings(spark, base, rows)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = f"{base}/batches/{run_id}-{uuid.uuid4().hex[:8]}"
        clean = cleaning.finish_clean(assessed)
        clean.write.mode("errorifexists").parquet(f"{folder}/{LINES}")
        assessed.select("digest").write.mode("errorifexists").parquet(f"{folder}/{SEEN}")
        (assessed.filter(F.col("reason").isNotNull()).select("line_no", "reason")
         .write.mode("errorifexists").parquet(f"{folder}/{QUARANTINE}"))
        (clean.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum(to_money("quantity", "net_price")).cast(MONEY_SUM).alias("sales"))
         .write.mode("errorifexists").parquet(f"{folder}/{DAILY}"))
        (clean.groupBy("customer_key", "order_date")
         .agg(F.sum(to_money("quantity", "net_price")).cast(MONEY_SUM).alias("sales"))
         .write.mode("errorifexists").parquet(f"{folder}/{CUSTOMER_DAYS}"))
        commits.commit(spark, base, run_id,
                       [commits.Segment(t, f"{folder}/{t}", None) for t in (LINES, SEEN, QUARANTINE, DAILY, CUSTOMER_DAYS)])
    finally:
        assessed.unpersist()


def run_sales_stream(spark: SparkSession, paths: list[str], base: str,
                     checkpoint: str | None = None, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Start (or resume from its checkpoint) the stream over ``paths``.

    With ``available_now`` the query processes everything present and stops;
    otherwise the running query is returned.  ``max_files_per_trigger``
    bounds each micro-batch when a landing folder holds many files.
    """
    query = (line_stream(spark, paths, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: _process_batch(spark, base, df, batch_id))
             .option("checkpointLocation", checkpoint or f"{base}/_checkpoint"))
    if available_now:
        query = query.trigger(availableNow=True)
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def stream_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A committed output table of the stream (union of committed batches)."""
    schema = {LINES: SALES_CLEAN, QUARANTINE: QUARANTINE_SCHEMA, DAILY: DAILY_SCHEMA,
              CUSTOMER_DAYS: CUSTOMER_DAYS_SCHEMA}[table]
    paths = commits.segments_of(spark, base, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Daily lines and sales over every committed batch."""
    return (stream_table(spark, base, DAILY).groupBy("order_date")
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("sales").cast(MONEY_SUM).alias("sales")))


def stream_exports(spark: SparkSession, source_dir: str) -> str:
    """Stream both exports into a folder of their own: replaced files are another input."""
    paths = [table_path(source_dir, "sales_export"), table_path(source_dir, "sales_delta")]
    base = job_folder(spark, "sales_stream", source_dir, input_version(spark, *paths))
    run_sales_stream(spark, paths, base)
    return base


def sales_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export then the delta export; the clean lines written."""
    return stream_table(spark, stream_exports(spark, source_dir), LINES)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export then the delta export; daily totals of clean lines."""
    return daily_sales(spark, stream_exports(spark, source_dir))


# ---------------------------------------------------------------------------
# The stream's final result stated in SQL (DuckDB dialect): it equals batch
# cleaning of the two exports taken together in line order.

def stream_sql(select: str) -> str:
    """A query over ``sales_clean``: the clean lines of both exports."""
    from starmart.plans.cleaning import sales_clean_ctes
    both = "(SELECT * FROM sales_export UNION ALL SELECT * FROM sales_delta)"
    return f"WITH {sales_clean_ctes(both)}\n{select}"


STREAM_CLEAN_LINES_SQL = stream_sql("SELECT * FROM sales_clean")

STREAM_DAILY_SALES_SQL = stream_sql("""SELECT order_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS sales
FROM sales_clean GROUP BY 1""")

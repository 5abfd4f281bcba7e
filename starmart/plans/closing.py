"""Sales booked by month, where a closed month never changes.

A month closes on the 6th of the next one.  A line that is extracted later is booked in
the earliest month that was still open then.  Each export is booked once: the digests
of its rows are kept beside the books, so rows that are sent again change nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import utc_date
from starmart.functions.money import MONEY_SUM, to_money
from starmart.operators.dedup import row_digest
from starmart.plans import cleaning
from starmart.plans.sales_history import first_extractions
from starmart.sources import commits
from starmart.sources.raw import read_sales_export, table_path
from starmart.sources.schemas import BUSINESS_COLUMNS
from starmart.sources.workspace import input_version, job_folder, new_run_id

SEEN, BOOKS = "seen_rows", "books"
# Day of the next month on which a month closes, at midnight UTC.
CLOSING_DAY = 6


def booked_month(closing_day: int) -> Column:
    """The month in which a line counts.  Going back as many days as months stay open
    leads from any time to the earliest month that is open at that time."""
    earliest_open = F.date_sub(utc_date("extracted_at"), closing_day - 1)
    return F.date_format(F.greatest(F.trunc("order_date", "month"), F.trunc(earliest_open, "month")), "yyyy-MM")


def book_export(spark: SparkSession, base: str, export: DataFrame, closing_day: int = CLOSING_DAY) -> bool:
    """Book the new lines of an export in the books under ``base``, or begin these.
    Returns False, and writes nothing, if every row was booked before."""
    try:
        _, segments = commits.latest_segments(spark, base)
    except FileNotFoundError:
        segments = []
    rows = first_extractions(export).withColumn("digest", row_digest(BUSINESS_COLUMNS))
    if segments:
        seen = spark.read.parquet(*(s.path for s in segments if s.table_name == SEEN))
        rows = rows.join(seen, "digest", "left_anti")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if segments and rows.isEmpty():
            return False
        run_id = new_run_id()
        new = {table: f"{base}/runs/{run_id}/{table}" for table in (SEEN, BOOKS)}
        rows.select("digest").write.parquet(new[SEEN])
        lines = cleaning.finish_clean(cleaning.assess_lines(rows), "extracted_at")
        months = booked_month(closing_day).alias("booked_month"), F.date_format("order_date", "yyyy-MM").alias("order_month")
        lines.groupBy(*months).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(to_money("quantity", "net_price")).cast(MONEY_SUM).alias("sales")
        ).write.parquet(new[BOOKS])
        commits.commit(spark, base, run_id, segments + [commits.Segment(table, path, None) for table, path in new.items()])
        return True
    finally:
        rows.unpersist()


def read_books(spark: SparkSession, base: str) -> DataFrame:
    """Lines and sales per month of booking and of order, over all exports booked."""
    _, segments = commits.latest_segments(spark, base)
    booked = spark.read.parquet(*(s.path for s in segments if s.table_name == BOOKS))
    return booked.groupBy("booked_month", "order_month").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("sales").cast(MONEY_SUM).alias("sales"))


def month_end_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Book the sales export, then the next export onto the written result."""
    paths = [table_path(source_dir, name) for name in ("sales_export", "sales_delta")]
    base = job_folder(spark, "month_end_close", source_dir, input_version(spark, *paths))
    for path in paths:
        book_export(spark, base, read_sales_export(spark, path))
    return read_books(spark, base)


# ---------------------------------------------------------------------------
# The same in SQL (DuckDB dialect), for both exports at once.

MONTH_END_CLOSE_SQL = f"""WITH {cleaning.sales_clean_ctes("(SELECT * FROM sales_export UNION ALL SELECT * FROM sales_delta)")},
extractions AS (SELECT line_no, extracted_at FROM sales_export UNION ALL SELECT line_no, extracted_at FROM sales_delta),
dated AS (
  SELECT *, date_trunc('month', order_date) AS own, date_trunc('month', extracted_at) AS now,
         CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2)) AS amount
  FROM sales_clean JOIN extractions USING (line_no)),
open AS (
  SELECT *, CASE WHEN day(extracted_at) < {CLOSING_DAY} THEN now - INTERVAL 1 MONTH ELSE now END AS earliest FROM dated)
SELECT strftime(CASE WHEN extracted_at < own + INTERVAL 1 MONTH + INTERVAL {CLOSING_DAY - 1} DAY THEN own ELSE earliest END,
                '%Y-%m') AS booked_month,
       strftime(own, '%Y-%m') AS order_month, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS sales
FROM open GROUP BY ALL"""

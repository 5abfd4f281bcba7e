"""Alerts on the sales stream: lines above list price, and customers who went quiet.

Whether an alert holds can change for months: a late line ends a silence, a late price
entry justifies a price.  So streams only add what arrives to committed tables, and the
alerts are worked out from these.  They are the same in whatever order rows arrive, and
a stop can neither lose nor repeat one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.functions.money import MONEY_SUM
from starmart.operators.joins import with_single_row
from starmart.plans.pricing import price_periods
from starmart.sources import commits
from starmart.sources.raw import table_path
from starmart.sources.schemas import PRICE_LIST
from starmart.sources.workspace import input_version, job_folder, new_run_id
from starmart.streaming.sales_stream import (
    CUSTOMER_DAYS, LINES, file_pattern, stream_exports, stream_sql, stream_table,
)

PRICES = "price_entries"
SILENCE_DAYS = 180


def stream_prices(spark: SparkSession, path: str, base: str, available_now: bool = True):
    """Start the stream of price entries in ``path``, or resume it after a stop."""
    def add(entries: DataFrame, batch: int) -> None:
        run_id = f"batch-{batch:012d}"
        if not commits.is_committed(spark, base, run_id):
            folder = f"{base}/batches/{run_id}-{new_run_id()}"
            entries.write.parquet(folder)
            commits.commit(spark, base, run_id, [commits.Segment(PRICES, folder, None)])

    query = (spark.readStream.schema(PRICE_LIST).parquet(file_pattern(path)).writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{base}/_checkpoint"))
    started = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        started.awaitTermination()
    return started


def price_entries(spark: SparkSession, base: str) -> DataFrame:
    """The price entries that have arrived so far."""
    paths = commits.segments_of(spark, base, PRICES)
    return spark.read.schema(PRICE_LIST).parquet(*paths) if paths else spark.createDataFrame([], PRICE_LIST)


def price_alerts(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines sold above the list price of their day, or without one.

    Lines alike in product, day and price get the same answer, so one of each looks the
    price up, and a bestseller's lines don't gather at its price.
    """
    alike = ["product_key", "order_date", "net_price"]
    day, periods = date_key("order_date"), price_periods(prices)
    valid = ((F.col("product_key") == F.col("ProductKey")) & (day >= F.col("first_day"))
             & (F.col("end_day").isNull() | (day < F.col("end_day"))))
    wrong = lines.select(*alike).distinct().join(periods, valid, "left").where("list_price IS NULL OR net_price > list_price")
    return lines.select("line_no", *alike).join(wrong.select(*alike, "list_price"), alike).select(
        "line_no", "list_price", (F.col("net_price") / F.col("list_price") - 1).alias("excess"))


def quiet_customers(days: DataFrame, silence_days: int = SILENCE_DAYS) -> DataFrame:
    """Every time that a customer has not ordered for more than ``silence_days``.

    ``days`` has sales per customer and order date, in parts that add up.  A customer
    who has not come back is compared with the latest order date of all, so silence is
    noticed although nothing arrives.  A window holds one customer's order dates, which
    the calendar bounds.
    """
    per_day = days.groupBy("customer_key", "order_date").agg(F.sum("sales").alias("sales"))
    by_date = Window.partitionBy("customer_key").orderBy("order_date")
    dated = per_day.select("customer_key", "order_date", F.lead("order_date").over(by_date).alias("next_order"),
                           F.sum("sales").over(by_date).cast(MONEY_SUM).alias("spend"))
    silence = F.date_diff(F.coalesce("next_order", "today"), "order_date") > silence_days
    return with_single_row(dated, days.agg(F.max("order_date").alias("today"))).where(silence).select(
        F.col("customer_key").alias("CustomerKey"), F.col("order_date").alias("last_order"), "next_order", "spend")


def stream_price_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sales lines and price entries: lines above list price or without one."""
    path = table_path(source_dir, "price_list")
    base = job_folder(spark, "price_stream", source_dir, input_version(spark, path))
    stream_prices(spark, path, base)
    return price_alerts(stream_table(spark, stream_exports(spark, source_dir), LINES), price_entries(spark, base))


def stream_quiet_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales lines: customers who did not order for half a year."""
    return quiet_customers(stream_table(spark, stream_exports(spark, source_dir), CUSTOMER_DAYS))


# ---------------------------------------------------------------------------
# The same in SQL (DuckDB dialect), over whole tables.

STREAM_PRICE_ALERTS_SQL = stream_sql(""", priced AS (
  SELECT line_no, net_price, (SELECT arg_max(p.list_price, (p.valid_from, p.price_no)) FROM price_list p
                              WHERE p.product_key = s.product_key AND p.list_price > 0 AND NOT isnan(p.list_price)
                                AND p.valid_from <= s.order_date) AS list_price
  FROM sales_clean s)
SELECT line_no, list_price, net_price / list_price - 1 AS excess FROM priced
WHERE list_price IS NULL OR net_price > list_price""")

STREAM_QUIET_CUSTOMERS_SQL = stream_sql(f""", days AS (
  SELECT customer_key, order_date, sum(CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2))) AS sales
  FROM sales_clean GROUP BY ALL),
dated AS (
  SELECT *, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS next_order,
         sum(sales) OVER (PARTITION BY customer_key ORDER BY order_date) AS spend
  FROM days)
SELECT customer_key AS CustomerKey, order_date AS last_order, next_order, CAST(spend AS DECIMAL(28,2)) AS spend FROM dated
WHERE coalesce(next_order, (SELECT max(order_date) FROM days)) - order_date > {SILENCE_DAYS}""")

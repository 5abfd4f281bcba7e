"""Every customer's attributes over time, kept up to date export by export.

``dim_customer`` knows only what a customer was at first.  The history has one
row per version instead: a run of order dates on which the customer's attributes
stay the same.  Joined on the order date, it counts sales where and as what the
customer was when buying.

Beside the history, each load writes two small tables: the digests of its rows,
by which later loads know repeats, and one row per customer and order date.  From
these the versions of customers with new lines are derived again, since a late
line can change earlier versions.  The versions of all others are taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_SUM, to_money
from starmart.operators.dedup import gather_first_of_equal_rows, row_digest
from starmart.plans import cleaning
from starmart.sources import commits
from starmart.sources.raw import read_sales_export, table_path
from starmart.sources.schemas import BUSINESS_COLUMNS
from starmart.sources.workspace import input_version, job_folder, new_run_id

SEEN, DAYS, HISTORY = "seen_rows", "customer_days", "customer_history"
ATTRIBUTES = {"CustomerCode": "customer_code", "Name": "name", "Education": "education", "Occupation": "occupation",
              "Continent": "continent", "City": "city", "State": "state", "CountryRegion": "country_region"}


def per_day(rows: DataFrame) -> DataFrame:
    """One row per customer and order date, with the attributes of the first line."""
    return rows.groupBy("CustomerKey", "order_date").agg(
        F.min_by("attributes", "place").alias("attributes"), F.min("place").alias("place"),
        F.sum("lines").cast("long").alias("lines"), F.sum("sales").cast(MONEY_SUM).alias("sales"))


def versions(days: DataFrame) -> DataFrame:
    """The history of the customers in ``days`` (see ``per_day``).

    A window holds one customer's order dates, so the calendar bounds it however
    many lines the customer has.
    """
    by_date = Window.partitionBy("CustomerKey").orderBy("order_date")
    changed = ~F.lag("attributes").over(by_date).eqNullSafe(F.col("attributes"))
    numbered = days.withColumn("_changed", changed.cast("int")).withColumn(
        "version", F.sum("_changed").over(by_date).cast("int"))
    runs = numbered.groupBy("CustomerKey", "version").agg(
        F.first("attributes").alias("attributes"), F.min("order_date").alias("valid_from"),
        F.sum("lines").cast("long").alias("lines"), F.sum("sales").cast(MONEY_SUM).alias("sales"))
    following = F.lead("valid_from").over(Window.partitionBy("CustomerKey").orderBy("version"))
    return runs.select("CustomerKey", "version", "attributes.*", "valid_from",
                       F.date_sub(following, 1).alias("valid_to"), "lines", "sales")


def merge_export(spark: SparkSession, base: str, export: DataFrame) -> bool:
    """Merge an export into the history under ``base``, or begin it.

    Returns False, and writes nothing, if every row was merged before.
    """
    try:
        _, segments = commits.latest_segments(spark, base)
    except FileNotFoundError:
        segments = []
    written = {table: [s.path for s in segments if s.table_name == table] for table in (SEEN, DAYS, HISTORY)}
    rows = gather_first_of_equal_rows(export, BUSINESS_COLUMNS, "line_no").withColumn("digest", row_digest(BUSINESS_COLUMNS))
    if segments:
        rows = rows.join(spark.read.parquet(*written[SEEN]), "digest", "left_anti")
    rows = rows.persist()
    try:
        if segments and rows.isEmpty():
            return False
        run_id = new_run_id()
        new = {table: f"{base}/runs/{run_id}/{table}" for table in written}
        rows.select("digest").write.parquet(new[SEEN])
        lines = cleaning.finish_clean(cleaning.assess_lines(rows)).select(
            F.col("customer_key").alias("CustomerKey"), "order_date",
            F.struct(F.lit(len(written[SEEN])).alias("load"), "line_no").alias("place"),
            F.struct(*(F.col(c).alias(name) for name, c in ATTRIBUTES.items())).alias("attributes"),
            F.lit(1).alias("lines"), to_money("quantity", "net_price").alias("sales"))
        per_day(lines).write.parquet(new[DAYS])
    finally:
        rows.unpersist()
    touched = spark.read.parquet(new[DAYS]).select("CustomerKey").distinct()
    days = spark.read.parquet(*written[DAYS], new[DAYS]).join(touched, "CustomerKey", "left_semi")
    history = versions(per_day(days))
    if segments:
        history = history.unionByName(spark.read.parquet(*written[HISTORY]).join(touched, "CustomerKey", "left_anti"))
    history.write.parquet(new[HISTORY])
    kept = [s for s in segments if s.table_name != HISTORY]
    commits.commit(spark, base, run_id, kept + [commits.Segment(table, path, None) for table, path in new.items()])
    return True


def read_history(spark: SparkSession, base: str) -> DataFrame:
    """The history after the newest merge."""
    _, segments = commits.latest_segments(spark, base)
    return spark.read.parquet(*(s.path for s in segments if s.table_name == HISTORY))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of the sales export, merge the next export, and return it."""
    exports = [table_path(source_dir, name) for name in ("sales_export", "sales_delta")]
    base = job_folder(spark, "customer_history", source_dir, input_version(spark, *exports))
    for path in exports:
        merge_export(spark, base, read_sales_export(spark, path))
    return read_history(spark, base)


# ---------------------------------------------------------------------------
# The history stated in SQL (DuckDB dialect), built at once from both exports.

CUSTOMER_HISTORY_SQL = f"""WITH {cleaning.sales_clean_ctes("(SELECT * FROM sales_export UNION ALL SELECT * FROM sales_delta)")},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key, order_date ORDER BY line_no) AS place,
         CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2)) AS amount
  FROM sales_clean),
days AS (
  SELECT customer_key, order_date, count(*) AS lines, sum(amount) AS sales,
         first({{{", ".join(f"'{name}': {c}" for name, c in ATTRIBUTES.items())}}}) FILTER (WHERE place = 1) AS attributes
  FROM placed GROUP BY ALL),
marked AS (
  SELECT *, lag(attributes) OVER (PARTITION BY customer_key ORDER BY order_date) IS DISTINCT FROM attributes AS changed
  FROM days),
numbered AS (
  SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY customer_key ORDER BY order_date) AS version FROM marked),
runs AS (
  SELECT customer_key, version, first(attributes) AS attributes, min(order_date) AS valid_from,
         sum(lines) AS lines, sum(sales) AS sales
  FROM numbered GROUP BY customer_key, version)
SELECT customer_key AS CustomerKey, CAST(version AS INTEGER) AS version,
       {", ".join(f"attributes.{name} AS {name}" for name in ATTRIBUTES)}, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY customer_key ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
       CAST(lines AS BIGINT) AS lines, CAST(sales AS DECIMAL(28,2)) AS sales
FROM runs"""

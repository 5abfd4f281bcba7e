"""Incremental load: merge the next export into a written star.

A delta row is *loaded* when its 18 business columns (untrimmed, nulls equal)
equal a line already ingested, a *repeat* when they equal an earlier delta
row, *rejected* when it fails a cleaning rule, and *new* otherwise.  New rows
become fact lines whose keys continue after the largest existing key, in
delta line order.  Existing rows never change: products and customers not
yet known are appended with the attributes of their first new line, the
calendar is rebuilt over all lines, and the merged star is validated before
anything is written.

The merge writes only the new parts (new fact lines, new dimension members,
the calendar, newly ingested business rows) and commits a run that lists
them beside the earlier segments.  Of the history, a merge reads the ingested
business rows and moves only their digests; nothing of it is written again.  Re-running a merge with the same delta finds
every row already ingested and commits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dedup import mark_first_of_equal_rows, row_digest
from starmart.plans import cleaning
from starmart.plans.model import (
    Star, build_dim_customer, build_dim_product, build_fact_sales, calendar_from_bounds, conform,
)
from starmart.plans.pipeline import INGESTED, INGESTED_SCHEMA, committed_segments, load_star, write_run
from starmart.plans.quality import validate
from starmart.sources import commits
from starmart.sources.raw import read_sales_export
from starmart.sources.schemas import BUSINESS_COLUMNS, STAR_TABLES
from starmart.sources.star_files import read_csv_table, read_star_tables
from starmart.sources.workspace import new_run_id
from starmart.operators.joins import with_single_row

STATUSES = ["loaded", "repeat", "rejected", "new"]


def raw_business_columns():
    """The business columns as received (classification trims a working copy)."""
    return [F.col(f"_raw_{c}").alias(c) for c in BUSINESS_COLUMNS]


def classify_delta(ingested: DataFrame, delta: DataFrame) -> DataFrame:
    """Every delta row with its ``status`` and cleaning assessment (trimmed
    values, plus the untrimmed business columns as ``_raw_<name>``).

    ``ingested`` holds each business row already loaded once.  Known rows are
    found by row digest, so only 16 bytes of each earlier row are moved.
    """
    known = ingested.select(row_digest(BUSINESS_COLUMNS).alias("_digest"), F.lit(True).alias("_known"))
    marked = mark_first_of_equal_rows(delta.select("line_no", *BUSINESS_COLUMNS), BUSINESS_COLUMNS,
                                      "line_no", "_first")
    flagged = marked.withColumn("_digest", row_digest(BUSINESS_COLUMNS)).join(known, "_digest", "left").select(
        *marked.columns, "_known", *[F.col(c).alias(f"_raw_{c}") for c in BUSINESS_COLUMNS])
    assessed = cleaning.assess_lines(flagged)
    status = (F.when(F.col("_known"), "loaded")
              .when(F.col("line_no") != F.col("_first"), "repeat")
              .when(F.col("reason").isNotNull(), "rejected")
              .otherwise("new"))
    return assessed.withColumn("status", status)


def delta_classification(export_raw: DataFrame | None, delta_raw: DataFrame,
                         export_deduped: DataFrame | None = None) -> DataFrame:
    """(line_no, status) for every row of the next export, judged against the
    current export (or its already de-duplicated lines)."""
    if export_deduped is None:
        export_deduped = cleaning.dedup_sales(export_raw)
    return classify_delta(export_deduped, delta_raw).select("line_no", "status")


def _read_previous(spark: SparkSession, base: str):
    _, segments = commits.latest_segments(spark, base)
    paths: dict[str, list[str]] = {}
    for s in segments:
        paths.setdefault(s.table_name, []).append(s.path)
    star = Star(**read_star_tables(spark, paths))
    ingested = spark.read.schema(INGESTED_SCHEMA).parquet(*paths[INGESTED])
    fact_rows = sum(s.row_count or 0 for s in segments if s.table_name == "fact_sales")
    return segments, star, ingested, fact_rows


def merge_delta(spark: SparkSession, base: str, delta_path: str) -> bool:
    """Merge a delta export into the newest committed star under ``base``.

    Returns True when a run was committed, False when the delta held nothing
    that was not already ingested.
    """
    segments, star, ingested, fact_rows = _read_previous(spark, base)
    delta = read_sales_export(spark, delta_path)
    classified = classify_delta(ingested, delta).persist()
    try:
        fresh = classified.filter(F.col("status").isin("new", "rejected"))
        if fresh.limit(1).count() == 0:
            return False
        new_lines = cleaning.finish_clean(classified.filter(F.col("status") == "new"))
        new_fact = build_fact_sales(new_lines, first_key=fact_rows + 1)
        new_products = build_dim_product(new_lines).join(star.dim_product.select("ProductKey"),
                                                         "ProductKey", "left_anti")
        new_customers = build_dim_customer(new_lines).join(star.dim_customer.select("CustomerKey"),
                                                           "CustomerKey", "left_anti")
        old_bounds = star.dim_date.agg(F.min("Date").alias("d0"), F.max("Date").alias("d1"))
        new_bounds = new_lines.agg(F.min("order_date").alias("n0"), F.max("order_date").alias("n1"))
        bounds = with_single_row(old_bounds, new_bounds).select(
            F.least("d0", "n0").alias("start"), F.greatest("d1", "n1").alias("end"))
        additions = conform(Star(
            dim_date=calendar_from_bounds(bounds), dim_product=new_products, dim_customer=new_customers,
            dim_geography=star.dim_geography, dim_brand=star.dim_brand, fact_sales=new_fact,
            fact_forecast=star.fact_forecast))
        new_parts = {
            "dim_date": additions.dim_date.persist(),
            "dim_product": additions.dim_product.persist(),
            "dim_customer": additions.dim_customer.persist(),
            "fact_sales": additions.fact_sales.persist(),
        }
        # The checks run on what the merge adds: the new fact lines against the
        # merged dimensions.  Earlier lines were checked when they were
        # written, dimensions only grow, and the rebuilt calendar covers the
        # old one, so this equals checking the whole merged star.
        added = Star(
            dim_date=new_parts["dim_date"],
            dim_product=star.dim_product.unionByName(new_parts["dim_product"]),
            dim_customer=star.dim_customer.unionByName(new_parts["dim_customer"]),
            dim_geography=star.dim_geography, dim_brand=star.dim_brand,
            fact_sales=new_parts["fact_sales"],
            fact_forecast=star.fact_forecast)
        validate(added)
        counts = {"fact_sales": new_parts["fact_sales"].count()}
        kept = [s for s in segments
                if s.table_name == INGESTED or (s.table_name in STAR_TABLES and s.table_name != "dim_date")]
        write_run(spark, base, new_parts,
                  extra={INGESTED: fresh.select("line_no", *raw_business_columns())},
                  reused=kept, counts=counts)
        for df in new_parts.values():
            df.unpersist()
        return True
    finally:
        classified.unpersist()


def merged_fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """fact_sales of the newest committed run, as written."""
    return read_csv_table(spark, committed_segments(spark, base)["fact_sales"], STAR_TABLES["fact_sales"])


def build_then_merge(spark: SparkSession, base: str, export_path: str, plan_path: str,
                     delta_path: str, start_from: str | None = None) -> DataFrame:
    """Make sure a star from the export exists under ``base``, merge the delta
    into it, and return the merged fact_sales as written.

    When ``base`` holds no star yet and ``start_from`` holds a committed full
    load of the same export, the first run under ``base`` lists that load's
    segments (written folders are never changed, so they can be shared)
    instead of building and writing the star again.
    """
    try:
        commits.latest_segments(spark, base)
    except FileNotFoundError:
        try:
            _, segments = commits.latest_segments(spark, start_from) if start_from else (None, None)
        except FileNotFoundError:
            segments = None
        if segments:
            commits.commit(spark, base, new_run_id(), segments)
        else:
            load_star(spark, export_path, plan_path, base)
    merge_delta(spark, base, delta_path)
    return merged_fact_sales(spark, base)


# ---------------------------------------------------------------------------
# Classifying and merging a delta stated in SQL (DuckDB dialect).

def _loaded_join(alias: str) -> str:
    return " AND ".join(f"{alias}.{c} IS NOT DISTINCT FROM k.{c}" for c in BUSINESS_COLUMNS)


def _delta_sql() -> str:
    from starmart.plans.cleaning import sales_clean_ctes
    biz = ", ".join(BUSINESS_COLUMNS)
    return f"""WITH {sales_clean_ctes("sales_delta", "delta")},
known AS (SELECT DISTINCT {biz} FROM sales_export)
SELECT r.line_no,
       CASE WHEN EXISTS (SELECT 1 FROM known k WHERE {_loaded_join("r")}) THEN 'loaded'
            WHEN r.dup_rank > 1 THEN 'repeat'
            WHEN a.reason IS NOT NULL THEN 'rejected' ELSE 'new' END AS status
FROM delta_ranked r LEFT JOIN delta_assessed a USING (line_no)"""


DELTA_CLASSIFICATION_SQL = _delta_sql()


def unseen_delta_sql() -> str:
    """The delta rows that the export does not hold, as a relation."""
    return (f"(SELECT * FROM sales_delta d WHERE NOT EXISTS (SELECT 1 FROM "
            f"(SELECT DISTINCT {', '.join(BUSINESS_COLUMNS)} FROM sales_export) k WHERE {_loaded_join('d')}))")


def _merged_fact_sql() -> str:
    from starmart.plans.cleaning import sales_clean_ctes
    from starmart.plans.model import star_ctes
    return f"""WITH {star_ctes()},{sales_clean_ctes(unseen_delta_sql(), "delta")}
SELECT * FROM fact_sales
UNION ALL
SELECT CAST((SELECT count(*) FROM fact_sales) + row_number() OVER (ORDER BY line_no) AS BIGINT) AS SalesKey,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS DateKey,
       product_key AS ProductKey, customer_key AS CustomerKey, quantity AS Quantity, net_price AS NetPrice,
       CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2)) AS SalesAmount
FROM delta_clean"""


MERGED_FACT_SALES_SQL = _merged_fact_sql()

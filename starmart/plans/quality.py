"""Integrity checks that gate loading the star, and control totals.

The orphan checks first reduce the fact to one row per key with its line
count (a partial aggregation), then anti-join that small table with the
dimension, so the fact itself is never shuffled for a check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_SUM
from starmart.plans.model import Star

CHECKS = ["product_orphans", "customer_orphans", "date_orphans",
          "forecast_brand_unmatched", "forecast_geography_unmatched", "nonpositive_amount"]


class StarValidationError(ValueError):
    """Raised when any integrity check fails; lists every failing check."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        detail = ", ".join(f"{k}={v}" for k, v in failures.items())
        super().__init__(f"star validation failed: {detail}")


def _orphans(fact: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    missing = per_key.join(dim.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("violations")) \
        .select(F.lit(name).alias("check_name"), "violations")


def validation_checks(star: Star) -> DataFrame:
    """Six rows (check_name, violations, passed), one per integrity check."""
    fs, ff = star.fact_sales, star.fact_forecast
    parts = [
        _orphans(fs, star.dim_product, "ProductKey", "product_orphans"),
        _orphans(fs, star.dim_customer, "CustomerKey", "customer_orphans"),
        _orphans(fs, star.dim_date, "DateKey", "date_orphans"),
        ff.agg(F.count_if(F.col("BrandKey").isNull()).alias("violations"))
          .select(F.lit("forecast_brand_unmatched").alias("check_name"), "violations"),
        ff.agg(F.count_if(F.col("GeographyKey").isNull()).alias("violations"))
          .select(F.lit("forecast_geography_unmatched").alias("check_name"), "violations"),
        fs.agg(F.count_if(F.col("SalesAmount") <= 0).alias("violations"))
          .select(F.lit("nonpositive_amount").alias("check_name"), "violations"),
    ]
    checks = reduce(DataFrame.unionByName, parts)
    return checks.select("check_name", F.col("violations").cast("long"),
                         (F.col("violations") == 0).alias("passed"))


def validate(star: Star) -> dict[str, int]:
    """Run all six checks (six result rows reach the Spark driver) and raise
    ``StarValidationError`` naming every failure; returns the counts."""
    counts = {r["check_name"]: int(r["violations"]) for r in validation_checks(star).collect()}
    failures = {k: counts[k] for k in CHECKS if counts.get(k, 0) > 0}
    if failures:
        raise StarValidationError(failures)
    return counts


def control_totals(star: Star) -> DataFrame:
    """Per table: rows, columns, calendar bounds (dim_date) and amount totals
    (facts).  One small aggregate per table."""
    parts = []
    for name, df in star.tables().items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        aggs.append(F.min("Date").alias("first_date") if name == "dim_date"
                    else F.lit(None).cast("date").alias("first_date"))
        aggs.append(F.max("Date").alias("last_date") if name == "dim_date"
                    else F.lit(None).cast("date").alias("last_date"))
        amount = {"fact_sales": "SalesAmount", "fact_forecast": "Forecast"}.get(name)
        aggs.append(F.sum(amount).cast(MONEY_SUM).alias("amount_total") if amount
                    else F.lit(None).cast(MONEY_SUM).alias("amount_total"))
        parts.append(df.agg(*aggs).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            "first_date", "last_date", "amount_total"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# The checks and totals stated in SQL (DuckDB dialect).

def _star_sql(select: str) -> str:
    from starmart.plans.model import star_query
    return star_query(select)


STAR_VALIDATION_SQL = _star_sql(""",
c AS (
  SELECT 'product_orphans' AS check_name,
         (SELECT count(*) FROM fact_sales WHERE ProductKey NOT IN (SELECT ProductKey FROM dim_product)) AS v
  UNION ALL SELECT 'customer_orphans',
         (SELECT count(*) FROM fact_sales WHERE CustomerKey NOT IN (SELECT CustomerKey FROM dim_customer))
  UNION ALL SELECT 'date_orphans',
         (SELECT count(*) FROM fact_sales WHERE DateKey NOT IN (SELECT DateKey FROM dim_date))
  UNION ALL SELECT 'forecast_brand_unmatched', (SELECT count(*) FROM fact_forecast WHERE BrandKey IS NULL)
  UNION ALL SELECT 'forecast_geography_unmatched', (SELECT count(*) FROM fact_forecast WHERE GeographyKey IS NULL)
  UNION ALL SELECT 'nonpositive_amount', (SELECT count(*) FROM fact_sales WHERE SalesAmount <= 0))
SELECT check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM c""")

CONTROL_TOTALS_SQL = _star_sql(""",
t AS (
  SELECT 'dim_date' AS table_name, count(*) AS n, 13 AS cols, min(Date) AS d0, max(Date) AS d1,
         CAST(NULL AS DECIMAL(28,2)) AS amount FROM dim_date
  UNION ALL SELECT 'dim_product', count(*), 5, NULL, NULL, NULL FROM dim_product
  UNION ALL SELECT 'dim_customer', count(*), 9, NULL, NULL, NULL FROM dim_customer
  UNION ALL SELECT 'dim_geography', count(*), 3, NULL, NULL, NULL FROM dim_geography
  UNION ALL SELECT 'dim_brand', count(*), 2, NULL, NULL, NULL FROM dim_brand
  UNION ALL SELECT 'fact_sales', count(*), 7, NULL, NULL, sum(SalesAmount) FROM fact_sales
  UNION ALL SELECT 'fact_forecast', count(*), 5, NULL, NULL, sum(Forecast) FROM fact_forecast)
SELECT table_name, CAST(n AS BIGINT) AS row_count, CAST(cols AS INTEGER) AS column_count,
       CAST(d0 AS DATE) AS first_date, CAST(d1 AS DATE) AS last_date,
       CAST(amount AS DECIMAL(28,2)) AS amount_total FROM t""")

STAR_TABLE_ROWS_SQL = _star_sql(""",
t AS (
  SELECT 'dim_date' AS table_name, count(*) AS n FROM dim_date
  UNION ALL SELECT 'dim_product', count(*) FROM dim_product
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
  UNION ALL SELECT 'dim_brand', count(*) FROM dim_brand
  UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
  UNION ALL SELECT 'fact_forecast', count(*) FROM fact_forecast)
SELECT table_name, CAST(n AS BIGINT) AS row_count FROM t""")

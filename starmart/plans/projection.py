"""Next-year sales projection per country and brand, beside the plan.

For each (customer country, product brand) pair, monthly sales over the
whole history (every month from the first to the last month with sales;
months without sales count as zero) are fitted with a least-squares line
``sales = a + b * t``.  The projection for the year after the last sales year
is the sum of that line over its twelve months, floored at zero.

The fit needs only five sums per pair: n, sum t, sum t^2 (closed forms of the
month range, since missing months are zeros), sum y and sum t*y (over months
with sales).  So the job is two aggregations and a few joins of small
tables; no month grid is generated and no series is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_SUM, cents_round
from starmart.plans.measures import fact_rollup, line_month_key, sales_sum, visible_plan
from starmart.plans.model import Star
from starmart.operators.joins import with_single_row


def _month_index(ym) -> F.Column:
    """Months since year 0 of a yyyymm integer."""
    return F.floor(ym / 100) * 12 + (ym % 100) - 1


def _monthly(star: Star) -> DataFrame:
    """Sales per (CountryRegion, Brand, yyyymm), pre-aggregated by key first."""
    per = fact_rollup(star.fact_sales, ["CustomerKey", "ProductKey", line_month_key().alias("ym")],
                      sales=sales_sum())
    return (per.join(star.dim_customer.select("CustomerKey", "CountryRegion"), "CustomerKey")
            .join(star.dim_product.select("ProductKey", "Brand"), "ProductKey")
            .groupBy("CountryRegion", "Brand", "ym").agg(F.sum("sales").alias("y")))


def _fit(monthly: DataFrame, span: DataFrame) -> DataFrame:
    """Least-squares line per pair over the months ``m0`` .. ``m1`` of ``span``
    (a one-row table, also holding ``target_year``); returns the projected
    sales of ``target_year`` with the history length and trend."""
    indexed = with_single_row(monthly, span).filter(
        _month_index(F.col("ym")).between(F.col("m0"), F.col("m1")))
    indexed = indexed.withColumn("t", (_month_index(F.col("ym")) - F.col("m0")).cast("double"))
    y = F.col("y").cast("double")
    sums = indexed.groupBy("CountryRegion", "Brand", "m0", "m1", "target_year").agg(
        F.sum(y).alias("sy"), F.sum(F.col("t") * y).alias("sty"))
    n = (F.col("m1") - F.col("m0") + 1).cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    slope = F.when(denom == 0, F.lit(0.0)).otherwise((n * F.col("sty") - st * F.col("sy")) / denom)
    intercept = (F.col("sy") - slope * st) / n
    # Index of January of the target year, relative to the first month.
    t_jan = (F.col("target_year") * 12 - F.col("m0")).cast("double")
    # Sum over the 12 months t_jan .. t_jan + 11 of a + b t, floored at zero.
    projected = F.greatest(F.lit(0.0), F.lit(12.0) * intercept + slope * (F.lit(12.0) * t_jan + 66.0))
    return sums.select(
        "CountryRegion", "Brand", F.col("target_year").cast("int").alias("projection_year"),
        n.cast("int").alias("history_months"), slope.alias("monthly_trend"),
        cents_round(projected).cast(MONEY_SUM).alias("projected_sales"))


def sales_projection(star: Star) -> DataFrame:
    """Projected sales of the year after the last sales year per
    (CountryRegion, Brand), from the monthly trend over the whole history,
    beside that year's plan and the last year's actual sales."""
    monthly = _monthly(star)
    span = monthly.agg(F.min(_month_index(F.col("ym"))).alias("m0"),
                       F.max(_month_index(F.col("ym"))).alias("m1"),
                       (F.max(F.floor(F.col("ym") / 100)) + 1).cast("int").alias("target_year"))
    fitted = _fit(monthly, span)
    last_year = (with_single_row(monthly, span)
                 .filter(F.floor(F.col("ym") / 100) == F.col("target_year") - 1)
                 .groupBy("CountryRegion", "Brand").agg(F.sum("y").cast(MONEY_SUM).alias("last_year_sales")))
    plan = (visible_plan(star).groupBy("CountryRegion", "Brand", F.col("Year").alias("projection_year"))
            .agg(F.sum("Forecast").cast(MONEY_SUM).alias("plan")))
    joined = (fitted.join(last_year, ["CountryRegion", "Brand"], "left")
              .join(plan, ["CountryRegion", "Brand", "projection_year"], "left"))
    ratio = F.when(F.col("plan").isNull() | (F.col("plan") == 0), F.lit(None)).otherwise(
        F.col("projected_sales").cast("double") / F.col("plan").cast("double"))
    return joined.select("CountryRegion", "Brand", "projection_year", "history_months", "last_year_sales",
                         "monthly_trend", "projected_sales", "plan", ratio.alias("projected_to_plan"))


def projection_backtest(star: Star) -> DataFrame:
    """Held-out accuracy of the projection: fit on every month before the
    last sales year, project that year, and compare with its actual sales
    per (CountryRegion, Brand)."""
    monthly = _monthly(star)
    bounds = monthly.agg(F.min(_month_index(F.col("ym"))).alias("m0"),
                         F.max(F.floor(F.col("ym") / 100)).cast("int").alias("target_year"))
    span = bounds.select("m0", (F.col("target_year") * 12 - 1).alias("m1"), "target_year")
    fitted = _fit(monthly, span).filter(F.col("history_months") > 0)
    actual = (with_single_row(monthly, span).filter(F.floor(F.col("ym") / 100) == F.col("target_year"))
              .groupBy("CountryRegion", "Brand").agg(F.sum("y").cast(MONEY_SUM).alias("actual_sales")))
    joined = fitted.join(actual, ["CountryRegion", "Brand"], "full")
    error = (F.coalesce(F.col("projected_sales"), F.lit(0)) - F.coalesce(F.col("actual_sales"), F.lit(0)))
    return joined.select(
        "CountryRegion", "Brand", "projected_sales", "actual_sales", error.cast("decimal(29,2)").alias("error"),
        F.when(F.col("actual_sales").isNull() | (F.col("actual_sales") == 0), F.lit(None))
        .otherwise(F.abs(error.cast("double")) / F.col("actual_sales").cast("double")).alias("abs_pct_error"))

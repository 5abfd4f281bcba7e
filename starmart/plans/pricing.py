"""Price questions: how far sales stray from list prices and from a product's usual
price, what a price change did to demand, and how much of a brand's change in sales
comes from price and how much from volume."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, key_date
from starmart.functions.money import MONEY_SUM, money_sum, to_money
from starmart.operators.joins import join_overlapping, with_single_row
from starmart.plans.customer_history import CUSTOMER_HISTORY_SQL
from starmart.plans.measures import BASE_YEAR, CURRENT_YEAR, in_years, line_month_key, sales_sum, year_month_text
from starmart.plans.model import Star, star_query

# Days compared before and after a change of price.
EFFECT_DAYS = 28
# Quantiles are off by one part in so many lines at most.
QUANTILE_ACCURACY = 1000
# Days of the calendar in which price periods begin that are looked up together.
SPAN_DAYS = 64
# The last day of what has no end yet.
STILL_VALID = 2**31 - 1
PERIOD_COUNTS = pa.schema([("CountryRegion", pa.string()), ("first", pa.int32()), ("last", pa.int32()),
                           ("profiles", pa.int64()), ("profiles_throughout", pa.int64())])
PERIOD_COUNTS_SQL = "CountryRegion string, first int, last int, profiles long, profiles_throughout long"


def _volume_effect() -> Column:
    """(q1 - q0) * s0 / q0, rounded to cents, halves away from zero.  Worked out
    in whole cents, because a quotient of decimals is itself rounded."""
    return F.expr(f"""CAST(sign(q1 - q0) * ((2 * CAST(abs(q1 - q0) AS decimal(18,0)) * CAST(s0 * 100 AS decimal(18,0)) + q0)
                           DIV (2 * q0)) AS decimal(26,0)) * 0.01""").cast(MONEY_SUM)


def sales_change_bridge(star: Star, current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> DataFrame:
    """Per brand, from the base year's sales to the current year's in four steps.

    Products sold in both years contribute a volume effect (the change in
    quantity at the base year's average price) and a price effect (the rest of
    their change); the others count as new or as dropped.  The steps add up
    to the change exactly.
    """
    then, now = in_years(base), in_years(current)
    products = star.fact_sales.filter(in_years(base, current)).groupBy("ProductKey").agg(
        F.sum(F.when(then, F.col("Quantity"))).alias("q0"), sales_sum(when=then).alias("s0"),
        F.sum(F.when(now, F.col("Quantity"))).alias("q1"), sales_sum(when=now).alias("s1"))
    split = products.withColumn("volume", _volume_effect())
    steps = {
        "sales_base": F.col("s0"),
        "volume_effect": F.col("volume"),
        "price_effect": F.col("s1") - F.col("s0") - F.col("volume"),
        "new_products": F.when(F.col("q0").isNull(), F.col("s1")),
        "dropped_products": F.when(F.col("q1").isNull(), -F.col("s0")),
        "sales_current": F.col("s1"),
    }
    return split.join(star.dim_product.select("ProductKey", "Brand"), "ProductKey").groupBy("Brand").agg(
        *[F.coalesce(money_sum(amount), F.lit(0)).cast(MONEY_SUM).alias(name) for name, amount in steps.items()])


def daily_prices(price_list: DataFrame) -> DataFrame:
    """The list price that each product got on a day.  Of several entries for a day the
    last one counts; entries without a day or a positive price don't."""
    usable = price_list.filter(F.col("valid_from").isNotNull() & (F.col("list_price") > 0)
                               & ~F.isnan("list_price"))
    return usable.groupBy("product_key", "valid_from").agg(F.max_by("list_price", "price_no").alias("list_price"))


def price_periods(price_list: DataFrame) -> DataFrame:
    """Each product's list prices with the days they hold, as yyyymmdd keys from
    ``first_day`` to before ``end_day`` (null: still valid)."""
    following = F.lead(date_key("valid_from")).over(Window.partitionBy("product_key").orderBy("valid_from"))
    return daily_prices(price_list).select(F.col("product_key").alias("ProductKey"), "list_price",
                                           date_key("valid_from").alias("first_day"), following.alias("end_day"))


def price_change_effect(star: Star, price_list: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Units and sales of a product in the ``days`` before and from each change of its list price.

    Sales are summed per product and day first, so a change meets at most twice
    ``days`` rows, however many lines the product has.  ``complete`` tells whether all
    these days lie within the sales.
    """
    old = F.lag("list_price").over(Window.partitionBy("product_key").orderBy("valid_from"))
    changes = daily_prices(price_list).withColumn("old_price", old).where("old_price <> list_price")
    daily = star.fact_sales.groupBy("ProductKey", "DateKey").agg(F.sum("Quantity").alias("units"), sales_sum().alias("sales"))
    offset = F.date_diff(key_date("DateKey"), "valid_from")
    near = (F.col("product_key") == F.col("ProductKey")) & offset.between(-days, days - 1)
    before, after = offset < 0, offset >= 0
    effects = changes.join(daily, near, "left").groupBy(
        "product_key", "valid_from", "old_price", F.col("list_price").alias("new_price")).agg(
        *(F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).cast("long").alias(f"units_{name}")
          for name, when in (("before", before), ("after", after))),
        *(F.coalesce(money_sum(F.when(when, F.col("sales"))), F.lit(0)).cast(MONEY_SUM).alias(f"sales_{name}")
          for name, when in (("before", before), ("after", after))))
    bounds = star.fact_sales.agg(key_date(F.min("DateKey")).alias("first"), key_date(F.max("DateKey")).alias("last"))
    complete = (F.date_sub("valid_from", days) >= F.col("first")) & (F.date_add("valid_from", days - 1) <= F.col("last"))
    return with_single_row(effects, bounds).select(
        F.col("product_key").alias("ProductKey"), "valid_from", "old_price", "new_price", "units_before", "units_after",
        "sales_before", "sales_after", F.coalesce(complete, F.lit(False)).alias("complete"))


def _profiles_per_period(profiles: pa.Table, periods: pa.Table) -> pa.Table:
    """Count one country's profiles in price periods that begin within ``SPAN_DAYS`` from ``opening``."""
    if not profiles.num_rows or not periods.num_rows:
        return PERIOD_COUNTS.empty_table()
    opening = periods["opening"][0].as_py()
    since, until, count = (profiles[c].to_numpy() for c in ("since", "until", "profiles"))
    first, last = (periods[c].to_numpy() for c in ("first", "last"))
    # Profiles by their first day and their last; summed up, those begun by a day and not ended before another.
    ends, begun = np.unique(until), since < opening + SPAN_DAYS
    table = np.zeros((SPAN_DAYS, len(ends) + 1), np.int64)
    np.add.at(table, (since[begun] - opening, np.searchsorted(ends, until[begun])), count[begun])
    table = table.cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]
    order = np.argsort(since)
    started = np.concatenate([[0], count[order].cumsum()])
    by_last, by_first = (started[np.searchsorted(since[order], day, "right")] for day in (last, first))
    found = table[first - opening, np.searchsorted(ends, first)] + by_last - by_first
    throughout = table[first - opening, np.searchsorted(ends, last)]
    country = pa.chunked_array([pa.repeat(periods["country"][0], len(first))])
    counted = pa.table([country, periods["first"], periods["last"], pa.array(found), pa.array(throughout)], schema=PERIOD_COUNTS)
    return counted.filter(pa.array(found > 0))


def profiles_during_prices(history: DataFrame, price_list: DataFrame) -> DataFrame:
    """How much of the customer base stayed the same while a list price held.

    Per price period of a product and country: the customer profiles (versions of
    ``history``) valid on any of its days, and those valid on all of them.  Where few
    last, a change in sales may come from the customers and not from the price.

    Profiles meet spans of the calendar and not single periods.  Within a span they are
    counted by first and last day, and every period that begins there reads its
    numbers off these counts, so no pair of a profile and a period is ever made.
    """
    def day(column: str) -> Column:
        return F.coalesce(F.unix_date(column), F.lit(STILL_VALID))

    profiles = history.groupBy("CountryRegion", F.col("valid_from").alias("since"), F.col("valid_to").alias("until")).agg(
        F.count(F.lit(1)).alias("profiles"))
    following = F.lead("valid_from").over(Window.partitionBy("product_key").orderBy("valid_from"))
    prices = daily_prices(price_list).select(
        F.col("product_key").alias("ProductKey"), "valid_from", F.date_sub(following, 1).alias("valid_to"), "list_price",
        F.unix_date("valid_from").alias("first")).withColumn("last", day("valid_to"))
    opening = (F.floor(F.col("first") / SPAN_DAYS) * SPAN_DAYS).cast("int").alias("opening")
    periods = prices.select(opening, "first", "last").distinct()
    spans = periods.select(F.date_from_unix_date("opening").alias("from"), F.lit(None).cast("date").alias("to")).distinct()
    # A profile that begins after the span counts from its first day on, wherever it ends.
    ends = F.when(F.date_diff("since", "from") < SPAN_DAYS, day("until")).otherwise(STILL_VALID)
    met = join_overlapping(profiles, spans, ("since", "until"), ("from", "to")).groupBy(
        "CountryRegion", F.unix_date("from").alias("opening"), F.unix_date(F.greatest("since", "from")).alias("since"),
        ends.alias("until")).agg(F.sum("profiles").alias("profiles"))
    asked = periods.join(F.broadcast(profiles.select(F.col("CountryRegion").alias("country")).distinct()), how="cross")
    counted = met.groupBy("CountryRegion", "opening").cogroup(asked.groupBy("country", "opening")).applyInArrow(
        _profiles_per_period, PERIOD_COUNTS_SQL)
    return prices.join(counted, ["first", "last"]).select(
        "ProductKey", "valid_from", "valid_to", "list_price", "CountryRegion", "profiles", "profiles_throughout")


def price_ranges(star: Star) -> DataFrame:
    """The usual unit prices of every product: extremes, and quantiles whose rank is off by
    0.1% of the lines at most.  Tasks summarise their own lines, so a bestseller's
    lines never gather."""
    price = F.col("NetPrice")
    quantiles = F.percentile_approx(price, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("q")
    return star.fact_sales.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("lines"), F.min(price).alias("lowest"), quantiles, F.max(price).alias("highest")).select(
        "ProductKey", "lines", "lowest", F.col("q")[0].alias("p05"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("p95"), "highest")


def outlying_lines(star: Star, ranges: DataFrame) -> DataFrame:
    """Sales lines priced below half or above twice their product's median.  Products
    whose extremes are within that are left out before their lines are joined."""
    medians = ranges.where("lowest < median / 2 OR highest > median * 2").select("ProductKey", "median")
    return star.fact_sales.join(medians, "ProductKey").where("NetPrice < median / 2 OR NetPrice > median * 2")


def with_outliers(ranges: DataFrame, outlying: DataFrame) -> DataFrame:
    """``ranges`` with the number of each product's outlying lines."""
    counts = outlying.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("outliers"))
    return ranges.join(counts, "ProductKey", "left").na.fill(0, ["outliers"])


def discount_depth_by_brand(star: Star, price_list: DataFrame) -> DataFrame:
    """Per brand and month, the discount off list price, weighted by value.

    Lines alike in product, day and quantity have the same list amount, so they
    are summed before prices are looked up, and a bestseller's lines don't
    gather at its price.  Lines without a list price are only counted.
    """
    alike = star.fact_sales.groupBy("ProductKey", "DateKey", "Quantity").agg(
        sales_sum().alias("sales"), F.count(F.lit(1)).alias("lines"))
    prices = price_periods(price_list).withColumnRenamed("ProductKey", "_product")
    valid = ((F.col("ProductKey") == F.col("_product")) & (F.col("DateKey") >= F.col("first_day"))
             & (F.col("end_day").isNull() | (F.col("DateKey") < F.col("end_day"))))
    priced = F.col("list_price").isNotNull()
    months = alike.join(prices, valid, "left").groupBy("ProductKey", line_month_key().alias("month")).agg(
        money_sum(F.when(priced, F.col("sales"))).alias("sales"),
        money_sum(to_money("Quantity", "list_price") * F.col("lines")).alias("list_sales"),
        F.sum(F.when(priced, 0).otherwise(F.col("lines"))).alias("unpriced_lines"))
    brands = months.join(star.dim_product.select("ProductKey", "Brand"), "ProductKey").groupBy("Brand", "month").agg(
        money_sum("sales").alias("sales"), money_sum("list_sales").alias("list_sales"),
        F.sum("unpriced_lines").alias("unpriced_lines"))
    ratio = F.col("sales").cast("double") / F.when(F.col("list_sales") != 0, F.col("list_sales").cast("double"))
    return brands.select("Brand", year_month_text(F.col("month")).alias("YearMonth"), "sales", "list_sales",
                         (F.lit(1.0) - ratio).alias("discount"), "unpriced_lines")


# ---------------------------------------------------------------------------
# The same in SQL (DuckDB dialect); the tests compare the jobs with it.

SALES_CHANGE_BRIDGE_SQL = star_query(f""",
p AS (
  SELECT ProductKey, sum(Quantity) FILTER (WHERE DateKey // 10000 = {BASE_YEAR}) AS q0,
         sum(SalesAmount) FILTER (WHERE DateKey // 10000 = {BASE_YEAR}) AS s0,
         sum(Quantity) FILTER (WHERE DateKey // 10000 = {CURRENT_YEAR}) AS q1,
         sum(SalesAmount) FILTER (WHERE DateKey // 10000 = {CURRENT_YEAR}) AS s1
  FROM fact_sales WHERE DateKey // 10000 IN ({BASE_YEAR}, {CURRENT_YEAR}) GROUP BY ProductKey),
v AS (
  SELECT *, CAST(sign(q1 - q0) * ((2 * abs(q1 - q0) * CAST(s0 * 100 AS HUGEINT) + q0) // (2 * q0))
                 AS DECIMAL(26,0)) * 0.01 AS volume FROM p)
SELECT Brand, CAST(coalesce(sum(s0), 0) AS DECIMAL(28,2)) AS sales_base,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(28,2)) AS volume_effect,
       CAST(coalesce(sum(s1 - s0 - volume), 0) AS DECIMAL(28,2)) AS price_effect,
       CAST(coalesce(sum(s1) FILTER (WHERE q0 IS NULL), 0) AS DECIMAL(28,2)) AS new_products,
       CAST(coalesce(-sum(s0) FILTER (WHERE q1 IS NULL), 0) AS DECIMAL(28,2)) AS dropped_products,
       CAST(coalesce(sum(s1), 0) AS DECIMAL(28,2)) AS sales_current
FROM v JOIN dim_product USING (ProductKey) GROUP BY Brand""")

DISCOUNT_DEPTH_BY_BRAND_SQL = star_query(""",
lines AS (
  SELECT f.*, d.Brand, strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE AS day,
         (SELECT arg_max(l.list_price, (l.valid_from, l.price_no)) FROM price_list l
          WHERE l.product_key = f.ProductKey AND l.list_price > 0
            AND l.valid_from <= strptime(CAST(f.DateKey AS VARCHAR), '%Y%m%d')::DATE) AS list_price
  FROM fact_sales f JOIN dim_product d USING (ProductKey)),
sums AS (
  SELECT Brand, strftime(day, '%Y-%m') AS YearMonth,
         CAST(sum(SalesAmount) FILTER (WHERE list_price IS NOT NULL) AS DECIMAL(28,2)) AS sales,
         CAST(sum(CAST(round_even(Quantity * list_price * 100, 0) / 100 AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS list_sales,
         count(*) FILTER (WHERE list_price IS NULL) AS unpriced_lines
  FROM lines GROUP BY ALL)
SELECT Brand, YearMonth, sales, list_sales,
       1 - CAST(sales AS DOUBLE) / nullif(CAST(list_sales AS DOUBLE), 0) AS discount, unpriced_lines FROM sums""")


PRICE_CHANGE_EFFECT_SQL = star_query(f""",
entries AS (
  SELECT product_key, valid_from, arg_max(list_price, price_no) AS new_price FROM price_list
  WHERE valid_from IS NOT NULL AND list_price > 0 AND NOT isnan(list_price) GROUP BY ALL),
changes AS (
  SELECT *, lag(new_price) OVER (PARTITION BY product_key ORDER BY valid_from) AS old_price FROM entries),
lines AS (SELECT *, strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact_sales)
SELECT c.product_key AS ProductKey, valid_from, old_price, new_price,
       CAST(coalesce(sum(Quantity) FILTER (WHERE day < valid_from), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(Quantity) FILTER (WHERE day >= valid_from), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(SalesAmount) FILTER (WHERE day < valid_from), 0) AS DECIMAL(28,2)) AS sales_before,
       CAST(coalesce(sum(SalesAmount) FILTER (WHERE day >= valid_from), 0) AS DECIMAL(28,2)) AS sales_after,
       coalesce(valid_from - {EFFECT_DAYS} >= (SELECT min(day) FROM lines)
                AND valid_from + {EFFECT_DAYS - 1} <= (SELECT max(day) FROM lines), false) AS complete
FROM changes c LEFT JOIN lines l ON l.ProductKey = c.product_key
     AND day >= valid_from - {EFFECT_DAYS} AND day < valid_from + {EFFECT_DAYS}
WHERE old_price <> new_price GROUP BY ALL""")

PROFILES_DURING_PRICES_SQL = f"""WITH history AS ({CUSTOMER_HISTORY_SQL}),
entries AS (
  SELECT product_key, valid_from, arg_max(list_price, price_no) AS list_price FROM price_list
  WHERE valid_from IS NOT NULL AND list_price > 0 AND NOT isnan(list_price) GROUP BY ALL),
prices AS (
  SELECT *, CAST(lead(valid_from) OVER (PARTITION BY product_key ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM entries)
SELECT product_key AS ProductKey, p.valid_from, p.valid_to, list_price, CountryRegion, count(*) AS profiles,
       count(*) FILTER (WHERE h.valid_from <= p.valid_from
                        AND coalesce(h.valid_to, DATE '9999-12-31') >= coalesce(p.valid_to, DATE '9999-12-31'))
         AS profiles_throughout
FROM prices p JOIN history h ON h.valid_from <= coalesce(p.valid_to, DATE '9999-12-31')
     AND p.valid_from <= coalesce(h.valid_to, DATE '9999-12-31')
GROUP BY ALL"""

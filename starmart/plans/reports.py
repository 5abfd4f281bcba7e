"""Report queries: the data behind each dashboard visual.

Rankings over values that grow with the data (product names, customers) use
the bucketed global numbering of ``starmart.operators.keys`` instead of a
window without PARTITION BY.  Top-k filters over a rank let Spark cut each
partition to its top rows before anything is gathered.  Windows without
PARTITION BY appear only over domain-bounded tables (countries, calendar
months, the ten top customers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import key_date
from starmart.functions.money import MONEY_SUM, safe_ratio
from starmart.operators.keys import dense_rank_desc, sequential_key, weight_before
from starmart.plans.cleaning import sql_whitespace
from starmart.plans.measures import (
    CURRENT_YEAR, VISIBLE_PLAN_CTE, accuracy_columns, fact_rollup, in_years, line_month_key, line_year,
    plan_with_names, resum, sales_sum, sql_accuracy_columns, sql_money, sql_ratio, year_month_text,
)
from starmart.plans.model import Star, star_query
from starmart.operators.joins import with_single_row
from starmart.sources.workspace import ensure_checkpoint_dir


def _total(star: Star) -> DataFrame:
    """One row: the sum of the sales lines that shares refer to."""
    lines = star.fact_sales if star.share_lines is None else star.share_lines
    return lines.agg(sales_sum().alias("_total"))


def _with_share(df: DataFrame, star: Star, sales: str = "sales") -> DataFrame:
    """Add share = sales / total of all lines (0 when the total is 0)."""
    return with_single_row(df, _total(star)).withColumn("share", safe_ratio(sales, "_total")).drop("_total")


def _product_sales(star: Star, attrs: list[str], fact: DataFrame | None = None) -> DataFrame:
    """Sales, quantity and lines per product attribute combination."""
    fact = star.fact_sales if fact is None else fact
    per_product = fact_rollup(fact, ["ProductKey"])
    joined = per_product.join(star.dim_product.select("ProductKey", *attrs), "ProductKey")
    return resum(joined, attrs)


def _customer_sales(star: Star, attrs: list[str], fact: DataFrame | None = None) -> DataFrame:
    fact = star.fact_sales if fact is None else fact
    per_customer = fact_rollup(fact, ["CustomerKey"])
    joined = per_customer.join(star.dim_customer.select("CustomerKey", *attrs), "CustomerKey")
    return resum(joined, attrs)


def product_rank(star: Star) -> DataFrame:
    """Dense rank of product names by sales (names shared by products merge)."""
    names = _product_sales(star, ["ProductName"]).select("ProductName", "sales")
    return dense_rank_desc(names, "sales", "rank").select("ProductName", "sales", "rank")


def product_rank_by_category(star: Star) -> DataFrame:
    """Dense rank of product names by sales within each category (ranked in
    buckets, so a category holding most products is not ranked by one task)."""
    pairs = _product_sales(star, ["Category", "ProductName"]).select("Category", "ProductName", "sales")
    return dense_rank_desc(pairs, "sales", "rank", groups=("Category",)).select(
        "Category", "ProductName", "sales", "rank")


def product_share(star: Star) -> DataFrame:
    """Each product name's share of all sales."""
    return _with_share(_product_sales(star, ["ProductName"]).select("ProductName", "sales"), star)


def product_share_brand_filtered(star: Star, brands) -> DataFrame:
    """Shares of the product names of the selected brands; the denominator is
    all sales of all brands, so the shares sum to the brands' part."""
    brands = sorted(brands)
    products = star.dim_product.filter(F.col("Brand").isin(*brands) if brands else F.lit(False))
    per_product = fact_rollup(star.fact_sales, ["ProductKey"])
    names = resum(per_product.join(products.select("ProductKey", "ProductName"), "ProductKey"),
                  ["ProductName"]).select("ProductName", "sales")
    return _with_share(names, star)


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Product names with dense rank at most ``n``; ties at the cut all stay."""
    names = _product_sales(star, ["ProductName"]).select("ProductName", "sales")
    ranked = names.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("sales").desc())).cast("int"))
    return _with_share(ranked.filter(F.col("rank") <= n), star).select("ProductName", "sales", "rank", "share")


def top_products_by_category(star: Star, n: int = 10) -> DataFrame:
    """Per category, product names with dense rank at most ``n``; shares are of
    all sales of every category."""
    pairs = _product_sales(star, ["Category", "ProductName"]).select("Category", "ProductName", "sales")
    w = Window.partitionBy("Category").orderBy(F.col("sales").desc())
    ranked = pairs.withColumn("rank", F.dense_rank().over(w).cast("int")).filter(F.col("rank") <= n)
    return _with_share(ranked, star).select("Category", "ProductName", "sales", "rank", "share")


def customer_totals(star: Star) -> DataFrame:
    """Per customer with lines: spend, quantity, lines, first and last dates."""
    per_customer = fact_rollup(star.fact_sales, ["CustomerKey"],
                               spend=sales_sum(), quantity=F.sum("Quantity").cast("long"),
                               lines=F.count(F.lit(1)), first_key=F.min("DateKey"),
                               last_key=F.max("DateKey"))
    return per_customer.select("CustomerKey", "spend", "quantity", "lines",
                               key_date("first_key").alias("first_date"),
                               key_date("last_key").alias("last_date"))


def top_customer_keys(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend (ties: smaller key), with
    position 1..n.  A distributed top-k; only ``n`` rows are gathered."""
    totals = customer_totals(star)
    top = totals.orderBy(F.col("spend").desc(), F.col("CustomerKey").asc()).limit(n)
    w = Window.orderBy(F.col("spend").desc(), F.col("CustomerKey").asc())  # n rows
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """Top customers by spend with quantity, code, name and top category."""
    top = top_customer_keys(star, n)
    lines = star.fact_sales.join(top.select("CustomerKey"), "CustomerKey", "left_semi")
    per_cat = (fact_rollup(lines, ["CustomerKey", "ProductKey"], spend=sales_sum())
               .join(star.dim_product.select("ProductKey", "Category"), "ProductKey")
               .groupBy("CustomerKey", "Category").agg(F.sum("spend").alias("cat_spend")))
    w = Window.partitionBy("CustomerKey").orderBy(F.col("cat_spend").desc(), F.col("Category").asc_nulls_last())
    best = per_cat.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "CustomerKey", F.col("Category").alias("top_category"))
    return (top.join(star.dim_customer.select("CustomerKey", "CustomerCode", "Name"), "CustomerKey", "left")
            .join(best, "CustomerKey", "left")
            .select("position", "CustomerKey", "CustomerCode", "Name", "spend", "quantity", "top_category"))


def top_customer_quarterly_quantity(star: Star, n: int = 10) -> DataFrame:
    """Quantity and spend per quarter of each top customer."""
    top = top_customer_keys(star, n).select("CustomerKey")
    lines = star.fact_sales.join(top, "CustomerKey", "left_semi")
    per_day = fact_rollup(lines, ["CustomerKey", "DateKey"], quantity=F.sum("Quantity").cast("long"),
                          spend=sales_sum())
    return (per_day.join(star.dim_date.select("DateKey", "QuarterName"), "DateKey")
            .groupBy("CustomerKey", "QuarterName")
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("spend").cast(MONEY_SUM).alias("spend")))


def top_customers_by_category(star: Star, n: int = 10) -> DataFrame:
    """Per category, the ``n`` customers with the highest spend (ties: smaller key)."""
    per_pair = fact_rollup(star.fact_sales, ["CustomerKey", "ProductKey"],
                           spend=sales_sum(), quantity=F.sum("Quantity").cast("long"))
    per_cat = (per_pair.join(star.dim_product.select("ProductKey", "Category"), "ProductKey")
               .groupBy("Category", "CustomerKey")
               .agg(F.sum("spend").cast(MONEY_SUM).alias("spend"),
                    F.sum("quantity").cast("long").alias("quantity")))
    w = Window.partitionBy("Category").orderBy(F.col("spend").desc(), F.col("CustomerKey").asc())
    return (per_cat.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= n)
            .select("Category", "position", "CustomerKey", "spend", "quantity"))


def customer_spend_ranking(star: Star) -> DataFrame:
    """Every customer with lines, numbered 1..N by spend (ties: smaller key).

    position = customers with a higher spend (a running total over the
    distinct spend values) + the customer's number among equal spends by
    key.  Both parts are bucketed, the second within each spend value, so
    even a spend shared by a large share of customers is numbered by many
    tasks."""
    totals = customer_totals(star)
    per_spend = totals.groupBy("spend").agg(F.count(F.lit(1)).alias("_same"))
    higher = weight_before(per_spend, "_higher", [F.col("spend").desc()], "spend", "_same", descending=True)
    within = sequential_key(totals, "_within", [F.col("CustomerKey").asc()], "CustomerKey",
                            groups=("spend",))
    ranked = within.join(higher.select("spend", "_higher"), "spend")
    return ranked.select("CustomerKey", "spend", "quantity", "lines", "first_date", "last_date",
                         (F.col("_higher") + F.col("_within")).cast("long").alias("position"))


def customer_value_scores(star: Star) -> DataFrame:
    """Score every customer from 1 to 5 by how recently, how often and for how
    much they bought: 1 + floor(5 * worse / customers), where ``worse`` counts the
    customers strictly worse in that measure, so equal customers score alike.

    The table of one row per customer is cut off by a checkpoint, as each
    score reads it again.
    """
    ensure_checkpoint_dir(star.fact_sales.sparkSession)
    days = fact_rollup(star.fact_sales, ["CustomerKey", "DateKey"], spend=sales_sum())
    totals = days.groupBy("CustomerKey").agg(
        F.max("DateKey").alias("_last"), F.count(F.lit(1)).alias("order_days"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"))
    overall = star.fact_sales.agg(F.max("DateKey").alias("_end"))
    scored = with_single_row(totals, overall).select(
        "CustomerKey", F.date_diff(key_date("_end"), key_date("_last")).alias("recency_days"), "order_days", "spend").checkpoint()
    customers = scored.agg(F.count(F.lit(1)).alias("_customers"))
    result = scored
    for measure, score, most_is_worst in (("recency_days", "recency_score", True),
                                          ("order_days", "frequency_score", False), ("spend", "spend_score", False)):
        values = scored.groupBy(measure).agg(F.count(F.lit(1)).alias("_same"))
        order = F.col(measure).desc() if most_is_worst else F.col(measure).asc()
        worse = weight_before(values, "_worse", [order], measure, "_same", descending=most_is_worst)
        points = with_single_row(worse, customers).select(
            measure, F.expr("1 + (5 * _worse) DIV _customers").cast("int").alias(score))
        result = result.join(points, measure).select(*result.columns, score)
    return result


def _levels(cols: list[str]) -> F.Column:
    """Depth of a rollup row: how many of ``cols`` are grouped, not totalled."""
    return (F.lit(len(cols)) - sum(F.grouping(c) for c in cols)).cast("int")


def sales_trend(star: Star) -> DataFrame:
    """Sales and lines down Year > Quarter > Month > Day, with subtotals."""
    daily = fact_rollup(star.fact_sales, ["DateKey"], sales=sales_sum(), lines=F.count(F.lit(1)))
    cols = ["Year", "Quarter", "Month", "Day"]
    placed = daily.join(star.dim_date.select("DateKey", *cols), "DateKey")
    return placed.rollup(*cols).agg(
        _levels(cols).alias("level"), F.sum("sales").cast(MONEY_SUM).alias("sales"),
        F.sum("lines").cast("long").alias("lines")).select("level", *cols, "sales", "lines")


def category_breakdown(star: Star) -> DataFrame:
    """Sales by category and subcategory with subtotals, and shares."""
    per_product = fact_rollup(star.fact_sales, ["ProductKey"], sales=sales_sum())
    cols = ["Category", "Subcategory"]
    placed = per_product.join(star.dim_product.select("ProductKey", *cols), "ProductKey")
    rolled = placed.rollup(*cols).agg(_levels(cols).alias("level"),
                                      F.sum("sales").cast(MONEY_SUM).alias("sales"))
    return _with_share(rolled, star).select("level", *cols, "sales", "share")


def geography_rollup(star: Star) -> DataFrame:
    """Sales, customers and lines down continent > country > state > city."""
    per_customer = fact_rollup(star.fact_sales, ["CustomerKey"], sales=sales_sum(), lines=F.count(F.lit(1)))
    cols = ["Continent", "CountryRegion", "State", "City"]
    placed = per_customer.join(star.dim_customer.select("CustomerKey", *cols), "CustomerKey")
    return placed.rollup(*cols).agg(
        _levels(cols).alias("level"), F.sum("sales").cast(MONEY_SUM).alias("sales"),
        F.count(F.lit(1)).alias("customers"), F.sum("lines").cast("long").alias("lines"),
    ).select("level", *cols, "sales", "customers", "lines")


def product_hierarchy_rollup(star: Star) -> DataFrame:
    """Sales, quantity and products down category > subcategory > brand > name."""
    per_product = fact_rollup(star.fact_sales, ["ProductKey"], sales=sales_sum(),
                              quantity=F.sum("Quantity").cast("long"))
    cols = ["Category", "Subcategory", "Brand", "ProductName"]
    placed = per_product.join(star.dim_product.select("ProductKey", *cols), "ProductKey")
    return placed.rollup(*cols).agg(
        _levels(cols).alias("level"), F.sum("sales").cast(MONEY_SUM).alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"), F.count(F.lit(1)).alias("products"),
    ).select("level", *cols, "sales", "quantity", "products")


def monthly_plan_tracking(star: Star, plan: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Actual sales beside the monthly plan, by month and since January, for every
    country and brand that has either in ``year``.

    ``plan`` is a clean monthly plan.  Names are matched as they are, nulls with
    nulls; each pair has all twelve months, with 0 where nothing was sold or planned.
    """
    pair, amounts = ["CountryRegion", "Brand"], ["forecast", "actual"]
    nothing = F.lit(0).cast(MONEY_SUM)
    planned = plan.filter((F.col("year") == year) & F.col("month").between(1, 12)).select(
        F.col("country_region").alias("CountryRegion"), F.col("brand").alias("Brand"),
        F.col("month").cast("int").alias("Month"), F.col("forecast").cast(MONEY_SUM).alias("forecast"),
        nothing.alias("actual"))
    sold = (fact_rollup(star.fact_sales.filter(in_years(year)),
                        ["CustomerKey", "ProductKey", (line_month_key() % 100).cast("int").alias("Month")],
                        actual=sales_sum())
            .join(star.dim_product.select("ProductKey", "Brand"), "ProductKey")
            .join(star.dim_customer.select("CustomerKey", "CountryRegion"), "CustomerKey")
            .select(*pair, "Month", nothing.alias("forecast"), "actual"))
    months = planned.unionByName(sold).groupBy(*pair, "Month").agg(
        *[F.coalesce(F.sum(c), nothing).cast(MONEY_SUM).alias(c) for c in amounts])
    # One row per pair holds its months, so the missing ones are filled in without a join.
    by_month = F.map_from_entries(F.collect_list(F.struct("Month", F.struct(*amounts))))
    filled = months.groupBy(*pair).agg(by_month.alias("_months")).select(
        *pair, "_months", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("Month")).select(
        *pair, "Month", *[F.coalesce(F.col("_months")[F.col("Month")][c], nothing).alias(c) for c in amounts])
    so_far = Window.partitionBy(*pair).orderBy("Month")
    return filled.select("*", *[F.sum(c).over(so_far).cast(MONEY_SUM).alias(f"{c}_to_date") for c in amounts]).select(
        "*", safe_ratio(F.col("actual_to_date") - F.col("forecast_to_date"), "forecast_to_date").alias("variance_to_date"))


def brand_mix(star: Star) -> DataFrame:
    """Sales and share per product brand."""
    return _with_share(_product_sales(star, ["Brand"]).select("Brand", "sales"), star)


def demographic_segment_sales(star: Star) -> DataFrame:
    """Sales, customers and share per (education, occupation) of customers."""
    per_customer = fact_rollup(star.fact_sales, ["CustomerKey"], sales=sales_sum())
    seg = (per_customer.join(star.dim_customer.select("CustomerKey", "Education", "Occupation"), "CustomerKey")
           .groupBy("Education", "Occupation")
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(MONEY_SUM).alias("sales")))
    return _with_share(seg, star).select("Education", "Occupation", "customers", "sales", "share")


def sales_by_weekday(star: Star) -> DataFrame:
    """Lines, sales and share per day of the week."""
    daily = fact_rollup(star.fact_sales, ["DateKey"], sales=sales_sum(), lines=F.count(F.lit(1)))
    placed = daily.join(star.dim_date.select("DateKey", "WeekdayNum", "DayName", "IsWeekend"), "DateKey")
    per_day = placed.groupBy("WeekdayNum", "DayName", "IsWeekend").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("sales").cast(MONEY_SUM).alias("sales"))
    return _with_share(per_day, star).select("WeekdayNum", "DayName", "IsWeekend", "lines", "sales", "share")


def slicer_values(star: Star) -> DataFrame:
    """(country, state) pairs the cascading slicers offer."""
    return star.dim_customer.select("CountryRegion", "State").distinct()


def product_monthly_sales(star: Star) -> DataFrame:
    """Monthly sales, quantity and lines per product name."""
    per = fact_rollup(star.fact_sales, ["ProductKey", line_month_key().alias("ym")])
    named = per.join(star.dim_product.select("ProductKey", "ProductName"), "ProductKey")
    return resum(named, ["ProductName", "ym"]).select(
        "ProductName", year_month_text(F.col("ym")).alias("YearMonth"), "sales", "quantity", "lines")


def trailing_product_sales(star: Star, days: int = 28) -> DataFrame:
    """Per product and day with sales: sales of the last ``days`` calendar days, of as many
    before those, and the change.

    Lines are summed per day first.  A window then holds one product's days, so the
    calendar bounds it however many lines the product has.
    """
    daily = star.fact_sales.groupBy("ProductKey", "DateKey").agg(sales_sum().alias("sales")).select(
        "ProductKey", key_date("DateKey").alias("Date"), "sales")
    by_day = Window.partitionBy("ProductKey").orderBy(F.unix_date("Date"))
    trailing = daily.withColumns({
        f"sales_{days}d": F.sum("sales").over(by_day.rangeBetween(1 - days, 0)).cast(MONEY_SUM),
        f"sales_prior_{days}d": F.sum("sales").over(by_day.rangeBetween(1 - 2 * days, -days))})
    now, prior = F.col(f"sales_{days}d"), F.coalesce(f"sales_prior_{days}d", F.lit(0)).cast(MONEY_SUM)
    return trailing.select("ProductKey", "Date", now, prior.alias(f"sales_prior_{days}d"),
                           safe_ratio(now - prior, prior).alias("change"))


def country_monthly_sales(star: Star) -> DataFrame:
    """Monthly sales, quantity and lines per customer country."""
    per = fact_rollup(star.fact_sales, ["CustomerKey", line_month_key().alias("ym")])
    named = per.join(star.dim_customer.select("CustomerKey", "CountryRegion"), "CustomerKey")
    return resum(named, ["CountryRegion", "ym"]).select(
        "CountryRegion", year_month_text(F.col("ym")).alias("YearMonth"), "sales", "quantity", "lines")


def customer_purchase_history(star: Star) -> DataFrame:
    """Every sales line with its date, product and customer attributes.

    A full-size star join: the calendar is small and broadcast once adaptive
    execution sees its size; product and customer joins shuffle on their
    keys, with adaptive skew handling for a customer holding many lines.
    """
    return (star.fact_sales
            .join(star.dim_date.select("DateKey", "Date"), "DateKey")
            .join(star.dim_product.select("ProductKey", "ProductName", "Category", "Brand"), "ProductKey")
            .join(star.dim_customer.select("CustomerKey", "CustomerCode", "Name"), "CustomerKey")
            .select("SalesKey", "CustomerKey", "CustomerCode", "Name", "Date", "ProductKey",
                    "ProductName", "Category", "Brand", "Quantity", "NetPrice", "SalesAmount"))


def market_priority(star: Star) -> DataFrame:
    """Countries ranked by sales lines and by total plan (competition ranks;
    missing plans rank last together).  One row per country of the
    geography dimension, a domain-bounded table."""
    lines = _customer_sales(star, ["CountryRegion"]).select("CountryRegion", "lines")
    plan = (star.fact_forecast.join(star.dim_geography.select("GeographyKey", "CountryRegion"), "GeographyKey")
            .groupBy("CountryRegion").agg(F.sum("Forecast").cast(MONEY_SUM).alias("forecast")))
    geo = star.dim_geography.select("CountryRegion")
    out = (geo.join(lines, "CountryRegion", "left").join(plan, "CountryRegion", "left")
           .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("long")))
    return out.select(
        "CountryRegion", "lines", "forecast",
        F.rank().over(Window.orderBy(F.col("lines").desc())).cast("int").alias("lines_rank"),
        F.rank().over(Window.orderBy(F.col("forecast").desc_nulls_last())).cast("int").alias("forecast_rank"))


def _actual_by_country_brand(star: Star, year: int) -> DataFrame:
    per_pair = fact_rollup(star.fact_sales.filter(in_years(year)), ["CustomerKey", "ProductKey"],
                           sales=sales_sum())
    return (per_pair
            .join(star.dim_customer.select("CustomerKey", "CountryRegion"), "CustomerKey")
            .join(star.dim_product.select("ProductKey", "Brand"), "ProductKey")
            .groupBy("CountryRegion", "Brand").agg(F.sum("sales").cast(MONEY_SUM).alias("actual")))


def _plan_by_country_brand(star: Star, year: int) -> DataFrame:
    return (plan_with_names(star).filter(F.col("Year") == year)
            .groupBy("CountryRegion", "Brand").agg(F.sum("Forecast").cast(MONEY_SUM).alias("forecast")))


def top_forecast_brands(star: Star, year: int = CURRENT_YEAR, n: int = 3) -> DataFrame:
    """Per country, the brands with the ``n`` largest plans (dense rank, ties
    kept), with the actual sales of that brand in that country."""
    plan = _plan_by_country_brand(star, year)
    w = Window.partitionBy("CountryRegion").orderBy(F.col("forecast").desc_nulls_last())
    ranked = plan.withColumn("rank", F.dense_rank().over(w).cast("int")).filter(F.col("rank") <= n)
    return (ranked.join(_actual_by_country_brand(star, year), ["CountryRegion", "Brand"], "left")
            .select("CountryRegion", "Brand", "forecast", "rank", "actual"))


def plan_vs_actual_country_brand(star: Star, year: int = CURRENT_YEAR) -> DataFrame:
    """Plan against actual per (country, brand), including one-sided pairs."""
    actual = _actual_by_country_brand(star, year)
    plan = _plan_by_country_brand(star, year)
    cond = (actual["CountryRegion"].eqNullSafe(plan["CountryRegion"])
            & actual["Brand"].eqNullSafe(plan["Brand"]))
    both = actual.join(plan, cond, "full").select(
        F.coalesce(actual["CountryRegion"], plan["CountryRegion"]).alias("CountryRegion"),
        F.coalesce(actual["Brand"], plan["Brand"]).alias("Brand"), "actual", "forecast")
    return both.select("CountryRegion", "Brand", "actual", "forecast", *accuracy_columns("actual", "forecast"))


def forecast_orphans(star: Star, plan_clean: DataFrame) -> DataFrame:
    """Clean plan rows whose country or brand never occurs in the sales model."""
    countries = star.dim_customer.select(F.col("CountryRegion").alias("_c")).filter("_c IS NOT NULL").distinct()
    brands = star.dim_product.select(F.col("Brand").alias("_b")).filter("_b IS NOT NULL").distinct()
    flagged = (plan_clean
               .join(countries.withColumn("_has_c", F.lit(True)), plan_clean["country_region"] == F.col("_c"), "left")
               .join(brands.withColumn("_has_b", F.lit(True)), plan_clean["brand"] == F.col("_b"), "left"))
    no_c, no_b = F.col("_has_c").isNull(), F.col("_has_b").isNull()
    reason = F.when(no_c & no_b, "both").when(no_c, "country").when(no_b, "brand")
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("line_no", "country_region", "brand", "year", "forecast", "reason"))


def forecast_coverage(star: Star) -> DataFrame:
    """Per year: sales total, plan total and which of the two exist."""
    sales = fact_rollup(star.fact_sales, [line_year().alias("year")], sales=sales_sum())
    plan = (star.fact_forecast.filter(F.col("Year").isNotNull())
            .groupBy(F.col("Year").alias("year")).agg(F.sum("Forecast").cast(MONEY_SUM).alias("forecast"),
                                                      F.max(F.lit(True)).alias("_planned")))
    both = sales.withColumn("_sold", F.lit(True)).join(plan, "year", "full")
    coverage = (F.when(F.col("_sold") & F.col("_planned"), "both")
                .when(F.col("_sold"), "sales_only").otherwise("forecast_only"))
    return both.select(F.col("year").cast("int"), "sales", "forecast", coverage.alias("coverage"))




def brand_country_share(star: Star, year: int = CURRENT_YEAR) -> DataFrame:
    """Per (country, brand): the brand's share of the country's actual sales
    beside its share of the country's plan, for one year.  Pairs come from
    either side; a side without the pair has a null amount and a 0 share."""
    actual = _actual_by_country_brand(star, year)
    plan = _plan_by_country_brand(star, year)
    cond = (actual["CountryRegion"].eqNullSafe(plan["CountryRegion"])
            & actual["Brand"].eqNullSafe(plan["Brand"]))
    pairs = actual.join(plan, cond, "full").select(
        F.coalesce(actual["CountryRegion"], plan["CountryRegion"]).alias("CountryRegion"),
        F.coalesce(actual["Brand"], plan["Brand"]).alias("Brand"), "actual", "forecast")
    # A window over the few pairs of a country; joining totals back would sum all sales lines twice.
    country = Window.partitionBy("CountryRegion")
    joined = pairs.withColumns({"_actual_total": F.sum("actual").over(country).cast(MONEY_SUM),
                                "_plan_total": F.sum("forecast").over(country).cast(MONEY_SUM)})
    actual_share = safe_ratio("actual", "_actual_total")
    plan_share = safe_ratio("forecast", "_plan_total")
    return joined.select("CountryRegion", "Brand", "actual", actual_share.alias("actual_share"),
                         "forecast", plan_share.alias("forecast_share"),
                         (actual_share - plan_share).alias("share_gap"))


def _month_number(ym: F.Column) -> F.Column:
    """Months since year 0 of a yyyymm integer."""
    return (F.floor(ym / 100) * 12 + ym % 100 - 1).cast("int")


def customer_first_purchase_cohorts(star: Star) -> DataFrame:
    """Customers grouped by the month of their first sales line: for each
    later month, how many of them bought and what they spent, and the share
    of the cohort still buying."""
    per_month = fact_rollup(star.fact_sales, ["CustomerKey", line_month_key().alias("ym")], sales=sales_sum())
    first = per_month.groupBy("CustomerKey").agg(F.min("ym").alias("cohort_ym"))
    sizes = first.groupBy("cohort_ym").agg(F.count(F.lit(1)).alias("cohort_size"))
    placed = per_month.join(first, "CustomerKey").withColumn(
        "months_since", _month_number(F.col("ym")) - _month_number(F.col("cohort_ym")))
    cells = placed.groupBy("cohort_ym", "months_since").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(MONEY_SUM).alias("sales"))
    return cells.join(sizes, "cohort_ym").select(
        year_month_text(F.col("cohort_ym")).alias("cohort_month"), F.col("months_since").cast("int"),
        "customers", "sales", "cohort_size",
        (F.col("customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"))

# ---------------------------------------------------------------------------
# The reports stated in SQL (DuckDB dialect); the tests compare the jobs with it.

def _sql(select: str) -> str:
    return star_query(",\n" + VISIBLE_PLAN_CTE + ",\n" + select)


_TOTAL = "(SELECT sum(SalesAmount) FROM fact_sales)"
_NAMES = """names AS (SELECT p.ProductName, sum(f.SalesAmount) AS sales
                  FROM fact_sales f JOIN dim_product p USING (ProductKey) GROUP BY 1)"""
_PAIRS = """pairs AS (SELECT p.Category, p.ProductName, sum(f.SalesAmount) AS sales
                  FROM fact_sales f JOIN dim_product p USING (ProductKey) GROUP BY 1, 2)"""


def _share(col: str) -> str:
    return sql_ratio(col, _TOTAL)


PRODUCT_RANK_SQL = _sql(f"""{_NAMES}
SELECT ProductName, {sql_money("sales")} AS sales,
       CAST(dense_rank() OVER (ORDER BY sales DESC) AS INTEGER) AS rank FROM names""")

PRODUCT_RANK_BY_CATEGORY_SQL = _sql(f"""{_PAIRS}
SELECT Category, ProductName, {sql_money("sales")} AS sales,
       CAST(dense_rank() OVER (PARTITION BY Category ORDER BY sales DESC) AS INTEGER) AS rank FROM pairs""")

PRODUCT_SHARE_SQL = _sql(f"""{_NAMES}
SELECT ProductName, {sql_money("sales")} AS sales, {_share("sales")} AS share FROM names""")


def product_share_brand_filtered_sql(brands) -> str:
    """DuckDB statement of ``product_share_brand_filtered`` for a brand set."""
    chosen = ", ".join(repr(b) for b in sorted(brands)) or "NULL"
    return _sql(f"""n AS (SELECT p.ProductName, sum(f.SalesAmount) AS sales
          FROM fact_sales f JOIN dim_product p USING (ProductKey) WHERE p.Brand IN ({chosen}) GROUP BY 1)
SELECT ProductName, {sql_money("sales")} AS sales, {_share("sales")} AS share FROM n""")


TOP_PRODUCTS_SQL = _sql(f"""{_NAMES},
r AS (SELECT *, dense_rank() OVER (ORDER BY sales DESC) AS rank FROM names)
SELECT ProductName, {sql_money("sales")} AS sales, CAST(rank AS INTEGER) AS rank, {_share("sales")} AS share
FROM r WHERE rank <= 10""")

TOP_PRODUCTS_BY_CATEGORY_SQL = _sql(f"""{_PAIRS},
r AS (SELECT *, dense_rank() OVER (PARTITION BY Category ORDER BY sales DESC) AS rank FROM pairs)
SELECT Category, ProductName, {sql_money("sales")} AS sales, CAST(rank AS INTEGER) AS rank,
       {_share("sales")} AS share FROM r WHERE rank <= 10""")

_TOP10 = """t AS (SELECT CustomerKey, sum(SalesAmount) AS spend, sum(Quantity) AS quantity FROM fact_sales GROUP BY 1),
top AS (SELECT *, row_number() OVER (ORDER BY spend DESC, CustomerKey) AS position FROM t QUALIFY position <= 10)"""

TOP_CUSTOMERS_SQL = _sql(f"""{_TOP10},
cat AS (SELECT f.CustomerKey, p.Category, sum(f.SalesAmount) AS s
        FROM fact_sales f JOIN dim_product p USING (ProductKey)
        WHERE f.CustomerKey IN (SELECT CustomerKey FROM top) GROUP BY 1, 2),
best AS (SELECT CustomerKey, Category FROM cat
         QUALIFY row_number() OVER (PARTITION BY CustomerKey ORDER BY s DESC, Category NULLS LAST) = 1)
SELECT CAST(top.position AS INTEGER) AS position, top.CustomerKey, c.CustomerCode, c.Name,
       {sql_money("top.spend")} AS spend, CAST(top.quantity AS BIGINT) AS quantity, best.Category AS top_category
FROM top LEFT JOIN dim_customer c USING (CustomerKey) LEFT JOIN best USING (CustomerKey)""")

TOP_CUSTOMER_QUARTERLY_QUANTITY_SQL = _sql(f"""{_TOP10}
SELECT f.CustomerKey, d.QuarterName, CAST(sum(f.Quantity) AS BIGINT) AS quantity,
       {sql_money("sum(f.SalesAmount)")} AS spend
FROM fact_sales f JOIN dim_date d USING (DateKey) WHERE f.CustomerKey IN (SELECT CustomerKey FROM top)
GROUP BY 1, 2""")

TOP_CUSTOMERS_BY_CATEGORY_SQL = _sql(f"""c AS (
  SELECT p.Category, f.CustomerKey, sum(f.SalesAmount) AS spend, sum(f.Quantity) AS quantity
  FROM fact_sales f JOIN dim_product p USING (ProductKey) GROUP BY 1, 2)
SELECT Category, CAST(position AS INTEGER) AS position, CustomerKey, {sql_money("spend")} AS spend,
       CAST(quantity AS BIGINT) AS quantity
FROM (SELECT *, row_number() OVER (PARTITION BY Category ORDER BY spend DESC, CustomerKey) AS position FROM c)
WHERE position <= 10""")

CUSTOMER_SPEND_RANKING_SQL = _sql(f"""c AS (
  SELECT f.CustomerKey, sum(f.SalesAmount) AS spend, sum(f.Quantity) AS quantity, count(*) AS lines,
         min(d.Date) AS first_date, max(d.Date) AS last_date
  FROM fact_sales f JOIN dim_date d USING (DateKey) GROUP BY 1)
SELECT CustomerKey, {sql_money("spend")} AS spend, CAST(quantity AS BIGINT) AS quantity,
       CAST(lines AS BIGINT) AS lines, first_date, last_date,
       CAST(row_number() OVER (ORDER BY spend DESC, CustomerKey) AS BIGINT) AS position FROM c""")


def _rollup_sql(cols: list[str], source: str, measures_sql: str) -> str:
    level = " + ".join(f"grouping({c})" for c in cols)
    return f"""SELECT CAST({len(cols)} - ({level}) AS INTEGER) AS level, {', '.join(cols)}, {measures_sql}
FROM {source} GROUP BY ROLLUP ({', '.join(cols)})"""


SALES_TREND_SQL = _sql(_rollup_sql(
    ["Year", "Quarter", "Month", "Day"], "fact_sales JOIN dim_date USING (DateKey)",
    f"{sql_money('sum(SalesAmount)')} AS sales, CAST(count(*) AS BIGINT) AS lines"))

CATEGORY_BREAKDOWN_SQL = _sql(f"""r AS ({_rollup_sql(
    ["Category", "Subcategory"], "fact_sales JOIN dim_product USING (ProductKey)",
    "sum(SalesAmount) AS sales")})
SELECT level, Category, Subcategory, {sql_money("sales")} AS sales, {_share("sales")} AS share FROM r""")

GEOGRAPHY_ROLLUP_SQL = _sql(_rollup_sql(
    ["Continent", "CountryRegion", "State", "City"], "fact_sales JOIN dim_customer USING (CustomerKey)",
    f"{sql_money('sum(SalesAmount)')} AS sales, CAST(count(DISTINCT CustomerKey) AS BIGINT) AS customers, "
    "CAST(count(*) AS BIGINT) AS lines"))

PRODUCT_HIERARCHY_ROLLUP_SQL = _sql(_rollup_sql(
    ["Category", "Subcategory", "Brand", "ProductName"], "fact_sales JOIN dim_product USING (ProductKey)",
    f"{sql_money('sum(SalesAmount)')} AS sales, CAST(sum(Quantity) AS BIGINT) AS quantity, "
    "CAST(count(DISTINCT ProductKey) AS BIGINT) AS products"))

BRAND_MIX_SQL = _sql(f"""b AS (SELECT p.Brand, sum(f.SalesAmount) AS sales
      FROM fact_sales f JOIN dim_product p USING (ProductKey) GROUP BY 1)
SELECT Brand, {sql_money("sales")} AS sales, {_share("sales")} AS share FROM b""")

DEMOGRAPHIC_SEGMENT_SALES_SQL = _sql(f"""s AS (
  SELECT c.Education, c.Occupation, count(DISTINCT f.CustomerKey) AS customers, sum(f.SalesAmount) AS sales
  FROM fact_sales f JOIN dim_customer c USING (CustomerKey) GROUP BY 1, 2)
SELECT Education, Occupation, CAST(customers AS BIGINT) AS customers, {sql_money("sales")} AS sales,
       {_share("sales")} AS share FROM s""")

SALES_BY_WEEKDAY_SQL = _sql(f"""w AS (
  SELECT d.WeekdayNum, d.DayName, d.IsWeekend, count(*) AS lines, sum(f.SalesAmount) AS sales
  FROM fact_sales f JOIN dim_date d USING (DateKey) GROUP BY 1, 2, 3)
SELECT WeekdayNum, DayName, IsWeekend, CAST(lines AS BIGINT) AS lines, {sql_money("sales")} AS sales,
       {_share("sales")} AS share FROM w""")

SLICER_VALUES_SQL = _sql("SELECT DISTINCT CountryRegion, State FROM dim_customer")

PRODUCT_MONTHLY_SALES_SQL = _sql(f"""SELECT p.ProductName, d.YearMonth, {sql_money("sum(f.SalesAmount)")} AS sales,
       CAST(sum(f.Quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales f JOIN dim_product p USING (ProductKey) JOIN dim_date d USING (DateKey) GROUP BY 1, 2""")

COUNTRY_MONTHLY_SALES_SQL = _sql(f"""SELECT c.CountryRegion, d.YearMonth, {sql_money("sum(f.SalesAmount)")} AS sales,
       CAST(sum(f.Quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales f JOIN dim_customer c USING (CustomerKey) JOIN dim_date d USING (DateKey) GROUP BY 1, 2""")

CUSTOMER_PURCHASE_HISTORY_SQL = _sql("""SELECT f.SalesKey, f.CustomerKey, c.CustomerCode, c.Name, d.Date, f.ProductKey,
       p.ProductName, p.Category, p.Brand, f.Quantity, f.NetPrice, f.SalesAmount
FROM fact_sales f JOIN dim_date d USING (DateKey) JOIN dim_product p USING (ProductKey)
JOIN dim_customer c USING (CustomerKey)""")

MARKET_PRIORITY_SQL = _sql(f"""l AS (SELECT c.CountryRegion, count(*) AS n
      FROM fact_sales f JOIN dim_customer c USING (CustomerKey) GROUP BY 1),
p AS (SELECT g.CountryRegion, sum(f.Forecast) AS s FROM fact_forecast f JOIN dim_geography g USING (GeographyKey)
      GROUP BY 1)
SELECT g.CountryRegion, CAST(coalesce(l.n, 0) AS BIGINT) AS lines, {sql_money("p.s")} AS forecast,
       CAST(rank() OVER (ORDER BY coalesce(l.n, 0) DESC) AS INTEGER) AS lines_rank,
       CAST(rank() OVER (ORDER BY p.s DESC NULLS LAST) AS INTEGER) AS forecast_rank
FROM dim_geography g LEFT JOIN l USING (CountryRegion) LEFT JOIN p USING (CountryRegion)""")

_PAIR_SIDES = f"""actual AS (
  SELECT c.CountryRegion, p.Brand, sum(f.SalesAmount) AS actual
  FROM fact_sales f JOIN dim_customer c USING (CustomerKey) JOIN dim_product p USING (ProductKey)
  WHERE f.DateKey // 10000 = {CURRENT_YEAR} GROUP BY 1, 2),
planned AS (
  SELECT g.CountryRegion, b.Brand, sum(f.Forecast) AS forecast
  FROM fact_forecast f JOIN dim_geography g USING (GeographyKey) JOIN dim_brand b USING (BrandKey)
  WHERE f.Year = {CURRENT_YEAR} GROUP BY 1, 2)"""

TOP_FORECAST_BRANDS_SQL = _sql(f"""{_PAIR_SIDES},
r AS (SELECT *, dense_rank() OVER (PARTITION BY CountryRegion ORDER BY forecast DESC NULLS LAST) AS rank FROM planned)
SELECT r.CountryRegion, r.Brand, {sql_money("r.forecast")} AS forecast, CAST(r.rank AS INTEGER) AS rank,
       {sql_money("a.actual")} AS actual
FROM r LEFT JOIN actual a ON a.CountryRegion = r.CountryRegion AND a.Brand = r.Brand WHERE r.rank <= 3""")

PLAN_VS_ACTUAL_COUNTRY_BRAND_SQL = _sql(f"""{_PAIR_SIDES},
j AS (SELECT coalesce(a.CountryRegion, p.CountryRegion) AS CountryRegion, coalesce(a.Brand, p.Brand) AS Brand,
             {sql_money("a.actual")} AS actual, {sql_money("p.forecast")} AS forecast
      FROM actual a FULL JOIN planned p
        ON a.CountryRegion IS NOT DISTINCT FROM p.CountryRegion AND a.Brand IS NOT DISTINCT FROM p.Brand)
SELECT CountryRegion, Brand, actual, forecast, {sql_accuracy_columns("actual", "forecast")} FROM j""")

FORECAST_ORPHANS_SQL = _sql("""f AS (
  SELECT *, country_region IS NULL OR country_region NOT IN (SELECT CountryRegion FROM dim_customer
                                                           WHERE CountryRegion IS NOT NULL) AS no_c,
            brand IS NULL OR brand NOT IN (SELECT Brand FROM dim_product WHERE Brand IS NOT NULL) AS no_b
  FROM plan_clean)
SELECT line_no, country_region, brand, year, forecast,
       CASE WHEN no_c AND no_b THEN 'both' WHEN no_c THEN 'country' ELSE 'brand' END AS reason
FROM f WHERE no_c OR no_b""")

FORECAST_COVERAGE_SQL = _sql(f"""s AS (SELECT CAST(DateKey // 10000 AS INTEGER) AS year, sum(SalesAmount) AS sales
      FROM fact_sales GROUP BY 1),
p AS (SELECT Year AS year, sum(Forecast) AS forecast FROM fact_forecast WHERE Year IS NOT NULL GROUP BY 1)
SELECT year, {sql_money("s.sales")} AS sales, {sql_money("p.forecast")} AS forecast,
       CASE WHEN s.year IS NOT NULL AND p.year IS NOT NULL THEN 'both'
            WHEN s.year IS NOT NULL THEN 'sales_only' ELSE 'forecast_only' END AS coverage
FROM s FULL JOIN p USING (year)""")


BRAND_COUNTRY_SHARE_SQL = _sql(f"""{_PAIR_SIDES},
j AS (SELECT coalesce(a.CountryRegion, p.CountryRegion) AS CountryRegion, coalesce(a.Brand, p.Brand) AS Brand,
             {sql_money("a.actual")} AS actual, {sql_money("p.forecast")} AS forecast
      FROM actual a FULL JOIN planned p
        ON a.CountryRegion IS NOT DISTINCT FROM p.CountryRegion AND a.Brand IS NOT DISTINCT FROM p.Brand),
t AS (SELECT CountryRegion, {sql_money("sum(actual)")} AS actual_total, {sql_money("sum(forecast)")} AS plan_total
      FROM j GROUP BY 1),
s AS (SELECT j.*, {sql_ratio("j.actual", "t.actual_total")} AS actual_share,
             {sql_ratio("j.forecast", "t.plan_total")} AS forecast_share
      FROM j JOIN t ON j.CountryRegion IS NOT DISTINCT FROM t.CountryRegion)
SELECT CountryRegion, Brand, actual, actual_share, forecast, forecast_share,
       actual_share - forecast_share AS share_gap FROM s""")

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = _sql(f"""m AS (
  SELECT CustomerKey, DateKey // 100 AS ym, sum(SalesAmount) AS sales FROM fact_sales GROUP BY 1, 2),
f AS (SELECT CustomerKey, min(ym) AS cohort_ym FROM m GROUP BY 1),
z AS (SELECT cohort_ym, count(*) AS cohort_size FROM f GROUP BY 1),
c AS (SELECT f.cohort_ym, CAST((m.ym // 100) * 12 + m.ym % 100 - ((f.cohort_ym // 100) * 12 + f.cohort_ym % 100)
                              AS INTEGER) AS months_since,
             count(*) AS customers, sum(m.sales) AS sales
      FROM m JOIN f USING (CustomerKey) GROUP BY 1, 2)
SELECT lpad(CAST(c.cohort_ym // 100 AS VARCHAR), 4, '0') || '-' || lpad(CAST(c.cohort_ym % 100 AS VARCHAR), 2, '0')
         AS cohort_month,
       c.months_since, CAST(c.customers AS BIGINT) AS customers, {sql_money("c.sales")} AS sales,
       CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(c.customers AS DOUBLE) / CAST(z.cohort_size AS DOUBLE) AS retention
FROM c JOIN z USING (cohort_ym)""")


CUSTOMER_VALUE_SCORES_SQL = star_query(""",
days AS (SELECT *, strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact_sales),
c AS (
  SELECT CustomerKey, CAST((SELECT max(day) FROM days) - max(day) AS INTEGER) AS recency_days,
         count(DISTINCT day) AS order_days, CAST(sum(SalesAmount) AS DECIMAL(28,2)) AS spend
  FROM days GROUP BY CustomerKey)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c""")

MONTHLY_PLAN_TRACKING_SQL = star_query(f""",
planned AS (
  SELECT trim(country_region, {sql_whitespace()}) AS CountryRegion, trim(brand, {sql_whitespace()}) AS Brand,
         month AS Month, CAST(round_even(forecast * 100, 0) / 100 AS DECIMAL(18,2)) AS forecast, 0 AS actual
  FROM (SELECT DISTINCT country_region, brand, forecast, year, month FROM plan_monthly)
  WHERE year = {CURRENT_YEAR} AND month BETWEEN 1 AND 12),
sold AS (
  SELECT CountryRegion, Brand, DateKey // 100 % 100 AS Month, 0 AS forecast, SalesAmount AS actual
  FROM fact_sales JOIN dim_product USING (ProductKey) JOIN dim_customer USING (CustomerKey)
  WHERE DateKey // 10000 = {CURRENT_YEAR}),
pairs AS (SELECT CountryRegion, Brand FROM planned UNION SELECT CountryRegion, Brand FROM sold),
amounts AS (
  SELECT * FROM planned UNION ALL SELECT * FROM sold
  UNION ALL SELECT CountryRegion, Brand, unnest(range(1, 13)), 0, 0 FROM pairs),
months AS (
  SELECT CountryRegion, Brand, CAST(Month AS INTEGER) AS Month, {sql_money("coalesce(sum(forecast), 0)")} AS forecast,
         {sql_money("coalesce(sum(actual), 0)")} AS actual FROM amounts GROUP BY ALL),
running AS (
  SELECT *, {sql_money("sum(forecast) OVER w")} AS forecast_to_date, {sql_money("sum(actual) OVER w")} AS actual_to_date
  FROM months WINDOW w AS (PARTITION BY CountryRegion, Brand ORDER BY Month))
SELECT *, {sql_ratio("(actual_to_date - forecast_to_date)", "forecast_to_date")} AS variance_to_date FROM running""")

TRAILING_PRODUCT_SALES_SQL = _sql("""days AS (
  SELECT ProductKey, strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE AS Date, sum(SalesAmount) AS sales
  FROM fact_sales GROUP BY ALL),
sums AS (
  SELECT a.ProductKey, a.Date, sum(b.sales) FILTER (WHERE b.Date > a.Date - 28) AS s,
         coalesce(sum(b.sales) FILTER (WHERE b.Date <= a.Date - 28), 0) AS p
  FROM days a JOIN days b ON a.ProductKey = b.ProductKey AND b.Date <= a.Date AND b.Date > a.Date - 56 GROUP BY ALL)
SELECT ProductKey, Date, CAST(s AS DECIMAL(28,2)) AS sales_28d, CAST(p AS DECIMAL(28,2)) AS sales_prior_28d,
       CASE WHEN p = 0 THEN 0 ELSE CAST(s - p AS DOUBLE) / CAST(p AS DOUBLE) END AS change FROM sums""")

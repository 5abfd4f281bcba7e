"""Dashboard measures: sales, growth, year-over-year change and plan accuracy
under slicers.

Two facts with different grains meet here: sales lines (date, product,
customer) and plan rows (year, brand, country).  Each fact is aggregated on
its own and the small results are joined, never the raw facts.  The plan is
filtered by the value sets of the filtered sales dimensions (brands of the
selected products, countries of the selected customers, years of the
selected dates), so it is never multiplied by sales lines or calendar days.

Sales are always reduced to one row per dimension key before a dimension is
joined, so every join moves a key-level table rather than the fact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_SUM, null_as_zero_diff, safe_ratio
from starmart.plans.model import Star, star_query
from starmart.operators.joins import with_single_row

CURRENT_YEAR = 2023
BASE_YEAR = 2022


def line_year() -> Column:
    """Year of a sales line, read off its yyyymmdd DateKey."""
    return F.floor(F.col("DateKey") / F.lit(10000)).cast("int")


def in_years(*years: int) -> Column:
    """Whether a sales line falls in one of the years, as ranges of DateKey that a
    file scan can check against its statistics."""
    return reduce(Column.__or__, [F.col("DateKey").between(y * 10000, y * 10000 + 9999) for y in years], F.lit(False))


def line_month_key() -> Column:
    """yyyymm of a sales line."""
    return F.floor(F.col("DateKey") / F.lit(100)).cast("int")


def year_month_text(ym: Column) -> Column:
    """'YYYY-MM' text of a yyyymm integer."""
    return F.concat(F.lpad(F.floor(ym / 100).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad((ym % 100).cast("string"), 2, "0"))


def sales_sum(col: str = "SalesAmount", when: Column | None = None) -> Column:
    """Exact decimal(28,2) sum of amounts (optionally of matching lines)."""
    c = F.col(col) if when is None else F.when(when, F.col(col))
    return F.sum(c).cast(MONEY_SUM)


def fact_rollup(fact: DataFrame, keys: list, **measures: Column) -> DataFrame:
    """Sum the fact to ``keys`` (partial aggregation runs before the shuffle,
    so hot keys never gather their lines in one task)."""
    if not measures:
        measures = {"sales": sales_sum(), "quantity": F.sum("Quantity").cast("long"),
                    "lines": F.count(F.lit(1))}
    return fact.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def resum(df: DataFrame, keys: list, cols=("sales", "quantity", "lines")) -> DataFrame:
    """Re-aggregate pre-summed measures to coarser keys."""
    aggs = []
    for c in cols:
        if c == "sales":
            aggs.append(F.sum("sales").cast(MONEY_SUM).alias("sales"))
        else:
            aggs.append(F.sum(c).cast("long").alias(c))
    return df.groupBy(*keys).agg(*aggs)


def plan_with_names(star: Star) -> DataFrame:
    """Plan rows with their country and brand names (Year, CountryRegion,
    Brand, Forecast); rows whose keys found no name drop out here."""
    return (star.fact_forecast
            .join(star.dim_geography.select("GeographyKey", "CountryRegion"), "GeographyKey")
            .join(star.dim_brand, "BrandKey")
            .select("ForecastKey", "Year", "CountryRegion", "Brand", "Forecast"))


def visible_plan(star: Star, products: DataFrame | None = None,
                 customers: DataFrame | None = None, years: DataFrame | None = None) -> DataFrame:
    """Plan rows whose brand is a Brand of ``products``, country a
    CountryRegion of ``customers`` and year a Year of ``years`` (each
    defaulting to its whole dimension)."""
    products = star.dim_product if products is None else products
    customers = star.dim_customer if customers is None else customers
    plan = plan_with_names(star)
    plan = plan.join(products.select("Brand").distinct(), "Brand", "left_semi")
    plan = plan.join(customers.select("CountryRegion").distinct(), "CountryRegion", "left_semi")
    if years is not None:
        plan = plan.join(years.select("Year").distinct(), "Year", "left_semi")
    return plan


def accuracy_columns(actual: str, forecast: str) -> list[Column]:
    """difference, variance and accuracy of actual against plan."""
    diff = null_as_zero_diff(actual, forecast)
    variance = safe_ratio(diff, forecast)
    return [diff.alias("difference"), variance.alias("variance"),
            (F.lit(1.0) - F.abs(variance)).alias("accuracy")]


def growth_column(current: str, base: str) -> Column:
    """(current - base) / base, nulls as 0; 0 when base is null or zero."""
    return safe_ratio(null_as_zero_diff(current, base), base)


@dataclass(frozen=True)
class Slicers:
    """Dashboard slicer selections; ``None`` means no filter on that field."""
    countries: frozenset | None = None
    states: frozenset | None = None
    years: frozenset | None = None
    brands: frozenset | None = None
    categories: frozenset | None = None

    @staticmethod
    def of(**kw) -> "Slicers":
        """Slicers from keyword iterables; a missing keyword is no filter."""
        return Slicers(**{k: (None if v is None else frozenset(v)) for k, v in kw.items()})

    def products(self, star: Star) -> DataFrame | None:
        """dim_product rows passing the brand and category slicers (None: no filter)."""
        d = star.dim_product
        if self.brands is None and self.categories is None:
            return None
        if self.brands is not None:
            d = d.filter(F.col("Brand").isin(*sorted(self.brands)) if self.brands else F.lit(False))
        if self.categories is not None:
            d = d.filter(F.col("Category").isin(*sorted(self.categories)) if self.categories else F.lit(False))
        return d

    def customers(self, star: Star) -> DataFrame | None:
        """dim_customer rows passing the country and state slicers (None: no filter)."""
        d = star.dim_customer
        if self.countries is None and self.states is None:
            return None
        if self.countries is not None:
            d = d.filter(F.col("CountryRegion").isin(*sorted(self.countries)) if self.countries else F.lit(False))
        if self.states is not None:
            d = d.filter(F.col("State").isin(*sorted(self.states)) if self.states else F.lit(False))
        return d

    def dates(self, star: Star) -> DataFrame | None:
        """dim_date rows of the selected years (None: no filter)."""
        if self.years is None:
            return None
        return star.dim_date.filter(F.col("Year").isin(*sorted(self.years)) if self.years else F.lit(False))

    def year_condition(self) -> Column:
        """Whether a sales line falls in a selected year (true without a year slicer)."""
        return F.lit(True) if self.years is None else in_years(*sorted(self.years))


def sliced_lines(star: Star, slicers: Slicers) -> DataFrame:
    """Sales lines passing the product and customer slicers (semi joins on
    the filtered dimension keys; years are left to the caller)."""
    lines = star.fact_sales
    products = slicers.products(star)
    if products is not None:
        lines = lines.join(products.select("ProductKey"), "ProductKey", "left_semi")
    customers = slicers.customers(star)
    if customers is not None:
        lines = lines.join(customers.select("CustomerKey"), "CustomerKey", "left_semi")
    return lines


def sliced_sales(star: Star, slicers: Slicers) -> DataFrame:
    """Sales passing the product and customer slicers, for measures that only add
    amounts and look at years: lines are summed per customer, product and year before
    they meet the slicers, so a reseller's many lines arrive as few rows."""
    if slicers.products(star) is None and slicers.customers(star) is None:
        return star.fact_sales
    new_year = (line_year() * 10_000 + 101).cast("int").alias("DateKey")
    summed = star.fact_sales.groupBy("ProductKey", "CustomerKey", new_year).agg(sales_sum().alias("SalesAmount"))
    return sliced_lines(replace(star, fact_sales=summed), slicers)


def slice_star(star: Star, slicers: Slicers) -> Star:
    """The star as a report under ``slicers`` sees it.  Shares keep referring to
    the sales of all brands and categories."""
    if slicers == Slicers():
        return star
    chosen = {"dim_product": slicers.products(star), "dim_customer": slicers.customers(star),
              "dim_date": slicers.dates(star)}
    all_products = replace(slicers, brands=None, categories=None)
    return replace(star, fact_sales=sliced_lines(star, slicers).filter(slicers.year_condition()),
                   share_lines=sliced_lines(star, all_products).filter(slicers.year_condition()),
                   **{name: table for name, table in chosen.items() if table is not None})


def slicer_context_summary(star: Star, slicers: Slicers = Slicers(),
                           current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> DataFrame:
    """One row of headline measures under the given slicers.

    The fixed-year measures ignore only the year slicer; the plan is filtered
    by the brands, countries and years visible through the slicers.
    """
    lines = sliced_sales(star, slicers)
    year = line_year()
    sales = lines.agg(
        sales_sum(when=slicers.year_condition()).alias("total_sales"),
        sales_sum(when=year == current).alias("sales_current"),
        sales_sum(when=year == base).alias("sales_base"))
    years = slicers.dates(star)
    if years is None:
        years = star.dim_date
    plan = visible_plan(star, slicers.products(star), slicers.customers(star), years)
    forecast = plan.agg(F.sum("Forecast").cast(MONEY_SUM).alias("forecast"))
    both = with_single_row(sales, forecast)
    return both.select(
        "total_sales", "sales_current", "sales_base",
        growth_column("sales_current", "sales_base").alias("growth"),
        "forecast", *accuracy_columns("total_sales", "forecast"))


def kpi_summary(star: Star, current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> DataFrame:
    """Headline cards for no slicer ('all') and for each calendar year.

    Sales are summed per year once; the year contexts and the 'all' context
    are then derived from that small table.
    """
    by_year = fact_rollup(star.fact_sales, [line_year().alias("Year")], sales=sales_sum())
    fixed = by_year.agg(
        F.sum(F.when(F.col("Year") == current, F.col("sales"))).cast(MONEY_SUM).alias("sales_current"),
        F.sum(F.when(F.col("Year") == base, F.col("sales"))).cast(MONEY_SUM).alias("sales_base"))
    plan_by_year = visible_plan(star).groupBy("Year").agg(
        F.sum("Forecast").cast(MONEY_SUM).alias("forecast"))
    years = star.dim_date.select("Year").distinct()
    per_year = (years.join(by_year, "Year", "left").join(plan_by_year, "Year", "left")
                .select(F.col("Year").cast("string").alias("context"),
                        F.col("sales").alias("total_sales"), "forecast"))
    all_years = with_single_row(
        by_year.agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales")),
        visible_plan(star).agg(F.sum("Forecast").cast(MONEY_SUM).alias("forecast"))
    ).select(F.lit("all").alias("context"), "total_sales", "forecast")
    contexts = with_single_row(all_years.unionByName(per_year), fixed)
    growth = growth_column("sales_current", "sales_base")
    diff = null_as_zero_diff("total_sales", "forecast")
    return contexts.select(
        "context", "total_sales", "sales_current", "sales_base", growth.alias("growth"),
        "forecast",
        (F.lit(1.0) - F.abs(safe_ratio(diff, "forecast"))).alias("accuracy"),
        F.signum(growth).cast("int").alias("growth_sign"),
        F.signum(F.coalesce(diff, F.lit(0)).cast("double")).cast("int").alias("variance_sign"))


def fixed_year_sales_by_month(star: Star, current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> DataFrame:
    """Months 1-12: sales of the current and the base year, and growth."""
    year = line_year()
    month = (line_month_key() % 100).cast("int")
    monthly = (star.fact_sales.filter(in_years(current, base))
               .groupBy(month.alias("Month"))
               .agg(sales_sum(when=year == current).alias("sales_current"),
                    sales_sum(when=year == base).alias("sales_base")))
    months = star.fact_sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("Month"))
    return months.join(monthly, "Month", "left").select(
        "Month", "sales_current", "sales_base",
        growth_column("sales_current", "sales_base").alias("growth"))


def sales_growth_by_category(star: Star, current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> DataFrame:
    """Per category of dim_product with lines: current and base year sales, growth."""
    year = line_year()
    per_product = fact_rollup(star.fact_sales, ["ProductKey"],
                              cur=sales_sum(when=year == current),
                              base=sales_sum(when=year == base))
    per_cat = (per_product.join(star.dim_product.select("ProductKey", "Category"), "ProductKey")
               .groupBy("Category")
               .agg(F.sum("cur").cast(MONEY_SUM).alias("sales_current"),
                    F.sum("base").cast(MONEY_SUM).alias("sales_base")))
    return per_cat.select("Category", "sales_current", "sales_base",
                          growth_column("sales_current", "sales_base").alias("growth"))


def yoy_difference_by_month(star: Star) -> DataFrame:
    """Per calendar month: sales, sales of the same month a year earlier, and
    their difference (missing sides count as 0)."""
    monthly = fact_rollup(star.fact_sales, [line_month_key().alias("ym")], sales=sales_sum())
    months = (star.dim_date.select((F.col("Year") * 100 + F.col("Month")).alias("ym"), "YearMonth")
              .distinct())
    cur = monthly.select("ym", F.col("sales").alias("current_sales"))
    prior = monthly.select((F.col("ym") + 100).alias("ym"), F.col("sales").alias("prior_sales"))
    out = months.join(cur, "ym", "left").join(prior, "ym", "left")
    return (out.filter(F.col("current_sales").isNotNull() | F.col("prior_sales").isNotNull())
            .select("YearMonth", "current_sales", "prior_sales",
                    null_as_zero_diff("current_sales", "prior_sales").alias("yoy_difference")))


def yoy_difference_by_day(star: Star) -> DataFrame:
    """Per calendar day: sales, sales on the same date a year earlier (29
    February looks back to 28 February), and their difference."""
    daily = fact_rollup(star.fact_sales, ["DateKey"], sales=sales_sum())
    days = star.dim_date.select("DateKey", "Date")
    prior_key = (F.year(F.add_months("Date", -12)) * 10000 + F.month(F.add_months("Date", -12)) * 100
                 + F.dayofmonth(F.add_months("Date", -12))).cast("int")
    days = days.withColumn("PriorKey", prior_key)
    cur = daily.select("DateKey", F.col("sales").alias("current_sales"))
    prior = daily.select(F.col("DateKey").alias("PriorKey"), F.col("sales").alias("prior_sales"))
    out = days.join(cur, "DateKey", "left").join(prior, "PriorKey", "left")
    return (out.filter(F.col("current_sales").isNotNull() | F.col("prior_sales").isNotNull())
            .select("Date", "current_sales", "prior_sales",
                    null_as_zero_diff("current_sales", "prior_sales").alias("yoy_difference")))


def _actual_by_customer_attr(star: Star, year: int, attrs: list[str]) -> DataFrame:
    per_customer = fact_rollup(star.fact_sales.filter(in_years(year)), ["CustomerKey"],
                               sales=sales_sum())
    return (per_customer.join(star.dim_customer.select("CustomerKey", *attrs), "CustomerKey")
            .groupBy(*attrs).agg(F.sum("sales").cast(MONEY_SUM).alias("actual")))


def _plan_by(star: Star, year: int, attr: str) -> DataFrame:
    return (visible_plan(star).filter(F.col("Year") == year)
            .groupBy(attr).agg(F.sum("Forecast").cast(MONEY_SUM).alias("forecast")))


def forecast_vs_actual_by_country(star: Star, year: int = CURRENT_YEAR) -> DataFrame:
    """Per customer country: actual sales against plan for one year."""
    countries = star.dim_customer.select("CountryRegion").distinct()
    actual = _actual_by_customer_attr(star, year, ["CountryRegion"])
    plan = _plan_by(star, year, "CountryRegion")
    out = (countries.join(actual, countries["CountryRegion"].eqNullSafe(actual["CountryRegion"]), "left")
           .drop(actual["CountryRegion"])
           .join(plan, "CountryRegion", "left"))
    return out.select("CountryRegion", "actual", "forecast", *accuracy_columns("actual", "forecast"))


def forecast_vs_actual_by_brand(star: Star, year: int = CURRENT_YEAR) -> DataFrame:
    """Per product brand: actual sales against plan for one year."""
    brands = star.dim_product.select("Brand").distinct()
    per_product = fact_rollup(star.fact_sales.filter(in_years(year)), ["ProductKey"],
                              sales=sales_sum())
    actual = (per_product.join(star.dim_product.select("ProductKey", "Brand"), "ProductKey")
              .groupBy("Brand").agg(F.sum("sales").cast(MONEY_SUM).alias("actual")))
    plan = _plan_by(star, year, "Brand")
    out = (brands.join(actual, brands["Brand"].eqNullSafe(actual["Brand"]), "left")
           .drop(actual["Brand"]).join(plan, "Brand", "left"))
    return out.select("Brand", "actual", "forecast", *accuracy_columns("actual", "forecast"))


def forecast_by_state(star: Star, year: int = CURRENT_YEAR) -> DataFrame:
    """Per (country, state): actual sales and the whole country's plan (the
    plan has no state grain and is never split)."""
    pairs = star.dim_customer.select("CountryRegion", "State").distinct()
    actual = _actual_by_customer_attr(star, year, ["CountryRegion", "State"])
    cond = (pairs["CountryRegion"].eqNullSafe(actual["CountryRegion"])
            & pairs["State"].eqNullSafe(actual["State"]))
    out = pairs.join(actual, cond, "left").select(pairs["CountryRegion"], pairs["State"], "actual")
    return out.join(_plan_by(star, year, "CountryRegion"), "CountryRegion", "left").select(
        "CountryRegion", "State", "actual", "forecast")


def country_comparison(star: Star, current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> DataFrame:
    """Per customer country: current and base year sales and the current plan."""
    year = line_year()
    per_customer = fact_rollup(star.fact_sales, ["CustomerKey"],
                               cur=sales_sum(when=year == current), base=sales_sum(when=year == base))
    per_country = (per_customer.join(star.dim_customer.select("CustomerKey", "CountryRegion"), "CustomerKey")
                   .groupBy("CountryRegion")
                   .agg(F.sum("cur").cast(MONEY_SUM).alias("sales_current"),
                        F.sum("base").cast(MONEY_SUM).alias("sales_base")))
    countries = star.dim_customer.select("CountryRegion").distinct()
    out = (countries.join(per_country, countries["CountryRegion"].eqNullSafe(per_country["CountryRegion"]), "left")
           .drop(per_country["CountryRegion"])
           .join(_plan_by(star, current, "CountryRegion"), "CountryRegion", "left"))
    return out.select("CountryRegion", "sales_current", "sales_base", "forecast")


# ---------------------------------------------------------------------------
# The measures stated in SQL (DuckDB dialect); the tests compare the jobs with it.

def sql_money(expr: str) -> str:
    """Cast a SQL expression to decimal(28,2)."""
    return f"CAST({expr} AS DECIMAL(28,2))"


def sql_diff(a: str, b: str) -> str:
    """a - b with nulls as 0, null when both are null."""
    return (f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL "
            f"ELSE CAST(coalesce({a}, 0) - coalesce({b}, 0) AS DECIMAL(29,2)) END")


def sql_ratio(num: str, den: str) -> str:
    """num / den in doubles; 0 when den is null or zero, null num as 0."""
    return (f"CASE WHEN {den} IS NULL OR {den} = 0 THEN 0.0 "
            f"ELSE coalesce(CAST({num} AS DOUBLE), 0.0) / CAST({den} AS DOUBLE) END")


def sql_accuracy_columns(actual: str, forecast: str) -> str:
    """SQL for difference, variance and accuracy of actual against plan."""
    diff = sql_diff(actual, forecast)
    variance = sql_ratio(diff, forecast)
    return f"{diff} AS difference, {variance} AS variance, 1.0 - abs({variance}) AS accuracy"


def sql_growth(cur: str, base: str) -> str:
    """SQL for (cur - base) / base with nulls as 0, 0 when base is null or zero."""
    return sql_ratio(sql_diff(cur, base), base)


def _sql_in(col: str, values) -> str:
    if not values:
        return "FALSE"
    items = ", ".join(repr(v) if isinstance(v, str) else str(int(v)) for v in sorted(values))
    return f"{col} IN ({items})"


VISIBLE_PLAN_CTE = """visible_plan AS (
  SELECT f.Year, g.CountryRegion, b.Brand, f.Forecast
  FROM fact_forecast f JOIN dim_geography g USING (GeographyKey) JOIN dim_brand b USING (BrandKey)
  WHERE b.Brand IN (SELECT Brand FROM dim_product) AND g.CountryRegion IN (SELECT CountryRegion FROM dim_customer))"""


def slicer_summary_sql(slicers: "Slicers", current: int = CURRENT_YEAR, base: int = BASE_YEAR) -> str:
    """DuckDB statement of ``slicer_context_summary`` for given slicers."""
    prod, cust, years = ["TRUE"], ["TRUE"], "TRUE"
    if slicers.brands is not None:
        prod.append(_sql_in("Brand", slicers.brands))
    if slicers.categories is not None:
        prod.append(_sql_in("Category", slicers.categories))
    if slicers.countries is not None:
        cust.append(_sql_in("CountryRegion", slicers.countries))
    if slicers.states is not None:
        cust.append(_sql_in("State", slicers.states))
    if slicers.years is not None:
        years = _sql_in("Year", slicers.years)
    return star_query(f""",
prod AS (SELECT * FROM dim_product WHERE {' AND '.join(prod)}),
cust AS (SELECT * FROM dim_customer WHERE {' AND '.join(cust)}),
dates AS (SELECT * FROM dim_date WHERE {years}),
lines AS (SELECT *, DateKey // 10000 AS Year FROM fact_sales
          WHERE ProductKey IN (SELECT ProductKey FROM prod) AND CustomerKey IN (SELECT CustomerKey FROM cust)),
s AS (SELECT {sql_money(f"sum(SalesAmount) FILTER (WHERE {years})")} AS total_sales,
             {sql_money(f"sum(SalesAmount) FILTER (WHERE Year = {current})")} AS sales_current,
             {sql_money(f"sum(SalesAmount) FILTER (WHERE Year = {base})")} AS sales_base FROM lines),
p AS (SELECT {sql_money("sum(f.Forecast)")} AS forecast
      FROM fact_forecast f JOIN dim_geography g USING (GeographyKey) JOIN dim_brand b USING (BrandKey)
      WHERE b.Brand IN (SELECT Brand FROM prod) AND g.CountryRegion IN (SELECT CountryRegion FROM cust)
        AND f.Year IN (SELECT Year FROM dates))
SELECT total_sales, sales_current, sales_base, {sql_growth("sales_current", "sales_base")} AS growth,
       forecast, {sql_accuracy_columns("total_sales", "forecast")}
FROM s, p""")


def _with(select: str) -> str:
    return star_query(f",\n{VISIBLE_PLAN_CTE}\n{select}")


KPI_SUMMARY_SQL = _with(f""",
yearly AS (SELECT DateKey // 10000 AS Year, sum(SalesAmount) AS sales FROM fact_sales GROUP BY 1),
fixed AS (SELECT sum(sales) FILTER (WHERE Year = {CURRENT_YEAR}) AS cur,
                 sum(sales) FILTER (WHERE Year = {BASE_YEAR}) AS base FROM yearly),
ctx AS (
  SELECT 'all' AS context, (SELECT sum(sales) FROM yearly) AS total_sales,
         (SELECT sum(Forecast) FROM visible_plan) AS forecast
  UNION ALL
  SELECT CAST(y.Year AS VARCHAR), (SELECT sum(sales) FROM yearly WHERE yearly.Year = y.Year),
         (SELECT sum(Forecast) FROM visible_plan v WHERE v.Year = y.Year)
  FROM (SELECT DISTINCT Year FROM dim_date) y),
typed AS (SELECT context, {sql_money("total_sales")} AS total_sales, {sql_money("cur")} AS sales_current,
                 {sql_money("base")} AS sales_base, {sql_money("forecast")} AS forecast FROM ctx, fixed)
SELECT context, total_sales, sales_current, sales_base, {sql_growth("sales_current", "sales_base")} AS growth,
       forecast, 1.0 - abs({sql_ratio(sql_diff("total_sales", "forecast"), "forecast")}) AS accuracy,
       CAST(sign({sql_growth("sales_current", "sales_base")}) AS INTEGER) AS growth_sign,
       CAST(sign(coalesce({sql_diff("total_sales", "forecast")}, 0)) AS INTEGER) AS variance_sign
FROM typed""")

FIXED_YEAR_SALES_BY_MONTH_SQL = star_query(f""",
m AS (SELECT CAST((DateKey // 100) % 100 AS INTEGER) AS Month,
             {sql_money(f"sum(SalesAmount) FILTER (WHERE DateKey // 10000 = {CURRENT_YEAR})")} AS sales_current,
             {sql_money(f"sum(SalesAmount) FILTER (WHERE DateKey // 10000 = {BASE_YEAR})")} AS sales_base
      FROM fact_sales WHERE DateKey // 10000 IN ({CURRENT_YEAR}, {BASE_YEAR}) GROUP BY 1),
months AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS Month)
SELECT Month, sales_current, sales_base, {sql_growth("sales_current", "sales_base")} AS growth
FROM months LEFT JOIN m USING (Month)""")

SALES_GROWTH_BY_CATEGORY_SQL = star_query(f""",
c AS (SELECT p.Category,
             {sql_money(f"sum(f.SalesAmount) FILTER (WHERE f.DateKey // 10000 = {CURRENT_YEAR})")} AS sales_current,
             {sql_money(f"sum(f.SalesAmount) FILTER (WHERE f.DateKey // 10000 = {BASE_YEAR})")} AS sales_base
      FROM fact_sales f JOIN dim_product p USING (ProductKey) GROUP BY 1)
SELECT Category, sales_current, sales_base, {sql_growth("sales_current", "sales_base")} AS growth FROM c""")

YOY_DIFFERENCE_BY_MONTH_SQL = star_query(f""",
m AS (SELECT DateKey // 100 AS ym, {sql_money("sum(SalesAmount)")} AS s FROM fact_sales GROUP BY 1),
cal AS (SELECT DISTINCT Year * 100 + Month AS ym, YearMonth FROM dim_date),
j AS (SELECT cal.YearMonth, c.s AS current_sales, p.s AS prior_sales
      FROM cal LEFT JOIN m c ON c.ym = cal.ym LEFT JOIN m p ON p.ym = cal.ym - 100)
SELECT YearMonth, current_sales, prior_sales, {sql_diff("current_sales", "prior_sales")} AS yoy_difference
FROM j WHERE current_sales IS NOT NULL OR prior_sales IS NOT NULL""")

YOY_DIFFERENCE_BY_DAY_SQL = star_query(f""",
d AS (SELECT DateKey, {sql_money("sum(SalesAmount)")} AS s FROM fact_sales GROUP BY 1),
cal AS (SELECT DateKey, Date, CAST(Date - INTERVAL 1 YEAR AS DATE) AS prior_date FROM dim_date),
j AS (SELECT cal.Date, c.s AS current_sales, p.s AS prior_sales
      FROM cal LEFT JOIN d c ON c.DateKey = cal.DateKey
      LEFT JOIN d p ON p.DateKey = year(prior_date) * 10000 + month(prior_date) * 100 + day(prior_date))
SELECT Date, current_sales, prior_sales, {sql_diff("current_sales", "prior_sales")} AS yoy_difference
FROM j WHERE current_sales IS NOT NULL OR prior_sales IS NOT NULL""")


def _by_attr_sql(attr: str, dim: str, key: str, plan_attr: str) -> str:
    return _with(f""",
actual AS (SELECT d.{attr}, sum(f.SalesAmount) AS actual FROM fact_sales f JOIN {dim} d USING ({key})
           WHERE f.DateKey // 10000 = {CURRENT_YEAR} GROUP BY 1),
plan AS (SELECT {plan_attr}, sum(Forecast) AS forecast FROM visible_plan WHERE Year = {CURRENT_YEAR} GROUP BY 1),
j AS (SELECT m.{attr}, {sql_money("a.actual")} AS actual, {sql_money("p.forecast")} AS forecast
      FROM (SELECT DISTINCT {attr} FROM {dim}) m
      LEFT JOIN actual a ON a.{attr} IS NOT DISTINCT FROM m.{attr}
      LEFT JOIN plan p ON p.{plan_attr} = m.{attr})
SELECT {attr}, actual, forecast, {sql_accuracy_columns("actual", "forecast")} FROM j""")


FORECAST_VS_ACTUAL_BY_COUNTRY_SQL = _by_attr_sql("CountryRegion", "dim_customer", "CustomerKey", "CountryRegion")
FORECAST_VS_ACTUAL_BY_BRAND_SQL = _by_attr_sql("Brand", "dim_product", "ProductKey", "Brand")

FORECAST_BY_STATE_SQL = _with(f"""
, actual AS (SELECT c.CountryRegion, c.State, sum(f.SalesAmount) AS actual
           FROM fact_sales f JOIN dim_customer c USING (CustomerKey)
           WHERE f.DateKey // 10000 = {CURRENT_YEAR} GROUP BY 1, 2),
plan AS (SELECT CountryRegion, sum(Forecast) AS forecast FROM visible_plan WHERE Year = {CURRENT_YEAR} GROUP BY 1)
SELECT m.CountryRegion, m.State, {sql_money("a.actual")} AS actual, {sql_money("p.forecast")} AS forecast
FROM (SELECT DISTINCT CountryRegion, State FROM dim_customer) m
LEFT JOIN actual a ON a.CountryRegion IS NOT DISTINCT FROM m.CountryRegion AND a.State IS NOT DISTINCT FROM m.State
LEFT JOIN plan p ON p.CountryRegion = m.CountryRegion""")

COUNTRY_COMPARISON_SQL = _with(f""",
s AS (SELECT c.CountryRegion,
             sum(f.SalesAmount) FILTER (WHERE f.DateKey // 10000 = {CURRENT_YEAR}) AS cur,
             sum(f.SalesAmount) FILTER (WHERE f.DateKey // 10000 = {BASE_YEAR}) AS base
      FROM fact_sales f JOIN dim_customer c USING (CustomerKey) GROUP BY 1),
plan AS (SELECT CountryRegion, sum(Forecast) AS forecast FROM visible_plan WHERE Year = {CURRENT_YEAR} GROUP BY 1)
SELECT m.CountryRegion, {sql_money("s.cur")} AS sales_current, {sql_money("s.base")} AS sales_base,
       {sql_money("p.forecast")} AS forecast
FROM (SELECT DISTINCT CountryRegion FROM dim_customer) m
LEFT JOIN s ON s.CountryRegion IS NOT DISTINCT FROM m.CountryRegion
LEFT JOIN plan p ON p.CountryRegion = m.CountryRegion""")

"""The star schema: five dimensions and two facts built from clean inputs.

Sales relate to date, product and customer; the plan relates to brand,
geography and year.  Brand and geography are shared by name only, so queries
that mix sales and plan aggregate each fact separately and then join.

Every builder is a plain DataFrame transformation.  Dimensions keep the
attributes of the first clean line (smallest line number) of each key, which
is a partial aggregation per key; surrogate keys are gap-free and follow a
defined order (see ``starmart.operators.keys``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, date_key
from starmart.functions.money import to_money
from starmart.operators.dedup import first_row_per_key
from starmart.operators.keys import number_in_buckets, sequential_key
from starmart.sources import schemas
from starmart.operators.joins import with_single_row

UNKNOWN = "Unknown"


@dataclass
class Star:
    """The seven star tables as DataFrames.

    ``share_lines`` are the sales lines that shares of the total refer to, where
    these are not simply ``fact_sales``.
    """
    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_geography: DataFrame
    dim_brand: DataFrame
    fact_sales: DataFrame
    fact_forecast: DataFrame
    share_lines: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Name to table, in load order."""
        return {name: getattr(self, name) for name in schemas.STAR_TABLES}

    def register(self) -> None:
        """Make each table queryable in SQL under its own name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def persist(self, level=None) -> "Star":
        """Keep every table (memory, spilling to disk, unless ``level`` says otherwise)."""
        from pyspark import StorageLevel
        level = level or StorageLevel.MEMORY_AND_DISK
        return Star(**{n: df.persist(level) for n, df in self.tables().items()})

    def unpersist(self) -> None:
        """Release every kept table."""
        for df in self.tables().values():
            df.unpersist()


def _number_by_name(df: DataFrame, key: str, name_col: str) -> DataFrame:
    """Gap-free keys in code-point order of a name column.

    Spark orders strings by UTF-8 bytes, which is code-point order.  Names are
    bucketed by the code point of their first character, which is monotone
    in that order, and numbered in parallel per bucket.
    """
    bucket = F.coalesce(F.ascii(F.col(name_col)), F.lit(-1))
    return number_in_buckets(df, key, [F.col(name_col).asc()], bucket)


def build_dim_product(sales_clean: DataFrame) -> DataFrame:
    """One row per product key with the attributes of its first clean line."""
    first = first_row_per_key(sales_clean, ["product_key"], "line_no",
                              ["product_name", "brand", "category", "subcategory"])
    return first.select(
        F.col("product_key").alias("ProductKey"), F.col("product_name").alias("ProductName"),
        F.col("brand").alias("Brand"), F.col("category").alias("Category"),
        F.col("subcategory").alias("Subcategory"))


def build_dim_customer(sales_clean: DataFrame) -> DataFrame:
    """One row per customer key with the attributes of its first clean line
    (an early 'Unknown' name beats a later real one; a move keeps the first city)."""
    cols = ["customer_code", "name", "education", "occupation", "continent", "city",
            "state", "country_region"]
    first = first_row_per_key(sales_clean, ["customer_key"], "line_no", cols)
    return first.select(
        F.col("customer_key").alias("CustomerKey"), F.col("customer_code").alias("CustomerCode"),
        F.col("name").alias("Name"), F.col("education").alias("Education"),
        F.col("occupation").alias("Occupation"), F.col("continent").alias("Continent"),
        F.col("city").alias("City"), F.col("state").alias("State"),
        F.col("country_region").alias("CountryRegion"))


def build_dim_geography(sales_clean: DataFrame, plan_clean: DataFrame) -> DataFrame:
    """Every country of the clean sales or the clean plan.  Continent is that
    of the country's first clean sales line, 'Unknown' for plan-only
    countries; keys follow code-point order of the country name."""
    sales_geo = (sales_clean.filter(F.col("country_region").isNotNull())
                 .groupBy("country_region")
                 .agg(F.min_by("continent", "line_no").alias("continent"))
                 .withColumn("_in_sales", F.lit(True)))
    plan_geo = (plan_clean.filter(F.col("country_region").isNotNull())
                .select("country_region").distinct())
    geo = sales_geo.join(plan_geo, "country_region", "full").select(
        F.when(F.col("_in_sales"), F.col("continent")).otherwise(F.lit(UNKNOWN)).alias("Continent"),
        F.col("country_region").alias("CountryRegion"))
    return _number_by_name(geo, "GeographyKey", "CountryRegion").select(
        "GeographyKey", "Continent", "CountryRegion")


def build_dim_brand(sales_clean: DataFrame, plan_clean: DataFrame) -> DataFrame:
    """Sorted union of the brands of clean sales and clean plan."""
    brands = (sales_clean.select(F.col("brand").alias("Brand"))
              .union(plan_clean.select(F.col("brand").alias("Brand")))
              .filter(F.col("Brand").isNotNull()).distinct())
    return _number_by_name(brands, "BrandKey", "Brand").select("BrandKey", "Brand")


def calendar_bounds(sales_clean: DataFrame, plan_clean: DataFrame) -> DataFrame:
    """One row (start, end): the clean sales range widened to whole plan years."""
    sales = sales_clean.agg(F.min("order_date").alias("s0"), F.max("order_date").alias("s1"))
    plan = plan_clean.agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    p0 = F.make_date(F.col("y0"), F.lit(1), F.lit(1))
    p1 = F.make_date(F.col("y1"), F.lit(12), F.lit(31))
    return with_single_row(sales, plan).select(
        F.least(F.col("s0"), p0).alias("start"), F.greatest(F.col("s1"), p1).alias("end"))


def build_dim_date(sales_clean: DataFrame, plan_clean: DataFrame) -> DataFrame:
    """Gap-free calendar covering all clean sales and every whole plan year."""
    return calendar_from_bounds(calendar_bounds(sales_clean, plan_clean))


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """One row per day between ``start`` and ``end`` inclusive, with attributes."""
    days = bounds.filter(F.col("start").isNotNull()).select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("Date"))
    return days.select(*calendar_columns("Date"))


def build_fact_sales(sales_clean: DataFrame, first_key: int = 1) -> DataFrame:
    """One row per clean line, keyed gap-free in line-number order."""
    lines = sales_clean.select(
        "line_no",
        date_key("order_date").alias("DateKey"),
        F.col("product_key").alias("ProductKey"),
        F.col("customer_key").alias("CustomerKey"),
        F.col("quantity").alias("Quantity"),
        F.col("net_price").alias("NetPrice"),
        to_money("quantity", "net_price").alias("SalesAmount"),
    )
    keyed = sequential_key(lines, "SalesKey", [F.col("line_no").asc()], "line_no", start=first_key)
    return keyed.select(*schemas.FACT_SALES.fieldNames())


def build_fact_forecast(plan_clean: DataFrame, dim_brand: DataFrame,
                        dim_geography: DataFrame) -> DataFrame:
    """One row per clean plan row, with brand and geography keys found by exact
    name; keyed gap-free in plan line order.  Conflicting rows all stay."""
    joined = (plan_clean
              .join(dim_brand, plan_clean["brand"] == dim_brand["Brand"], "left")
              .join(dim_geography.select("GeographyKey", "CountryRegion"),
                    plan_clean["country_region"] == F.col("CountryRegion"), "left"))
    rows = joined.select("line_no", F.col("year").alias("Year"), "GeographyKey", "BrandKey",
                         F.col("forecast").alias("Forecast"))
    keyed = sequential_key(rows, "ForecastKey", [F.col("line_no").asc()], "line_no")
    return keyed.select(*schemas.FACT_FORECAST.fieldNames())


def build_star(sales_clean: DataFrame, plan_clean: DataFrame, keep: bool = False) -> Star:
    """All seven tables from clean sales lines and clean plan rows.

    With ``keep`` the brand and geography dimensions are persisted before the
    plan fact looks its keys up in them, so they are computed once.
    """
    dim_brand = build_dim_brand(sales_clean, plan_clean)
    dim_geography = build_dim_geography(sales_clean, plan_clean)
    if keep:
        dim_brand, dim_geography = dim_brand.persist(), dim_geography.persist()
    return Star(
        dim_date=build_dim_date(sales_clean, plan_clean),
        dim_product=build_dim_product(sales_clean),
        dim_customer=build_dim_customer(sales_clean),
        dim_geography=dim_geography,
        dim_brand=dim_brand,
        fact_sales=build_fact_sales(sales_clean),
        fact_forecast=build_fact_forecast(plan_clean, dim_brand, dim_geography),
    )


def conform(star: Star) -> Star:
    """Cast every table to its declared column types and order."""
    out = {}
    for name, df in star.tables().items():
        schema = schemas.STAR_TABLES[name]
        out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Star(**out)




# ---------------------------------------------------------------------------
# The seven star tables stated in SQL (DuckDB dialect); the tests compare the
# Spark builders with it.

def star_ctes(source: str = "sales_export") -> str:
    """CTEs for clean inputs and the seven star tables (named as the tables)."""
    from starmart.plans.cleaning import plan_clean_ctes, sales_clean_ctes
    return f"""{sales_clean_ctes(source)},{plan_clean_ctes()},
dim_product AS (
  SELECT product_key AS ProductKey, product_name AS ProductName, brand AS Brand,
         category AS Category, subcategory AS Subcategory
  FROM (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY line_no) AS rn FROM sales_clean)
  WHERE rn = 1),
dim_customer AS (
  SELECT customer_key AS CustomerKey, customer_code AS CustomerCode, name AS Name, education AS Education,
         occupation AS Occupation, continent AS Continent, city AS City, state AS State,
         country_region AS CountryRegion
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY line_no) AS rn FROM sales_clean)
  WHERE rn = 1),
geo_sales AS (
  SELECT country_region, continent
  FROM (SELECT country_region, continent, row_number() OVER (PARTITION BY country_region ORDER BY line_no) AS rn
        FROM sales_clean WHERE country_region IS NOT NULL)
  WHERE rn = 1),
geo_all AS (
  SELECT country_region, continent FROM geo_sales
  UNION ALL
  SELECT DISTINCT country_region, 'Unknown' FROM plan_clean
  WHERE country_region IS NOT NULL AND country_region NOT IN (SELECT country_region FROM geo_sales)),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY country_region) AS BIGINT) AS GeographyKey,
         continent AS Continent, country_region AS CountryRegion FROM geo_all),
dim_brand AS (
  SELECT CAST(row_number() OVER (ORDER BY Brand) AS BIGINT) AS BrandKey, Brand
  FROM (SELECT brand AS Brand FROM sales_clean WHERE brand IS NOT NULL
        UNION SELECT brand FROM plan_clean WHERE brand IS NOT NULL)),
calendar_bounds AS (
  SELECT least(s0, make_date(y0, 1, 1)) AS d0, greatest(s1, make_date(y1, 12, 31)) AS d1
  FROM (SELECT min(order_date) AS s0, max(order_date) AS s1 FROM sales_clean),
       (SELECT min(year) AS y0, max(year) AS y1 FROM plan_clean)),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS Date,
         CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS Quarter,
         'Q' || quarter(d) || ' ' || year(d) AS QuarterName, CAST(month(d) AS INTEGER) AS Month,
         strftime(d, '%B') AS MonthName, strftime(d, '%b') AS MonthShort, strftime(d, '%Y-%m') AS YearMonth,
         CAST(day(d) AS INTEGER) AS Day, strftime(d, '%A') AS DayName,
         CAST(isodow(d) AS INTEGER) AS WeekdayNum, isodow(d) IN (6, 7) AS IsWeekend
  FROM (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d
        FROM calendar_bounds WHERE d0 IS NOT NULL)),
fact_sales_lines AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS SalesKey,
         CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS DateKey,
         product_key AS ProductKey, customer_key AS CustomerKey, quantity AS Quantity, net_price AS NetPrice,
         CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2)) AS SalesAmount, line_no
  FROM sales_clean),
fact_sales AS (SELECT SalesKey, DateKey, ProductKey, CustomerKey, Quantity, NetPrice, SalesAmount
               FROM fact_sales_lines),
fact_forecast AS (
  SELECT CAST(row_number() OVER (ORDER BY p.line_no) AS BIGINT) AS ForecastKey, p.year AS Year,
         g.GeographyKey, b.BrandKey, p.forecast AS Forecast
  FROM plan_clean p LEFT JOIN dim_brand b ON p.brand = b.Brand
  LEFT JOIN dim_geography g ON p.country_region = g.CountryRegion)"""


def star_query(select: str, source: str = "sales_export") -> str:
    """A DuckDB query over the star tables built from the input views."""
    return f"WITH {star_ctes(source)}\n{select}"


DIM_PRODUCT_SQL = star_query("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = star_query("SELECT * FROM dim_customer")
DIM_GEOGRAPHY_SQL = star_query("SELECT * FROM dim_geography")
DIM_BRAND_SQL = star_query("SELECT * FROM dim_brand")
DIM_DATE_SQL = star_query("SELECT * FROM dim_date")
FACT_SALES_SQL = star_query("SELECT * FROM fact_sales")
FACT_FORECAST_SQL = star_query("SELECT * FROM fact_forecast")

"""Declared schemas of the raw inputs and of the seven star tables.

Reading with declared schemas (never inference) keeps types stable across
files and lets the Parquet reader prune columns and push filters.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(spec):
    return StructType([StructField(n, t, True) for n, t in spec])


# The 18 columns that make up one business line of the sales export; rows equal
# in all of them are re-extractions of the same line.
BUSINESS_COLUMNS = [
    "product_key", "product_name", "brand", "color", "subcategory", "category",
    "customer_key", "customer_code", "name", "education", "occupation",
    "continent", "city", "state", "country_region", "order_date",
    "quantity", "net_price",
]

SALES_EXPORT = _schema([
    ("line_no", LongType()),
    ("extracted_at", TimestampType()),
    ("product_key", LongType()),
    ("product_name", StringType()),
    ("brand", StringType()),
    ("color", StringType()),
    ("subcategory", StringType()),
    ("category", StringType()),
    ("customer_key", LongType()),
    ("customer_code", StringType()),
    ("name", StringType()),
    ("education", StringType()),
    ("occupation", StringType()),
    ("continent", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country_region", StringType()),
    ("order_date", StringType()),
    ("quantity", LongType()),
    ("net_price", DoubleType()),
])

SALES_TEXT_COLUMNS = [f.name for f in SALES_EXPORT.fields
                      if isinstance(f.dataType, StringType)]

# Plan columns whose equality defines a repeated plan row.
PLAN_COLUMNS = ["country_region", "brand", "forecast", "year"]

FORECAST_PLAN = _schema([
    ("line_no", LongType()),
    ("country_region", StringType()),
    ("brand", StringType()),
    ("forecast", DoubleType()),
    ("year", LongType()),
])

PLAN_MONTHLY = _schema([
    ("line_no", LongType()),
    ("country_region", StringType()),
    ("brand", StringType()),
    ("year", LongType()),
    ("month", LongType()),
    ("forecast", DoubleType()),
])

PRICE_LIST = _schema([
    ("price_no", LongType()),
    ("product_key", LongType()),
    ("valid_from", DateType()),
    ("list_price", DoubleType()),
])

SALES_CLEAN = _schema([
    ("line_no", LongType()),
    ("product_key", LongType()),
    ("product_name", StringType()),
    ("brand", StringType()),
    ("subcategory", StringType()),
    ("category", StringType()),
    ("customer_key", LongType()),
    ("customer_code", StringType()),
    ("name", StringType()),
    ("education", StringType()),
    ("occupation", StringType()),
    ("continent", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country_region", StringType()),
    ("order_date", DateType()),
    ("quantity", LongType()),
    ("net_price", DoubleType()),
])

MONEY = DecimalType(18, 2)

DIM_DATE = _schema([
    ("DateKey", IntegerType()), ("Date", DateType()), ("Year", IntegerType()),
    ("Quarter", IntegerType()), ("QuarterName", StringType()), ("Month", IntegerType()),
    ("MonthName", StringType()), ("MonthShort", StringType()), ("YearMonth", StringType()),
    ("Day", IntegerType()), ("DayName", StringType()), ("WeekdayNum", IntegerType()),
    ("IsWeekend", BooleanType()),
])

DIM_PRODUCT = _schema([
    ("ProductKey", LongType()), ("ProductName", StringType()), ("Brand", StringType()),
    ("Category", StringType()), ("Subcategory", StringType()),
])

DIM_CUSTOMER = _schema([
    ("CustomerKey", LongType()), ("CustomerCode", StringType()), ("Name", StringType()),
    ("Education", StringType()), ("Occupation", StringType()), ("Continent", StringType()),
    ("City", StringType()), ("State", StringType()), ("CountryRegion", StringType()),
])

DIM_GEOGRAPHY = _schema([
    ("GeographyKey", LongType()), ("Continent", StringType()), ("CountryRegion", StringType()),
])

DIM_BRAND = _schema([("BrandKey", LongType()), ("Brand", StringType())])

FACT_SALES = _schema([
    ("SalesKey", LongType()), ("DateKey", IntegerType()), ("ProductKey", LongType()),
    ("CustomerKey", LongType()), ("Quantity", LongType()), ("NetPrice", DoubleType()),
    ("SalesAmount", MONEY),
])

FACT_FORECAST = _schema([
    ("ForecastKey", LongType()), ("Year", IntegerType()), ("GeographyKey", LongType()),
    ("BrandKey", LongType()), ("Forecast", MONEY),
])

# The seven star tables in load order.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_geography": DIM_GEOGRAPHY,
    "dim_brand": DIM_BRAND,
    "fact_sales": FACT_SALES,
    "fact_forecast": FACT_FORECAST,
}

"""Profiling of the raw export and of the cleaned data.

These jobs measure what cleaning has to deal with: nulls, padding, repeats,
drifting attributes and conflicting plan rows.  Each is one or two
aggregations; per-column statistics are computed in a single pass with one
aggregate expression per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Column
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, TimestampType

from starmart.functions.money import MONEY_SUM, to_money
from starmart.functions.text import has_padding
from starmart.operators.dedup import first_of_equal_rows, gather_equal_rows
from starmart.plans.cleaning import DEMOGRAPHIC_COLUMNS, dedup_sales
from starmart.sources.schemas import BUSINESS_COLUMNS
from starmart.operators.joins import with_single_row

# A sketch of 2^14 registers is off by about 1%, well inside a 5% error bound.
LOG2_REGISTERS = 14


def value_text(field: StructField) -> Column:
    """A column as text that is equal exactly for equal values: -0.0 becomes 0.0,
    timestamps their microsecond count."""
    c = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    elif isinstance(field.dataType, TimestampType):
        c = F.unix_micros(c)
    return c.cast("string")


def stacked_values(raw: DataFrame) -> DataFrame:
    """One row (column index ``i``, value as text ``v``) per cell of ``raw``.

    Profiling over this narrow table groups by (column, value) once instead of
    running one distinct aggregate per column.
    """
    items = [F.struct(F.lit(i).alias("i"), value_text(field).alias("v")) for i, field in enumerate(raw.schema.fields)]
    return raw.select(F.inline(F.array(*items)))


def _column_names(raw: DataFrame) -> Column:
    return F.element_at(F.array(*[F.lit(f.name) for f in raw.schema.fields]), F.col("i") + 1)


def column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: nulls, exact distinct values, padded text values, and
    text minimum and maximum in code-point order.

    One aggregation to (column, value) with its row count - a map-side
    partial step collapses repeated values - then one small aggregation per
    column.
    """
    text = [i for i, f in enumerate(raw.schema.fields) if isinstance(f.dataType, StringType)]
    per_value = stacked_values(raw).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("i").isin(*text) if text else F.lit(False)
    v = F.col("v")
    per_column = per_value.groupBy("i").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count(v).alias("distinct_count"),
        F.coalesce(F.sum(F.when(has_padding(v), F.col("n"))), F.lit(0)).cast("long").alias("padded"),
        F.min(v).alias("lo"), F.max(v).alias("hi"))
    return per_column.select(
        _column_names(raw).alias("column_name"), "null_count", "distinct_count",
        F.when(is_text, F.col("padded")).cast("long").alias("padded_count"),
        F.when(is_text, F.col("lo")).alias("min_value"), F.when(is_text, F.col("hi")).alias("max_value"))


def approx_distinct_profile(raw: DataFrame, log2_registers: int = LOG2_REGISTERS) -> DataFrame:
    """Per raw column: an estimate of its distinct non-null values.

    One pass and one aggregate: every column gets a mergeable sketch of fixed
    size, so only sketches are shuffled.  A sketch skips empty strings, so every
    value gets a character in front.
    """
    names = [field.name for field in raw.schema.fields]
    sketches = raw.select(*[F.concat(F.lit("="), value_text(field)).alias(field.name) for field in raw.schema.fields]).agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(name, log2_registers)).alias(name) for name in names])
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"),
                              F.coalesce(F.col(name), F.lit(0)).cast("double").alias("distinct_estimate"))
                     for name in names])
    return sketches.select(F.inline(rows))


def duplicate_impact(raw: DataFrame, deduped: DataFrame | None = None) -> DataFrame:
    """How much exact repeats inflate the export: repeat count and rate, and
    sales with and without repeats.  One aggregation over the 18 business
    columns (or the already de-duplicated lines with their ``copies``), then
    one small total."""
    groups = dedup_sales(raw) if deduped is None else deduped
    amount = to_money("quantity", "net_price")
    counted = groups.select("copies", amount.alias("amount"))
    totals = counted.agg(
        F.sum("copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("amount") * F.col("copies")).cast(MONEY_SUM).alias("raw_amount"),
        F.sum("amount").cast(MONEY_SUM).alias("dedup_amount"))
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    dedup = F.col("dedup_amount")
    return totals.select(
        raw_rows.alias("raw_rows"), F.col("distinct_rows").cast("long"),
        (raw_rows - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        F.when(raw_rows == 0, F.lit(None)).otherwise(
            (raw_rows - F.col("distinct_rows")).cast("double") / raw_rows.cast("double")).alias("duplicate_rate"),
        "raw_amount", "dedup_amount",
        F.when(dedup.isNull() | (dedup == 0), F.lit(None)).otherwise(
            F.col("raw_amount").cast("double") / dedup.cast("double")).alias("inflation"))


def null_patterns(raw: DataFrame, deduped: DataFrame | None = None) -> DataFrame:
    """Which demographic fields are missing together, on de-duplicated lines:
    line and customer counts per pattern and their shares."""
    lines = (dedup_sales(raw) if deduped is None else deduped).select(
        "customer_key", *[F.col(c).isNull().alias(f"{c}_null") for c in DEMOGRAPHIC_COLUMNS])
    flags = [f"{c}_null" for c in DEMOGRAPHIC_COLUMNS]
    per_customer = lines.groupBy(*flags, "customer_key").agg(F.count(F.lit(1)).alias("_n"))
    per_pattern = per_customer.groupBy(*flags).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("customer_key").alias("customers"))
    totals = lines.agg(F.count(F.lit(1)).alias("_all_rows"),
                       F.count_distinct("customer_key").alias("_all_customers"))
    return with_single_row(per_pattern, totals).select(
        *flags, "rows",
        (F.col("rows") / F.col("_all_rows")).alias("row_share"),
        "customers",
        F.when(F.col("_all_customers") == 0, F.lit(None))
        .otherwise(F.col("customers") / F.col("_all_customers")).alias("customer_share"))


def value_domains(sales_clean: DataFrame,
                  columns=("country_region", "continent", "brand", "category")) -> DataFrame:
    """Members of a few descriptive columns in clean lines, with line counts."""
    stacked = sales_clean.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def forecast_grain_check(plan_clean: DataFrame) -> DataFrame:
    """(country, brand, year) groups of the clean plan holding more than one
    row; an empty result means the three columns form a key."""
    keys = ["country_region", "brand", "year"]
    return (plan_clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("forecast").alias("distinct_forecasts"),
                 F.sum("forecast").cast(MONEY_SUM).alias("forecast_total"))
            .filter(F.col("rows") > 1))


PRODUCT_ATTRIBUTES = ["product_name", "brand", "category", "subcategory"]
CUSTOMER_ATTRIBUTES = ["customer_code", "name", "education", "occupation", "continent", "city",
                       "state", "country_region"]


def _conflicts(sales_clean: DataFrame, key: str, attrs: list[str], dimension: str) -> DataFrame:
    versions = first_of_equal_rows(sales_clean.select("line_no", key, *attrs), [key, *attrs], "line_no")
    return (versions.groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"), F.min("line_no").alias("kept_line_no"))
            .filter(F.col("versions") > 1)
            .select(F.lit(dimension).alias("dimension"), F.col(key).alias("natural_key"),
                    "versions", "kept_line_no"))


def dimension_key_conflicts(sales_clean: DataFrame) -> DataFrame:
    """Products and customers whose attributes differ across their clean lines,
    with the number of versions and the line the dimension keeps."""
    return (_conflicts(sales_clean, "product_key", PRODUCT_ATTRIBUTES, "product")
            .unionByName(_conflicts(sales_clean, "customer_key", CUSTOMER_ATTRIBUTES, "customer")))




# ---------------------------------------------------------------------------
# The profiles stated in SQL (DuckDB dialect); the tests compare the jobs with it.

def _column_profile_sql() -> str:
    from starmart.plans.cleaning import sql_whitespace
    from starmart.sources.schemas import SALES_EXPORT
    ws = sql_whitespace()
    parts = []
    for f in SALES_EXPORT.fields:
        c = f.name
        if isinstance(f.dataType, StringType):
            text = (f"CAST(count(*) FILTER (WHERE trim({c}, {ws}) <> {c}) AS BIGINT), "
                    f"min({c}), max({c})")
        else:
            text = "CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
                     f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, {text} FROM sales_export")
    body = "\nUNION ALL ".join(parts)
    return f"""SELECT column_name, null_count, distinct_count, padded_count, min_value, max_value FROM (
{body}) AS p(column_name, null_count, distinct_count, padded_count, min_value, max_value)"""


COLUMN_PROFILE_SQL = _column_profile_sql()

_BIZ = ", ".join(BUSINESS_COLUMNS)

DUPLICATE_IMPACT_SQL = f"""WITH g AS (
  SELECT count(*) AS copies,
         CAST(round_even(quantity * net_price * 100, 0) / 100 AS DECIMAL(18,2)) AS amount
  FROM sales_export GROUP BY {_BIZ}),
t AS (SELECT sum(copies) AS raw_rows, count(*) AS distinct_rows, sum(amount * copies) AS raw_amount,
             sum(amount) AS dedup_amount FROM g)
SELECT CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(coalesce(raw_rows, 0) - distinct_rows AS BIGINT) AS duplicate_rows,
       CASE WHEN coalesce(raw_rows, 0) = 0 THEN NULL
            ELSE CAST(raw_rows - distinct_rows AS DOUBLE) / CAST(raw_rows AS DOUBLE) END AS duplicate_rate,
       CAST(raw_amount AS DECIMAL(28,2)) AS raw_amount, CAST(dedup_amount AS DECIMAL(28,2)) AS dedup_amount,
       CASE WHEN dedup_amount IS NULL OR dedup_amount = 0 THEN NULL
            ELSE CAST(CAST(raw_amount AS DECIMAL(28,2)) AS DOUBLE) / CAST(CAST(dedup_amount AS DECIMAL(28,2)) AS DOUBLE)
       END AS inflation
FROM t"""

NULL_PATTERNS_SQL = f"""WITH d AS (
  SELECT customer_key, name IS NULL AS name_null, education IS NULL AS education_null,
         occupation IS NULL AS occupation_null
  FROM (SELECT *, row_number() OVER (PARTITION BY {_BIZ} ORDER BY line_no) AS rn FROM sales_export) WHERE rn = 1),
tot AS (SELECT count(*) AS all_rows, count(DISTINCT customer_key) AS all_customers FROM d)
SELECT name_null, education_null, occupation_null, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / CAST(any_value(all_rows) AS DOUBLE) AS row_share,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(count(DISTINCT customer_key) AS DOUBLE) / CAST(any_value(all_customers) AS DOUBLE) AS customer_share
FROM d, tot GROUP BY 1, 2, 3"""


def _clean_query(select: str) -> str:
    from starmart.plans.cleaning import plan_clean_ctes, sales_clean_ctes
    return f"WITH {sales_clean_ctes()},{plan_clean_ctes()}\n{select}"


VALUE_DOMAINS_SQL = _clean_query("""SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'country_region' AS column_name, country_region AS value FROM sales_clean
  UNION ALL SELECT 'continent', continent FROM sales_clean
  UNION ALL SELECT 'brand', brand FROM sales_clean
  UNION ALL SELECT 'category', category FROM sales_clean)
WHERE value IS NOT NULL GROUP BY 1, 2""")

FORECAST_GRAIN_CHECK_SQL = _clean_query("""SELECT country_region, brand, year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT forecast) AS BIGINT) AS distinct_forecasts,
       CAST(sum(forecast) AS DECIMAL(28,2)) AS forecast_total
FROM plan_clean GROUP BY 1, 2, 3 HAVING count(*) > 1""")


def _conflicts_sql(dimension: str, key: str, attrs: list[str]) -> str:
    cols = ", ".join([key, *attrs])
    return f"""SELECT '{dimension}' AS dimension, {key} AS natural_key, CAST(count(*) AS BIGINT) AS versions,
       min(first_line) AS kept_line_no
FROM (SELECT {cols}, min(line_no) AS first_line FROM sales_clean GROUP BY {cols})
GROUP BY {key} HAVING count(*) > 1"""


DIMENSION_KEY_CONFLICTS_SQL = _clean_query(
    _conflicts_sql("product", "product_key", PRODUCT_ATTRIBUTES) + "\nUNION ALL\n"
    + _conflicts_sql("customer", "customer_key", CUSTOMER_ATTRIBUTES))


# ---------------------------------------------------------------------------
# Re-extraction and lateness: how the export repeats and delays lines.  These
# size the memory that repeat detection needs and the look-back window of
# incremental loads.

MICROS_PER_DAY = 86_400_000_000
LATE_DAYS = (30, 60, 90)


def repeat_extraction_profile(raw: DataFrame) -> DataFrame:
    """Per number of copies of a business line: how many lines were extracted
    that often, the raw rows they account for, and the time between a line's
    first and last extraction (mean and maximum, in days).  The microseconds of
    a few hundred thousand lines that span a year exceed 64 bits, so they are
    added up as decimals."""
    gathered = gather_equal_rows(raw.select("extracted_at", *BUSINESS_COLUMNS), BUSINESS_COLUMNS)
    per_line = gathered.groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.max(F.unix_micros("extracted_at")) - F.min(F.unix_micros("extracted_at"))).alias("span"))
    per_copies = per_line.groupBy("copies").agg(
        F.count(F.lit(1)).alias("business_lines"),
        F.sum(F.col("span").cast("decimal(20,0)")).alias("span_total"), F.max("span").alias("span_max"))
    return per_copies.select(
        F.col("copies").cast("long"), "business_lines",
        (F.col("copies") * F.col("business_lines")).cast("long").alias("raw_rows"),
        (F.col("span_total").cast("double") / (F.col("business_lines").cast("decimal(20,0)") * MICROS_PER_DAY).cast("double"))
        .alias("mean_span_days"),
        (F.col("span_max").cast("double") / F.lit(float(MICROS_PER_DAY))).alias("max_span_days"))


def late_line_profile(raw: DataFrame) -> DataFrame:
    """Per order month of the clean lines: how many lines there are and how
    many were first extracted more than 30, 60 and 90 days after the order
    date (days counted in UTC), with the largest delay."""
    from starmart.plans.cleaning import assess_lines
    firsts = gather_equal_rows(raw, BUSINESS_COLUMNS).groupBy(*BUSINESS_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.min(F.unix_micros("extracted_at")).alias("_first_us"))
    kept = assess_lines(firsts).filter(F.col("reason").isNull())
    lag = (F.floor(F.col("_first_us") / F.lit(MICROS_PER_DAY)) - F.unix_date("_order_date")).cast("int")
    lines = kept.select(F.date_format("_order_date", "yyyy-MM").alias("YearMonth"), lag.alias("lag"))
    return lines.groupBy("YearMonth").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("lag") > d).alias(f"late_{d}") for d in LATE_DAYS],
        F.max("lag").alias("max_lag_days"))


REPEAT_EXTRACTION_PROFILE_SQL = f"""WITH per_line AS (
  SELECT count(*) AS copies, max(epoch_us(extracted_at)) - min(epoch_us(extracted_at)) AS span
  FROM sales_export GROUP BY {_BIZ}),
per_copies AS (
  SELECT copies, count(*) AS business_lines, sum(span) AS span_total, max(span) AS span_max
  FROM per_line GROUP BY copies)
SELECT CAST(copies AS BIGINT) AS copies, CAST(business_lines AS BIGINT) AS business_lines,
       CAST(copies * business_lines AS BIGINT) AS raw_rows,
       CAST(span_total AS DOUBLE) / CAST(CAST(business_lines AS HUGEINT) * {MICROS_PER_DAY} AS DOUBLE) AS mean_span_days,
       CAST(span_max AS DOUBLE) / {float(MICROS_PER_DAY)} AS max_span_days
FROM per_copies"""


def _late_line_sql() -> str:
    from starmart.plans.cleaning import sales_clean_ctes
    firsts = (f"(SELECT min(line_no) AS line_no, {_BIZ}, min(epoch_us(extracted_at)) AS first_us "
              f"FROM sales_export GROUP BY {_BIZ})")
    late = ", ".join(f"CAST(count(*) FILTER (WHERE lag > {d}) AS BIGINT) AS late_{d}" for d in LATE_DAYS)
    return f"""WITH {sales_clean_ctes(firsts)},
firsts AS {firsts},
lines AS (
  SELECT strftime(a.parsed_date, '%Y-%m') AS YearMonth,
         CAST(f.first_us // {MICROS_PER_DAY} - (a.parsed_date - DATE '1970-01-01') AS INTEGER) AS lag
  FROM sales_assessed a JOIN firsts f USING (line_no) WHERE a.reason IS NULL)
SELECT YearMonth, CAST(count(*) AS BIGINT) AS lines, {late}, max(lag) AS max_lag_days
FROM lines GROUP BY 1"""


LATE_LINE_PROFILE_SQL = _late_line_sql()

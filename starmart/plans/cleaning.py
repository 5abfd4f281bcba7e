"""Cleaning of the raw sales export and of the sales plan.

Sales lines are cleaned in a fixed order, because the order changes results:

1. exact repeats (equal in the 18 business columns, nulls equal, before any
   trimming) keep only the row with the smallest line number;
2. every text value loses leading and trailing white space;
3. the order date must be month/day/four-digit-year text naming a real day;
4. quantity, then unit price, must be present and positive;
5. missing name, education and occupation become 'Unknown';
6. unit price is rounded half to even to 4 decimals.

The de-duplication is the only shuffle; steps 2-6 are narrow expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import parse_mdy
from starmart.functions.money import cents_round, half_even
from starmart.functions.text import strip_ws
from starmart.operators.dedup import first_of_equal_rows, row_digest
from starmart.operators.rules import first_failure
from starmart.sources.schemas import BUSINESS_COLUMNS, PLAN_COLUMNS, SALES_CLEAN

TEXT_BUSINESS_COLUMNS = [
    "product_name", "brand", "color", "subcategory", "category", "customer_code",
    "name", "education", "occupation", "continent", "city", "state",
    "country_region", "order_date",
]
DEMOGRAPHIC_COLUMNS = ["name", "education", "occupation"]
REASONS = ["duplicate", "bad_date", "bad_quantity", "bad_price"]
UNKNOWN = "Unknown"


def trim_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip white space from both ends of the given text columns."""
    return df.withColumns({c: strip_ws(c) for c in columns if c in df.columns})


def sales_rule_failure() -> Column:
    """Reason a trimmed, de-duplicated line is rejected, or null when kept."""
    q, p = F.col("quantity"), F.col("net_price")
    return first_failure([
        ("bad_date", F.col("_order_date").isNull()),
        ("bad_quantity", q.isNull() | (q <= 0)),
        ("bad_price", p.isNull() | F.isnan(p) | (p <= 0)),
    ])


def dedup_sales(raw: DataFrame) -> DataFrame:
    """Step 1: one row per distinct business line, with its first line number
    and the number of raw rows (``copies``) it stands for."""
    return first_of_equal_rows(raw.select("line_no", *BUSINESS_COLUMNS),
                               BUSINESS_COLUMNS, "line_no", count_col="copies")


def assess_lines(lines: DataFrame) -> DataFrame:
    """Steps 2-4 on de-duplicated lines: trim, parse the date, and name the
    first failing rule in ``reason`` (null for lines that are kept)."""
    trimmed = trim_text(lines, TEXT_BUSINESS_COLUMNS)
    parsed = trimmed.withColumn("_order_date", parse_mdy("order_date"))
    return parsed.withColumn("reason", sales_rule_failure())


def finish_clean(assessed: DataFrame, *more: str) -> DataFrame:
    """Steps 5-6 on the kept lines, in the clean-sales column layout; ``more`` columns follow."""
    kept = assessed.filter(F.col("reason").isNull())
    out = kept.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in DEMOGRAPHIC_COLUMNS},
        "order_date": F.col("_order_date"),
        "net_price": half_even("net_price", 4),
    })
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SALES_CLEAN.fields], *more)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean sales lines of a raw export (all six steps)."""
    return finish_clean(assess_lines(dedup_sales(raw)))


def rejected_sales_lines(raw: DataFrame, deduped: DataFrame | None = None) -> DataFrame:
    """Every raw row that cleaning removes, with the first rule it fails.

    ``duplicate_of`` names the kept line for repeats.  Kept and rejected line
    numbers are disjoint and together cover the export.  Repeats are found by
    joining the digest of every raw row to that of the first line of its group
    (a group repeated very often is a skewed key that adaptive execution
    splits); rule failures come from the de-duplicated lines, so each line is
    assessed once.  ``deduped`` may pass the result of ``dedup_sales(raw)``
    when it is already at hand.
    """
    deduped = dedup_sales(raw) if deduped is None else deduped
    digest = row_digest(BUSINESS_COLUMNS).alias("_digest")
    firsts = deduped.select(F.col("line_no").alias("_first"), digest)
    repeats = (raw.select("line_no", digest).join(firsts, "_digest").filter(F.col("line_no") != F.col("_first"))
               .select("line_no", F.lit("duplicate").alias("reason"), F.col("_first").alias("duplicate_of")))
    failed = (assess_lines(deduped).filter(F.col("reason").isNotNull())
              .select("line_no", "reason", F.lit(None).cast("long").alias("duplicate_of")))
    return repeats.unionByName(failed)


def stage_audit(raw: DataFrame) -> DataFrame:
    """Nine counts that account for every raw row through cleaning.

    rows_read = duplicates + bad_date + bad_quantity + bad_price + rows_kept.
    One aggregate over the de-duplicated lines (weighted by their copies).
    """
    assessed = assess_lines(dedup_sales(raw))
    return audit_counts(assessed)


def audit_counts(assessed: DataFrame) -> DataFrame:
    """The stage audit of already assessed, de-duplicated lines."""
    kept = F.col("reason").isNull()
    counts = assessed.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_read"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicates"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
        F.count_if(F.col("reason") == "bad_quantity").alias("bad_quantity"),
        F.count_if(F.col("reason") == "bad_price").alias("bad_price"),
        *[F.count_if(kept & F.col(c).isNull()).alias(f"filled_{c}") for c in DEMOGRAPHIC_COLUMNS],
        F.count_if(kept).alias("rows_kept"),
    )
    stages = ["rows_read", "duplicates", "bad_date", "bad_quantity", "bad_price",
              "filled_name", "filled_education", "filled_occupation", "rows_kept"]
    stacked = F.array(*[F.struct(F.lit(i + 1).alias("seq"), F.lit(s).alias("stage"),
                                 F.col(s).cast("long").alias("row_count"))
                        for i, s in enumerate(stages)])
    return counts.select(F.inline(stacked)).select(
        F.col("seq").cast("int"), "stage", "row_count")


def color_redundancy_check(raw: DataFrame, deduped: DataFrame | None = None) -> DataFrame:
    """Whether ``color`` repeats ``subcategory`` on every de-duplicated,
    trimmed line.  A null on either side counts as a mismatch."""
    trimmed = trim_text(dedup_sales(raw) if deduped is None else deduped, ["color", "subcategory"])
    same = F.coalesce(F.col("color") == F.col("subcategory"), F.lit(False))
    return trimmed.agg(F.count_if(~same).alias("mismatches")).select(
        "mismatches", (F.col("mismatches") == 0).alias("color_dropped"))


def clean_forecast(plan: DataFrame, *more: str) -> DataFrame:
    """Clean plan rows: exact repeats keep the smallest line number, country
    and brand are trimmed, amounts are rounded half to even to cents, the year
    becomes an integer, and non-positive amounts are flagged (not removed).
    ``more`` columns (a finer grain, such as the month) are compared too and kept."""
    columns = [*PLAN_COLUMNS, *more]
    deduped = first_of_equal_rows(plan.select("line_no", *columns), columns, "line_no")
    forecast = cents_round("forecast")
    return deduped.select(
        "line_no",
        strip_ws("country_region").alias("country_region"),
        strip_ws("brand").alias("brand"),
        forecast.alias("forecast"),
        F.col("year").cast("int").alias("year"), *more,
        (forecast <= 0).alias("flagged"),
    )


def forecast_review_flags(plan_clean: DataFrame) -> DataFrame:
    """Clean plan rows with an amount at most zero: kept in the plan, listed
    here for review."""
    return plan_clean.filter(F.col("forecast") <= 0).drop("flagged")


# ---------------------------------------------------------------------------
# The cleaning rules stated in SQL (DuckDB dialect); the tests compare the
# Spark jobs with it.  Input tables are views named after the input tables.

def sql_whitespace() -> str:
    """The trimmed character set as a DuckDB string expression."""
    from starmart.functions.text import WHITESPACE
    return " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def sales_clean_ctes(source: str = "sales_export", prefix: str = "sales") -> str:
    """CTEs {prefix}_ranked, {prefix}_trimmed, {prefix}_assessed and
    {prefix}_clean over a relation with the export columns."""
    ws = sql_whitespace()
    biz = ", ".join(BUSINESS_COLUMNS)
    trims = ", ".join(f"trim({c}, {ws}) AS {c}" if c in TEXT_BUSINESS_COLUMNS else c
                      for c in BUSINESS_COLUMNS)
    return f"""
{prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {biz} ORDER BY line_no) AS dup_rank,
         min(line_no) OVER (PARTITION BY {biz}) AS first_line
  FROM {source}),
{prefix}_trimmed AS (
  SELECT line_no, {trims} FROM {prefix}_ranked WHERE dup_rank = 1),
{prefix}_assessed AS (
  SELECT *, CASE WHEN parsed_date IS NULL THEN 'bad_date'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                 WHEN net_price IS NULL OR isnan(net_price) OR net_price <= 0 THEN 'bad_price' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                       THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS parsed_date
        FROM {prefix}_trimmed)),
{prefix}_clean AS (
  SELECT line_no, product_key, product_name, brand, subcategory, category, customer_key, customer_code,
         coalesce(name, 'Unknown') AS name, coalesce(education, 'Unknown') AS education,
         coalesce(occupation, 'Unknown') AS occupation, continent, city, state, country_region,
         parsed_date AS order_date, quantity, round_even(net_price * 10000, 0) / 10000 AS net_price
  FROM {prefix}_assessed WHERE reason IS NULL)"""


def plan_clean_ctes() -> str:
    """CTE plan_clean over the forecast_plan relation."""
    ws = sql_whitespace()
    return f"""
plan_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, brand, forecast, year ORDER BY line_no) AS dup_rank
  FROM forecast_plan),
plan_clean AS (
  SELECT line_no, trim(country_region, {ws}) AS country_region, trim(brand, {ws}) AS brand,
         CAST(round_even(forecast * 100, 0) / 100 AS DECIMAL(18,2)) AS forecast,
         CAST(year AS INTEGER) AS year, round_even(forecast * 100, 0) <= 0 AS flagged
  FROM plan_ranked WHERE dup_rank = 1)"""


SALES_CLEAN_SQL = f"WITH {sales_clean_ctes()}\nSELECT * FROM sales_clean"

FORECAST_CLEAN_SQL = f"WITH {plan_clean_ctes()}\nSELECT * FROM plan_clean"

FORECAST_REVIEW_FLAGS_SQL = f"""WITH {plan_clean_ctes()}
SELECT line_no, country_region, brand, forecast, year FROM plan_clean WHERE forecast <= 0"""

COLOR_MISMATCH_SQL = f"""WITH {sales_clean_ctes()}
SELECT CAST(count(*) FILTER (WHERE color IS NULL OR subcategory IS NULL OR color <> subcategory) AS BIGINT) AS mismatches,
       count(*) FILTER (WHERE color IS NULL OR subcategory IS NULL OR color <> subcategory) = 0 AS color_dropped
FROM sales_trimmed"""

REJECTED_SALES_LINES_SQL = f"""WITH {sales_clean_ctes()}
SELECT line_no, 'duplicate' AS reason, first_line AS duplicate_of FROM sales_ranked WHERE dup_rank > 1
UNION ALL
SELECT line_no, reason, CAST(NULL AS BIGINT) FROM sales_assessed WHERE reason IS NOT NULL"""

STAGE_AUDIT_SQL = f"""WITH {sales_clean_ctes()},
kept AS (SELECT * FROM sales_assessed WHERE reason IS NULL),
counts AS (
  SELECT 1 AS seq, 'rows_read' AS stage, (SELECT count(*) FROM sales_ranked) AS row_count
  UNION ALL SELECT 2, 'duplicates', (SELECT count(*) FROM sales_ranked WHERE dup_rank > 1)
  UNION ALL SELECT 3, 'bad_date', (SELECT count(*) FROM sales_assessed WHERE reason = 'bad_date')
  UNION ALL SELECT 4, 'bad_quantity', (SELECT count(*) FROM sales_assessed WHERE reason = 'bad_quantity')
  UNION ALL SELECT 5, 'bad_price', (SELECT count(*) FROM sales_assessed WHERE reason = 'bad_price')
  UNION ALL SELECT 6, 'filled_name', (SELECT count(*) FROM kept WHERE name IS NULL)
  UNION ALL SELECT 7, 'filled_education', (SELECT count(*) FROM kept WHERE education IS NULL)
  UNION ALL SELECT 8, 'filled_occupation', (SELECT count(*) FROM kept WHERE occupation IS NULL)
  UNION ALL SELECT 9, 'rows_kept', (SELECT count(*) FROM kept))
SELECT CAST(seq AS INTEGER) AS seq, stage, CAST(row_count AS BIGINT) AS row_count FROM counts"""

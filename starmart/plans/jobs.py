"""Runnable jobs: one function per query, each taking a Spark session and the
folder that holds the input tables (``sales_export``, ``sales_delta``,
``forecast_plan`` as Parquet).

Report jobs share one star per session and input folder: it is built once
from the raw inputs, kept (memory, spilling to disk), and reused by every
later report while the input files stay the same, like a materialised model; profiles of the de-duplicated
export reuse its de-duplicated lines.  ``forget_star`` releases it.

Jobs that write (the full load, the merge, the quarantine, the stream)
write below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import (cleaning, corrections, customer_history, dashboard, incremental, measures, pricing, profiling,
                            quality, reach, reports)
from starmart.plans.measures import Slicers
from starmart.plans.pipeline import BuiltStar, build_from_raw, load_star, reload_star
from starmart.plans import projection
from starmart.sources import commits, schemas
from starmart.sources.raw import read_forecast_plan, read_parquet, read_sales_export, sales_sources, table_path
from starmart.sources.workspace import input_version, job_folder, new_run_id, session_id

_BUILT: dict[tuple[str, str], tuple[str, BuiltStar]] = {}

# The brands selected when product shares are asked for without a selection.
DEFAULT_BRANDS = ("Halvorne", "Novirra")

# The summary without slicers stated in DuckDB SQL (see starmart.plans.measures).
SLICER_CONTEXT_SUMMARY_SQL = measures.slicer_summary_sql(Slicers())
PRODUCT_SHARE_BRAND_FILTERED_SQL = reports.product_share_brand_filtered_sql(DEFAULT_BRANDS)


def _version(spark: SparkSession, source_dir: str, *more: str) -> str:
    return input_version(spark, *(table_path(source_dir, name) for name in ("sales_export", "forecast_plan", *more)))


def built_star(spark: SparkSession, source_dir: str) -> BuiltStar:
    """The star of ``source_dir`` for this session: built on first use, and again
    when its input files have changed."""
    key, version = (session_id(spark), source_dir.rstrip("/")), _version(spark, source_dir)
    known = _BUILT.get(key)
    if known is None or known[0] != version:
        forget_star(spark, source_dir)
        _BUILT[key] = version, build_from_raw(*sales_sources(spark, source_dir))
    return _BUILT[key][1]


def forget_star(spark: SparkSession, source_dir: str) -> None:
    """Release the kept star of ``source_dir``."""
    known = _BUILT.pop((session_id(spark), source_dir.rstrip("/")), None)
    if known is not None:
        known[1].release()


def _star(spark, source_dir):
    return built_star(spark, source_dir).star


def _page(spark, source_dir, slicers: dict):
    """The star under slicers given as keyword sets (countries, states, years,
    brands, categories); an absent set filters nothing."""
    return measures.slice_star(_star(spark, source_dir), Slicers.of(**slicers))


def _export(spark, source_dir):
    return read_sales_export(spark, table_path(source_dir, "sales_export"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _plan(spark, source_dir):
    return read_forecast_plan(spark, table_path(source_dir, "forecast_plan"))


def _clean(spark, source_dir):
    return built_star(spark, source_dir).sales_clean


# -- loads ---------------------------------------------------------------

def star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, model, validate and write the star; (table_name, row_count)."""
    base = job_folder(spark, "star", source_dir, _version(spark, source_dir))
    return load_star(spark, table_path(source_dir, "sales_export"),
                     table_path(source_dir, "forecast_plan"), base, built=built_star(spark, source_dir))


def star_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the written star back (building it first if none was written)
    and register its tables; returns fact_sales as read."""
    base = job_folder(spark, "star", source_dir, _version(spark, source_dir))
    try:
        commits.latest_segments(spark, base)
    except FileNotFoundError:
        star_build(spark, source_dir)
    return reload_star(spark, base).fact_sales


def star_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from the export, merge the delta export, and return the
    merged fact_sales as written."""
    base = job_folder(spark, "star_merge", source_dir, _version(spark, source_dir, "sales_delta"))
    return incremental.build_then_merge(
        spark, base, table_path(source_dir, "sales_export"), table_path(source_dir, "forecast_plan"),
        table_path(source_dir, "sales_delta"), start_from=job_folder(spark, "star", source_dir, _version(spark, source_dir)))


def delta_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every row of the delta export against the current export."""
    delta = read_sales_export(spark, table_path(source_dir, "sales_delta"))
    return incremental.delta_classification(None, delta, built_star(spark, source_dir).deduped)


def corrected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """New lines of the delta export that differ from a loaded line in one column only."""
    delta = read_sales_export(spark, table_path(source_dir, "sales_delta"))
    return corrections.corrections_in_delta(built_star(spark, source_dir).deduped, delta)


# -- cleaning ------------------------------------------------------------

def sales_clean(spark, source_dir):
    """Clean sales lines of the export: repeats removed, text trimmed, dates parsed, bad quantities and prices dropped, missing demographics 'Unknown', prices rounded."""
    return built_star(spark, source_dir).sales_clean


def forecast_clean(spark, source_dir):
    """Clean plan rows: repeats removed, names trimmed, amounts in cents, non-positive amounts flagged."""
    return cleaning.clean_forecast(_plan(spark, source_dir))


def forecast_review_flags(spark, source_dir):
    """Clean plan rows with an amount at most zero, kept in the plan and listed for review."""
    return cleaning.forecast_review_flags(cleaning.clean_forecast(_plan(spark, source_dir)))


def color_redundancy_check(spark, source_dir):
    """Whether the mis-mapped color column repeats subcategory everywhere (and may be dropped)."""
    return cleaning.color_redundancy_check(None, built_star(spark, source_dir).deduped)


def rejected_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every rejected raw row with its reason to a quarantine table (a
    new folder per run) and return the table as written."""
    path = f"{job_folder(spark, 'quarantine', source_dir)}/{new_run_id()}"
    rejected = cleaning.rejected_sales_lines(_export(spark, source_dir), built_star(spark, source_dir).deduped)
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_audit(spark, source_dir):
    """Every raw line accounted for through cleaning: read, removed per rule, filled, kept."""
    return cleaning.audit_counts(built_star(spark, source_dir).assessed)


# -- the star tables and their checks ------------------------------------

def dim_date(spark, source_dir):
    """Calendar dimension covering all clean sales and every whole plan year."""
    return _star(spark, source_dir).dim_date


def dim_product(spark, source_dir):
    """Product dimension: attributes of each product's first clean line."""
    return _star(spark, source_dir).dim_product


def dim_customer(spark, source_dir):
    """Customer dimension: attributes of each customer's first clean line."""
    return _star(spark, source_dir).dim_customer


def dim_geography(spark, source_dir):
    """Countries of sales and plan with their continent, keyed in name order."""
    return _star(spark, source_dir).dim_geography


def dim_brand(spark, source_dir):
    """Brands of sales and plan, keyed in name order."""
    return _star(spark, source_dir).dim_brand


def fact_sales(spark, source_dir):
    """Sales fact: one row per clean line, keyed in export line order."""
    return _star(spark, source_dir).fact_sales


def fact_forecast(spark, source_dir):
    """Plan fact: one row per clean plan row with brand and geography keys."""
    return _star(spark, source_dir).fact_forecast


def star_validation(spark, source_dir):
    """The six integrity checks that gate loading the star."""
    return quality.validation_checks(_star(spark, source_dir))


def control_totals(spark, source_dir):
    """Rows, columns, calendar bounds and amount totals per star table."""
    return quality.control_totals(_star(spark, source_dir))


# -- profiling -------------------------------------------------------------

def column_profile(spark, source_dir):
    """Nulls, exact distinct values, padded values and text extremes per raw column."""
    return profiling.column_profile(_export(spark, source_dir))


def approx_distinct_profile(spark, source_dir):
    """Distinct values per raw column from sketches, within 5%."""
    return profiling.approx_distinct_profile(_export(spark, source_dir))


def duplicate_impact(spark, source_dir):
    """How much exact repeats inflate the export's row count and sales."""
    return profiling.duplicate_impact(None, built_star(spark, source_dir).deduped)


def null_patterns(spark, source_dir):
    """Which demographic fields are missing together, by lines and by customers."""
    return profiling.null_patterns(None, built_star(spark, source_dir).deduped)


def repeat_extraction_profile(spark, source_dir):
    """How often business lines are re-extracted and over how many days."""
    return profiling.repeat_extraction_profile(_export(spark, source_dir))


def late_line_profile(spark, source_dir):
    """Per order month, lines first extracted more than 30, 60 and 90 days late."""
    return profiling.late_line_profile(_export(spark, source_dir))


def value_domains(spark, source_dir):
    """Members of country, continent, brand and category in clean lines, with line counts."""
    return profiling.value_domains(_clean(spark, source_dir))


def forecast_grain_check(spark, source_dir):
    """Plan grains (country, brand, year) that hold more than one row."""
    return profiling.forecast_grain_check(cleaning.clean_forecast(_plan(spark, source_dir)))


def dimension_key_conflicts(spark, source_dir):
    """Products and customers whose attributes drift across their clean lines."""
    return profiling.dimension_key_conflicts(_clean(spark, source_dir))


def forecast_coverage(spark, source_dir):
    """Years with sales, plan or both, with each side's total."""
    return reports.forecast_coverage(_star(spark, source_dir))


def forecast_orphans(spark, source_dir):
    """Plan rows whose country or brand never occurs in the sales model."""
    built = built_star(spark, source_dir)
    return reports.forecast_orphans(built.star, built.plan_clean)


# -- measures ----------------------------------------------------------------

def slicer_context_summary(spark, source_dir, **slicers):
    """Headline measures under slicers given as keyword sets (countries,
    states, years, brands, categories); an absent set filters nothing."""
    return measures.slicer_context_summary(_star(spark, source_dir), Slicers.of(**slicers))


def kpi_summary(spark, source_dir):
    """Headline cards without a year slicer and for each calendar year."""
    return measures.kpi_summary(_star(spark, source_dir))


def fixed_year_sales_by_month(spark, source_dir, **slicers):
    """Per month: current against base year sales and growth."""
    return measures.fixed_year_sales_by_month(_page(spark, source_dir, slicers | {"years": None}))


def sales_growth_by_category(spark, source_dir, **slicers):
    """Current against base year sales and growth per product category."""
    return measures.sales_growth_by_category(_page(spark, source_dir, slicers | {"years": None}))


def yoy_difference_by_month(spark, source_dir):
    """Per calendar month: sales minus the same month a year earlier."""
    return measures.yoy_difference_by_month(_star(spark, source_dir))


def yoy_difference_by_day(spark, source_dir):
    """Per calendar day: sales minus the same date a year earlier."""
    return measures.yoy_difference_by_day(_star(spark, source_dir))


def forecast_vs_actual_by_country(spark, source_dir):
    """Actual sales against plan per customer country for the current year."""
    return measures.forecast_vs_actual_by_country(_star(spark, source_dir))


def forecast_vs_actual_by_brand(spark, source_dir):
    """Actual sales against plan per product brand for the current year."""
    return measures.forecast_vs_actual_by_brand(_star(spark, source_dir))


def forecast_by_state(spark, source_dir):
    """Actual sales per state beside its whole country's plan."""
    return measures.forecast_by_state(_star(spark, source_dir))


def country_comparison(spark, source_dir, **slicers):
    """Per customer country: current and base year sales and the current plan."""
    return measures.country_comparison(_page(spark, source_dir, slicers | {"years": None}))


# -- reports -----------------------------------------------------------------

def product_rank(spark, source_dir, **slicers):
    """Dense rank of product names by sales."""
    return reports.product_rank(_page(spark, source_dir, slicers))


def product_rank_by_category(spark, source_dir, **slicers):
    """Dense rank of product names by sales within each category."""
    return reports.product_rank_by_category(_page(spark, source_dir, slicers))


def product_share(spark, source_dir, **slicers):
    """Each product name's share of all sales."""
    return reports.product_share(_page(spark, source_dir, slicers))


def product_share_brand_filtered(spark, source_dir, brands=DEFAULT_BRANDS):
    """Product shares under a brand slicer; the denominator is all sales."""
    return reports.product_share_brand_filtered(_star(spark, source_dir), brands)


def top_products(spark, source_dir, **slicers):
    """Top ten product names by sales with rank and share; ties kept."""
    return reports.top_products(_page(spark, source_dir, slicers))


def top_products_by_category(spark, source_dir, **slicers):
    """Top ten product names per category with shares of all sales."""
    return reports.top_products_by_category(_page(spark, source_dir, slicers))


def top_customers(spark, source_dir, **slicers):
    """The ten customers with the highest spend, with quantity and top category."""
    return reports.top_customers(_page(spark, source_dir, slicers))


def top_customer_quarterly_quantity(spark, source_dir, **slicers):
    """Quantity and spend per quarter of the ten top customers."""
    return reports.top_customer_quarterly_quantity(_page(spark, source_dir, slicers))


def top_customers_by_category(spark, source_dir, **slicers):
    """The ten customers with the highest spend within each category."""
    return reports.top_customers_by_category(_page(spark, source_dir, slicers))


def customer_spend_ranking(spark, source_dir, **slicers):
    """Every customer numbered by spend, with quantity, lines and first and last dates."""
    return reports.customer_spend_ranking(_page(spark, source_dir, slicers))


def sales_trend(spark, source_dir, **slicers):
    """Sales and lines down year, quarter, month and day, with subtotals."""
    return reports.sales_trend(_page(spark, source_dir, slicers))


def category_breakdown(spark, source_dir, **slicers):
    """Sales by category and subcategory with subtotals and shares."""
    return reports.category_breakdown(_page(spark, source_dir, slicers))


def geography_rollup(spark, source_dir, **slicers):
    """Sales, customers and lines down continent, country, state and city."""
    return reports.geography_rollup(_page(spark, source_dir, slicers))


def product_hierarchy_rollup(spark, source_dir, **slicers):
    """Sales, quantity and products down category, subcategory, brand and name."""
    return reports.product_hierarchy_rollup(_page(spark, source_dir, slicers))


def brand_mix(spark, source_dir, **slicers):
    """Sales and share per product brand."""
    return reports.brand_mix(_page(spark, source_dir, slicers))


def demographic_segment_sales(spark, source_dir, **slicers):
    """Sales, customers and share per education and occupation."""
    return reports.demographic_segment_sales(_page(spark, source_dir, slicers))


def sales_by_weekday(spark, source_dir, **slicers):
    """Lines, sales and share per day of the week."""
    return reports.sales_by_weekday(_page(spark, source_dir, slicers))


def slicer_values(spark, source_dir):
    """Country and state pairs offered by the cascading slicers."""
    return reports.slicer_values(_star(spark, source_dir))


def product_monthly_sales(spark, source_dir, **slicers):
    """Monthly sales, quantity and lines per product name."""
    return reports.product_monthly_sales(_page(spark, source_dir, slicers))


def country_monthly_sales(spark, source_dir, **slicers):
    """Monthly sales, quantity and lines per customer country."""
    return reports.country_monthly_sales(_page(spark, source_dir, slicers))


def customer_purchase_history(spark, source_dir):
    """Every sales line with its date, product and customer attributes."""
    return reports.customer_purchase_history(_star(spark, source_dir))


def market_priority(spark, source_dir):
    """Countries ranked by sales lines and by plan."""
    return reports.market_priority(_star(spark, source_dir))


def top_forecast_brands(spark, source_dir):
    """Top three planned brands per country beside their actual sales."""
    return reports.top_forecast_brands(_star(spark, source_dir))


def plan_vs_actual_country_brand(spark, source_dir):
    """Plan against actual per country and brand, including one-sided pairs."""
    return reports.plan_vs_actual_country_brand(_star(spark, source_dir))


def brand_country_share(spark, source_dir):
    """Each brand's share of a country's actual sales beside its share of the plan."""
    return reports.brand_country_share(_star(spark, source_dir))


def customer_first_purchase_cohorts(spark, source_dir):
    """Customers by month of first purchase: later buyers, spend and retention."""
    return reports.customer_first_purchase_cohorts(_star(spark, source_dir))


def sales_projection(spark, source_dir):
    """Next-year sales per country and brand from the monthly trend, beside the plan."""
    return projection.sales_projection(_star(spark, source_dir))


def projection_backtest(spark, source_dir):
    """Held-out accuracy of the projection on the last sales year."""
    return projection.projection_backtest(_star(spark, source_dir))


def dashboard_page(spark, source_dir, **slicers):
    """Every visual of the dashboard page under one choice of slicers."""
    return dashboard.dashboard_page(_star(spark, source_dir), Slicers.of(**slicers))


def customer_value_scores(spark, source_dir, **slicers):
    """Every customer scored by how recently, how often and for how much they bought."""
    return reports.customer_value_scores(_page(spark, source_dir, slicers))


def monthly_plan_tracking(spark, source_dir):
    """Actual sales against the monthly plan, by month and year to date."""
    plan = read_parquet(spark, table_path(source_dir, "plan_monthly"), schemas.PLAN_MONTHLY)
    return reports.monthly_plan_tracking(_star(spark, source_dir), cleaning.clean_forecast(plan, "month"))


def discount_depth_by_brand(spark, source_dir):
    """Average discount off list price per brand and month."""
    prices = read_parquet(spark, table_path(source_dir, "price_list"), schemas.PRICE_LIST)
    return pricing.discount_depth_by_brand(_star(spark, source_dir), prices)


def price_change_effect(spark, source_dir):
    """Each product's sales in the 28 days before and after a change of its list price."""
    prices = read_parquet(spark, table_path(source_dir, "price_list"), schemas.PRICE_LIST)
    return pricing.price_change_effect(_star(spark, source_dir), prices)


def profiles_during_prices(spark, source_dir):
    """Customer profiles valid during each list price of a product, by country."""
    prices = read_parquet(spark, table_path(source_dir, "price_list"), schemas.PRICE_LIST)
    return pricing.profiles_during_prices(customer_history.customer_history(spark, source_dir), prices)


def price_outliers_by_product(spark, source_dir):
    """Each product's usual range of unit prices; the lines far outside it are written to a table."""
    star = _star(spark, source_dir)
    folder = f"{job_folder(spark, 'price_outliers', source_dir, _version(spark, source_dir))}/{new_run_id()}"
    ranges = _written(pricing.price_ranges(star), f"{folder}/ranges")
    return pricing.with_outliers(ranges, _written(pricing.outlying_lines(star, ranges), f"{folder}/outlying_lines"))


def customer_reach(spark, source_dir):
    """Estimated customers under every choice of slicers, from stored summaries."""
    folder = f"{job_folder(spark, 'customer_reach', source_dir, _version(spark, source_dir))}/{new_run_id()}"
    return reach.customer_reach(_written(reach.customer_summaries(_star(spark, source_dir)), folder))


def trailing_product_sales(spark, source_dir):
    """Each product's sales over the last 28 days against the 28 days before."""
    return reports.trailing_product_sales(_star(spark, source_dir))


def sales_change_bridge(spark, source_dir):
    """Each brand's change in sales by volume, price, new and dropped products."""
    return pricing.sales_change_bridge(_star(spark, source_dir))

"""Each job against the DuckDB statement of what it returns."""

import pytest

from starmart.plans import (cleaning, closing, corrections, customer_history, incremental, jobs, measures, model, pricing,
                            profiling, quality, reports, sales_history)
from starmart.plans.quality import StarValidationError
from starmart.streaming import alerts, extraction_days, sales_stream
from tests.oracle import compare

CASES = {
    "sales_clean": (jobs.sales_clean, cleaning.SALES_CLEAN_SQL),
    "forecast_clean": (jobs.forecast_clean, cleaning.FORECAST_CLEAN_SQL),
    "forecast_review_flags": (jobs.forecast_review_flags, cleaning.FORECAST_REVIEW_FLAGS_SQL),
    "color_redundancy_check": (jobs.color_redundancy_check, cleaning.COLOR_MISMATCH_SQL),
    "rejected_sales_lines": (jobs.rejected_sales_lines, cleaning.REJECTED_SALES_LINES_SQL),
    "stage_audit": (jobs.stage_audit, cleaning.STAGE_AUDIT_SQL),
    "dim_product": (jobs.dim_product, model.DIM_PRODUCT_SQL),
    "dim_customer": (jobs.dim_customer, model.DIM_CUSTOMER_SQL),
    "dim_geography": (jobs.dim_geography, model.DIM_GEOGRAPHY_SQL),
    "dim_brand": (jobs.dim_brand, model.DIM_BRAND_SQL),
    "dim_date": (jobs.dim_date, model.DIM_DATE_SQL),
    "fact_sales": (jobs.fact_sales, model.FACT_SALES_SQL),
    "fact_forecast": (jobs.fact_forecast, model.FACT_FORECAST_SQL),
    "star_validation": (jobs.star_validation, quality.STAR_VALIDATION_SQL),
    "control_totals": (jobs.control_totals, quality.CONTROL_TOTALS_SQL),
    "slicer_context_summary": (jobs.slicer_context_summary, jobs.SLICER_CONTEXT_SUMMARY_SQL),
    "kpi_summary": (jobs.kpi_summary, measures.KPI_SUMMARY_SQL),
    "fixed_year_sales_by_month": (jobs.fixed_year_sales_by_month, measures.FIXED_YEAR_SALES_BY_MONTH_SQL),
    "sales_growth_by_category": (jobs.sales_growth_by_category, measures.SALES_GROWTH_BY_CATEGORY_SQL),
    "yoy_difference_by_month": (jobs.yoy_difference_by_month, measures.YOY_DIFFERENCE_BY_MONTH_SQL),
    "yoy_difference_by_day": (jobs.yoy_difference_by_day, measures.YOY_DIFFERENCE_BY_DAY_SQL),
    "forecast_vs_actual_by_country": (jobs.forecast_vs_actual_by_country,
                                      measures.FORECAST_VS_ACTUAL_BY_COUNTRY_SQL),
    "forecast_vs_actual_by_brand": (jobs.forecast_vs_actual_by_brand, measures.FORECAST_VS_ACTUAL_BY_BRAND_SQL),
    "forecast_by_state": (jobs.forecast_by_state, measures.FORECAST_BY_STATE_SQL),
    "country_comparison": (jobs.country_comparison, measures.COUNTRY_COMPARISON_SQL),
    "product_rank": (jobs.product_rank, reports.PRODUCT_RANK_SQL),
    "product_rank_by_category": (jobs.product_rank_by_category, reports.PRODUCT_RANK_BY_CATEGORY_SQL),
    "product_share": (jobs.product_share, reports.PRODUCT_SHARE_SQL),
    "product_share_brand_filtered": (jobs.product_share_brand_filtered, jobs.PRODUCT_SHARE_BRAND_FILTERED_SQL),
    "top_products": (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    "top_products_by_category": (jobs.top_products_by_category, reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    "top_customer_quarterly_quantity": (jobs.top_customer_quarterly_quantity,
                                        reports.TOP_CUSTOMER_QUARTERLY_QUANTITY_SQL),
    "top_customers_by_category": (jobs.top_customers_by_category, reports.TOP_CUSTOMERS_BY_CATEGORY_SQL),
    "customer_spend_ranking": (jobs.customer_spend_ranking, reports.CUSTOMER_SPEND_RANKING_SQL),
    "sales_trend": (jobs.sales_trend, reports.SALES_TREND_SQL),
    "category_breakdown": (jobs.category_breakdown, reports.CATEGORY_BREAKDOWN_SQL),
    "geography_rollup": (jobs.geography_rollup, reports.GEOGRAPHY_ROLLUP_SQL),
    "product_hierarchy_rollup": (jobs.product_hierarchy_rollup, reports.PRODUCT_HIERARCHY_ROLLUP_SQL),
    "brand_mix": (jobs.brand_mix, reports.BRAND_MIX_SQL),
    "demographic_segment_sales": (jobs.demographic_segment_sales, reports.DEMOGRAPHIC_SEGMENT_SALES_SQL),
    "sales_by_weekday": (jobs.sales_by_weekday, reports.SALES_BY_WEEKDAY_SQL),
    "slicer_values": (jobs.slicer_values, reports.SLICER_VALUES_SQL),
    "product_monthly_sales": (jobs.product_monthly_sales, reports.PRODUCT_MONTHLY_SALES_SQL),
    "country_monthly_sales": (jobs.country_monthly_sales, reports.COUNTRY_MONTHLY_SALES_SQL),
    "customer_purchase_history": (jobs.customer_purchase_history, reports.CUSTOMER_PURCHASE_HISTORY_SQL),
    "market_priority": (jobs.market_priority, reports.MARKET_PRIORITY_SQL),
    "top_forecast_brands": (jobs.top_forecast_brands, reports.TOP_FORECAST_BRANDS_SQL),
    "plan_vs_actual_country_brand": (jobs.plan_vs_actual_country_brand, reports.PLAN_VS_ACTUAL_COUNTRY_BRAND_SQL),
    "forecast_orphans": (jobs.forecast_orphans, reports.FORECAST_ORPHANS_SQL),
    "forecast_coverage": (jobs.forecast_coverage, reports.FORECAST_COVERAGE_SQL),
    "brand_country_share": (jobs.brand_country_share, reports.BRAND_COUNTRY_SHARE_SQL),
    "customer_first_purchase_cohorts": (jobs.customer_first_purchase_cohorts,
                                        reports.CUSTOMER_FIRST_PURCHASE_COHORTS_SQL),
    "customer_value_scores": (jobs.customer_value_scores, reports.CUSTOMER_VALUE_SCORES_SQL),
    "monthly_plan_tracking": (jobs.monthly_plan_tracking, reports.MONTHLY_PLAN_TRACKING_SQL),
    "discount_depth_by_brand": (jobs.discount_depth_by_brand, pricing.DISCOUNT_DEPTH_BY_BRAND_SQL),
    "sales_change_bridge": (jobs.sales_change_bridge, pricing.SALES_CHANGE_BRIDGE_SQL),
    "profiles_during_prices": (jobs.profiles_during_prices, pricing.PROFILES_DURING_PRICES_SQL),
    "price_change_effect": (jobs.price_change_effect, pricing.PRICE_CHANGE_EFFECT_SQL),
    "trailing_product_sales": (jobs.trailing_product_sales, reports.TRAILING_PRODUCT_SALES_SQL),
    "column_profile": (jobs.column_profile, profiling.COLUMN_PROFILE_SQL),
    "duplicate_impact": (jobs.duplicate_impact, profiling.DUPLICATE_IMPACT_SQL),
    "null_patterns": (jobs.null_patterns, profiling.NULL_PATTERNS_SQL),
    "value_domains": (jobs.value_domains, profiling.VALUE_DOMAINS_SQL),
    "forecast_grain_check": (jobs.forecast_grain_check, profiling.FORECAST_GRAIN_CHECK_SQL),
    "dimension_key_conflicts": (jobs.dimension_key_conflicts, profiling.DIMENSION_KEY_CONFLICTS_SQL),
    "repeat_extraction_profile": (jobs.repeat_extraction_profile, profiling.REPEAT_EXTRACTION_PROFILE_SQL),
    "late_line_profile": (jobs.late_line_profile, profiling.LATE_LINE_PROFILE_SQL),
    "delta_classification": (jobs.delta_classification, incremental.DELTA_CLASSIFICATION_SQL),
    "corrected_lines": (jobs.corrected_lines, corrections.CORRECTED_LINES_SQL),
    "star_build": (jobs.star_build, quality.STAR_TABLE_ROWS_SQL),
    "star_reload": (jobs.star_reload, model.FACT_SALES_SQL),
    "star_incremental_merge": (jobs.star_incremental_merge, incremental.MERGED_FACT_SALES_SQL),
    "customer_history": (customer_history.customer_history, customer_history.CUSTOMER_HISTORY_SQL),
    "sales_history_compaction": (sales_history.sales_history_compaction, sales_stream.STREAM_CLEAN_LINES_SQL),
    "sales_stream_load": (sales_stream.sales_stream_load, sales_stream.STREAM_CLEAN_LINES_SQL),
    "month_end_close": (closing.month_end_close, closing.MONTH_END_CLOSE_SQL),
    "stream_price_alerts": (alerts.stream_price_alerts, alerts.STREAM_PRICE_ALERTS_SQL),
    "stream_quiet_customers": (alerts.stream_quiet_customers, alerts.STREAM_QUIET_CUSTOMERS_SQL),
    "stream_extraction_days": (extraction_days.stream_extraction_days, extraction_days.STREAM_EXTRACTION_DAYS_SQL),
    "stream_daily_sales": (sales_stream.stream_daily_sales, sales_stream.STREAM_DAILY_SALES_SQL),
}

# The odd tables hold plan rows without country or brand: loading must fail.
LOADS = {"star_build", "star_reload", "star_incremental_merge"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, data_dir, name):
    job, sql = CASES[name]
    source = f"{data_dir}/sf0.001"
    assert compare(job(spark, source), source, sql) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement_on_odd_rows(spark, data_dir, name):
    job, sql = CASES[name]
    source = f"{data_dir}/../odd" if not _has_odd(data_dir) else f"{data_dir}/odd"
    if name in LOADS:
        with pytest.raises(StarValidationError) as err:
            job(spark, source).collect()
        assert set(err.value.failures) == {"forecast_brand_unmatched", "forecast_geography_unmatched"}
        return
    assert compare(job(spark, source), source, sql) == []


def _has_odd(data_dir):
    import os
    return os.path.isdir(f"{data_dir}/odd")

"""Profiles of exports whose sums are large."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.profiling import late_line_profile, repeat_extraction_profile
from starmart.sources.raw import read_sales_export
from starmart.sources.schemas import BUSINESS_COLUMNS, SALES_EXPORT


def test_spans_add_up_beyond_64_bits(spark):
    # Made-up lines, each extracted again after 9,000 years: 40 such spans exceed 64 bits of microseconds.
    days = 9000 * 365
    first = F.lit(dt.datetime(2, 1, 1))
    lines = spark.range(40).select(F.col("id").alias("product_key"), F.explode(F.array(
        first, first + F.make_dt_interval(F.lit(days)))).alias("extracted_at"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SALES_EXPORT.fields
               if f.name in BUSINESS_COLUMNS and f.name != "product_key"]
    assert [tuple(row) for row in repeat_extraction_profile(lines.select("*", *missing)).collect()] == [
        (2, 40, 80, float(days), float(days))]


def test_lines_are_grouped_only_after_equal_ones_are_gathered(spark, data_dir):
    export = read_sales_export(spark, f"{data_dir}/sf0.001/sales_export.parquet")
    for profile in late_line_profile, repeat_extraction_profile:
        plan = profile(export)._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Exchange") > plan.rindex("Aggregate")

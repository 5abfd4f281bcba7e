"""The dashboard page: every visual under one choice of slicers."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans import measures, reports
from starmart.plans.measures import Slicers, slice_star
from starmart.plans.model import Star


def _items(name: str, table: DataFrame, item: Column, values: list[str], detail: Column | None = None) -> DataFrame:
    """One row for each value of a visual that is not null."""
    pairs = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])
    detail = F.lit(None) if detail is None else detail
    return table.select(F.lit(name).alias("visual"), item.cast("string").alias("item"),
                        detail.cast("string").alias("detail"), F.inline(pairs)).filter(F.col("value").isNotNull())


def dashboard_page(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    """What each visual of the page shows, one row per shown value.

    A chosen category narrows only the product and the customer visual, as a
    click on the category chart does; all other slicers apply to the page.  The
    country visual compares two fixed years, whatever years are chosen.
    """
    page_slicers = replace(slicers, categories=None)
    page, clicked = slice_star(star, page_slicers), slice_star(star, slicers)
    all_years = slice_star(star, replace(page_slicers, years=None))
    months = reports.sales_trend(page).filter("level = 3")
    visuals = [
        _items("cards", measures.slicer_context_summary(star, page_slicers), F.lit(None),
               ["total_sales", "sales_current", "growth", "forecast", "accuracy"]),
        _items("trend", months, measures.year_month_text(F.col("Year") * 100 + F.col("Month")), ["sales"]),
        _items("countries", measures.country_comparison(all_years), F.col("CountryRegion"),
               ["sales_current", "sales_base", "forecast"]),
        _items("products", reports.top_products(clicked), F.col("ProductName"), ["sales", "share"]),
        _items("customers", reports.top_customers(clicked), F.col("CustomerKey"), ["spend", "quantity"]),
        _items("categories", reports.category_breakdown(page).filter("level = 2"), F.col("Category"), ["sales"],
               F.col("Subcategory")),
        _items("brands", reports.brand_mix(page), F.col("Brand"), ["sales"]),
    ]
    return reduce(DataFrame.unionByName, visuals)

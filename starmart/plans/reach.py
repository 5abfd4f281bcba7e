"""How many different customers bought, under any choice of slicers.

Numbers of different customers don't add up, so each choice of slicers would need its
own pass over the sales lines.  Instead one sketch of the customers is stored for
every country, state, year and brand.  Sketches can be united, and the union counts a
customer of several groups once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import null_safe_equal
from starmart.plans.model import Star

SLICERS = ("CountryRegion", "State", "Year", "Brand")
# 2^14 registers: a standard error of 0.8%, so that 5% is over six times that.
SKETCH_BITS = 14


def customer_summaries(star: Star) -> DataFrame:
    """A sketch of the customers for every combination of the slicers that has sales.

    Lines are reduced to different customers, products and years before any join, so
    a customer with many lines weighs no more than others.
    """
    bought = star.fact_sales.select("CustomerKey", "ProductKey", F.floor(F.col("DateKey") / 10_000).cast("int").alias("Year"))
    brands = bought.distinct().join(star.dim_product.select("ProductKey", "Brand"), "ProductKey")
    places = star.dim_customer.select("CustomerKey", "CountryRegion", "State")
    return brands.select("CustomerKey", "Year", "Brand").distinct().join(places, "CustomerKey").groupBy(*SLICERS).agg(
        F.hll_sketch_agg("CustomerKey", SKETCH_BITS).alias("customers"))


def _united():
    return F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers")


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Estimated customers for every combination of values of every subset of the slicers.
    ``slicers`` names the subset; the other columns are null."""
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICERS)).alias("slicers")
    return summaries.cube(*SLICERS).agg(named, _united()).select("slicers", *SLICERS, "customers")


def customers_in(summaries: DataFrame, **chosen: list) -> float:
    """Estimated customers for a set of values per slicer, such as ``Brand=["A", "B"], Year=[2023]``.
    None is a value like any other; a slicer that is not named filters nothing."""
    for slicer, values in chosen.items():
        wanted = summaries.sparkSession.createDataFrame([(value,) for value in values], summaries.select(slicer).schema)
        wanted = wanted.distinct().withColumnRenamed(slicer, "_wanted")
        summaries = summaries.join(wanted, null_safe_equal([(F.col(slicer), F.col("_wanted"))]), "left_semi")
    return summaries.agg(_united()).first()[0] or 0.0

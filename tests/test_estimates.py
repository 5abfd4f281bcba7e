"""Estimates from sketches against exact answers."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs, pricing, reach
from starmart.plans.model import Star
from starmart.sources.schemas import FACT_SALES


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_customers_of_every_choice_within_five_percent(spark, data_dir, tables):
    source = f"{data_dir}/{tables}"
    star = jobs.built_star(spark, source).star
    lines = (star.fact_sales.join(star.dim_customer, "CustomerKey").join(star.dim_product, "ProductKey")
             .withColumn("Year", F.floor(F.col("DateKey") / 10_000).cast("int")))
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in reach.SLICERS))
    exact = {tuple(r)[:-1]: r.n for r in lines.cube(*reach.SLICERS).agg(
        named.alias("slicers"), F.count_distinct("CustomerKey").alias("n")).select("slicers", *reach.SLICERS, "n").collect()}
    found = {tuple(r)[:-1]: r.customers for r in jobs.customer_reach(spark, source).collect()}
    assert found.keys() == exact.keys() and len({key[0] for key in exact}) == 16
    assert [key for key, n in exact.items() if abs(found[key] - n) > 0.05 * n] == []


def test_several_values_of_a_slicer_count_a_customer_once(spark, data_dir):
    star = jobs.built_star(spark, f"{data_dir}/sf0.01").star
    summaries = reach.customer_summaries(star).persist()
    lines = star.fact_sales.join(star.dim_customer, "CustomerKey").join(star.dim_product, "ProductKey")
    brands = [r.Brand for r in star.dim_product.select("Brand").distinct().orderBy("Brand").limit(4).collect()]
    exact = lines.where(F.col("Brand").isin(brands) & (F.floor(F.col("DateKey") / 10_000) == 2023))
    n = exact.select("CustomerKey").distinct().count()
    assert abs(reach.customers_in(summaries, Brand=brands, Year=[2023]) - n) <= 0.05 * n
    assert reach.customers_in(summaries, Brand=["no such brand"]) == 0
    assert reach.customers_in(summaries, Brand=[None]) == lines.where("Brand IS NULL").select("CustomerKey").distinct().count()


def test_price_ranges_of_a_skewed_bestseller(spark):
    chosen = random.Random(8)
    prices = {1: [round(chosen.paretovariate(1.5), 4) for _ in range(20_000)], 2: [5.0] * 7, 3: [0.5, 2.0, 3.0, 100.0], 4: [9.0]}
    rows = [(i, 20230101, product, 1, 1, price, None) for product, own in prices.items() for i, price in enumerate(own)]
    star = Star(None, None, None, None, None, spark.createDataFrame(rows, FACT_SALES).repartition(6), None)
    ranges = pricing.price_ranges(star)
    outlying = pricing.outlying_lines(star, ranges).persist()
    assert {(r.ProductKey, r.SalesKey) for r in outlying.where("ProductKey <> 1").collect()} == {(3, 0), (3, 3)}
    for row in pricing.with_outliers(ranges, outlying).collect():
        own = prices[row.ProductKey]
        assert (row.lines, row.lowest, row.highest) == (len(own), min(own), max(own))
        for p, found in ((0.05, row.p05), (0.5, row.median), (0.95, row.p95)):
            assert sum(x < found for x in own) <= (p + 0.01) * len(own) and sum(x <= found for x in own) >= (p - 0.01) * len(own)
        assert row.outliers == sum(x < row.median / 2 or x > row.median * 2 for x in own)


def test_every_product_has_a_price_range(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    found = {r.ProductKey: r for r in jobs.price_outliers_by_product(spark, source).collect()}
    lines = jobs.built_star(spark, source).star.fact_sales.collect()
    assert found.keys() == {line.ProductKey for line in lines} and sum(r.lines for r in found.values()) == len(lines)
    assert sum(r.outliers for r in found.values()) == sum(
        not found[line.ProductKey].median / 2 <= line.NetPrice <= found[line.ProductKey].median * 2 for line in lines)

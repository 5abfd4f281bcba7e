"""Boundary cases of the measures, on small made-up tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.measures import accuracy_columns
from starmart.plans.model import Star
from starmart.plans.reports import top_products
from starmart.sources.schemas import DIM_PRODUCT, FACT_SALES


def test_actual_three_times_the_plan_gives_accuracy_minus_one(spark):
    df = spark.createDataFrame([(Decimal("300.00"), Decimal("100.00")), (Decimal("50.00"), None),
                                (None, None)], "actual decimal(28,2), forecast decimal(28,2)")
    rows = df.select(*accuracy_columns("actual", "forecast")).collect()
    assert (rows[0].difference, rows[0].variance, rows[0].accuracy) == (Decimal("200.00"), 2.0, -1.0)
    assert (rows[1].difference, rows[1].variance, rows[1].accuracy) == (Decimal("50.00"), 0.0, 1.0)
    assert (rows[2].difference, rows[2].variance, rows[2].accuracy) == (None, 0.0, 1.0)


def test_ties_at_the_cut_are_all_kept(spark):
    # Made-up products: names P1..P11 with distinct sales except P10 and P11, which tie at rank 10.
    products = [(i, f"P{i}", "B", "C", "S") for i in range(1, 12)]
    amounts = {i: Decimal(1000 - i * 10) for i in range(1, 11)}
    amounts[11] = amounts[10]
    lines = [(i, 20230101, i, 1, 1, float(a), a) for i, a in amounts.items()]
    fact = spark.createDataFrame(lines, FACT_SALES)
    empty = fact.limit(0)
    star = Star(dim_date=empty, dim_product=spark.createDataFrame(products, DIM_PRODUCT),
                dim_customer=empty, dim_geography=empty, dim_brand=empty, fact_sales=fact,
                fact_forecast=empty)
    got = {r.ProductName: r.rank for r in top_products(star, 10).collect()}
    assert len(got) == 11 and got["P10"] == got["P11"] == 10
    assert top_products(star, 9).agg(F.max("rank")).first()[0] == 9


def test_calendar_starts_at_first_sale_and_ends_with_plan_year(spark):
    import datetime as dt
    from starmart.plans.model import build_dim_date
    # Made-up clean lines and plan rows: sales begin 2008-03-05, the plan is for 2009.
    sales = spark.createDataFrame([(1, dt.date(2008, 3, 5)), (2, dt.date(2008, 7, 1))],
                                  "line_no long, order_date date")
    plan = spark.createDataFrame([(1, 2009)], "line_no long, year int")
    d = build_dim_date(sales, plan).agg(F.min("Date"), F.max("Date"), F.count(F.lit(1))).first()
    assert (d[0], d[1]) == (dt.date(2008, 3, 5), dt.date(2009, 12, 31))
    assert d[2] == (d[1] - d[0]).days + 1


def test_country_under_two_continents_keeps_the_first(spark):
    from starmart.plans.model import build_dim_geography
    # Made-up clean lines: Turkey is filed under Europe first, then Asia.
    sales = spark.createDataFrame([(7, "Turkey", "Asia"), (3, "Turkey", "Europe"), (5, "Chile", "South America")],
                                  "line_no long, country_region string, continent string")
    plan = spark.createDataFrame([(1, "Atlantis"), (2, "Chile")], "line_no long, country_region string")
    rows = [tuple(r) for r in build_dim_geography(sales, plan).orderBy("GeographyKey").collect()]
    assert rows == [(1, "Unknown", "Atlantis"), (2, "South America", "Chile"), (3, "Europe", "Turkey")]


def test_shares_of_a_country_sum_the_sales_lines_once(spark, data_dir):
    shares = jobs.brand_country_share(spark, f"{data_dir}/sf0.001")
    plan = shares._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Join FullOuter" in line and "Brand#" in line for line in plan) == 1

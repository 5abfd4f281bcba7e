"""A small hand-worked star: every expected value below was worked out by hand.

The sales lines and plan rows are made up for this test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import dashboard, measures, pricing, reports
from starmart.plans.measures import Slicers
from starmart.plans.pipeline import build_from_raw
from starmart.sources.schemas import FORECAST_PLAN, SALES_EXPORT

TS = dt.datetime(2010, 1, 1)
PRODUCTS = {1: ("Lamp", "Acme", "Lighting", "Home"), 2: ("Desk", "Acme", "Furniture", "Office"),
            3: ("Lamp", "Bolt", "Lighting", "Home")}
CUSTOMERS = {10: ("C10", "Ann Example", "Bachelors", "Clerical", "Europe", "Munich", "Bavaria", "Germany"),
             20: ("C20", None, None, None, "North America", "Columbus", "Ohio", "United States"),
             30: ("C30", None, None, None, "North America", "Provo", "Utah", "United States")}


def line(no, product, customer, date, qty, price, name=None, customer_name=None):
    p_name, brand, sub, cat = PRODUCTS[product]
    code, c_name, edu, occ, cont, city, state, country = CUSTOMERS[customer]
    return (no, TS, product, name if name is not None else p_name, brand, sub, sub, cat, customer, code,
            customer_name if customer_name is not None else c_name, edu, occ, cont, city, state, country,
            date, qty, price)


RAW = [
    line(1, 1, 10, "1/1/2008", 2, 10.0),
    line(2, 1, 10, "1/1/2008", 2, 10.0),                 # exact repeat of line 1
    line(3, 1, 10, "1/1/2008", 2, 10.0, name=" Lamp\t"),  # differs only in padding
    line(4, 2, 20, "2/29/2008", 1, 100.0),
    line(5, 2, 20, "2/28/2009", 3, 50.0),
    line(6, 3, 30, "6/15/2009", 1, 1.015),
    line(7, 3, 30, "7/4/2009", 4, 5.0, customer_name="Late Name"),
    line(8, 1, 10, "2/30/2009", 1, 10.0),
    line(9, 1, 10, "3/1/2009", 0, 10.0),
    line(10, 1, 10, "3/2/2009", 1, -1.0),
]
PLAN = [(1, "United States", "Acme", 120.0, 2009), (2, "United States", "Acme", 120.0, 2009),
        (3, " Germany ", "Acme", 40.0, 2009), (4, "Japan", "Zed", 70.0, 2009),
        (5, "United States", "Bolt", 0.0, 2009)]


@pytest.fixture(scope="module")
def built(spark):
    b = build_from_raw(spark.createDataFrame(RAW, SALES_EXPORT), spark.createDataFrame(PLAN, FORECAST_PLAN))
    yield b
    b.release()


def test_fact_sales_keys_and_amounts(built):
    rows = built.star.fact_sales.orderBy("SalesKey").collect()
    assert [(r.SalesKey, r.SalesAmount) for r in rows] == [
        (1, Decimal("20.00")), (2, Decimal("20.00")), (3, Decimal("100.00")), (4, Decimal("150.00")),
        (5, Decimal("1.01")), (6, Decimal("20.00"))]
    assert [r.DateKey for r in rows][2] == 20080229


def test_plan_fact_and_dimensions(built):
    s = built.star
    assert [tuple(r) for r in s.dim_geography.orderBy("GeographyKey").collect()] == [
        (1, "Europe", "Germany"), (2, "Unknown", "Japan"), (3, "North America", "United States")]
    assert [tuple(r) for r in s.dim_brand.orderBy("BrandKey").collect()] == [(1, "Acme"), (2, "Bolt"), (3, "Zed")]
    assert [tuple(r)[:4] for r in s.fact_forecast.orderBy("ForecastKey").collect()] == [
        (1, 2009, 3, 1), (2, 2009, 1, 1), (3, 2009, 2, 3), (4, 2009, 3, 2)]
    assert s.dim_product.count() == 3 and s.dim_customer.count() == 3
    assert s.dim_date.count() == 731
    names = {r.CustomerKey: r.Name for r in s.dim_customer.collect()}
    assert names == {10: "Ann Example", 20: "Unknown", 30: "Unknown"}


def summary(star, **kw):
    return measures.slicer_context_summary(star, Slicers.of(**kw), current=2009, base=2008).first()


def test_measures_without_filter(built):
    r = summary(built.star)
    assert (r.total_sales, r.sales_base, r.sales_current) == (Decimal("311.01"), Decimal("140.00"), Decimal("171.01"))
    assert round(r.growth, 4) == 0.2215
    assert r.forecast == Decimal("160.00")  # the plan fact sums to 230


def test_year_slicer_replaced_by_fixed_years(built):
    r = summary(built.star, years=[2009])
    assert r.sales_base == Decimal("140.00") and r.total_sales == Decimal("171.01")
    assert r.difference == Decimal("11.01")
    assert r.variance == pytest.approx(0.0688125) and r.accuracy == pytest.approx(0.9311875)
    r = summary(built.star, years=[2008])
    assert r.forecast is None and r.difference == Decimal("140.00")
    assert (r.variance, r.accuracy) == (0.0, 1.0)


def test_state_slicer_keeps_whole_country_plan(built):
    r = summary(built.star, states=["Utah"])
    assert r.total_sales == Decimal("21.01") and r.forecast == Decimal("120.00") and r.growth == 0.0


def test_year_over_year(built):
    months = {r.YearMonth: r.yoy_difference for r in measures.yoy_difference_by_month(built.star).collect()}
    assert months["2009-02"] == Decimal("50.00")
    days = {r.Date: r.yoy_difference for r in measures.yoy_difference_by_day(built.star).collect()}
    assert days[dt.date(2009, 2, 28)] == Decimal("150.00")
    assert days[dt.date(2008, 2, 29)] == Decimal("100.00")


def test_rank_by_name_and_brand_filtered_share(built):
    ranks = {r.ProductName: (r.sales, r.rank) for r in reports.product_rank(built.star).collect()}
    assert ranks == {"Desk": (Decimal("250.00"), 1), "Lamp": (Decimal("61.01"), 2)}
    share = reports.product_share_brand_filtered(built.star, ["Bolt"]).collect()
    assert len(share) == 1 and share[0].sales == Decimal("21.01")
    assert share[0].share == pytest.approx(21.01 / 311.01)
    assert reports.product_share_brand_filtered(built.star, []).count() == 0


def test_plan_flags_and_top_customers(built):
    flagged = built.plan_clean.filter(F.col("flagged")).select("line_no").collect()
    assert [r.line_no for r in flagged] == [5]
    top = reports.top_customers(built.star).orderBy("position").collect()
    assert [(r.CustomerKey, r.top_category) for r in top] == [(20, "Office"), (10, "Home"), (30, "Home")]


def test_reports_under_slicers(built):
    def seen(report, columns, **slicers):
        table = report(measures.slice_star(built.star, Slicers.of(**slicers)))
        return sorted(tuple(map(str, row)) for row in table.select(*columns).collect())

    assert seen(reports.top_products, ["ProductName", "sales"], countries=["Germany"]) == [("Lamp", "40.00")]
    assert seen(reports.top_products, ["ProductName", "sales", "share"], categories=["Office"]) == [
        ("Desk", "250.00", str(250 / 311.01))]
    assert seen(reports.top_customers, ["CustomerKey", "spend"], years=[2009]) == [("20", "150.00"), ("30", "21.01")]
    assert seen(reports.brand_mix, ["Brand", "sales", "share"], categories=["Home"]) == [
        ("Acme", "40.00", str(40 / 311.01)), ("Bolt", "21.01", str(21.01 / 311.01))]
    assert seen(lambda star: reports.sales_trend(star).filter("level = 1"), ["Year", "sales"],
                countries=["United States"]) == [("2008", "100.00"), ("2009", "171.01")]
    assert seen(reports.top_products, ["ProductName"], brands=[]) == []


def test_category_click_narrows_products_and_customers_only(built):
    page = dashboard.dashboard_page(built.star, Slicers.of(years=[2009], categories=["Home"])).collect()
    shown = {(r.visual, r.item, r.detail, r.measure): r.value for r in page}
    assert len(shown) == len(page)
    assert {k[1]: v for k, v in shown.items() if k[0] == "products" and k[3] == "sales"} == {"Lamp": 21.01}
    assert shown["products", "Lamp", None, "share"] == pytest.approx(21.01 / 171.01)
    assert {k[1]: v for k, v in shown.items() if k[0] == "customers" and k[3] == "spend"} == {"30": 21.01}
    assert {k[1:3]: v for k, v in shown.items() if k[0] == "categories"} == {
        ("Home", "Lighting"): 21.01, ("Office", "Furniture"): 150.0}
    assert {k[1]: v for k, v in shown.items() if k[0] == "brands"} == {"Acme": 150.0, "Bolt": 21.01}
    assert shown["cards", None, None, "total_sales"] == 171.01


def test_comparison_of_fixed_years(built):
    rows = measures.country_comparison(built.star, current=2009, base=2008).collect()
    assert {r.CountryRegion: (r.sales_current, r.sales_base, r.forecast) for r in rows} == {
        "Germany": (None, Decimal("40.00"), Decimal("40.00")),
        "United States": (Decimal("171.01"), Decimal("100.00"), Decimal("120.00"))}


def test_bridge_from_base_to_current_year(built):
    rows = pricing.sales_change_bridge(built.star, current=2009, base=2008).collect()
    # Desks: one for 100.00, then three for 150.00.
    assert {r.Brand: [float(x) for x in r[1:]] for r in rows} == {
        "Acme": [140.0, 200.0, -150.0, 0.0, -40.0, 150.0], "Bolt": [0.0, 0.0, 0.0, 21.01, 0.0, 21.01]}


def test_year_is_a_range_of_keys_for_the_scan(spark, built, scratch_dir):
    built.star.fact_sales.write.parquet(f"{scratch_dir}/fact")
    lines = spark.read.parquet(f"{scratch_dir}/fact").filter(measures.in_years(2009)).select("DateKey")
    assert "GreaterThanOrEqual(DateKey,20090000)" in lines._jdf.queryExecution().toString()
    assert lines.count() == 3

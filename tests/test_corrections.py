"""Corrected lines on made-up exports where single columns change."""

from starmart.plans.cleaning import dedup_sales
from starmart.plans.corrections import _comparable, corrections_in_delta
from starmart.sources.schemas import SALES_EXPORT

LINE = {"product_key": 1, "product_name": "Lamp", "brand": "B", "color": "Lights", "subcategory": "Lights", "category": "Home",
        "customer_key": 7, "customer_code": "C7", "name": "N", "education": "E", "occupation": "O", "continent": "Europe",
        "city": "Lyon", "state": "Rhône", "country_region": "France", "order_date": "3/7/2023", "quantity": 2, "net_price": 10.0}


def export(spark, *lines):
    rows = [(number, None, *(LINE | changes).values()) for number, changes in lines]
    return spark.createDataFrame(rows, SALES_EXPORT)


def found(spark, loaded, delta):
    pairs = corrections_in_delta(dedup_sales(export(spark, *loaded)), export(spark, *delta)).collect()
    return sorted((r.line_no, r.loaded_line_no, r.changed_column, float(r.loaded_amount), float(r.new_amount)) for r in pairs)


def test_one_price_one_city_and_one_missing_value_are_each_reported_once(spark):
    loaded = [(1, {}), (2, {"customer_key": 8}), (3, {"customer_key": 9, "state": None}), (4, {"customer_key": 10})]
    delta = [(11, {"net_price": 9.5}), (12, {"customer_key": 8, "city": "Paris"}), (13, {"customer_key": 9}),
             (14, {"customer_key": 10, "city": "Nice", "quantity": 3})]
    wanted = [(11, 1, "net_price", 20.0, 19.0), (12, 2, "city", 20.0, 20.0), (13, 3, "state", 20.0, 20.0)]
    # Lines that only the customer sets apart are pairs as well.
    assert [pair for pair in found(spark, loaded, delta) if pair[2] != "customer_key"] == wanted


def test_cleaned_values_decide(spark):
    loaded = [(1, {"name": None}), (2, {"customer_key": 8, "color": "Lamps"})]
    delta = [(11, {"name": "Unknown", "order_date": "03/07/2023"}), (12, {"customer_key": 8, "color": " Lights\t"}),
             (13, {"customer_key": 8, "color": None}), (14, {"city": "lyon", "name": None}), (15, {"quantity": 0, "name": None})]
    assert found(spark, loaded, delta) == [(12, 2, "color", 20.0, 20.0), (13, 2, "color", 20.0, 20.0), (14, 1, "city", 20.0, 20.0)]


def test_equal_values_in_two_columns_do_not_cancel_out(spark):
    loaded = [(1, {"color": "x", "subcategory": "x"})]
    assert found(spark, loaded, [(11, {"color": "y", "subcategory": "y"})]) == []


def test_only_lines_that_share_product_and_customer_give_every_digest(spark):
    loaded = export(spark, (1, {}), (2, {"customer_key": 8}), (3, {"product_key": 2}))
    rows = _comparable(loaded, export(spark, (11, {"net_price": 9.5}))).groupBy("line_no").count().collect()
    assert {r["line_no"]: r["count"] for r in rows} == {1: 18, 2: 2, 3: 2}

"""Books: closed months keep their figures, and exports are booked once."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.closing import book_export, read_books
from starmart.plans.sales_history import first_extractions
from starmart.sources.raw import read_sales_export
from starmart.sources.schemas import SALES_EXPORT


def books(spark, base):
    return {(r.booked_month, r.order_month): (r.lines, float(r.sales)) for r in read_books(spark, base).collect()}


def test_late_lines_are_booked_in_the_earliest_open_month(spark, scratch_dir):
    # Made-up lines of 10.00 each: order date and time of extraction.
    cases = [("1/31/2023", "2023-02-05T23:59:59", "2023-01"), ("1/31/2023", "2023-02-06T00:00:00", "2023-02"),
             ("1/1/2023", "2023-04-03T12:00:00", "2023-03"), ("12/30/2022", "2023-01-02T00:00:00", "2022-12"),
             ("5/1/2023", "2023-04-30T00:00:00", "2023-05")]
    fill = {"product_key": 1, "customer_key": 1, "quantity": 1, "net_price": 10.0}
    rows = [tuple({"line_no": i, "extracted_at": dt.datetime.fromisoformat(f"{at}+00:00"), "order_date": day, **fill}.get(f.name)
                  for f in SALES_EXPORT.fields) for i, (day, at, _) in enumerate(cases)]
    for row in rows:
        assert book_export(spark, f"{scratch_dir}/{row[0]}", spark.createDataFrame([row], SALES_EXPORT))
    assert [next(iter(books(spark, f"{scratch_dir}/{i}")))[0] for i in range(len(cases))] == [month for *_, month in cases]


def test_the_next_export_changes_no_closed_month(spark, data_dir, scratch_dir):
    export, delta = (read_sales_export(spark, f"{data_dir}/sf0.001/sales_{name}.parquet") for name in ("export", "delta"))
    assert book_export(spark, scratch_dir, export)
    before = books(spark, scratch_dir)
    assert book_export(spark, scratch_dir, delta)
    after = books(spark, scratch_dir)
    closed = delta.agg(F.date_format(F.date_sub(F.min("extracted_at"), 5), "yyyy-MM")).first()[0]
    assert {k: v for k, v in before.items() if k[0] < closed} == {k: v for k, v in after.items() if k[0] < closed}
    assert before != after and all(booked >= ordered for booked, ordered in after)
    assert not book_export(spark, scratch_dir, delta) and books(spark, scratch_dir) == after


def test_rows_are_grouped_only_after_equal_ones_are_gathered(spark, data_dir):
    """Grouping wide rows before the shuffle would keep nearly every row of a split in memory."""
    export = read_sales_export(spark, f"{data_dir}/sf0.001/sales_export.parquet")
    plan = first_extractions(export)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")

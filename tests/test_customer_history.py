"""Customer attributes over time: versions, late lines, repeated merges."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans.customer_history import merge_export, read_history
from starmart.sources import commits
from starmart.sources.schemas import SALES_EXPORT


def _lines(spark, *lines):
    """Export rows of one product, made up for the test: (line, customer, city, date)."""
    rows = spark.createDataFrame(lines, "line_no long, customer_key long, city string, order_date string")
    given = {"quantity": F.lit(1), "net_price": F.lit(2.5), "product_key": F.lit(7),
             "extracted_at": F.lit(dt.datetime(2023, 1, 1))}
    return rows.select(*((F.col(f.name) if f.name in rows.columns else given.get(f.name, F.lit(None)))
                         .cast(f.dataType).alias(f.name) for f in SALES_EXPORT))


def _seen(spark, base):
    return [(r.CustomerKey, r.version, r.City, f"{r.valid_from:%m-%d}", r.valid_to and f"{r.valid_to:%m-%d}", r.lines, r.sales)
            for r in read_history(spark, base).orderBy("CustomerKey", "version").collect()]


def test_late_lines_change_earlier_versions(spark, scratch_dir):
    base = f"{scratch_dir}/history"
    export = _lines(spark, (1, 1, "Rome", "1/1/2023"), (2, 1, "Rome", "1/9/2023"), (3, 1, "Oslo", "1/9/2023"),
                    (4, 2, None, "1/5/2023"), (5, 2, None, "1/6/2023"), (6, 2, None, "1/6/2023"), (7, 2, "Bern", "2/30/2023"))
    assert merge_export(spark, base, export)
    price = Decimal("2.50")
    # Row 3 is not the first of its day, row 6 repeats row 5, row 7 has no real date.
    second = (2, 1, None, "01-05", None, 2, 2 * price)
    assert _seen(spark, base) == [(1, 1, "Rome", "01-01", None, 3, 3 * price), second]
    late = _lines(spark, (8, 1, "Oslo", "1/4/2023"), (9, 1, "Rome", "1/1/2023"), (10, 3, "Lima", "1/2/2023"))
    assert merge_export(spark, base, late)
    after = [(1, 1, "Rome", "01-01", "01-03", 1, price), (1, 2, "Oslo", "01-04", "01-08", 1, price),
             (1, 3, "Rome", "01-09", None, 2, 2 * price), second, (3, 1, "Lima", "01-02", None, 1, price)]
    assert _seen(spark, base) == after
    run, _ = commits.latest_segments(spark, base)
    assert not merge_export(spark, base, late)
    assert commits.latest_segments(spark, base)[0] == run and _seen(spark, base) == after

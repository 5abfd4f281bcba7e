"""Alerts that come and go as lines and prices arrive."""

import datetime as dt

from starmart.sources.schemas import PRICE_LIST
from starmart.streaming.alerts import price_alerts, price_entries, quiet_customers, stream_prices


def day(text):
    return dt.date.fromisoformat(text)


def test_a_late_price_withdraws_and_adds_alerts(spark, scratch_dir):
    lines = spark.createDataFrame([(1, 7, day("2023-03-01"), 10.0), (2, 7, day("2023-05-01"), 10.0), (3, 8, day("2023-05-01"), 1.0)],
                                  "line_no long, product_key long, order_date date, net_price double")
    landing, out = f"{scratch_dir}/prices", f"{scratch_dir}/out"

    def alerts(number, *entries):
        rows = [tuple({"price_no": no, "product_key": product, "valid_from": start, "list_price": price}[f.name]
                      for f in PRICE_LIST.fields) for no, product, start, price in entries]
        spark.createDataFrame(rows, PRICE_LIST).coalesce(1).write.parquet(f"{landing}/{number}")
        for _ in range(2):
            stream_prices(spark, f"{landing}/*", out)
        return sorted((r.line_no, r.list_price) for r in price_alerts(lines, price_entries(spark, out)).collect())

    assert alerts(1, (1, 7, day("2023-01-01"), 8.0), (2, 8, day("2023-01-01"), None)) == [(1, 8.0), (2, 8.0), (3, None)]
    assert alerts(2, (3, 7, day("2023-04-01"), 12.0), (4, 8, day("2023-05-01"), 1.0)) == [(1, 8.0)]
    assert alerts(3, (5, 7, day("2023-04-15"), 9.0)) == [(1, 8.0), (2, 9.0)]
    assert price_entries(spark, out).count() == 5


def test_one_alert_for_every_silence(spark):
    def silences(*days):
        rows = spark.createDataFrame([(customer, day(date), sales) for customer, date, sales in days],
                                     "customer_key long, order_date date, sales decimal(28,2)")
        return sorted((r.CustomerKey, str(r.last_order), r.next_order and str(r.next_order), int(r.spend))
                      for r in quiet_customers(rows).collect())
    from decimal import Decimal
    one = Decimal(1)
    # 30 June is 180 days after 1 January, 1 July is 181.
    days = [(1, "2023-01-01", one), (1, "2023-01-01", one), (2, "2023-01-01", one), (2, "2023-06-30", one)]
    assert silences(*days) == []
    days.append((3, "2023-07-01", one))
    assert silences(*days) == [(1, "2023-01-01", None, 2)]
    days.append((1, "2023-12-01", one))
    assert silences(*days) == [(1, "2023-01-01", "2023-12-01", 2)]
    # A late line fills the gap and opens no new one.
    assert silences(*days, (1, "2023-06-15", one), (3, "2023-12-01", one), (2, "2023-12-01", one)) == []

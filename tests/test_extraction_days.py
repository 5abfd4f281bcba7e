"""Rows per extraction day: late rows are reported, and no row counts twice."""

import datetime as dt

from starmart.sources.schemas import SALES_EXPORT
from starmart.streaming.extraction_days import add_rows, extraction_days, watch_extractions


def export(spark, *rows):
    """Made-up rows of (extraction time, quantity)."""
    fill = {"order_date": " 3/7/2023 ", "net_price": 1.0}
    return spark.createDataFrame([tuple(
        {"line_no": i, "extracted_at": dt.datetime.fromisoformat(f"{at}+00:00"), "quantity": quantity, **fill}.get(f.name)
        for f in SALES_EXPORT.fields) for i, (at, quantity) in enumerate(rows)], SALES_EXPORT)


def totals(spark, base):
    return {r.extracted_on.isoformat(): (r.row_count, r.bad_rows, r.late_rows) for r in extraction_days(spark, base).collect()}


def test_late_rows_count_and_are_reported(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    export(spark, ("2024-01-01T00:00:00", 1), ("2024-01-01T23:59:59", 0), ("2024-01-03T00:00:00", 1)).write.parquet(f"{landing}/1")
    watch_extractions(spark, f"{landing}/*", out)
    assert totals(spark, out) == {"2024-01-01": (2, 1, 0), "2024-01-03": (1, 0, 0)}
    # Exactly 24 hours after the end of 1 January: that day is still open.
    export(spark, ("2024-01-01T12:00:00", 1), ("2024-01-03T00:00:01", 1)).write.parquet(f"{landing}/2")
    watch_extractions(spark, f"{landing}/*", out)
    assert totals(spark, out) == {"2024-01-01": (3, 1, 0), "2024-01-03": (2, 0, 0)}
    export(spark, ("2024-01-01T12:00:00", -1), ("2024-01-02T12:00:00", 1)).write.parquet(f"{landing}/3")
    for _ in range(2):
        watch_extractions(spark, f"{landing}/*", out)
        assert totals(spark, out) == {"2024-01-01": (4, 2, 1), "2024-01-02": (1, 0, 0), "2024-01-03": (2, 0, 0)}


def test_a_repeated_batch_adds_nothing(spark, scratch_dir):
    rows = export(spark, ("2024-01-01T00:00:00", 1))
    for batch in ("0", "0", "1"):
        add_rows(spark, f"{scratch_dir}/out", batch, rows)
    assert totals(spark, f"{scratch_dir}/out") == {"2024-01-01": (2, 0, 0)}

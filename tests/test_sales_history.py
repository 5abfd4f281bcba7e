"""Monthly loads of the sales history."""

import datetime as dt

from starmart.plans.sales_history import load_by_month
from starmart.sources.compaction import StoredTable
from starmart.sources.schemas import SALES_CLEAN


def test_each_load_reads_its_own_month_only(spark, scratch_dir, monkeypatch):
    table, plans = StoredTable(spark, scratch_dir, "lines", SALES_CLEAN), []
    append = table.append
    monkeypatch.setattr(table, "append", lambda rows: (plans.append(
        rows._jdf.queryExecution().executedPlan().toString()), append(rows)))
    # Made-up lines with a number and a time of extraction only.
    rows = [(n, *[None] * (len(SALES_CLEAN) - 1), dt.datetime(2023, n % 3 + 1, 9)) for n in range(9)]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_CLEAN)
    load_by_month(table, spark.createDataFrame(rows, f"{types}, extracted_at timestamp"))
    assert [s.row_count for s in table.segments()] == [3, 3, 3]
    assert len(plans) == 3 and all("PartitionFilters: [(month" in plan for plan in plans)
    assert sorted(row.line_no for row in table.read().collect()) == [*range(9)]

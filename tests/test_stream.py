"""The sales-line stream: repeats across batches, restarts, exactly-once output."""

import os

from pyspark.sql import functions as F

from starmart.plans.cleaning import clean_sales
from starmart.sources.schemas import SALES_EXPORT
from starmart.streaming.sales_stream import (
    daily_sales, run_sales_stream, sales_stream_load, stream_daily_sales, stream_table,
)
from starmart.functions.money import to_money


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_resumes_without_losing_or_repeating_rows(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    export = spark.read.schema(SALES_EXPORT).parquet(f"{src}/sales_export.parquet")
    delta = spark.read.schema(SALES_EXPORT).parquet(f"{src}/sales_delta.parquet")
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    cut = export.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    export.filter(F.col("line_no") <= cut).write.parquet(f"{landing}/part1")
    run_sales_stream(spark, [f"{landing}/*"], out)
    first = stream_table(spark, out, "lines").count()
    export.filter(F.col("line_no") > cut).write.parquet(f"{landing}/part2")
    delta.write.parquet(f"{landing}/part3")
    run_sales_stream(spark, [f"{landing}/*"], out, max_files_per_trigger=1)
    run_sales_stream(spark, [f"{landing}/*"], out)  # nothing new: no output may repeat
    lines = stream_table(spark, out, "lines")
    expected = clean_sales(export.unionByName(delta))
    assert 0 < first < lines.count()
    assert lines.count() == lines.select("line_no").distinct().count()
    assert _same(lines, expected)
    want_daily = expected.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(to_money("quantity", "net_price")).cast("decimal(28,2)").alias("sales"))
    assert _same(daily_sales(spark, out), want_daily)
    quarantine = stream_table(spark, out, "quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_a_replayed_batch_writes_nothing_twice(spark, data_dir, scratch_dir):
    from starmart.sources import commits
    from starmart.streaming.sales_stream import _process_batch
    src = f"{data_dir}/sf0.001"
    export = spark.read.schema(SALES_EXPORT).parquet(f"{src}/sales_export.parquet")
    seen = F.current_timestamp()
    updates = (export.groupBy(*[c for c in export.columns if c not in ("line_no", "extracted_at")])
               .agg(F.min("line_no").alias("line_no"))
               .withColumn("_first_seen", seen).withColumn("_last_seen", seen))
    out = f"{scratch_dir}/out"
    _process_batch(spark, out, updates, 0)
    _process_batch(spark, out, updates, 0)  # the same batch again, as after a failure
    assert commits.commit_log(spark, out).select("run_id").distinct().count() == 1
    lines = stream_table(spark, out, "lines")
    assert lines.count() == lines.select("line_no").distinct().count() == clean_sales(export).count()
    reasons = {r.reason for r in stream_table(spark, out, "quarantine").select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "bad_quantity", "bad_price"} and reasons


def test_a_replaced_export_gives_the_new_lines(spark, data_dir, scratch_dir):
    export = spark.read.schema(SALES_EXPORT).parquet(f"{data_dir}/sf0.001/sales_export.parquet").persist()
    export.limit(0).write.parquet(f"{scratch_dir}/sales_delta.parquet")
    cut = export.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    for part in (export.where(F.col("line_no") <= cut), export.where(F.col("line_no") > cut)):
        part.write.mode("overwrite").parquet(f"{scratch_dir}/sales_export.parquet")
        expected = clean_sales(part)
        assert _same(sales_stream_load(spark, scratch_dir), expected)
        assert stream_daily_sales(spark, scratch_dir).agg(F.sum("lines")).first()[0] == expected.count()


def test_repeats_are_known_without_state_in_memory(spark, scratch_dir):
    # Made-up lines; the second file repeats one line of the first.
    line = (None, 1, "Lamp", "B", "L", "L", "H", 7, "C7", "N", "E", "O", "Europe", "Lyon", "R", "France", "3/7/2023")
    for part, rows in enumerate([[(1, *line, 2, 10.0), (2, *line, 2, 10.0)], [(3, *line, 2, 10.0), (4, *line, 3, 10.0)]]):
        spark.createDataFrame(rows, SALES_EXPORT).write.parquet(f"{scratch_dir}/landing/part{part}")
        run_sales_stream(spark, [f"{scratch_dir}/landing/*"], f"{scratch_dir}/out")
    assert sorted(r.line_no for r in stream_table(spark, f"{scratch_dir}/out", "lines").collect()) == [1, 4]
    assert os.path.isdir(f"{scratch_dir}/out/_checkpoint") and not os.path.exists(f"{scratch_dir}/out/_checkpoint/state")

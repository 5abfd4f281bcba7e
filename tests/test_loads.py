"""Full load, reload and incremental merge against written tables."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.plans import incremental
from starmart.plans.pipeline import build_from_raw, load_star, reload_star
from starmart.plans.quality import StarValidationError
from starmart.sources import commits
from starmart.sources.raw import table_path
from starmart.sources.schemas import FORECAST_PLAN, SALES_EXPORT


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_then_reload_gives_equal_tables_and_rerun_is_identical(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    sales, plan = table_path(src, "sales_export"), table_path(src, "forecast_plan")
    counts = {r.table_name: r.row_count for r in load_star(spark, sales, plan, scratch_dir).collect()}
    assert set(counts) == {"dim_date", "dim_product", "dim_customer", "dim_geography", "dim_brand",
                           "fact_sales", "fact_forecast"}
    first = reload_star(spark, scratch_dir)
    built = build_from_raw(spark.read.parquet(sales), spark.read.schema(FORECAST_PLAN).parquet(plan))
    for name, df in built.star.tables().items():
        assert df.schema.simpleString() == first.tables()[name].schema.simpleString(), name
        assert _same(df, first.tables()[name]), name
        assert first.tables()[name].count() == counts[name]
    built.release()
    load_star(spark, sales, plan, scratch_dir)
    second = reload_star(spark, scratch_dir)
    assert commits.commit_log(spark, scratch_dir).select("run_id").distinct().count() == 2
    for name in counts:
        assert _same(first.tables()[name], second.tables()[name]), name
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == counts["fact_sales"]


def test_failed_validation_writes_nothing(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    # Plan rows with a made-up brand and no country: two checks must fail.
    damaged = f"{scratch_dir}/plan"
    (spark.createDataFrame([(1, None, "Made Up Brand", 10.0, 2023)], FORECAST_PLAN)
     .write.parquet(damaged))
    with pytest.raises(StarValidationError) as err:
        load_star(spark, table_path(src, "sales_export"), damaged, f"{scratch_dir}/star")
    assert set(err.value.failures) == {"forecast_geography_unmatched"}
    assert not Path(f"{scratch_dir}/star").exists()
    with pytest.raises(FileNotFoundError):
        reload_star(spark, f"{scratch_dir}/star")


def test_tiny_price_rounding_to_zero_fails_validation(spark, scratch_dir):
    # Made-up lines: a price of 0.004 passes cleaning but rounds to 0.00.
    ts = dt.datetime(2024, 1, 1)
    row = (1, ts, 5, "Cup", "B", "Mugs", "Mugs", "Kitchen", 9, "C9", "N", "E", "O", "Europe", "Oslo", "Oslo",
           "Norway", "1/2/2023", 1, 0.004)
    spark.createDataFrame([row], SALES_EXPORT).write.parquet(f"{scratch_dir}/sales")
    spark.createDataFrame([(1, "Norway", "B", 5.0, 2023)], FORECAST_PLAN).write.parquet(f"{scratch_dir}/plan")
    with pytest.raises(StarValidationError) as err:
        load_star(spark, f"{scratch_dir}/sales", f"{scratch_dir}/plan", f"{scratch_dir}/star")
    assert err.value.failures == {"nonpositive_amount": 1}


def test_text_survives_csv_round_trip(spark, scratch_dir):
    # Made-up lines whose text needs quoting: commas, quotes, line breaks,
    # inner white space, empty strings, nulls and non-ASCII letters.
    ts = dt.datetime(2024, 1, 1)
    names = ['Sofa, "Grand"', "Line\nBreak", "Crème brûlée", "a  b", "   ", "Ünïcode ✓"]
    rows = []
    for i, n in enumerate(names):
        rows.append((i + 1, ts, 100 + i, n, "Brand", "Sub", "Sub", "Cat", 200 + i, f"C{i}",
                     None if i % 2 else "", "E", "O", "Europe", "" if i == 1 else "City", "State",
                     "Norway", f"1/{i + 1}/2023", 1, 2.5))
    spark.createDataFrame(rows, SALES_EXPORT).write.parquet(f"{scratch_dir}/sales")
    spark.createDataFrame([(1, "Norway", "Brand", 5.0, 2023)], FORECAST_PLAN).write.parquet(f"{scratch_dir}/plan")
    load_star(spark, f"{scratch_dir}/sales", f"{scratch_dir}/plan", f"{scratch_dir}/star")
    back = reload_star(spark, f"{scratch_dir}/star", register=False)
    got = {r.ProductKey: r.ProductName for r in back.dim_product.collect()}
    assert got == {100 + i: n.strip() for i, n in enumerate(names)}
    customers = {r.CustomerKey: (r.Name, r.City) for r in back.dim_customer.collect()}
    assert customers[200] == ("", "City") and customers[201] == ("Unknown", "")


def test_merge_appends_new_lines_only_and_rerun_adds_nothing(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    sales, plan, delta = (table_path(src, n) for n in ("sales_export", "forecast_plan", "sales_delta"))
    load_star(spark, sales, plan, scratch_dir)
    before = reload_star(spark, scratch_dir, register=False)
    n_before = before.fact_sales.count()
    assert incremental.merge_delta(spark, scratch_dir, delta) is True
    after = reload_star(spark, scratch_dir, register=False)
    status = incremental.delta_classification(spark.read.parquet(sales), spark.read.parquet(delta))
    n_new = status.filter(F.col("status") == "new").count()
    assert after.fact_sales.count() == n_before + n_new
    keys = after.fact_sales.agg(F.min("SalesKey"), F.max("SalesKey"), F.count_distinct("SalesKey")).first()
    assert tuple(keys) == (1, n_before + n_new, n_before + n_new)
    assert _same(before.fact_sales, after.fact_sales.filter(F.col("SalesKey") <= n_before))
    assert _same(before.dim_product, after.dim_product.join(before.dim_product.select("ProductKey"), "ProductKey",
                                                            "left_semi"))
    assert incremental.merge_delta(spark, scratch_dir, delta) is False
    assert reload_star(spark, scratch_dir, register=False).fact_sales.count() == n_before + n_new


def test_every_orphan_check_is_reported(spark, data_dir):
    from starmart.plans import jobs
    from starmart.plans.model import Star
    from starmart.plans.quality import validate
    star = jobs.built_star(spark, f"{data_dir}/sf0.001").star
    first = star.fact_sales.orderBy("SalesKey").first()
    damaged = Star(
        dim_date=star.dim_date.filter(F.col("DateKey") != first.DateKey),
        dim_product=star.dim_product.filter(F.col("ProductKey") != first.ProductKey),
        dim_customer=star.dim_customer.filter(F.col("CustomerKey") != first.CustomerKey),
        dim_geography=star.dim_geography, dim_brand=star.dim_brand,
        fact_sales=star.fact_sales, fact_forecast=star.fact_forecast)
    with pytest.raises(StarValidationError) as err:
        validate(damaged)
    failures = err.value.failures
    assert set(failures) == {"product_orphans", "customer_orphans", "date_orphans"}
    lines = star.fact_sales
    assert failures["product_orphans"] == lines.filter(F.col("ProductKey") == first.ProductKey).count()
    assert failures["date_orphans"] == lines.filter(F.col("DateKey") == first.DateKey).count()


def test_reports_and_merges_follow_a_replaced_export(spark, data_dir, scratch_dir):
    from starmart.plans import jobs
    source = f"{scratch_dir}/source"
    tables = {n: spark.read.parquet(table_path(f"{data_dir}/sf0.001", n)) for n in
              ("sales_export", "forecast_plan", "sales_delta")}
    for name, df in tables.items():
        df.write.parquet(f"{source}/{name}.parquet")

    def results():
        built = {r.table_name: r.row_count for r in jobs.star_build(spark, source).collect()}["fact_sales"]
        sales = jobs.kpi_summary(spark, source).collect()
        return built, jobs.star_incremental_merge(spark, source).count(), sales

    built, merged, sales = results()
    tables["sales_export"].where("line_no % 3 > 0").write.mode("overwrite").parquet(f"{source}/sales_export.parquet")
    fewer, merged_fewer, other_sales = results()
    assert fewer < built and merged_fewer < merged and other_sales != sales
    assert fewer == jobs.sales_clean(spark, source).count()
    jobs.forget_star(spark, source)


def test_damaged_commit_is_no_empty_table(spark, scratch_dir):
    from starmart.streaming import sales_stream
    assert sales_stream.stream_table(spark, f"{scratch_dir}/new", sales_stream.LINES).count() == 0
    base = f"{scratch_dir}/damaged"
    commits.commit(spark, base, "batch-1", [commits.Segment("lines", f"{base}/x", None)])
    for file in Path(f"{base}/_commits/batch-1").glob("*.parquet"):
        file.write_bytes(b"not parquet")
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception):
        sales_stream.stream_table(spark, base, sales_stream.LINES)

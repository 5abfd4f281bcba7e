"""Readers of raw extracts."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.plans.cleaning import clean_forecast
from starmart.plans.model import build_star
from starmart.sources import raw, schemas
from starmart.sources.raw import read_json_records
from starmart.sources.schemas import FORECAST_PLAN


def _plan_records():
    # Made-up plan rows in the flat JSON layout of a plan extract.
    return [{"line_no": 1, "country_region": " Norway ", "brand": "Fjord", "forecast": 120.0, "year": 2023},
            {"line_no": 2, "country_region": "Norway", "brand": "Fjord", "forecast": 73520.005, "year": 2023},
            {"line_no": 3, "country_region": "Chile", "brand": None, "forecast": 0, "year": 2024}]


def test_json_array_extract_reads_with_declared_schema(spark, scratch_dir):
    path = f"{scratch_dir}/plan.json"
    with open(path, "w", encoding="utf-8") as f:
        json.dump(_plan_records(), f)
    df = read_json_records(spark, path, FORECAST_PLAN)
    assert df.schema == FORECAST_PLAN
    rows = clean_forecast(df).orderBy("line_no").collect()
    assert [(r.country_region, str(r.forecast), r.flagged) for r in rows] == [
        ("Norway", "120.00", False), ("Norway", "73520.00", False), ("Chile", "0.00", True)]


def test_json_lines_extract(spark, scratch_dir):
    path = f"{scratch_dir}/plan.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(r) for r in _plan_records()))
    df = read_json_records(spark, path, FORECAST_PLAN, json_array=False)
    assert df.agg(F.sum("forecast")).first()[0] == pytest.approx(73640.005)


def test_truncated_json_fails(spark, scratch_dir):
    path = f"{scratch_dir}/broken.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps(_plan_records())[:-20])
    with pytest.raises(Exception):
        read_json_records(spark, path, FORECAST_PLAN).collect()


def test_missing_input_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        read_json_records(spark, f"{scratch_dir}/absent.json", FORECAST_PLAN).collect()


def test_export_as_json_lines_cleans_like_parquet(spark, data_dir, scratch_dir):
    from starmart.plans.cleaning import clean_sales
    from starmart.sources.raw import read_sales_export
    from starmart.sources.schemas import SALES_EXPORT
    parquet = read_sales_export(spark, f"{data_dir}/sf0.001/sales_export.parquet")
    parquet.write.json(f"{scratch_dir}/export_jsonl")
    lines = read_json_records(spark, f"{scratch_dir}/export_jsonl", SALES_EXPORT, json_array=False)
    a, b = clean_sales(parquet), clean_sales(lines)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_arrays_keep_the_order_of_files_and_elements(spark, scratch_dir):
    countries, brands = ["China", "Germany", "United States"], ["Acme", "Bolt"]
    for country in reversed(countries):
        rows = [{"CountryRegion": country, "Brand": b, "Forecast": 10.25 + i, "Year": 2009} for i, b in enumerate(brands)]
        Path(scratch_dir, f"plan-{country[0]}.json").write_text(json.dumps(rows, indent=1))
    plan = raw.load_plan_json(spark, scratch_dir)
    assert [tuple(r) for r in plan.orderBy("line_no").collect()] == [
        (1 + 2 * c + b, country, brand, 10.25 + b, 2009)
        for c, country in enumerate(countries) for b, brand in enumerate(brands)]

    no_sales = spark.createDataFrame([], schemas.SALES_CLEAN)
    star = build_star(no_sales, clean_forecast(plan))
    keys = [tuple(r) for r in star.fact_forecast.select("ForecastKey", "GeographyKey", "BrandKey").collect()]
    assert sorted(keys) == [(2 * (g - 1) + b, g, b) for g in (1, 2, 3) for b in (1, 2)]


def test_damaged_or_missing_json_fails(spark, scratch_dir):
    Path(scratch_dir, "plan.json").write_text('[{"CountryRegion": "China", "Brand"')
    with pytest.raises(Exception, match="MALFORMED"):
        raw.load_plan_json(spark, scratch_dir).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        raw.load_plan_json(spark, f"{scratch_dir}/absent")


def test_a_large_fact_file_is_read_by_several_tasks(spark, scratch_dir):
    from starmart.sources.schemas import FACT_SALES
    from starmart.sources.star_files import read_csv_table, write_csv_table
    lines = spark.range(20_000).selectExpr(*(f"CAST(id AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT_SALES))
    write_csv_table(lines.coalesce(1), f"{scratch_dir}/fact_sales")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = read_csv_table(spark, f"{scratch_dir}/fact_sales", FACT_SALES)
        assert len(read.inputFiles()) == 1 and read.rdd.getNumPartitions() > 4
        assert read.exceptAll(lines).isEmpty() and read.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_arrays_are_numbered_without_a_shuffle_of_their_rows(spark, scratch_dir):
    for name in "ab":
        Path(scratch_dir, f"{name}.json").write_text(json.dumps([{"Brand": f"{name}{i}"} for i in range(3)]))
    plan = raw.load_plan_json(spark, scratch_dir)
    assert [(r.line_no, r.brand) for r in plan.orderBy("line_no").collect()] == [
        (1, "a0"), (2, "a1"), (3, "a2"), (4, "b0"), (5, "b1"), (6, "b2")]
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in steps and "SortMergeJoin" not in steps

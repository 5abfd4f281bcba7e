"""Laws that hold for any input."""

from contextlib import redirect_stdout
import io

from pyspark.sql import functions as F

from starmart.plans import cleaning, jobs
from starmart.plans.model import build_star, conform
from starmart.sources.raw import sales_sources


def test_audit_adds_up_and_matches_quarantine(spark, data_dir):
    raw, _ = sales_sources(spark, f"{data_dir}/sf0.001")
    audit = {r.stage: r.row_count for r in cleaning.stage_audit(raw).collect()}
    removed = sum(audit[s] for s in ("duplicates", "bad_date", "bad_quantity", "bad_price"))
    assert audit["rows_read"] == removed + audit["rows_kept"] == raw.count()
    rejected = cleaning.rejected_sales_lines(raw)
    by_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert by_reason.get("duplicate", 0) == audit["duplicates"]
    for reason in ("bad_date", "bad_quantity", "bad_price"):
        assert by_reason.get(reason, 0) == audit[reason]
    kept = cleaning.clean_sales(raw).select("line_no")
    assert kept.join(rejected, "line_no").count() == 0
    assert kept.count() + rejected.count() == raw.count()


def test_repartitioning_the_input_changes_nothing(spark, data_dir):
    raw, plan = sales_sources(spark, f"{data_dir}/sf0.001")
    a = conform(build_star(cleaning.clean_sales(raw), cleaning.clean_forecast(plan)))
    b = conform(build_star(cleaning.clean_sales(raw.repartition(11)), cleaning.clean_forecast(plan.repartition(3))))
    for name, df in a.tables().items():
        other = b.tables()[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name


def test_keys_are_gap_free_and_calendar_has_no_gaps(spark, data_dir):
    star = jobs.built_star(spark, f"{data_dir}/sf0.001").star
    for df, key in ((star.fact_sales, "SalesKey"), (star.fact_forecast, "ForecastKey"),
                    (star.dim_brand, "BrandKey"), (star.dim_geography, "GeographyKey")):
        r = df.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
        assert (r[0], r[1], r[2]) == (1, r[3], r[3])
    d = star.dim_date.agg(F.min("Date"), F.max("Date"), F.count(F.lit(1))).first()
    assert (d[1] - d[0]).days + 1 == d[2]


def _plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_plans_have_no_python_udfs_and_prune_columns(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    for job in (jobs.sales_clean, jobs.product_rank, jobs.kpi_summary, jobs.customer_spend_ranking,
                jobs.geography_rollup, jobs.sales_projection, jobs.delta_classification):
        text = _plan_text(job(spark, src))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert marker not in text, (job.__name__, marker)
    raw, _ = sales_sources(spark, src)
    scan = [line for line in _plan_text(cleaning.clean_sales(raw)).splitlines() if "ReadSchema" in line]
    assert scan
    assert all("extracted_at" not in line for line in scan)


def test_top_k_is_cut_per_partition_before_gathering(spark, data_dir):
    for job in (jobs.top_products, jobs.top_products_by_category, jobs.top_customers_by_category,
                jobs.top_forecast_brands):
        tree = _plan_text(job(spark, f"{data_dir}/sf0.001")).split("\n\n")[0]
        # Spark adds a per-partition limit before the shuffle, and only the
        # final one when the input already sits in a single partition.
        assert tree.count("WindowGroupLimit") >= 1, job.__name__
    text = _plan_text(jobs.top_customers(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_distinct_estimates_within_five_percent_of_exact(spark, data_dir):
    from starmart.plans import profiling
    from starmart.sources.raw import read_sales_export
    for folder in ("sf0.01", "odd"):
        raw = read_sales_export(spark, f"{data_dir}/{folder}/sales_export.parquet")
        exact = {r.column_name: r.distinct_count for r in profiling.column_profile(raw).collect()}
        approx = {r.column_name: r.distinct_estimate for r in profiling.approx_distinct_profile(raw).collect()}
        assert set(exact) == set(approx) and len(exact) == 20
        for col, n in exact.items():
            assert abs(approx[col] - n) <= 0.05 * n, (folder, col, n, approx[col])


def test_spend_positions_with_a_huge_tie(spark):
    import random
    from decimal import Decimal
    from starmart.plans.model import Star
    from starmart.plans.reports import customer_spend_ranking
    from starmart.sources.schemas import FACT_SALES
    rng = random.Random(5)
    # Made-up sales lines: two thirds of the customers spend exactly 10.00.
    rows = []
    for key in range(1, 301):
        amount = Decimal("10.00") if key % 3 else Decimal(rng.randint(100, 5000)) / 100
        rows.append((key, 20230101 + key % 28, 1, key * 7 % 1000 + 1, 1, float(amount), amount))
    fact = spark.createDataFrame(rows, FACT_SALES).repartition(5)
    empty = fact.limit(0)
    star = Star(dim_date=empty, dim_product=empty, dim_customer=empty, dim_geography=empty,
                dim_brand=empty, fact_sales=fact, fact_forecast=empty)
    got = {r.CustomerKey: r.position for r in customer_spend_ranking(star).collect()}
    spend = {r[3]: r[6] for r in rows}
    want = {k: i + 1 for i, k in enumerate(sorted(spend, key=lambda k: (-spend[k], k)))}
    assert got == want


def test_estimates_count_the_empty_string(spark):
    from starmart.plans import profiling

    raw = spark.createDataFrame([("",), ("A",), (None,)], "size string")
    assert [round(row.distinct_estimate) for row in profiling.approx_distinct_profile(raw).collect()] == [2]

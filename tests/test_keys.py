import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import dense_rank_desc, number_in_buckets, sequential_key


def _global(df, order):
    return {r[0]: r[1] for r in df.select(df.columns[0], F.row_number().over(Window.orderBy(*order)))
            .collect()}


@pytest.mark.parametrize("rows_per_bucket", [10**9, 50, 7])
def test_sequential_key_matches_global_numbering(spark, rows_per_bucket):
    rng = random.Random(7)
    # Sparse line numbers: two dense runs far apart, as in an export and its delta.
    values = rng.sample(range(1, 5000), 700) + rng.sample(range(500_000_000_001, 500_000_003_000), 300)
    df = spark.createDataFrame([(v,) for v in values], "line_no long").repartition(5)
    out = sequential_key(df, "k", [F.col("line_no")], "line_no", rows_per_bucket=rows_per_bucket)
    got = {r.line_no: r.k for r in out.collect()}
    assert sorted(got.values()) == list(range(1, 1001))
    assert got == _global(df, [F.col("line_no")])


def test_sequential_key_over_many_buckets(spark):
    df = spark.range(0, 20_000).select((F.col("id") * 3 + 1).alias("v")).repartition(7)
    out = sequential_key(df, "k", [F.col("v")], "v", rows_per_bucket=100, start=11)
    got = out.select(F.min("k"), F.max("k"), F.count_distinct("k"),
                     F.count_if(F.col("k") != (F.col("v") - 1) / 3 + 11)).first()
    assert tuple(got) == (11, 20_010, 20_000, 0)


def test_descending_order_with_ties_broken_by_key(spark):
    rows = [(i, float(i % 13)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, score double")
    order = [F.col("score").desc(), F.col("id").asc()]
    out = sequential_key(df, "pos", order, "score", descending=True, rows_per_bucket=30)
    assert {r.id: r.pos for r in out.collect()} == _global(df, order)


def test_numbering_by_name_buckets(spark):
    names = ["Zed", "apple", "Ápple", "Brand", "brand", "", "Ω", "　x", "Zed2"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = number_in_buckets(df, "k", [F.col("name")], F.ascii("name"))
    got = [r.name for r in out.orderBy("k").collect()]
    assert got == sorted(names)


def test_dense_rank_desc_matches_window(spark):
    rng = random.Random(3)
    rows = [(f"p{i}", float(rng.randint(0, 40))) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, sales double")
    got = {r.name: r.rank for r in dense_rank_desc(df, "sales").collect()}
    want = {r.name: r.rank for r in df.select("name", F.dense_rank().over(
        Window.orderBy(F.col("sales").desc())).alias("rank")).collect()}
    assert got == want


def test_grouped_numbering_and_dense_rank(spark):
    rng = random.Random(11)
    # One group holds most rows, and one group is null.
    rows = [(("hot" if i % 4 else rng.choice(["a", "b", None])), i, float(rng.randint(0, 60))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v double").repartition(6)
    out = sequential_key(df, "k", [F.col("v").desc(), F.col("id")], "v", descending=True,
                         rows_per_bucket=200, groups=("g",))
    want = {r.id: r.k for r in df.select("id", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))).alias("k")).collect()}
    assert {r.id: r.k for r in out.collect()} == want
    ranked = dense_rank_desc(df, "v", "rank", groups=("g",))
    want = {r.id: r.rank for r in df.select("id", F.dense_rank().over(
        Window.partitionBy("g").orderBy(F.col("v").desc())).alias("rank")).collect()}
    assert {r.id: r.rank for r in ranked.collect()} == want


def test_weight_before_is_an_exclusive_running_total(spark):
    from starmart.operators.keys import weight_before
    rows = [(float(v), w) for v, w in zip(range(500), [1 + (i * 7) % 5 for i in range(500)])]
    df = spark.createDataFrame(rows, "v double, w long").repartition(4)
    out = weight_before(df, "before", [F.col("v").desc()], "v", "w", descending=True, rows_per_bucket=40)
    got = {r.v: r.before for r in out.collect()}
    running, want = 0, {}
    for v, w in sorted(rows, key=lambda r: -r[0]):
        want[v] = running
        running += w
    assert got == want


def test_amounts_of_every_size_keep_their_order(spark):
    rng = random.Random(12)
    amounts = [rng.choice((-1, 1)) * rng.random() * 10 ** rng.randint(-3, 12) for _ in range(800)] + [0.0, 1e-9, None]
    df = spark.createDataFrame(list(enumerate(amounts)), "id long, v double").repartition(5)
    for descending, order in ((False, F.col("v").asc_nulls_last()), (True, F.col("v").desc_nulls_last())):
        out = sequential_key(df, "k", [order, F.col("id")], "v", descending=descending)
        assert {r.id: r.k for r in out.collect()} == _global(df, [order, F.col("id")])


def test_no_job_runs_while_a_fact_is_planned(spark, data_dir):
    from starmart.plans.model import build_fact_sales
    from starmart.sources.schemas import SALES_CLEAN
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        build_fact_sales(spark.range(10).selectExpr(*(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SALES_CLEAN)))
        assert not jobs.getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_numbering_lines_shuffles_them_once(spark):
    df = spark.range(1000).select((F.col("id") + 1).alias("line_no"), F.lit("x").alias("payload"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sequential_key(df, "k", [F.col("line_no")], "line_no")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # One shuffle each for the lines, their counts per bucket and the offsets.
    assert plan.count("Exchange hashpartitioning") == 3

"""The command-line entry runs a job by name."""

from starmart.__main__ import available_jobs, main


def test_lists_every_job():
    names = set(available_jobs())
    assert {"star_build", "kpi_summary", "sales_stream_load", "product_rank"} <= names
    assert "built_star" not in names


def test_writes_a_job_result(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/brand_mix"
    assert main(["brand_mix", f"{data_dir}/sf0.001", "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["Brand", "sales", "share"] and back.count() > 0

"""Compaction: same rows, fewer files, and neither readers nor stops can tell."""

import os
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart.plans import incremental
from starmart.plans.pipeline import compact_star, load_star, reload_star
from starmart.sources import commits, compaction, workspace
from starmart.sources.compaction import StoredTable

SCHEMA = StructType([StructField("n", LongType()), StructField("s", StringType())])


def rows(spark, start, stop, files=1):
    return spark.range(start, stop, numPartitions=files).select(F.col("id").alias("n"), F.lit("a").alias("s"))


def numbers(df):
    return sorted(row.n for row in df.collect())


@pytest.fixture()
def table(spark, scratch_dir):
    """Ten small loads."""
    made = StoredTable(spark, f"{scratch_dir}/table", "numbers", SCHEMA, rows_per_file=40)
    for i in range(10):
        made.append(rows(spark, 10 * i, 10 * i + 10, files=2))
    return made


def test_the_number_of_files_depends_on_the_rows(spark, table):
    assert len(table.read().inputFiles()) == 20
    assert table.compact()
    assert numbers(table.read()) == [*range(100)]
    assert len(table.read().inputFiles()) <= 3
    kept = table.segments()
    assert not table.compact() and table.segments() == kept
    table.append(rows(spark, 100, 105))
    assert numbers(table.read()) == [*range(105)]


def test_a_reader_keeps_its_files(table):
    with table.reading() as before:
        assert table.compact()
        assert table.remove_replaced() == 0
        assert numbers(before) == [*range(100)]
    old = [path for path in table.replaced]
    assert table.remove_replaced() == 10
    assert not any(os.path.exists(path) for path in old)
    assert numbers(table.read()) == [*range(100)]


def test_a_stop_before_the_commit_changes_nothing(table, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt
    before = table.segments()
    with monkeypatch.context() as patched:
        patched.setattr(compaction.commits, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.compact()
    assert table.segments() == before and numbers(table.read()) == [*range(100)]
    assert table.compact() and numbers(table.read()) == [*range(100)]


def test_files_of_other_runs_are_left_alone(spark, table):
    other = StoredTable(spark, table.base, "numbers", SCHEMA, rows_per_file=40)
    assert other.compact() and other.remove_replaced() == 0
    assert len(other.replaced) == 10 and all(os.path.exists(path) for path in other.replaced)


def test_a_star_is_compacted_after_merges(spark, data_dir, scratch_dir):
    source, base = f"{data_dir}/sf0.001", f"{scratch_dir}/star"
    load_star(spark, f"{source}/sales_export.parquet", f"{source}/forecast_plan.parquet", base)
    incremental.merge_delta(spark, base, f"{source}/sales_delta.parquet")
    before = reload_star(spark, base, register=False)
    assert compact_star(spark, base)
    after = reload_star(spark, base, register=False)
    for name, table in before.tables().items():
        assert sorted(map(str, table.collect())) == sorted(map(str, after.tables()[name].collect())), name
    per_table = [s.table_name for s in commits.latest_segments(spark, base)[1]]
    assert len(per_table) == len(set(per_table))
    assert not compact_star(spark, base)
    assert not incremental.merge_delta(spark, base, f"{source}/sales_delta.parquet")


def test_run_ids_sort_by_time_when_a_second_ends(monkeypatch):
    # A made-up clock that goes on by 0.3 seconds whenever it is read.
    readings = iter(range(10**18, 10**18 + 10**11, 3 * 10**8))
    monkeypatch.setattr(workspace, "time", SimpleNamespace(
        time_ns=lambda: next(readings), strftime=time.strftime,
        gmtime=lambda seconds=None: time.gmtime(next(readings) // 10**9 if seconds is None else seconds)))
    ids = [workspace.new_run_id() for _ in range(50)]
    assert ids == sorted(ids)

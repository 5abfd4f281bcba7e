"""Equal rows are gathered in partitions whose size does not follow the input."""

import re

from pyspark.sql import functions as F

from starmart.operators import dedup


def test_partitions_follow_the_rows_and_hold_equal_rows_together(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 10)
    rows = dedup.gather_equal_rows(spark.range(100).select((F.col("id") % 50).alias("value")), ["value"])
    assert rows.rdd.getNumPartitions() == 10
    assert rows.select("value", F.spark_partition_id()).distinct().count() == 50


def test_partitions_hold_more_rows_where_that_spares_a_spill(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 1)
    monkeypatch.setattr(dedup, "UNSORTED_PARTITIONS", 20)
    for rows, partitions in (15, 15), (30, 20), (60, 30):
        assert dedup.gather_equal_rows(spark.range(rows), ["id"]).rdd.getNumPartitions() == partitions


def test_packed_texts_come_back_unchanged(spark):
    # Made-up texts, some with the characters that packing gives a meaning.
    texts = [None, "", " ", "a", "\x1f", "\x1b", "\x1b0", "\x1bs", "\x1bm", "a\x1f\x1bb", "Ærø 　"]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    packed = pairs.select("a", "b", dedup.pack_texts(["a", "b"]).alias("packed"))
    assert packed.select("packed").distinct().count() == len(texts) ** 2
    assert packed.where(dedup.unpack_texts("packed") != F.array("a", "b")).count() == 0
    assert packed.where(dedup.unpack_texts("packed").isNull()).count() == 0


def test_gathered_firsts_equal_grouped_ones_and_move_one_text(spark):
    # Made-up lines with repeats, nulls and both zeros.
    rows = [(n, ("a", None, "")[n % 3], n % 2, "b", (0.0, -0.0, None)[n % 3]) for n in range(30, 0, -1)]
    df, columns = spark.createDataFrame(rows, "n int, s string, k int, t string, x double"), ["s", "k", "t", "x"]
    found = dedup.gather_first_of_equal_rows(df, columns, "n", "copies")
    expected = dedup.first_of_equal_rows(df, columns, "n", "copies")
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(k#\d+, x#\d+, _texts#\d+", plan)

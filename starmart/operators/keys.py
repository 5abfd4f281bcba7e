"""Gap-free sequential keys and global dense ranks without a global window.

A window with no PARTITION BY sends every row to one task.  Here a row's bucket is
worked out from the value it is ordered by, each bucket is counted (a map-side partial
aggregate yielding one row per bucket), a running sum over those few counts gives each
bucket's offset, and rows are numbered inside their bucket by a window partitioned by
bucket.  Buckets follow the order, so offset + row number is the global position.

Nothing is counted or sampled while the plan is built.  Ties always fall in one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.operators.joins import null_safe_equal

# Whole numbers that share a bucket: as many line numbers are at most as many lines.
ROWS_PER_BUCKET = 50_000
# Amounts spread over orders of magnitude; those within 0.1% of each other share a bucket.
BUCKETS_PER_E = 1000


def _with_bucket(df: DataFrame, column: str, descending: bool, rows_per_bucket: int) -> DataFrame:
    """Add ``_bucket``, which grows with ``column`` (falls, if ``descending``); nulls come last."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, IntegralType):
        bucket = F.floor(value / rows_per_bucket)
    else:
        value = value.cast("double")
        bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_E)
    bucket = bucket.cast("long")
    return df.withColumn("_bucket", F.coalesce(-bucket if descending else bucket, F.lit(2**63 - 1)))


def sequential_key(df: DataFrame, key: str, order: list[Column], bucket_col: str,
                   descending: bool = False, start: int = 1,
                   rows_per_bucket: int = ROWS_PER_BUCKET, groups: tuple = ()) -> DataFrame:
    """Add ``key`` numbering rows ``start, start+1, ...`` without gaps in ``order``.

    ``bucket_col`` is a numeric column whose order agrees with the leading
    sort column (ascending, or descending when ``descending``).  ``order`` is
    the full sort order and must be total (end with a unique column) for the
    numbering to be deterministic.  With ``groups`` the numbering restarts in
    each group (nulls form one group); buckets then split each group too, so
    a group holding a large share of the rows is still numbered by many tasks.
    """
    return _number_tagged(_with_bucket(df, bucket_col, descending, rows_per_bucket), key, order, start, tuple(groups))


def weight_before(df: DataFrame, out: str, order: list[Column], bucket_col: str, weight_col: str,
                  descending: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the sum of ``weight_col`` over all rows before this one in
    ``order`` (a running total, exclusive), computed per bucket and offset by the
    totals of earlier buckets, so no task holds every row.  ``order`` must be total
    and agree with ``bucket_col`` as in ``sequential_key``."""
    tagged = _with_bucket(df, bucket_col, descending, rows_per_bucket)
    totals = tagged.groupBy("_bucket").agg(F.sum(weight_col).alias("_w"))
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_w").over(before_bucket), F.lit(0)).alias("_offset"))
    before_row = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_offset") + F.coalesce(F.sum(weight_col).over(before_row), F.lit(0))
    return tagged.join(offsets, "_bucket").withColumn(out, total.cast("long")).drop("_bucket", "_offset")


def number_in_buckets(df: DataFrame, key: str, order: list[Column], bucket: Column,
                      start: int = 1) -> DataFrame:
    """Add ``key`` numbering rows gap-free in ``order``, given a bucket
    expression that is monotone in that order (e.g. a name's first code point).

    The offsets table has one row per distinct bucket; its join is left to
    adaptive execution, which broadcasts it once its real size is known to be small.
    """
    return _number_tagged(df.withColumn("_bucket", bucket), key, order, start)


def _number_tagged(tagged: DataFrame, key: str, order: list[Column], start: int,
                   groups: tuple = ()) -> DataFrame:
    part = [*groups, "_bucket"]
    counts = tagged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per (group, bucket): the running sum only sorts these counts.
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_o_{c}") for c in part],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(start - 1)).alias("_offset"))
    if groups or tagged.schema["_bucket"].nullable:
        cond = null_safe_equal((tagged[c], offsets[f"_o_{c}"]) for c in part)
    else:  # Plain equality lets the join and the numbering share one shuffle of the rows.
        cond = tagged["_bucket"] == offsets["_o__bucket"]
    joined = tagged.join(offsets, cond).drop(*[f"_o_{c}" for c in part])
    numbered = joined.withColumn(
        key, (F.col("_offset") + F.row_number().over(Window.partitionBy(*part).orderBy(*order))).cast("long"))
    return numbered.drop("_bucket", "_offset")


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank",
                    groups: tuple = ()) -> DataFrame:
    """Dense rank of ``value_col`` descending (1 = highest; equal values share a
    rank), over the whole DataFrame or within ``groups``.  Computed on the
    distinct values with ``sequential_key`` and joined back, so no task holds
    every row of a group."""
    groups = tuple(groups)
    values = df.select(*groups, value_col).filter(F.col(value_col).isNotNull()).distinct()
    ranked = sequential_key(values, rank_col, [F.col(value_col).desc()], value_col, descending=True,
                            groups=groups)
    ranked = ranked.select(*[F.col(c).alias(f"_g_{c}") for c in (*groups, value_col)],
                           F.col(rank_col).cast("int").alias(rank_col))
    cond = null_safe_equal((df[c], ranked[f"_g_{c}"]) for c in (*groups, value_col))
    return df.join(ranked, cond, "left").drop(*[f"_g_{c}" for c in (*groups, value_col)])

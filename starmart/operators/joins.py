"""Joins beyond plain equality: with a single row, on keys that may be null, and of
overlapping periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Append the columns of ``single_row`` to every row of ``df``.

    ``single_row`` must be a global aggregate (an ``agg`` without grouping),
    which has exactly one row; it is broadcast, so ``df`` is not shuffled.
    """
    return df.join(F.broadcast(single_row), how="cross")


def null_safe_equal(pairs) -> Column:
    """AND of ``left <=> right`` over column pairs: equality where two nulls
    also match, for joins on keys that may be null."""
    cond = None
    for left, right in pairs:
        term = left.eqNullSafe(right)
        cond = term if cond is None else cond & term
    return cond


def join_overlapping(left: DataFrame, right: DataFrame, left_period: tuple[str, str], right_period: tuple[str, str],
                     days: int = 64) -> DataFrame:
    """Every pair of rows whose periods share a day, once.

    A period is named by its columns for the first and last day, both included; no last
    day means that it goes on.  Rows without a first day, or that end before it, match
    nothing.  The sides share no column names.

    Time is cut into bins of ``days``.  Rows meet in every bin that both touch, which
    makes the join one of equal keys, and the bin where the later period begins
    keeps the pair.  Suits periods that are not much longer than a few hundred bins.
    """
    def number(day: Column) -> Column:
        return F.floor(F.unix_date(day) / days)

    # No pair begins after the last first day, so periods need no bins beyond it.
    last = F.greatest(*(side.agg(F.max(period[0])).scalar() for side, period in ((left, left_period), (right, right_period))))

    def binned(side: DataFrame, period: tuple[str, str], name: str) -> DataFrame:
        first, end = map(F.col, period)
        known = side.where(first.isNotNull() & (end.isNull() | (end >= first))).withColumn("_last", last)
        bins = F.sequence(number(first), number(F.least(F.coalesce(end, "_last"), "_last")))
        return known.withColumn(name, F.explode(bins)).drop("_last")

    (a, a_end), (b, b_end) = (map(F.col, period) for period in (left_period, right_period))
    shared = (a_end.isNull() | (b <= a_end)) & (b_end.isNull() | (a <= b_end))
    owner = F.col("_left_bin") == number(F.greatest(a, b))
    return binned(left, left_period, "_left_bin").join(
        binned(right, right_period, "_right_bin"), (F.col("_left_bin") == F.col("_right_bin")) & owner & shared).drop(
        "_left_bin", "_right_bin")

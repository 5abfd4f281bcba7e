"""Exact de-duplication that keeps the first row in a given order.

``dropDuplicates`` keeps an arbitrary row of each group, so it cannot honour
"the first extracted line wins".  These operators carry an explicit order
column (a line number) and keep its smallest value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.sources.workspace import default_parallelism

# Rows that one task compares with each other, whatever the size of the input.
ROWS_PER_PARTITION = 1_000_000
# Spark writes rows straight to the files of up to so many partitions.  For more it first
# collects them in memory, where wide rows spill.
UNSORTED_PARTITIONS = 200
# Stands between packed texts, and begins what stands for a character with a meaning here or for null.
SEPARATOR, MARK = "\x1f", "\x1b"


def row_digest(columns: list[str]) -> Column:
    """128 bits that are equal exactly for rows equal in ``columns``: nulls equal
    each other and nothing else, and -0.0 equals 0.0.  Joining on it moves 16
    bytes a row instead of the columns."""
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(F.lit(1), *marked).alias("a"), F.xxhash64(F.lit(2), *marked).alias("b"))


def pack_texts(columns: list[str]) -> Column:
    """The texts of ``columns`` as one text, which is equal exactly if all of them are
    (nulls equal each other and nothing else).

    Spark keeps an offset and padding for every text of a row, so many short texts take
    nearly twice the room of a packed one when they are shuffled.
    """
    def marked(column: str) -> Column:
        text = F.replace(F.col(column), F.lit(MARK), F.lit(f"{MARK}m"))
        return F.coalesce(F.replace(text, F.lit(SEPARATOR), F.lit(f"{MARK}s")), F.lit(f"{MARK}0"))
    return F.concat_ws(SEPARATOR, *[marked(c) for c in columns])


def unpack_texts(packed: str) -> Column:
    """An array of the texts that ``pack_texts`` has put into the column ``packed``."""
    def original(part: Column) -> Column:
        text = F.replace(F.replace(part, F.lit(f"{MARK}s"), F.lit(SEPARATOR)), F.lit(f"{MARK}m"), F.lit(MARK))
        return F.when(part != f"{MARK}0", text)
    return F.transform(F.split(packed, SEPARATOR), original)


def text_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Those of ``columns`` that hold text."""
    return [c for c in columns if isinstance(df.schema[c].dataType, StringType)]


def gather_equal_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` dealt out so that rows equal in ``columns`` share a partition.

    Grouping by wide columns right after this needs no other shuffle.  Equal rows of an
    export mostly lie far apart, so grouping them before the shuffle saves little and
    keeps nearly every row of a split in memory.  The number of partitions follows the
    number of rows, which is counted first; for Parquet that reads only file footers.
    Partitions may hold up to twice the usual rows where that keeps the shuffle from spilling.
    """
    wanted = math.ceil(df.count() / ROWS_PER_PARTITION)
    partitions = min(wanted, max(UNSORTED_PARTITIONS, math.ceil(wanted / 2)))
    return df.repartition(max(default_parallelism(df.sparkSession), partitions), *columns)


def first_of_equal_rows(df: DataFrame, columns: list[str], order_col: str,
                        count_col: str | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal), with the
    smallest ``order_col`` of the group and optionally the group size.

    Plans as a hash aggregate with a map-side partial step, so a group
    repeated millions of times collapses before the shuffle.
    """
    aggs = [F.min(order_col).alias(order_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*columns).agg(*aggs)


def gather_first_of_equal_rows(df: DataFrame, columns: list[str], order_col: str,
                               count_col: str | None = None) -> DataFrame:
    """The result of ``first_of_equal_rows`` for a large ``df`` with many text columns:
    equal rows are gathered before they are grouped, with their texts packed."""
    texts = text_columns(df, columns)
    keys = [*[c for c in columns if c not in texts], "_texts"]
    packed = df.select(order_col, *keys[:-1], pack_texts(texts).alias("_texts"))
    firsts = first_of_equal_rows(gather_equal_rows(packed, keys), keys, order_col, count_col)
    unpacked = firsts.withColumn("_texts", unpack_texts("_texts"))
    return unpacked.select(*[F.col("_texts")[texts.index(c)].alias(c) if c in texts else c for c in columns],
                           order_col, *([count_col] if count_col else []))


def mark_first_of_equal_rows(df: DataFrame, columns: list[str], order_col: str,
                             first_col: str) -> DataFrame:
    """Every row, plus the smallest ``order_col`` among rows equal to it in
    ``columns`` (nulls equal).

    The groups are found by row digest with a partial aggregate and joined
    back; a group repeated very often becomes one skewed join key, which
    adaptive execution splits.
    """
    marked = df.withColumn("_digest", row_digest(columns))
    firsts = marked.groupBy("_digest").agg(F.min(order_col).alias(first_col))
    return marked.join(firsts, "_digest").select(*df.columns, first_col)


def first_row_per_key(df: DataFrame, keys: list[str], order_col: str,
                      columns: list[str]) -> DataFrame:
    """For each key, the values of ``columns`` on its row with the smallest
    ``order_col`` (``order_col`` must be unique).  Partial aggregation runs
    map-side, so a hot key does not gather its rows in one task."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col)).alias("_first")
    return (df.groupBy(*keys).agg(picked, F.min(order_col).alias(order_col))
            .select(*keys, order_col, *[F.col(f"_first.{c}").alias(c) for c in columns]))

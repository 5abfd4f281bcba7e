"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def _to_lowest(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the lowest one around it."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.where("b > a").join(lowest, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b"))


def _to_lower_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the lowest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    smaller = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(lowest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the lowest node it is connected to) for every
    linked node.  ``links`` has the columns ``a`` and ``b``; loops are ignored.

    The number of passes grows with the logarithm of the longest chain.  Every
    pass is written to the shared folder, so none is computed twice.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, summary = None, F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    while True:
        links = stored(_to_lower_star(_to_lowest(links)).distinct(), "component-links")
        now = links.select(summary).first()[0]
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now

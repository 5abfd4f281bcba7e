"""Lines of the next export that correct an earlier one.

A corrected line differs from the line it replaces, so it passes for a new sale and
both count.  Here every new line is compared with all loaded ones, and each pair
that differs in a single column is listed.

A line has one digest per column, made of all its other columns.  Lines that differ
in one column only share the digest without it, so an equi-join finds them, and the
work grows with the lines, never with the pairs of lines of a busy customer.

Unless product or customer is what changed, both lines have the same product and
customer.  So a loaded line gives all its digests only if a new line shares these two,
and otherwise just the digests without the product and without the customer.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import to_money
from starmart.plans import cleaning
from starmart.plans.incremental import classify_delta, unseen_delta_sql
from starmart.sources.schemas import BUSINESS_COLUMNS

HALVES = ("a", "b")
KEYS = ["product_key", "customer_key"]


def _with_digests(lines: DataFrame) -> DataFrame:
    """``line_no``, ``amount``, and for every column as well as for all of them together a
    digest of two 64-bit halves.  Nulls equal each other and nothing else."""
    columns = [F.xxhash64(F.lit(half), F.lit(i), F.col(c).isNull(), F.col(c)).alias(f"{half}{i}")
               for half in HALVES for i, c in enumerate(BUSINESS_COLUMNS)]
    every = range(len(BUSINESS_COLUMNS))
    return lines.select("line_no", to_money("quantity", "net_price").alias("amount"), *columns).withColumns(
        {half: reduce(lambda x, y: x.bitwiseXOR(y), (F.col(f"{half}{i}") for i in every)) for half in HALVES})


def _without_each(columns: list[str], lines: DataFrame) -> DataFrame:
    """One row per line and each of ``columns``, with the digest of the line's other columns."""
    rest = [F.struct(F.lit(i).alias("column"), *(F.col(half).bitwiseXOR(F.col(f"{half}{i}")).alias(half) for half in HALVES))
            for i, c in enumerate(BUSINESS_COLUMNS) if c in columns]
    return lines.select("line_no", "amount", F.inline(F.array(*rest)))


def _comparable(loaded: DataFrame, new: DataFrame) -> DataFrame:
    """The digests of the loaded lines that a new line could share."""
    pairs = new.select(*[F.col(c).alias(f"_{c}") for c in KEYS]).distinct()
    shared = loaded.join(pairs, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEYS)), "left_semi")
    others = [c for c in BUSINESS_COLUMNS if c not in KEYS]
    return _without_each(KEYS, _with_digests(loaded)).unionByName(_without_each(others, _with_digests(shared)))


def corrected_lines(loaded: DataFrame, new: DataFrame) -> DataFrame:
    """Every pair of a new and a loaded line that differ in exactly one business column.

    Both have ``line_no`` and the cleaned business columns.  A new line that equals a
    loaded one throughout corrects nothing.  A pair may also be two purchases, so
    nothing is removed; whoever reads the list decides.
    """
    known = _with_digests(loaded)
    fresh = _with_digests(new).join(known.select(*HALVES), [*HALVES], "left_anti")
    earlier = _comparable(loaded, new).withColumnsRenamed({"line_no": "loaded_line_no", "amount": "loaded_amount"})
    names = F.array(*map(F.lit, BUSINESS_COLUMNS))
    return _without_each(BUSINESS_COLUMNS, fresh).join(earlier, ["column", *HALVES]).select(
        "line_no", "loaded_line_no", names[F.col("column")].alias("changed_column"), "loaded_amount",
        F.col("amount").alias("new_amount"))


def corrections_in_delta(deduped: DataFrame, delta: DataFrame) -> DataFrame:
    """``corrected_lines`` for the lines that a delta export adds to a de-duplicated one."""
    added = classify_delta(deduped, delta).filter(F.col("status") == "new")
    return corrected_lines(cleaning.finish_clean(cleaning.assess_lines(deduped), "color"),
                           cleaning.finish_clean(added, "color"))


# ---------------------------------------------------------------------------
# The same in SQL (DuckDB dialect): all pairs of lines, column by column.

def _compared(prefix: str) -> str:
    return f"""{prefix}_compared AS MATERIALIZED (
  SELECT c.*, a.color, CAST(round_even(c.quantity * c.net_price * 100, 0) / 100 AS DECIMAL(18,2)) AS amount
  FROM {prefix}_clean c JOIN {prefix}_assessed a USING (line_no))"""


CORRECTED_LINES_SQL = f"""WITH {cleaning.sales_clean_ctes()}, {cleaning.sales_clean_ctes(unseen_delta_sql(), "delta")},
{_compared("sales")}, {_compared("delta")},
pairs AS (
  SELECT n.line_no, l.line_no AS loaded_line_no, l.amount AS loaded_amount, n.amount AS new_amount,
         [{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in BUSINESS_COLUMNS)}] AS changes
  FROM delta_compared n JOIN sales_compared l
    ON (n.product_key = l.product_key AND n.customer_key = l.customer_key)
    OR (n.product_key = l.product_key AND n.order_date = l.order_date)
    OR (n.customer_key = l.customer_key AND n.order_date = l.order_date)),
counted AS (SELECT *, list_filter(changes, lambda c: c IS NOT NULL) AS changed FROM pairs)
SELECT line_no, loaded_line_no, changed[1] AS changed_column, loaded_amount, new_amount FROM counted
WHERE len(changed) = 1 AND line_no NOT IN (SELECT line_no FROM counted WHERE len(changed) = 0)"""

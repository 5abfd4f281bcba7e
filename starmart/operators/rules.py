"""Rule chains: the first failing rule of an ordered list names the reason."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition is true, else null.

    Each rule is ``(name, fails)`` where ``fails`` is a boolean column; a null
    condition counts as passing, so write null checks into the condition.
    """
    expr = None
    for name, fails in rules:
        cond = F.coalesce(fails, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))

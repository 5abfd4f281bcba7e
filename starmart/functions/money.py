"""Money arithmetic.

Amounts are computed in double precision exactly like the source system
(quantity times unit price, times 100), rounded half to even to whole cents,
and only then turned into exact decimals, so sums never drift.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"



def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_even(col, scale: int) -> Column:
    """Round a double half to even at ``scale`` decimal places, as a double.

    ``rint(x * 10^scale) / 10^scale``: the product is taken in double
    precision, so 1.015 gives 1.01 (its binary value lies below the tie).
    """
    factor = float(10 ** scale)
    return F.rint(_c(col) * F.lit(factor)) / F.lit(factor)


def cents_round(col) -> Column:
    """Round a double amount to whole cents (half to even) as decimal(18,2)."""
    scaled = _c(col).cast("double") * F.lit(100.0)
    exact = (F.rint(scaled).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)
    return F.when(F.isnan(scaled), F.lit(None).cast(MONEY)).otherwise(exact)


def to_money(quantity, price) -> Column:
    """Line amount: quantity times unit price in double precision, in cents."""
    return cents_round(_c(quantity).cast("double") * _c(price).cast("double"))


def money_sum(col) -> Column:
    """Exact sum of a money column as decimal(28,2); null when there are no values."""
    return F.sum(_c(col)).cast(MONEY_SUM)


def safe_ratio(num, den) -> Column:
    """num / den in double precision; 0 when den is null or zero, nulls in num as 0."""
    n = F.coalesce(_c(num).cast("double"), F.lit(0.0))
    d = _c(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def null_as_zero_diff(a, b) -> Column:
    """a - b with nulls as 0; null only when both are null (decimal(29,2))."""
    a, b = _c(a), _c(b)
    zero = F.lit(Decimal("0.00")).cast(MONEY_SUM)
    diff = (F.coalesce(a.cast(MONEY_SUM), zero) - F.coalesce(b.cast(MONEY_SUM), zero))
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(diff).cast("decimal(29,2)")

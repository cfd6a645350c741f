"""Exact arithmetic on monetary amounts.

Amounts are decimals, never floats, so a total does not depend on how its rows were partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"
FENCE_TYPE = "decimal(28,7)"
AMOUNT_SCALE_FACTOR = 10_000
CENT = Decimal("0.01")


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the non-null amounts that satisfy ``condition``, returning 0 if there are none."""
    amount_col = F.col(amount) if isinstance(amount, str) else amount
    return zero_if_null(
        F.sum(amount_col if condition is None else F.when(condition, amount_col))
    )


def to_units(amount: Column) -> Column:
    """Convert an amount to an integer number of ten-thousandths, which always fits in a BIGINT."""
    return (amount * AMOUNT_SCALE_FACTOR).cast("bigint")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

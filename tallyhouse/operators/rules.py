"""The eight anomaly rules. Each is a non-null boolean expression over the order view."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import DAY, interval_seconds, minute_of_day
from tallyhouse.operators.fences import is_outside_fences
from tallyhouse.operators.totals import check_column_conflicts
from tallyhouse.options import RunOptions, Thresholds

PAYMENT_MISMATCH = "anomaly_payment_mismatch"
OVER_REFUND = "anomaly_over_refund"
LATE_REFUND = "anomaly_late_refund"
MULTIGATEWAY = "anomaly_multigateway"
OUTLIER_AMOUNT = "anomaly_outlier_amount"
INVALID_AMOUNT = "anomaly_invalid_amount"
OFFHOURS = "anomaly_offhours"
WEEKEND = "anomaly_weekend"

# The default rules run in every job; the other two must be enabled in the run options.
DEFAULT_FLAGS = (
    PAYMENT_MISMATCH,
    OVER_REFUND,
    LATE_REFUND,
    MULTIGATEWAY,
    OUTLIER_AMOUNT,
    INVALID_AMOUNT,
)
FLAGS = (*DEFAULT_FLAGS, OFFHOURS, WEEKEND)


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def payment_mismatch(
    scale: int = Thresholds.money_places, amount: str = "order_amount"
) -> Column:
    """Flag orders that are unpaid, underpaid, overpaid or have no amount. Uses half-even rounding."""
    return ~F.bround(amount, scale).eqNullSafe(F.bround("success_sum", scale))


def over_refund(amount: str = "order_amount") -> Column:
    """Flag orders whose refunds exceed the order amount, regardless of the amount paid."""
    return _null_to_false(F.col("refund_sum") > F.col(amount))


def late_refund(
    max_days: int = Thresholds.refund_days, refunded: str = "first_refund_time"
) -> Column:
    """Flag refunds issued after more than ``max_days`` whole days; 7 days 23:59 counts as 7."""
    return _null_to_false(
        F.col(refunded) - F.col("order_datetime")
        >= interval_seconds((max_days + 1) * DAY)
    )


def multigateway() -> Column:
    """Flag orders with successful payments through more than one gateway."""
    return _null_to_false(F.size("gateways_used") > 1)


def outlier_amount(fences: Column) -> Column:
    """Flag orders whose amount lies strictly outside the IQR fences."""
    return is_outside_fences(F.col("order_amount"), fences)


def nonpositive_amount() -> Column:
    return _null_to_false(F.col("order_amount") <= 0)


def invalid_amount() -> Column:
    """Flag orders with a non-positive amount or a negative payment or refund total."""
    return nonpositive_amount() | _null_to_false(
        F.least("success_sum", "refund_sum") < 0
    )


def offhours(time_range: tuple[int, int] | None) -> Column:
    """Flag orders placed in the daily range ``[start, end)``, which may wrap past midnight.

    Equal bounds cover the whole day. If ``time_range`` is ``None``, nothing is flagged.
    """
    if time_range is None:
        return F.lit(False)
    minute = minute_of_day("order_datetime")
    from_start = minute >= time_range[0]
    before_end = minute < time_range[1]
    return _null_to_false(
        from_start & before_end
        if time_range[0] < time_range[1]
        else from_start | before_end
    )


def weekend(weekend_days: Sequence[int] = Thresholds.weekend_days) -> Column:
    """Flag orders placed on one of the given days of the week (Monday = 0)."""
    return _null_to_false(F.weekday("order_datetime").isin(list(weekend_days)))


def build_rule_columns(fences: Column, options: RunOptions) -> dict[str, Column]:
    """Build each flag's expression for the given options. Disabled rules evaluate to false."""
    thresholds = options.thresholds
    return {
        PAYMENT_MISMATCH: payment_mismatch(thresholds.money_places),
        OVER_REFUND: over_refund(),
        LATE_REFUND: late_refund(thresholds.refund_days),
        MULTIGATEWAY: multigateway(),
        OUTLIER_AMOUNT: outlier_amount(fences),
        INVALID_AMOUNT: invalid_amount(),
        OFFHOURS: offhours(options.offhours_span),
        WEEKEND: weekend(thresholds.weekend_days if options.weekend else ()),
    }


def apply_rules(view_df: DataFrame, fences: Column, options: RunOptions) -> DataFrame:
    """Add ``weekday`` and the eight flags to every row of an order view, without a shuffle."""
    new_cols = {
        "weekday": F.weekday("order_datetime"),
        **build_rule_columns(F.col("_fences"), options),
    }
    check_column_conflicts(view_df, new_cols)
    return view_df.withColumn("_fences", fences).withColumns(new_cols).drop("_fences")


def any_flag(flags: Sequence[str] = FLAGS) -> Column:
    return reduce(or_, map(F.col, flags))


def flag_count(flags: Sequence[str] = FLAGS) -> Column:
    return reduce(add, (F.col(flag).cast("int") for flag in flags))


def explode_flags(checked_df: DataFrame, only_if: Column | bool = True) -> DataFrame:
    """Explode rows matching ``only_if`` into one row per raised flag, with its name in ``flag``."""
    flag_names = F.array(*(F.when(F.col(flag) & only_if, flag) for flag in FLAGS))
    return checked_df.withColumn("flag", F.explode(flag_names)).dropna(subset="flag")


def flagged_orders(checked_df: DataFrame) -> DataFrame:
    """Return the rows that raise at least one flag."""
    return checked_df.filter(any_flag())

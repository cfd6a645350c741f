"""Tukey's fences: IQR-based bounds for detecting outlier amounts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import FENCE_TYPE, AMOUNT_SCALE_FACTOR, to_units
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.options import Thresholds
from tallyhouse.storage.scratch import checkpoint

QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}


def tukey_fences(
    q1: Column, q3: Column, iqr_multiplier: Decimal = Thresholds.fence_width
) -> Column:
    """Return a struct of ``lower_fence`` and ``upper_fence`` as exact decimals."""
    margin = (q3 - q1) * F.lit(Decimal(str(iqr_multiplier)))
    return F.struct(
        (q1 - margin).cast(FENCE_TYPE).alias("lower_fence"),
        (q3 + margin).cast(FENCE_TYPE).alias("upper_fence"),
    )


def is_outside_fences(value: Column, fences: Column) -> Column:
    """Check whether a value is strictly outside the fences. Return false if either is null."""
    is_outside = (value < fences["lower_fence"]) | (value > fences["upper_fence"])
    return F.coalesce(is_outside, F.lit(False))


def compute_amount_fences(
    orders: DataFrame,
    iqr_multiplier: Decimal = Thresholds.fence_width,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``amount_count``, exact ``q1`` and ``q3``, and ``fences`` for the order amounts."""
    scaled_quartiles = exact_quantiles(
        orders, to_units(F.col("order_amount")), QUARTILES, by, weight
    )
    q1, q3 = (
        (F.col(name) / AMOUNT_SCALE_FACTOR).cast(FENCE_TYPE) for name in QUARTILES
    )
    return scaled_quartiles.select(
        *by,
        F.col("value_count").alias("amount_count"),
        q1.alias("q1"),
        q3.alias("q3"),
        tukey_fences(q1, q3, iqr_multiplier).alias("fences"),
    )


def global_fences_subquery(
    orders: DataFrame, iqr_multiplier: Decimal = Thresholds.fence_width
) -> Column:
    """Return the fences of all order amounts as a scalar subquery, usable in any projection."""
    return compute_amount_fences(orders, iqr_multiplier).select("fences").scalar()


def collect_global_fences(
    orders: DataFrame, iqr_multiplier: Decimal = Thresholds.fence_width
) -> Column:
    """Eagerly compute the global fences and return them as a literal for reuse across actions."""
    counts = checkpoint(orders.groupBy("order_amount").count())
    return fence_literal(
        compute_amount_fences(counts, iqr_multiplier, weight="count").first().fences
    )


def fence_literal(fences: Sequence[Decimal | None] | None) -> Column:
    """Convert collected fences to a struct literal. Missing fences are null and flag no values."""
    lower, upper = (F.lit(fence).cast(FENCE_TYPE) for fence in fences or (None, None))
    return F.struct(lower.alias("lower_fence"), upper.alias("upper_fence"))


def amount_quartiles(orders: DataFrame) -> DataFrame:
    """Return one row with the quartiles, the fences and the outlier count beyond each fence."""
    limits = (
        compute_amount_fences(orders).select(F.struct("q1", "q3", "fences.*")).scalar()
    )
    amount = F.col("order_amount")
    return (
        orders.select("order_amount", limits.alias("limits"))
        .agg(
            F.count(amount).alias("amount_count"),
            F.first("limits").alias("limits"),
            F.count_if(amount < F.col("limits.lower_fence")).alias("below_count"),
            F.count_if(amount > F.col("limits.upper_fence")).alias("above_count"),
        )
        .select("amount_count", "limits.*", "below_count", "above_count")
    )

"""Exact quantiles that scale to arbitrarily large groups.

Spark's ``percentile`` collects all distinct values of a group in one task and returns a double.
This module uses radix selection instead: count the values in coarse buckets, keep only the buckets
that contain a target rank, and repeat within them using finer buckets. A window partition never
exceeds one bucket's children, about two million, regardless of a group's size or cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 21


def exact_quantiles(
    df: DataFrame,
    value: Column,
    fractions: Mapping[str, Decimal],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute interpolated quantiles of a BIGINT expression as exact decimals.

    A quantile lies at position ``(n - 1) * fraction`` of the sorted non-null values. The result has
    the ``by`` columns, which must not be null, ``value_count`` and one column per name in
    ``fractions``. Without ``by`` there is exactly one row. ``weight`` names a column holding each
    row's frequency.
    """
    # Nulls go to bucket 0 without adding to its size. A null filter, explicit or inferred, would be
    # pushed down into ``df`` and prevent Spark from reusing its shuffle across the three levels.
    bucket = F.coalesce(value, F.lit(0)).alias("cell")
    size = F.sum(F.when(value.isNotNull(), F.col(weight))) if weight else F.count(value)
    fine_df = df.groupBy(*by, bucket).agg(size.alias("size")).filter(F.col("size") > 0)
    medium_df, coarse_df = (
        _coarsen_buckets(fine_df, by, bits) for bits in (_BUCKET_BITS, 2 * _BUCKET_BITS)
    )

    quantile_keys = [*by, "fraction"]
    target_fraction = F.explode(F.array(*map(F.lit, sorted(set(fractions.values())))))
    buckets_df = coarse_df.select(
        "*", target_fraction.alias("fraction"), F.lit(0).alias("below")
    )
    buckets_df = buckets_df.withColumn(
        "value_count", F.sum("size").over(Window.partitionBy(*quantile_keys))
    )
    for level_df in (medium_df, fine_df):
        parents_df = _select_quantile_buckets(buckets_df, quantile_keys).select(
            *quantile_keys, "value_count", "below", F.col("cell").alias("parent")
        )
        # Without grouping there are at most two parents per fraction, so they are safe to broadcast.
        parents_df = parents_df if by else F.broadcast(parents_df)
        children_df = level_df.withColumn("parent", F.shiftright("cell", _BUCKET_BITS))
        buckets_df = children_df.join(parents_df, [*by, "parent"])

    quantiles = (
        _interpolate(fraction).alias(name) for name, fraction in fractions.items()
    )
    value_count = F.coalesce(F.max("value_count"), F.lit(0)).alias("value_count")
    return (
        _select_quantile_buckets(buckets_df, quantile_keys)
        .groupBy(*by)
        .agg(value_count, *quantiles)
    )


def _coarsen_buckets(buckets_df: DataFrame, by: Sequence[str], bits: int) -> DataFrame:
    coarse_bucket = F.shiftright("cell", bits).alias("cell")
    return buckets_df.groupBy(*by, coarse_bucket).agg(F.sum("size").alias("size"))


def _select_quantile_buckets(
    buckets_df: DataFrame, quantile_keys: Sequence[str]
) -> DataFrame:
    """Keep the one or two buckets that contain the ranks on either side of the target position.

    On input, ``below`` counts the values that precede the parent bucket. On output, it counts those
    that precede the bucket itself.
    """
    partition_cols = (
        [*quantile_keys, "parent"] if "parent" in buckets_df.columns else quantile_keys
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("cell")
    )
    count_below, size = F.col("below"), F.col("size")
    position = (F.col("value_count") - 1) * F.col("fraction")
    return buckets_df.withColumn("below", count_below + cumulative_size - size).filter(
        (count_below <= F.ceil(position)) & (count_below + size > F.floor(position))
    )


def _interpolate(fraction: Decimal) -> Column:
    endpoint = F.when(F.col("fraction") == fraction, F.col("cell")).cast(
        "decimal(19,0)"
    )
    weight = ((F.max("value_count") - 1) * F.lit(fraction)) % 1
    return F.min(endpoint) + (F.max(endpoint) - F.min(endpoint)) * weight

"""Balanced range partitioning by sort key, and prefix sums across the ranges.

Range boundaries are sampled once and embedded in the plan as literals. Unlike with
``repartitionByRange``, a row's range is therefore an ordinary column: it is stable across jobs and
task retries, and a window can be partitioned by it without a second shuffle. Sort keys are
hexadecimal strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 40


def hex_key(*columns: Column) -> Column:
    """Build a hex sort key that preserves the order of ``columns`` as unsigned 64-bit integers."""
    return F.concat(
        *(F.lpad(F.hex(column.cast("long")), 16, "0") for column in columns)
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, which stays cheap for large arrays."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def sample_range_boundaries(df: DataFrame) -> list[str]:
    """Sample ``sort_key`` boundaries for balanced ranges, at most one range per shuffle partition.

    The sample size depends only on the number of partitions.
    """
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession)
    is_sampled = F.pmod(F.xxhash64("sort_key"), F.lit(max(df.count(), 1))) < sample_size
    sample = sorted(
        row[0] for row in df.filter(is_sampled).select("sort_key").distinct().collect()
    )
    n_ranges = min(len(sample), sample_size // _SAMPLES_PER_RANGE)
    return [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)]


def range_partition_id(boundaries: Sequence[str]) -> Column:
    """Return the number of ``boundaries`` <= the row's ``sort_key``, using binary search."""
    bounds = array_literal(boundaries, "string")
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        probe = index + step
        return F.when(F.get(bounds, probe - 1) <= F.col("sort_key"), probe).otherwise(
            index
        )

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)


def partition_by_range(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add a ``range`` column and repartition to one partition per range."""
    with_range = df.withColumn("range", range_partition_id(boundaries))
    return with_range.repartitionById(len(boundaries) + 1, "range")


def with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add ``position`` in ``sort_key`` order and ``offset``, the exclusive prefix sum of ``size``.

    Per-range totals are accumulated into starting offsets, which are added to the running sums
    within each range. ``df`` is scanned several times, so it should be materialized. The order of
    ties is nondeterministic.
    """
    boundaries = sample_range_boundaries(df)
    counts = [0] * (len(boundaries) + 1)
    sizes = [0] * (len(boundaries) + 1)
    totals = df.groupBy(range_partition_id(boundaries).alias("range")).agg(
        F.count("*"), F.sum("size")
    )
    for range_id, count, size in totals.collect():
        counts[range_id], sizes[range_id] = count, size

    def get_range_offset(range_totals: list[int]) -> Column:
        return array_literal(accumulate(range_totals, initial=0), "long")[
            F.col("range")
        ]

    running_window = (
        Window.partitionBy("range")
        .orderBy("sort_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_columns = {
        "position": get_range_offset(counts) + F.row_number().over(running_window) - 1,
        "offset": get_range_offset(sizes)
        + F.sum("size").over(running_window)
        - F.col("size"),
    }
    return (
        partition_by_range(df, boundaries)
        .withColumns(prefix_columns)
        .drop("range", "sort_key")
    )

"""Skew-tolerant running aggregates (prefix scans) over ordered groups.

A window partitioned by key sends each key to one task, which fails on a hot key such as an order
with a third of all payments. Only small groups therefore use a plain window. Large groups are
range-partitioned by key *and* sort order into evenly sized blocks. Each block is scanned
independently, and groups that span a block boundary carry forward one summary row per block. This
is the classic parallel prefix computation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import checkpoint, stage

# Approximate row count above which a group is split into blocks. It does not affect results.
LARGE_GROUP_ROWS = 200_000
_SAMPLED_FROM_LARGE_GROUP = 100
_FIRST_ROW = Window.unboundedPreceding


@dataclass(frozen=True)
class Scan:
    """A running aggregate over a group's rows up to the current one. Nulls are ignored.

    Attributes:
        value: the expression to aggregate.
        fold: the window aggregate that combines values in order.
        merge: combines the result within a block with that of all preceding blocks.
        keeps_last: whether the aggregate, and therefore the block summary, is order-dependent.
        last_row: the end of the window frame; 0 is the current row and -1 the previous row.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    keeps_last: bool = False
    last_row: int = 0

    def before(self) -> Scan:
        """Return a copy of this scan that excludes the current row."""
        return replace(self, last_row=-1)

    def summary(self, position: Column) -> Column:
        """Build the aggregate for a whole block, whose rows may arrive in any order."""
        if self.keeps_last:
            return F.max_by(self.value, F.when(self.value.isNotNull(), position))
        return self.fold(self.value)


def running_sum(value: Column) -> Scan:
    return Scan(
        value,
        F.sum,
        lambda block_sum, prefix: F.coalesce(block_sum + prefix, block_sum, prefix),
    )


def running_count() -> Scan:
    return running_sum(F.lit(1))


def running_min(value: Column) -> Scan:
    return Scan(value, F.min, F.least)


def running_max(value: Column) -> Scan:
    return Scan(value, F.max, F.greatest)


def latest(value: Column) -> Scan:
    """Forward-fill the last non-null value. Over a union of two tables this is an as-of join."""
    return Scan(value, partial(F.last, ignorenulls=True), F.coalesce, keeps_last=True)


def previous(*columns: str) -> Scan:
    """Lag ``columns`` by one row as a struct, which is null for a group's first row."""
    return latest(F.struct(*columns)).before()


def scan_groups(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[str],
    *steps: Mapping[str, Scan],
) -> DataFrame:
    """Add the columns defined in ``steps``, computed per group in ascending ``sort_cols`` order.

    A step may use the columns of earlier steps. Ties are ordered nondeterministically, so
    ``sort_cols`` should end with an id as a tiebreaker. ``df`` is checkpointed eagerly and sampled
    to detect large groups.
    """
    df = checkpoint(df.withColumn("_group", F.xxhash64(*by) if by else F.lit(0)))
    sample_df = df.sample(_SAMPLED_FROM_LARGE_GROUP / LARGE_GROUP_ROWS, seed=0)
    hot_keys_df = (
        sample_df.groupBy("_group")
        .count()
        .filter(F.col("count") > _SAMPLED_FROM_LARGE_GROUP)
    )
    if hot_keys_df.isEmpty():
        return _scan_with_window(df, by, sort_cols, steps)
    hot_keys_df = stage(hot_keys_df.select("_group"), "large-groups")
    non_skewed_df, skewed_df = (
        lookup_join(df, hot_keys_df, "_group", how)
        for how in ("left_anti", "left_semi")
    )
    return _scan_with_window(non_skewed_df, by, sort_cols, steps).unionByName(
        _scan_in_blocks(skewed_df, by, sort_cols, steps)
    )


def _scan_with_window(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[str],
    steps: Sequence[Mapping[str, Scan]],
) -> DataFrame:
    for scans in steps:
        df = df.withColumns(_build_window_columns(["_group", *by], sort_cols, scans))
    return df.drop("_group")


def _build_window_columns(
    partition_cols: Sequence[str], sort_cols: Sequence[str], scans: Mapping[str, Scan]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    return {
        name: scan.fold(scan.value).over(window.rowsBetween(_FIRST_ROW, scan.last_row))
        for name, scan in scans.items()
    }


def _scan_in_blocks(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[str],
    steps: Sequence[Mapping[str, Scan]],
) -> DataFrame:
    # Range boundaries come from a sample, so checkpoint to keep them stable across later reads.
    blocks_df = checkpoint(
        df.repartitionByRange("_group", *by, *sort_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    # Only a block's first group can start in an earlier block, so this has at most one row per block.
    first_groups_df = (
        blocks_df.filter(F.col("_block") > 0).groupBy("_block").agg(F.min("_group"))
    )
    boundary_keys_df = F.broadcast(first_groups_df.drop("_block").toDF("_group"))

    group = ["_group", *by]
    # Hash partitioning would assign several blocks to some tasks and none to others.
    scanned_df = blocks_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_block"
    )
    boundary_groups_df = blocks_df.join(boundary_keys_df, "_group", "left_semi")
    for scans in steps:
        prefixes_df = _compute_block_prefixes(
            boundary_groups_df, group, sort_cols, scans
        )
        scanned_df = _scan_inside_blocks(
            scanned_df, prefixes_df, group, sort_cols, scans
        )
        boundary_groups_df = scanned_df.join(boundary_keys_df, "_group", "left_semi")
    return scanned_df.drop("_group", "_block")


def _compute_block_prefixes(
    df: DataFrame,
    group: Sequence[str],
    sort_cols: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """For each group and block, compute the scan results over the group's preceding blocks."""
    block_aggs = (
        scan.summary(F.struct(*sort_cols)).alias(name) for name, scan in scans.items()
    )
    prefix_window = (
        Window.partitionBy(*group).orderBy("_block").rowsBetween(_FIRST_ROW, -1)
    )
    prefix_cols = (
        scan.fold(F.col(name)).over(prefix_window).alias(name)
        for name, scan in scans.items()
    )
    return (
        df.groupBy(*group, "_block")
        .agg(*block_aggs)
        .select(
            F.struct(*group, "_block").alias("_piece"),
            F.struct(*prefix_cols).alias("_carried"),
        )
    )


def _scan_inside_blocks(
    df: DataFrame,
    prefixes_df: DataFrame,
    group: Sequence[str],
    sort_cols: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    merged_cols = {
        name: scan.merge(F.col(name), F.col("_carried")[name])
        for name, scan in scans.items()
    }
    # Safe to broadcast: each block has at most two prefix rows, for its first and last groups.
    return (
        df.withColumns(_build_window_columns([*group, "_block"], sort_cols, scans))
        .join(
            F.broadcast(prefixes_df),
            F.struct(*group, "_block") == F.col("_piece"),
            "left",
        )
        .withColumns(merged_cols)
        .drop("_piece", "_carried")
    )

"""Exact outlier fences over all ingested orders, at a cost independent of the order count."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_SCALE_FACTOR, to_units
from tallyhouse.operators.fences import QUARTILES, fence_literal, is_outside_fences
from tallyhouse.storage.tables import AppendOnlyTable, AggregateTable, any_of

_BUCKET_BITS = 16
_BUCKET_SHIFTS = (48, 32, 16, 0)
_AMOUNT_UPPER_BOUND = Decimal(10) ** 14

Fences = tuple[Decimal, Decimal]


class AmountIndex:
    """An index of orders sorted by amount, with a four-level histogram of the amounts.

    A rank lookup descends from the coarsest level, reading only the children of the bucket that
    contains the rank. A bucket has at most 65,536 children, and a quartile needs at most two
    buckets per level.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._orders = AppendOnlyTable(
            spark, f"{folder}/sorted", "units BIGINT, order_id BIGINT", ["units"]
        )
        self._cells = AggregateTable(
            spark,
            f"{folder}/cells",
            "shift INT, cell BIGINT, size BIGINT",
            ["shift", "cell"],
        )

    def catch_up(self, commit_id: int, orders: AppendOnlyTable) -> None:
        """Index the cleaned ``orders`` added since the last commit, committing as ``commit_id``."""

        def read_new_amounts(table: AppendOnlyTable) -> DataFrame:
            new_orders = orders.read(since=table.next_commit()).dropna(
                subset="order_amount"
            )
            return new_orders.select(
                to_units(F.col("order_amount")).alias("units"), "order_id"
            )

        self._orders.append(commit_id, read_new_amounts(self._orders))
        exploded = read_new_amounts(self._cells).withColumn(
            "shift", F.explode(F.lit(list(_BUCKET_SHIFTS)))
        )
        bucket = F.call_function("shiftright", F.col("units"), F.col("shift"))
        counts = self._cells.summed(
            exploded.withColumns({"cell": bucket, "size": F.lit(1)})
        )
        self._cells.append(commit_id, counts)

    def fences(self, iqr_multiplier: Decimal) -> Fences | None:
        """Return the lower and upper Tukey fences, or ``None`` if the index is empty."""
        children = self._parts(_BUCKET_SHIFTS[0], [-1, 0])
        top_buckets = children[-1] + children[0]
        if not top_buckets:
            return None
        count = sum(size for _, size in top_buckets)
        positions = [(count - 1) * fraction for fraction in QUARTILES.values()]
        ranks = {
            min(int(position) + step, count - 1)
            for position in positions
            for step in (0, 1)
        }
        locations = {rank: _find_rank_bucket(top_buckets, rank) for rank in ranks}
        for shift in _BUCKET_SHIFTS[1:]:
            children = self._parts(shift, {bucket for bucket, _ in locations.values()})
            locations = {
                rank: _find_rank_bucket(children[bucket], offset)
                for rank, (bucket, offset) in locations.items()
            }

        def interpolate_amount(position: Decimal) -> Decimal:
            low, high = (
                locations[min(int(position) + step, count - 1)][0] for step in (0, 1)
            )
            return (low + (high - low) * (position % 1)) / AMOUNT_SCALE_FACTOR

        q1, q3 = map(interpolate_amount, positions)
        margin = (q3 - q1) * Decimal(str(iqr_multiplier))
        return q1 - margin, q3 + margin

    def passed_by(self, old_fences: Fences, new_fences: Fences) -> DataFrame:
        """Return the ``order_id`` of each amount whose outlier status changes under the new fences.

        Only the two ranges between each fence's old and new value are scanned.
        """

        def to_clamped_units(fence: Decimal) -> int:
            return int(
                min(max(fence, -_AMOUNT_UPPER_BOUND), _AMOUNT_UPPER_BOUND)
                * AMOUNT_SCALE_FACTOR
            )

        ranges = (
            sorted(map(to_clamped_units, pair))
            for pair in zip(old_fences, new_fences)
            if len(set(pair)) > 1
        )
        candidates = self._orders.read().filter(
            any_of(F.col("units").between(*bounds) for bounds in ranges)
        )
        amount = F.col("units").cast("decimal(19,0)") / AMOUNT_SCALE_FACTOR
        was_outlier, is_outlier = (
            is_outside_fences(amount, fence_literal(fences))
            for fences in (old_fences, new_fences)
        )
        return candidates.filter(was_outlier != is_outlier).select("order_id")

    def _parts(
        self, shift: int, parents: Iterable[int]
    ) -> dict[int, list[tuple[int, int]]]:
        """Map each parent bucket to its sorted ``(child, size)`` pairs at level ``shift``."""
        is_child = any_of(
            F.col("cell").between(
                parent << _BUCKET_BITS, ((parent + 1) << _BUCKET_BITS) - 1
            )
            for parent in parents
        )
        counts = self._cells.summed(
            self._cells.read().filter((F.col("shift") == shift) & is_child)
        )
        children = defaultdict(list)
        for _, child, size in sorted(counts.collect()):
            children[child >> _BUCKET_BITS].append((child, size))
        return children


def _find_rank_bucket(buckets: Iterable[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the bucket containing ``rank`` and the rank's offset within that bucket."""
    for bucket, size in buckets:
        if rank < size:
            return bucket, rank
        rank -= size
    raise LookupError("The stored amount counts do not add up")

"""Metrics for tuning rule thresholds and the off-hours window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import combinations, count
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.functions.money import FENCE_TYPE, money_sum, ratio
from tallyhouse.operators import rules
from tallyhouse.operators.fences import QUARTILES, compute_amount_fences, tukey_fences
from tallyhouse.operators.scans import running_sum, scan_groups
from tallyhouse.operators.summaries import aggregate_without_pushdown
from tallyhouse.options import Thresholds
from tallyhouse.storage.scratch import stage

_OUTLIER_ROUNDS_SCHEMA = (
    f"round_no INT, amount_count BIGINT, lower_fence {FENCE_TYPE}, upper_fence {FENCE_TYPE}, "
    "removed_count BIGINT"
)


def profile_by_hour_of_week(checked_orders: DataFrame) -> DataFrame:
    """Compute order count, total amount and default-flag rate for all 168 hours of the week."""
    hourly_stats = aggregate_without_pushdown(
        checked_orders,
        {"weekday": F.col("weekday"), "hour": F.hour("order_datetime")},
        F.count("*").alias("order_rows"),
        money_sum("order_amount").alias("amount_sum"),
        F.count_if(rules.any_flag(rules.DEFAULT_FLAGS)).alias("flagged_rows"),
    )
    hour_spine = checked_orders.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.floor(F.col("id") / 24).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    profile = hour_spine.join(hourly_stats, ["weekday", "hour"], "left").fillna(0)
    return profile.withColumn(
        "flagged_share", ratio(F.col("flagged_rows"), F.col("order_rows"))
    )


def flag_overlap(checked_orders: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, Jaccard index and lift for each pair of flags."""

    def count_overlap(flag_a: str, flag_b: str) -> Column:
        rows_a = F.count_if(flag_a)
        rows_b = F.count_if(flag_b)
        return F.struct(
            F.lit(flag_a).alias("flag_a"),
            F.lit(flag_b).alias("flag_b"),
            rows_a.alias("rows_a"),
            rows_b.alias("rows_b"),
            F.count_if(F.col(flag_a) & F.col(flag_b)).alias("both_rows"),
        )

    pairs = F.array(
        *(count_overlap(*pair) for pair in combinations(sorted(rules.FLAGS), 2))
    )
    pair_counts = checked_orders.agg(
        pairs.alias("pairs"), F.count("*").alias("all_rows")
    )
    a, b, both = (F.col(c).cast("double") for c in ("rows_a", "rows_b", "both_rows"))
    metrics = {
        "jaccard": ratio(both, a + b - both),
        "lift": ratio(both * F.col("all_rows"), a * b),
    }
    return (
        pair_counts.select(F.inline("pairs"), "all_rows")
        .withColumns(metrics)
        .drop("all_rows")
    )


def sweep_thresholds(
    books: Books,
    decimal_places: Sequence[int] = (0, 1, 2, 3),
    refund_days: Sequence[int] = (3, 7, 14, 30),
    iqr_multipliers: Sequence[float] = (1, 1.5, 2, 3),
) -> DataFrame:
    """Count the order rows each tunable rule would flag at each threshold, in a single pass."""
    q1 = F.col("quartiles.q1")
    q3 = F.col("quartiles.q3")
    conditions_by_flag = {
        rules.PAYMENT_MISMATCH: {
            scale: rules.payment_mismatch(scale) for scale in decimal_places
        },
        rules.LATE_REFUND: {days: rules.late_refund(days) for days in refund_days},
        rules.OUTLIER_AMOUNT: {
            k: rules.outlier_amount(tukey_fences(q1, q3, k)) for k in iqr_multipliers
        },
    }
    count_exprs = (
        F.struct(
            F.lit(flag).alias("flag"),
            F.lit(threshold).cast("decimal(4,1)").alias("threshold"),
            F.count_if(condition).alias("flagged_rows"),
        )
        for flag, conditions in conditions_by_flag.items()
        for threshold, condition in conditions.items()
    )
    quartiles = (
        compute_amount_fences(books.orders).select(F.struct("q1", "q3")).scalar()
    )
    orders = books.order_view().withColumn("quartiles", quartiles)
    return orders.agg(F.array(*count_exprs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def compute_iterative_fences(
    orders: DataFrame, iqr_multiplier: Decimal = Thresholds.fence_width
) -> DataFrame:
    """Remove outliers until none remain and return the Tukey fences of each iteration.

    The remaining amounts always form a contiguous range in sort order, so the distinct amounts are
    ranked and materialized once. Each iteration only looks up four ranks and two fences.
    """
    amount_counts = orders.dropna(subset="order_amount").groupBy("order_amount").count()
    running_counts = scan_groups(
        amount_counts, [], ["order_amount"], {"end": running_sum(F.col("count"))}
    )
    start = (F.col("end") - F.col("count")).alias("start")
    ranks = stage(running_counts.select("order_amount", start, "end"), "amount-ranks")
    return orders.sparkSession.createDataFrame(
        list(_trim_outliers(ranks, iqr_multiplier)), _OUTLIER_ROUNDS_SCHEMA
    )


def _trim_outliers(ranks: DataFrame, iqr_multiplier: Decimal) -> Iterator[tuple]:
    """Yield fences and counts per iteration. ``ranks`` holds each amount's half-open rank range."""
    start, end = _get_position_range(ranks)
    for iteration in count(1):
        if start == end:
            return
        q1, q3 = _compute_quartiles(ranks, start, end)
        lower = q1 - iqr_multiplier * (q3 - q1)
        upper = q3 + iqr_multiplier * (q3 - q1)
        inlier_start, inlier_end = _get_position_range(
            ranks.filter(F.col("order_amount").between(lower, upper))
        )
        amount_count = end - start
        start = max(start, inlier_start)
        end = min(end, inlier_end)
        yield iteration, amount_count, lower, upper, amount_count - (end - start)
        if end - start == amount_count:
            return


def _get_position_range(ranks: DataFrame) -> tuple[int, int]:
    start, end = ranks.agg(F.min("start"), F.max("end")).first()
    return start or 0, end or 0


def _compute_quartiles(ranks: DataFrame, start: int, end: int) -> list[Decimal]:
    positions = [
        start + (end - start - 1) * quantile for quantile in QUARTILES.values()
    ]
    near_q1, near_q3 = (
        (F.col("start") <= ceil(pos)) & (F.col("end") > floor(pos)) for pos in positions
    )
    bounding_rows = ranks.filter(near_q1 | near_q3).collect()

    def get_amount_at(rank: int) -> Decimal:
        return next(
            row.order_amount for row in bounding_rows if row.start <= rank < row.end
        )

    return [
        get_amount_at(floor(pos))
        + (get_amount_at(ceil(pos)) - get_amount_at(floor(pos))) * (pos % 1)
        for pos in positions
    ]

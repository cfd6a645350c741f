"""Build the lazily evaluated DataFrames for a run's outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column_named
from tallyhouse.operators import rules, summaries
from tallyhouse.operators.rules import FLAGS
from tallyhouse.operators.totals import compute_order_totals, check_column_conflicts
from tallyhouse.options import RunOptions

ROW_COUNTS = ("payment_rows", "refund_rows")


def compute_totals_with_counts(
    payments_df: DataFrame, refunds_df: DataFrame
) -> DataFrame:
    """Compute order totals with ``ROW_COUNTS``, so the report avoids cleaning both feeds again."""
    return compute_order_totals(
        payments_df,
        refunds_df,
        F.count("payment_id").alias("payment_rows"),
        F.count("refund_id").alias("refund_rows"),
    )


def row_count_subqueries(totals_df: DataFrame) -> list[Column]:
    """Return scalar subqueries that sum the ``ROW_COUNTS`` from ``compute_totals_with_counts``."""
    return [totals_df.agg(_sum_or_zero(name)).scalar() for name in ROW_COUNTS]


def compute_daily_totals(
    checked_df: DataFrame, also_by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate all run metrics by order date, grouping undated orders under a null date."""
    return summaries.aggregate_by_order_date(
        checked_df,
        *summaries.revenue_measures(),
        *summaries.flag_measures(),
        F.count_if(rules.any_flag()).alias("flagged_orders"),
        also_by=also_by,
    )


def build_daily_summary(daily_totals_df: DataFrame) -> DataFrame:
    """Build the daily summary with flag counts from the result of ``compute_daily_totals``."""
    return daily_totals_df.filter(F.col("date").isNotNull()).drop("flagged_orders")


def flagged_rows(checked_df: DataFrame, options: RunOptions) -> DataFrame:
    """Select flagged orders for output, placing each time-based flag after its related columns."""
    time_columns = {}
    if options.offhours_span:
        time_columns = {
            "hour": F.hour("order_datetime"),
            "minute": F.minute("order_datetime"),
        }
    check_column_conflicts(checked_df, time_columns)
    trailing_columns = [*time_columns, rules.OFFHOURS, "weekday", rules.WEEKEND]
    leading_columns = [
        name for name in checked_df.columns if name not in trailing_columns
    ]
    return (
        rules.flagged_orders(checked_df)
        .withColumns(time_columns)
        .select(*map(column_named, leading_columns), *trailing_columns)
    )


def overview(
    daily_totals_df: DataFrame,
    row_counts: Sequence[Column],
    options: RunOptions,
    run_at: datetime,
) -> DataFrame:
    """Build the single-row overview from ``compute_daily_totals`` and the ``ROW_COUNTS`` values.

    Both order counts are taken after the date filter. Payments and refunds are counted regardless
    of status or whether they match an order. The options are recorded as provided.
    """
    payment_count, refund_count = row_counts
    flag_counts = F.struct(*(_sum_or_zero(flag).alias(flag) for flag in FLAGS))
    filters = F.struct(
        F.lit(options.date_from).cast("string").alias("date_from"),
        F.lit(options.date_to).cast("string").alias("date_to"),
        F.lit(options.offhours).cast("string").alias("offhours"),
        F.lit(bool(options.weekend)).alias("weekend"),
    )
    daily_metrics = F.when(
        F.col("date").isNotNull(),
        F.struct(*build_daily_summary(daily_totals_df).columns),
    )
    metrics_df = daily_totals_df.agg(
        _sum_or_zero("orders_placed").alias("orders"),
        _sum_or_zero("flagged_orders").alias("flagged_orders"),
        F.sort_array(F.collect_list(daily_metrics)).alias("overall_metrics"),
        flag_counts.alias("anomaly_counts"),
    )
    metadata = F.struct(
        F.lit(run_at.isoformat(" ", "seconds")).alias("run_timestamp"),
        F.col("orders").alias("total_orders"),
        payment_count.alias("total_payments"),
        refund_count.alias("total_refunds"),
        F.col("orders").alias("filtered_orders"),
        "flagged_orders",
        F.col("anomaly_counts").alias("anomaly_summary"),
        filters.alias("filters"),
    )
    return metrics_df.select(
        metadata.alias("metadata"), "overall_metrics", "anomaly_counts"
    )


def _sum_or_zero(column_name: str) -> Column:
    return F.coalesce(F.sum(column_name), F.lit(0))

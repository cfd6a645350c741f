"""Daily and overall aggregates of the order view.

Payments and refunds are attributed to the order date, not the transaction date. Undated orders are
excluded from daily results but included in overall totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.rules import FLAGS, flag_count, flagged_orders

PREVIEW_ROWS = 10
SUMMARY_SCHEMA = (
    "date DATE, orders_placed BIGINT, payments_success_sum DECIMAL(38,4), "
    "refunds_sum DECIMAL(38,4), net_revenue DECIMAL(38,4)"
)


def revenue_measures() -> list[Column]:
    """Return aggregate expressions for the order row count, payments, refunds and net revenue."""
    total_paid = money_sum("success_sum")
    total_refunded = money_sum("refund_sum")
    return [
        F.count("*").alias("orders_placed"),
        total_paid.alias("payments_success_sum"),
        total_refunded.alias("refunds_sum"),
        (total_paid - total_refunded).alias("net_revenue"),
    ]


def flag_measures(flags: Sequence[str] = FLAGS) -> list[Column]:
    """Return aggregate expressions that count the rows raising each flag."""
    return [F.count_if(flag).alias(flag) for flag in flags]


def aggregate_without_pushdown(
    view_df: DataFrame,
    keys: Mapping[str, Column],
    *measures: Column,
    also_by: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``keys`` and ``also_by``, blocking predicate pushdown of later filters on ``keys``.

    A pushed-down filter would apply to one branch that reads the orders but not to others, such as
    the IQR fences. That prevents scan and shuffle reuse, which costs far more than the filter saves.
    """
    grouped = view_df.groupBy(
        *also_by, *(key.alias(f"_{name}") for name, key in keys.items())
    )
    key_aggs = (F.max(key).alias(name) for name, key in keys.items())
    return grouped.agg(*key_aggs, *measures).drop(*(f"_{name}" for name in keys))


def aggregate_by_order_date(
    view_df: DataFrame, *measures: Column, also_by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate the measures by order ``date``. Undated orders are grouped under a null date."""
    return aggregate_without_pushdown(
        view_df, {"date": day_of("order_datetime")}, *measures, also_by=also_by
    )


def sort_dated_rows(daily_df: DataFrame) -> DataFrame:
    """Drop rows with a null date and sort the rest by ascending date."""
    return daily_df.filter(F.col("date").isNotNull()).orderBy("date")


def daily_summary(view_df: DataFrame) -> DataFrame:
    """Aggregate orders, payments, refunds and net revenue for each date that has an order."""
    return sort_dated_rows(aggregate_by_order_date(view_df, *revenue_measures()))


def daily_flag_counts(checked_df: DataFrame) -> DataFrame:
    """Count the rows that raise each flag for each date that has an order."""
    return sort_dated_rows(aggregate_by_order_date(checked_df, *flag_measures()))


def daily_report(checked_df: DataFrame) -> DataFrame:
    """Compute the daily summary and daily flag counts in a single aggregation."""
    return sort_dated_rows(
        aggregate_by_order_date(checked_df, *revenue_measures(), *flag_measures())
    )


def flag_totals(checked_df: DataFrame) -> DataFrame:
    """Return one row per flag with its ``flagged_rows`` count and the overall ``total_rows``."""
    counts_df = checked_df.agg(F.count("*").alias("total_rows"), *flag_measures())
    unpivoted_df = counts_df.unpivot("total_rows", list(FLAGS), "flag", "flagged_rows")
    return unpivoted_df.select("flag", "flagged_rows", "total_rows")


def describe_daily(daily_df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each daily metric.

    The built-in exact percentile is safe here because the input has only one row per date.
    """

    def build_column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        quartiles = F.percentile(value, [0.25, 0.5, 0.75])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("day_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("minimum"),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p50"),
            quartiles[2].alias("p75"),
            F.max(value).alias("maximum"),
        )

    column_stats = F.array(
        *(build_column_stats(name) for name in daily_df.columns if name != "date")
    )
    return daily_df.agg(column_stats.alias("profiles")).select(F.inline("profiles"))


def preview(
    df: DataFrame, sort_cols: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order with a ``row_no``, without a full sort."""
    sortable_row = F.struct(
        F.struct(*sort_cols).alias("place"), F.struct("*").alias("row")
    )
    top_n_df = (
        df.orderBy(*sort_cols)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("rows"))
    )
    numbered_df = top_n_df.select(F.posexplode("rows"))
    return numbered_df.select((F.col("pos") + 1).alias("row_no"), "col.row.*")


def preview_flagged_orders(
    checked_df: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first flagged orders by id, timestamp and amount, not ranked by severity."""
    sort_cols = ["order_id", "order_datetime", "order_amount"]
    flagged_df = flagged_orders(checked_df).select(
        *sort_cols, "success_sum", "refund_sum", flag_count().alias("flag_count")
    )
    return preview(flagged_df, sort_cols, limit)

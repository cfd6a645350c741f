"""Revenue reports: month and channel rollups, daily anomalies, time to payment, refund cohorts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS, REFUNDS
from tallyhouse.functions.clock import (
    WEEK,
    build_date_spine,
    minutes_between,
    month_of,
    periods_between,
)
from tallyhouse.functions.money import money_sum, zero_if_null, ratio
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.operators.fences import QUARTILES, is_outside_fences, tukey_fences
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.summaries import (
    aggregate_without_pushdown,
    aggregate_by_order_date,
    revenue_measures,
)
from tallyhouse.operators.totals import join_totals, payment_totals

_ROLLUP_LEVELS = ["month_channel", "month", "channel", "total"]
_WAIT_PERCENTILES = {
    "p50_minutes": Decimal("0.5"),
    "p90_minutes": Decimal("0.9"),
    "p99_minutes": Decimal("0.99"),
}


def build_revenue_rollup(checked_orders: DataFrame) -> DataFrame:
    """Aggregate revenue and default flags by month and channel, with subtotals and a grand total.

    ``level`` distinguishes a subtotal from a null channel. Subtotals are computed from the finest
    grain, so order rows are aggregated only once.
    """
    by_month_channel = aggregate_without_pushdown(
        checked_orders,
        {"month": month_of("order_datetime")},
        *revenue_measures(),
        F.count_if(rules.any_flag(rules.DEFAULT_FLAGS)).alias("flagged_rows"),
        also_by=[normalize_label("channel").alias("channel")],
    ).dropna(subset="month")
    measures = by_month_channel.columns[2:]
    # A zero row guarantees a grand total on empty input; other levels drop groups with no orders.
    zero_row = checked_orders.sparkSession.range(0, 1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in measures)
    )
    level = F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level")
    aggs = (F.sum(name).alias(name) for name in measures)
    totals = (
        union_by_name(by_month_channel, zero_row)
        .cube("month", "channel")
        .agg(level, *aggs)
    )
    rollup = totals.filter((F.col("orders_placed") > 0) | (F.col("level") == "total"))
    return rollup.select("level", "month", "channel", *measures)


def detect_daily_anomalies(
    order_view: DataFrame, year: int, history_days: int = 28
) -> DataFrame:
    """Return a year's daily revenue and running totals, flagging outliers by trailing Tukey fences."""
    revenue = aggregate_by_order_date(order_view, *revenue_measures())
    date_spine = build_date_spine(
        order_view.sparkSession, date(year, 1, 1), date(year, 12, 31)
    )
    series = date_spine.join(revenue, "date", "left").withColumn(
        "net_revenue", zero_if_null("net_revenue")
    )

    # The window holds at most 366 rows. A narrower decimal leaves room for the fences' extra scale.
    year_window = Window.partitionBy(F.year("date")).orderBy("date")
    net_revenue = F.col("net_revenue").cast("decimal(25,4)")
    history = F.sort_array(
        F.collect_list(net_revenue).over(year_window.rowsBetween(-history_days, -1))
    )
    windowed = series.withColumns(
        {
            "week_sum": F.sum("net_revenue").over(year_window.rowsBetween(-6, 0)),
            "year_to_date": F.sum("net_revenue").over(year_window),
            "history": F.when(F.size(history) == history_days, history),
        }
    )

    def interpolate_quartile(fraction: Decimal) -> Column:
        position = (history_days - 1) * fraction
        low = F.col("history")[floor(position)]
        high = F.col("history")[ceil(position)]
        return low + (high - low) * F.lit(position % 1)

    with_fences = windowed.withColumn(
        "fences", tukey_fences(*map(interpolate_quartile, QUARTILES.values()))
    )
    is_outlier = is_outside_fences(net_revenue, F.col("fences")).alias("unusual")
    return with_fences.select(
        "date", "net_revenue", "week_sum", "year_to_date", "fences.*", is_outlier
    )


def time_to_payment(books: Books) -> DataFrame:
    """Compute exact percentiles of the minutes to first successful payment, per order month."""
    orders = books.orders.select("order_id", "order_datetime")
    wait_histogram = aggregate_without_pushdown(
        join_totals(orders, payment_totals(books.payments)),
        {"month": month_of("order_datetime")},
        F.count("*").alias("count"),
        also_by=[minutes_between("order_datetime", "first_success_time").alias("wait")],
    ).dropna(subset="month")
    wait_minutes = F.col("wait")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = wait_histogram.groupBy("month").agg(
        F.sum("count").alias("order_rows"),
        count_rows_where(wait_minutes.isNull()).alias("untimed_rows"),
        count_rows_where(wait_minutes < 0).alias("early_rows"),
        count_rows_where(wait_minutes >= 0).alias("timed_rows"),
    )
    valid_wait = F.when(wait_minutes >= 0, wait_minutes)
    percentiles = exact_quantiles(
        wait_histogram, valid_wait, _WAIT_PERCENTILES, ["month"], "count"
    )
    percentile_cols = (F.col(name).cast("double") for name in _WAIT_PERCENTILES)
    return counts.join(percentiles.select("month", *percentile_cols), "month", "left")


def refund_cohorts(books: Books) -> DataFrame:
    """Compute cumulative refunds for monthly cohorts of current orders, by weeks since the order."""
    orders = books.current(ORDERS).dropna(subset="order_datetime")
    month = month_of("order_datetime").alias("month")
    cohorts = orders.groupBy(month).agg(
        money_sum("order_amount").alias("cohort_amount")
    )

    refunds = lookup_join(
        books.refunds.select(
            "refund_id", "order_id", "refund_datetime", "refund_amount"
        ),
        orders.select("order_id", "order_datetime"),
        "order_id",
        busy=books.busy(REFUNDS, "order_id"),
    )
    week_no = periods_between("order_datetime", "refund_datetime", WEEK).cast("int")
    weekly_refunds = (
        refunds.filter(week_no >= 0)
        .groupBy(month, week_no.alias("week_no"))
        .agg(
            F.count("*").alias("refund_rows"),
            money_sum("refund_amount").alias("refund_sum"),
        )
    )
    cumulative_sum = F.sum("refund_sum").over(
        Window.partitionBy("month").orderBy("week_no")
    )
    cohort_amount = F.col("cohort_amount")
    return weekly_refunds.join(cohorts, "month").select(
        "month",
        "week_no",
        cohort_amount,
        "refund_rows",
        "refund_sum",
        cumulative_sum.alias("cumulative_sum"),
        ratio(cumulative_sum, F.when(cohort_amount > 0, cohort_amount)).alias(
            "cumulative_share"
        ),
    )

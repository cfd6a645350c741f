"""Daily cash flow and receivables ageing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS
from tallyhouse.functions.clock import DAY, day_of, moment, periods_between
from tallyhouse.functions.money import CENT, money_sum, zero_if_null
from tallyhouse.operators.cleaning import union_by_name, filter_successful_payments
from tallyhouse.operators.summaries import aggregate_by_order_date, revenue_measures


def daily_cash_flow(books: Books) -> DataFrame:
    """Compare daily cash inflow and outflow with the net revenue booked by order date."""
    booked_revenue = aggregate_by_order_date(books.order_view(), *revenue_measures())
    entries = union_by_name(
        filter_successful_payments(books.payments).select(
            day_of("payment_datetime").alias("date"), "paid_amount"
        ),
        books.refunds.select(day_of("refund_datetime").alias("date"), "refund_amount"),
        booked_revenue.select("date", "net_revenue"),
    )
    cash_in = money_sum("paid_amount")
    cash_out = money_sum("refund_amount")
    daily_totals = entries.groupBy("date").agg(
        cash_in.alias("cash_in"),
        cash_out.alias("cash_out"),
        (cash_in - cash_out).alias("net_cash"),
        money_sum("net_revenue").alias("net_revenue"),
    )
    # With one row per day, an unpartitioned window is cheap. Filter null dates after the window: an
    # earlier filter would be pushed down into the feeds and prevent reuse of their cleaning steps.
    has_date = F.col("date").isNotNull()
    difference = F.when(has_date, F.col("net_cash") - F.col("net_revenue"))
    cumulative_difference = F.sum(difference).over(Window.orderBy("date"))
    return daily_totals.withColumn(
        "cumulative_difference", cumulative_difference
    ).filter(has_date)


def receivables_ageing(books: Books, year: int) -> DataFrame:
    """Compute current orders' outstanding balances at each month end, bucketed by age in days.

    Refunds and undated payments are ignored. Payments are pre-aggregated to twelve cumulative
    totals per order before the join, regardless of how many payments the order has.
    """
    months = [date(year, month, 1) for month in range(1, 13)]
    cutoffs = [*months[1:], date(year + 1, 1, 1)]
    paid_to_date = (
        money_sum("paid_amount", F.col("payment_datetime") < moment(cutoff))
        for cutoff in cutoffs
    )
    paid_totals = (
        filter_successful_payments(books.payments)
        .groupBy("order_id")
        .agg(F.array(*paid_to_date).alias("paid"))
    )

    orders = (
        books.current(ORDERS)
        .filter(F.col("order_amount") > 0)
        .join(paid_totals, "order_id", "left")
    )
    month_ends = orders.select(
        "*", F.posexplode(F.array(*map(moment, cutoffs))).alias("month_no", "cut_off")
    )
    outstanding = F.col("order_amount") - zero_if_null(F.get("paid", "month_no"))
    age = periods_between("order_datetime", "cut_off", DAY)
    bucket = (
        F.when(age > 90, "91+")
        .when(age > 30, "31-90")
        .when(age > 7, "8-30")
        .otherwise("0-7")
    )
    return (
        month_ends.filter(
            (F.col("order_datetime") < F.col("cut_off")) & (outstanding >= CENT)
        )
        .groupBy(
            F.add_months(F.lit(months[0]), "month_no").alias("month"),
            bucket.alias("bucket"),
        )
        .agg(
            F.count("*").alias("open_orders"),
            money_sum(outstanding).alias("outstanding_sum"),
        )
    )

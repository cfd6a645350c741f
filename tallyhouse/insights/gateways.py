"""Performance metrics for individual payment gateways and gateway pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import FAILED, PAYMENTS
from tallyhouse.functions.clock import minutes_between, month_of
from tallyhouse.functions.money import money_sum, ratio
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import is_failure, is_success
from tallyhouse.operators.scans import previous, scan_groups
from tallyhouse.operators.totals import join_totals, payment_totals


def build_scorecard(books: Books) -> DataFrame:
    """Compute monthly volume, success rate and amount share per gateway, using current statuses."""
    grouped = books.current(PAYMENTS).groupBy(
        month_of("payment_datetime").alias("month"),
        normalize_label("gateway").alias("gateway"),
    )
    metrics = grouped.agg(
        F.count("*").alias("attempts"),
        F.count_if(is_success()).alias("successes"),
        F.count_if(is_failure()).alias("failures"),
        F.count_distinct("order_id").alias("distinct_orders"),
        money_sum("paid_amount", is_success()).alias("success_sum"),
    )
    month_total = F.sum("success_sum").over(Window.partitionBy("month"))
    return metrics.withColumns(
        {
            "success_rate": ratio(F.col("successes"), F.col("attempts")),
            "money_share": ratio(F.col("success_sum"), month_total),
        }
    )


def summarize_failovers(books: Books) -> DataFrame:
    """Summarize retries, recoveries and mean delay after failed payments per gateway transition."""
    attempt_columns = ("payment_datetime", "payment_status", "gateway")
    payments = books.current(PAYMENTS).dropna(subset="payment_datetime")
    sequenced = scan_groups(
        payments.select("order_id", "payment_id", *attempt_columns),
        ["order_id"],
        ["payment_datetime", "payment_id"],
        {"last": previous(*attempt_columns)},
    )
    gap_minutes = minutes_between("last.payment_datetime", "payment_datetime")
    return (
        sequenced.filter(F.col("last.payment_status") == FAILED)
        .groupBy(
            F.col("last.gateway").alias("from_gateway"),
            F.col("gateway").alias("to_gateway"),
        )
        .agg(
            F.count("*").alias("retries"),
            F.count_if(is_success()).alias("recovered"),
            F.avg(gap_minutes).alias("mean_gap_minutes"),
        )
    )


def summarize_gateway_pairs(books: Books) -> DataFrame:
    """Summarize order rows and overpayments for each pair of gateways that paid the same order.

    Orders are pre-aggregated by gateway list, so only the few distinct lists explode into pairs.
    """
    orders = books.orders.select("order_id", "order_amount")
    view = join_totals(orders, payment_totals(books.payments)).filter(
        rules.multigateway()
    )
    overpayment = F.col("success_sum") - F.col("order_amount")
    is_overpaid = rules.payment_mismatch() & (overpayment > 0)
    gateway_lists = view.groupBy("gateways_used").agg(
        F.count("*").alias("order_rows"),
        F.count_if(is_overpaid).alias("overpaid_rows"),
        money_sum(overpayment, is_overpaid).alias("overpaid_sum"),
    )
    remaining_gateways = F.slice(
        "gateways_used", F.col("place") + 2, F.size("gateways_used")
    )
    return (
        gateway_lists.select(
            "*", F.posexplode("gateways_used").alias("place", "gateway_a")
        )
        .withColumn("gateway_b", F.explode(remaining_gateways))
        .groupBy("gateway_a", "gateway_b")
        .agg(*(F.sum(name).alias(name) for name in gateway_lists.columns[1:]))
    )

"""Customer behaviour reports. A guest account with a third of all orders is not special-cased."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS
from tallyhouse.functions.clock import MINUTE, period_number
from tallyhouse.functions.money import money_sum, ratio
from tallyhouse.operators import rules
from tallyhouse.operators.fences import compute_amount_fences, global_fences_subquery
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import stage

_WINDOWS_PER_SLICE = 24


def build_risk_profiles(checked_orders: DataFrame) -> DataFrame:
    """Aggregate orders, payments, refunds and default flags to find repeatedly flagged customers."""
    paid = money_sum("success_sum")
    refunded = money_sum("refund_sum")
    customers = checked_orders.groupBy("customer_id").agg(
        F.count("customer_id").alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("order_datetime").alias("first_order_time"),
        F.max("order_datetime").alias("last_order_time"),
        paid.alias("paid_sum"),
        refunded.alias("refunded_sum"),
        ratio(refunded, F.when(paid > 0, paid)).alias("refund_ratio"),
        F.count_if(rules.any_flag(rules.DEFAULT_FLAGS)).alias("flagged_rows"),
        sum(F.bool_or(flag).cast("int") for flag in rules.DEFAULT_FLAGS).alias(
            "rules_hit"
        ),
    )
    # Filter on the count rather than the id, so the view and its fences share one cleaning pass.
    return customers.filter(F.col("order_rows") > 0)


def find_amount_outliers(books: Books, min_orders: int = 8) -> DataFrame:
    """Return order rows whose amount falls outside their customer's exact Tukey fences."""
    amounts = stage(
        books.orders.select("order_id", "customer_id", "order_amount"), "amounts"
    )
    non_null = amounts.dropna()
    customer_fences = compute_amount_fences(non_null, by=["customer_id"]).filter(
        F.col("amount_count") >= min_orders
    )
    joined = lookup_join(
        non_null, customer_fences, "customer_id", busy=books.busy(ORDERS, "customer_id")
    )
    return joined.filter(rules.outlier_amount(F.col("fences"))).select(
        *amounts.columns,
        F.col("amount_count").alias("customer_rows"),
        "fences.*",
        rules.outlier_amount(global_fences_subquery(amounts)).alias(
            rules.OUTLIER_AMOUNT
        ),
    )


def detect_order_bursts(
    books: Books, window_minutes: int = 60, min_orders: int = 4
) -> DataFrame:
    """Return current orders whose customer placed at least ``min_orders`` in the trailing window.

    Orders are pre-aggregated per minute, and the sliding window is partitioned into time slices.
    With the default window, each slice spans a day and its last hour is replicated into the next,
    so no window partition exceeds 1,500 rows.
    """
    orders = (
        books.current(ORDERS)
        .dropna(subset=["customer_id", "order_datetime"])
        .withColumn("minute", period_number("order_datetime", MINUTE))
    )
    per_minute = orders.groupBy("customer_id", "minute").agg(
        F.count("*").alias("orders"), money_sum("order_amount").alias("amount")
    )
    slice_minutes = window_minutes * _WINDOWS_PER_SLICE
    source_slice = F.floor(F.col("minute") / slice_minutes)
    slices = F.sequence(
        source_slice, F.floor((F.col("minute") + window_minutes) / slice_minutes)
    )
    trailing_window = (
        Window.partitionBy("customer_id", "slice")
        .orderBy("minute")
        .rangeBetween(-window_minutes, 0)
    )
    bursts = (
        per_minute.withColumn("slice", F.explode(slices))
        .withColumn("recent_orders", F.sum("orders").over(trailing_window))
        .withColumn("recent_amount", F.sum("amount").over(trailing_window))
        .filter(
            (F.col("slice") == source_slice) & (F.col("recent_orders") >= min_orders)
        )
    )
    return lookup_join(orders, bursts, ["customer_id", "minute"]).select(
        "order_id", "customer_id", "order_datetime", "recent_orders", "recent_amount"
    )

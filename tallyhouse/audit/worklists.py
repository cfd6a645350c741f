"""Worklists for manual review: the records behind each flag, plus cases that the rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import PAYMENTS, REFUNDS, SUCCESS
from tallyhouse.functions.clock import DAY, day_of, periods_between
from tallyhouse.functions.money import money_sum, zero_if_null
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import (
    is_success,
    union_payments_and_refunds,
    union_by_name,
)
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.operators.scans import running_min, running_sum, scan_groups
from tallyhouse.operators.totals import order_view, with_totals
from tallyhouse.storage.scratch import checkpoint


def find_payment_mismatches(books: Books) -> DataFrame:
    """Return mismatched order rows with the difference, cause and total under malformed statuses."""
    is_malformed_success = (
        F.col("payment_status").rlike(rf"(?i)\A *{SUCCESS} *\z") & ~is_success()
    )
    payment_totals = books.payments.groupBy("order_id").agg(
        money_sum("paid_amount", is_success()).alias("success_sum"),
        F.count("*").alias("payment_rows"),
        F.count_if(is_success()).alias("success_rows"),
        money_sum("paid_amount", is_malformed_success).alias("misspelled_sum"),
    )
    orders = books.orders.select("order_id", "order_datetime", "order_amount")
    amount_diff = F.col("success_sum") - F.col("order_amount")
    cause = (
        F.when(F.col("order_amount").isNull(), "no_amount")
        .when(F.col("payment_rows").isNull(), "no_payment")
        .when(F.col("success_rows") == 0, "no_success")
        .when(amount_diff < 0, "underpaid")
        .otherwise("overpaid")
    )
    mismatched_orders = with_totals(orders, payment_totals).filter(
        rules.payment_mismatch()
    )
    return mismatched_orders.select(
        *orders.columns,
        "success_sum",
        amount_diff.alias("gap"),
        cause.alias("cause"),
        F.coalesce("payment_rows", F.lit(0)).alias("payment_rows"),
        zero_if_null("misspelled_sum").alias("misspelled_sum"),
    )


def find_over_refunds(books: Books) -> DataFrame:
    """Return order rows whose refunds exceed the order amount or the amount paid.

    ``crossed_at`` is when the running total of timestamped refunds first exceeded the order amount.
    """
    refunded_books = books.refunded()
    over_refunds = (
        order_view(refunded_books.orders, refunded_books.payments, books.refunds)
        .select("order_id", "order_amount", "success_sum", "refund_sum")
        .withColumns(
            {
                "over_amount": F.col("refund_sum") - F.col("order_amount"),
                "over_paid": F.col("refund_sum") - F.col("success_sum"),
                rules.OVER_REFUND: rules.over_refund(),
            }
        )
        .filter(F.col(rules.OVER_REFUND) | (F.col("over_paid") > 0))
    )
    return _with_crossing_time(over_refunds, books.refunds)


def _with_crossing_time(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add the time the running refund total first exceeded each order amount, without a join.

    Negative refunds make the running total non-monotonic, so totals and order amounts are unioned
    and sorted in descending order. Each order takes the earliest timestamp of the preceding totals.
    """
    refund_deltas = (
        refunds.dropna(subset="refund_datetime")
        .groupBy("order_id", "refund_datetime")
        .agg(money_sum("refund_amount").alias("step"))
    )
    running_totals = scan_groups(
        refund_deltas,
        ["order_id"],
        ["refund_datetime"],
        {"level": running_sum(F.col("step"))},
    )
    combined_df = union_by_name(
        orders.withColumn("depth", -F.col("order_amount")),
        running_totals.select(
            "order_id", "refund_datetime", (-F.col("level")).alias("depth")
        ),
    )
    # Order rows have a null refund time, so they sort before totals that only equal their amount.
    scan_exprs = {"crossed_at": running_min(F.col("refund_datetime"))}
    scanned_df = scan_groups(
        combined_df, ["order_id"], ["depth", "refund_datetime"], scan_exprs
    )
    return scanned_df.filter(F.col("refund_datetime").isNull()).select(
        *orders.columns, "crossed_at"
    )


def find_late_refunds(books: Books) -> DataFrame:
    """Return every late refund, once per order row, even if an earlier refund was on time."""
    refund_time_ranges = books.refunds.groupBy("order_id").agg(
        F.min("refund_datetime").alias("first_refund_time"),
        F.max("refund_datetime").alias("last_refund_time"),
    )
    affected_orders = (
        lookup_join(
            books.orders.select("order_id", "order_datetime"),
            refund_time_ranges,
            "order_id",
        )
        .filter(rules.late_refund(refunded="last_refund_time"))
        .select(
            "order_id", "order_datetime", rules.late_refund().alias(rules.LATE_REFUND)
        )
    )
    refunds = books.refunds.select(
        "refund_id", "order_id", "refund_datetime", "refund_amount"
    )
    joined_df = many_to_many_join(
        refunds, affected_orders, "order_id", books.busy(REFUNDS, "order_id")
    )
    return joined_df.filter(rules.late_refund(refunded="refund_datetime")).select(
        "refund_id",
        "order_id",
        "order_datetime",
        "refund_datetime",
        "refund_amount",
        periods_between("order_datetime", "refund_datetime", DAY).alias("days_after"),
        rules.LATE_REFUND,
    )


def negative_entries(books: Books) -> DataFrame:
    """Return negative payments and refunds, marked ``masked`` if their total is non-negative."""
    is_negative = F.col("amount") < 0
    parsed_entries = union_payments_and_refunds(
        books.parsed(PAYMENTS), books.parsed(REFUNDS)
    )
    affected_books = books.narrowed_to(
        parsed_entries.filter(is_negative).select("order_id").distinct()
    )
    entries = checkpoint(
        union_payments_and_refunds(affected_books.payments, affected_books.refunds)
    )
    total = money_sum("amount")
    totals = entries.groupBy("order_id", "kind").agg(
        total.alias("order_total"), (total >= 0).alias("masked")
    )
    hot_keys = books.busy(PAYMENTS, "order_id") + books.busy(REFUNDS, "order_id")
    return lookup_join(
        entries.filter(is_negative), totals, ["order_id", "kind"], busy=hot_keys
    )


def top_exposure_per_day(orders_with_totals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N mismatched or over-refunded order rows per day by financial exposure.

    Spark pushes the rank limit into each map task, so even a high-volume day shuffles few rows.
    """
    amount = F.col("order_amount")
    exposure = F.greatest(
        F.abs(F.col("success_sum") - amount), F.col("refund_sum") - amount
    )
    exposure_df = (
        orders_with_totals.dropna(subset=["order_datetime", "order_amount"])
        .filter(rules.payment_mismatch() | rules.over_refund())
        .withColumns({"date": day_of("order_datetime"), "exposure": exposure})
    )
    window = Window.partitionBy("date").orderBy(
        F.desc("exposure"), "order_id", "order_amount"
    )
    output_cols = ("order_id", "order_amount", "success_sum", "refund_sum", "exposure")
    ranked_df = exposure_df.select(
        "date", F.row_number().over(window).alias("row_no"), *output_cols
    )
    return ranked_df.filter(F.col("row_no") <= top_n)


def sample_flagged_orders(
    checked_orders: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of order ids per flag, with weights for extrapolation.

    The ids with the lowest seeded hashes are selected, so the sample depends only on the seed and
    the population, and each map task emits at most ``sample_size`` ids per flag.
    """
    flagged_ids = (
        rules.explode_flags(checked_orders).select("flag", "order_id").distinct()
    )
    flag_counts = flagged_ids.groupBy("flag").agg(F.count("*").alias("population"))
    sample_hash = F.xxhash64(F.lit(seed), "flag", "order_id")
    window = Window.partitionBy("flag").orderBy(sample_hash, "order_id")
    ranked_df = flagged_ids.select(
        "flag", F.row_number().over(window).alias("draw_no"), "order_id"
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    # Safe to broadcast: one row per flag, eight at most.
    sample_df = ranked_df.filter(F.col("draw_no") <= sample_size).join(
        F.broadcast(flag_counts), "flag"
    )
    return sample_df.withColumn("weight", weight)

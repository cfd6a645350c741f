"""Time-ordered analysis of each order's payments and refunds, including unknown order ids.

The data can be heavily skewed (one order may hold a third of all payments), so all ordered
computations here use ``scan_groups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import PAYMENTS, REFUNDS, Feed
from tallyhouse.functions.clock import MINUTE, interval_seconds, minutes_between
from tallyhouse.functions.money import money_sum, zero_if_null
from tallyhouse.operators.cleaning import (
    union_payments_and_refunds,
    union_by_name,
    filter_successful_payments,
)
from tallyhouse.operators.scans import (
    latest,
    previous,
    running_count,
    running_min,
    running_sum,
    scan_groups,
)


def compute_running_balance(books: Books) -> DataFrame:
    """Compute amounts paid and refunded, running balance and running minimum per order and time."""
    statement_lines = (
        union_payments_and_refunds(books.payments, books.refunds)
        .dropna(subset=["event_time", "amount"])
        .groupBy("order_id", F.col("event_time").alias("entry_time"))
        .agg(
            money_sum("amount", F.col("kind") == PAYMENTS.kind).alias("paid"),
            money_sum("amount", F.col("kind") == REFUNDS.kind).alias("refunded"),
        )
    )
    return scan_groups(
        statement_lines,
        ["order_id"],
        ["entry_time"],
        {
            "entry_no": running_count(),
            "balance": running_sum(F.col("paid") - F.col("refunded")),
        },
        {"lowest_balance": running_min(F.col("balance"))},
    ).select(
        "order_id",
        "entry_time",
        "entry_no",
        "paid",
        "refunded",
        "balance",
        "lowest_balance",
    )


def match_refunds_to_payments(books: Books) -> DataFrame:
    """As-of join each refund to its order's latest successful payment at or before it, if any.

    Timestamp ties are broken by the largest payment id, then amount, then gateway.
    """
    payment_cols = ("payment_id", "payment_datetime", "paid_amount", "gateway")
    payments = filter_successful_payments(books.refunded().parsed(PAYMENTS)).dropna(
        subset="payment_datetime"
    )
    deduped_payments = payments.groupBy(
        "order_id", F.col("payment_datetime").alias("time")
    ).agg(F.max(F.struct(*payment_cols)).alias("payment"))
    refunds = books.refunds.select(
        "refund_id", "order_id", "refund_datetime", "refund_amount"
    )
    timeline = union_by_name(
        refunds.withColumn("time", F.col("refund_datetime")), deduped_payments
    )
    # Nulls sort first, so undated refunds precede all payments and payments precede tied refunds.
    scanned = scan_groups(
        timeline,
        ["order_id"],
        ["time", "refund_id"],
        {"source": latest(F.col("payment"))},
    )
    return scanned.dropna(subset="refund_id").select(*refunds.columns, "source.*")


def refund_allocation(books: Books) -> DataFrame:
    """Allocate each order's refunds to its payments in FIFO order.

    Running sums map each payment and each refund to an interval of cumulative amount. Splitting at
    every interval boundary gives segments that each fall in one refund and at most one payment, so
    the work grows with the sum of the two row counts rather than their product. Amounts that no
    payment covers have a null ``payment_id``.
    """
    entries = union_payments_and_refunds(
        books.refunded().payments, books.refunds
    ).filter(F.col("event_time").isNotNull() & (F.col("amount") > 0))
    intervals = scan_groups(
        entries,
        ["order_id", "kind"],
        ["event_time", "record_id", "amount"],
        {"end": running_sum(F.col("amount"))},
    )
    id_scans = {
        feed.id_column: latest(F.when(F.col("kind") == feed.kind, F.col("record_id")))
        for feed in (REFUNDS, PAYMENTS)
    }
    # Sweep the boundaries in descending order, down to 0. Each segment between two boundaries
    # belongs to the refund and the payment whose interval ends were seen most recently.
    first_refunds = intervals.filter(
        (F.col("kind") == REFUNDS.kind) & (F.col("end") == F.col("amount"))
    )
    boundaries = union_by_name(
        intervals.select("order_id", "kind", "record_id", (-F.col("end")).alias("cut")),
        first_refunds.select("order_id", F.lit(0).alias("cut")),
    )
    scans = {
        "last": previous("cut"),
        **{name: scan.before() for name, scan in id_scans.items()},
    }
    segments = scan_groups(boundaries, ["order_id"], ["cut", "kind"], scans)
    segment_amount = zero_if_null(F.col("cut") - F.col("last.cut"))
    return (
        segments.filter(F.col("refund_id").isNotNull() & (segment_amount > 0))
        .groupBy("order_id", *id_scans)
        .agg(money_sum(segment_amount).alias("allocated"))
    )


def double_charges(books: Books, within_minutes: int = 10) -> DataFrame:
    """Find repeated charges for the same order and amount within the time limit, on any gateway."""
    return _find_suspected_duplicates(
        filter_successful_payments(books.parsed(PAYMENTS)), PAYMENTS, within_minutes
    )


def double_refunds(books: Books, within_minutes: int = 24 * 60) -> DataFrame:
    """Find repeated refunds for the same order and amount within the time limit."""
    return _find_suspected_duplicates(books.parsed(REFUNDS), REFUNDS, within_minutes)


def _find_suspected_duplicates(
    df: DataFrame, feed: Feed, within_minutes: int
) -> DataFrame:
    """Find entries that closely follow one with the same order and positive amount but another id."""
    id_col = feed.id_column
    time_col = feed.time_column
    amount_col = feed.amount_column
    entries = (
        df.filter(F.col(time_col).isNotNull() & (F.col(amount_col) > 0))
        .select(id_col, "order_id", time_col, amount_col)
        .distinct()
    )
    with_previous = scan_groups(
        entries,
        ["order_id", amount_col],
        [time_col, id_col],
        {"last": previous(id_col, time_col)},
    )
    prev_entry = F.col("last")
    is_within_window = F.col(time_col) - prev_entry[time_col] <= interval_seconds(
        within_minutes * MINUTE
    )
    return with_previous.filter(
        is_within_window & (prev_entry[id_col] != F.col(id_col))
    ).select(
        *entries.columns,
        prev_entry[id_col].alias(f"previous_{id_col}"),
        minutes_between(prev_entry[time_col], time_col).alias("gap_minutes"),
    )

"""Match orphan payments (those with an unknown order id) to their intended orders.

A common price can put millions of payments and orders within a day of each other, so candidate
pairs are never materialized. Both sides are unioned into one timeline and matched by running totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS, PAYMENTS
from tallyhouse.functions.clock import (
    DAY,
    interval_seconds,
    minutes_between,
    period_number,
)
from tallyhouse.functions.money import CENT, money_sum, zero_if_null
from tallyhouse.ledger.subsets import match_by_subset_sum
from tallyhouse.operators.cleaning import (
    to_common_schema,
    union_by_name,
    filter_successful_payments,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scans import (
    latest,
    previous,
    running_count,
    running_min,
    running_sum,
    scan_groups,
)
from tallyhouse.operators.totals import payment_totals
from tallyhouse.storage.scratch import checkpoint, stage

FIRST_PAYMENT_WINDOW = DAY


@dataclass(frozen=True)
class SettlementLimits:
    """Search limits for settlement matching. Wider limits produce more false positives.

    Attributes:
        first_payment_within: maximum seconds from an order to the first payment that references
            a wrong order id.
        last_instalment_within: maximum seconds from a payer's first order in a settlement to the
            last payment.
        reach: number of a payer's consecutive payments, or orders, that a subset may be chosen
            from. Each increment doubles the work. Contiguous runs may have any length.
        shared_account_orders: an account with more underpaid orders than this in one instalment
            period, such as a guest account, is not treated as a single payer in that period,
            because some subset of its entries would match any sum.
        cents_off: tolerance in whole cents, in either direction, between a single payer's payments
            and the amount owed. Exact matches take priority.
    """

    first_payment_within: int = FIRST_PAYMENT_WINDOW
    last_instalment_within: int = 120 * DAY
    reach: int = 6
    shared_account_orders: int = 50
    cents_off: int = 0


def stray_payments(books: Books, *extra_cols: str) -> DataFrame:
    """Return successful, dated, positive orphan payments, keeping the earliest row per id."""
    payment_cols = ("payment_datetime", "paid_amount", "order_id", *extra_cols)
    orphans = filter_successful_payments(
        books.orphans(PAYMENTS).parsed(PAYMENTS)
    ).filter(F.col("payment_datetime").isNotNull() & (F.col("paid_amount") > 0))
    earliest = F.min(F.struct(*payment_cols)).alias("earliest")
    return (
        orphans.groupBy("payment_id").agg(earliest).select("payment_id", "earliest.*")
    )


def find_unpaid_orders(books: Books) -> DataFrame:
    """Return current orders that have a timestamp and an amount but no successful payment."""
    paid_order_ids = (
        filter_successful_payments(books.parsed(PAYMENTS)).select("order_id").distinct()
    )
    orders = books.current(ORDERS).dropna(subset=["order_datetime", "order_amount"])
    return orders.join(paid_order_ids, "order_id", "left_anti")


def find_candidate_orders(books: Books) -> DataFrame:
    """Return each orphan payment's number of candidate orders and its most recent candidate.

    A candidate is an unpaid order of the same amount placed up to a day earlier. In a sweep over
    each amount's timeline, an order counts +1 when placed and -1 a day later, so the running total
    at a payment is its candidate count.
    """
    open_phase, payment_phase, expiry_phase = range(3)
    order_events = (
        find_unpaid_orders(books)
        .groupBy(F.col("order_amount").alias("paid_amount"), "order_datetime")
        .agg(F.count("*").alias("orders"), F.min("order_id").alias("order_id"))
        .withColumn("phase", F.explode(F.lit([open_phase, expiry_phase])))
    )
    is_opening = F.col("phase") == open_phase
    placed_at = F.col("order_datetime")
    order_event_cols = {
        "time": F.when(is_opening, placed_at).otherwise(
            placed_at + interval_seconds(FIRST_PAYMENT_WINDOW)
        ),
        "change": F.when(is_opening, F.col("orders")).otherwise(-F.col("orders")),
    }
    payment_event_cols = {
        "time": F.col("payment_datetime"),
        "phase": F.lit(payment_phase),
        "change": F.lit(0),
    }
    timeline = union_by_name(
        order_events.withColumns(order_event_cols),
        stray_payments(books).withColumns(payment_event_cols),
    ).select("paid_amount", "time", "phase", "change", "order_id", "payment_id")
    scans = {
        "open": running_sum(F.col("change")),
        "newest": latest(F.when(is_opening, F.struct("order_id", "time"))),
    }
    scanned = scan_groups(
        timeline, ["paid_amount"], ["time", "phase", "payment_id"], scans
    )
    best_candidate = F.when(F.col("open") > 0, F.col("newest"))
    return scanned.filter(F.col("phase") == payment_phase).select(
        "payment_id",
        F.col("time").alias("payment_datetime"),
        "paid_amount",
        F.col("open").alias("candidate_count"),
        best_candidate["order_id"].alias("best_order_id"),
        minutes_between(best_candidate["time"], "time").alias("gap_minutes"),
    )


def assign_orphan_payments(books: Books) -> DataFrame:
    """Match orphan payments to unpaid orders one-to-one, closest in time first."""
    pairs = _match_closest_pairs(
        to_common_schema(find_unpaid_orders(books), ORDERS),
        to_common_schema(stray_payments(books), PAYMENTS),
    )
    return pairs.select(
        F.col("record_id").alias("payment_id"),
        F.col("opener.record_id").alias("order_id"),
        "amount",
        minutes_between("opener.event_time", "event_time").alias("gap_minutes"),
    )


def match_split_settlements(
    books: Books, limits: SettlementLimits = SettlementLimits()
) -> DataFrame:
    """Find sets of orphan payments that settle the outstanding balance of one or more orders.

    Some subset of unrelated payments adds up to almost any sum, so a settlement needs ``evidence``
    that its members are related. The stronger rule is applied first:

    ``same_order_id``
        All payments referencing the same unknown order id, where the first closely follows an order
        whose outstanding balance equals their sum.
    ``same_payer``
        One customer's underpaid orders, and orphan payments from that customer's instruments, that
        net to zero. They form either a contiguous range of any length or a subset chosen from among
        unrelated entries, individually or in runs. Only subset matches may deviate from zero, by up
        to ``limits.cents_off``.

    Returns one row per member, with the payment's amount or the order's outstanding balance.
    Settlements are disjoint. A single full payment for a single order is left to
    ``assign_orphan_payments``.
    """
    orders = checkpoint(_find_underpaid_orders(books))
    payments = checkpoint(_infer_orphan_customers(books))
    reference_matches = checkpoint(
        _match_by_order_reference(orders, payments, limits.first_payment_within)
    )
    unmatched = union_by_name(orders, payments).join(
        reference_matches, ["kind", "record_id"], "left_anti"
    )
    payer_entries = checkpoint(_filter_to_payers(unmatched))
    range_matches = checkpoint(
        _match_balanced_ranges(payer_entries, limits.last_instalment_within)
    )
    subset_candidates = _filter_to_unambiguous_payers(
        payer_entries.join(range_matches, ["kind", "record_id"], "left_anti"), limits
    )
    subset_matches = match_by_subset_sum(
        subset_candidates, limits.reach, limits.last_instalment_within, limits.cents_off
    )
    payer_matches = payer_entries.join(
        union_by_name(range_matches, subset_matches), ["kind", "record_id"]
    )
    members = checkpoint(
        union_by_name(
            reference_matches, payer_matches.withColumn("evidence", F.lit("same_payer"))
        )
    )

    is_payment = F.col("kind") == PAYMENTS.kind
    settlements = members.groupBy("settlement_id").agg(
        money_sum("amount", is_payment).alias("settled_amount"),
        F.count_if(is_payment).alias("payment_count"),
        F.count_if(~is_payment).alias("order_count"),
        ((F.count("*") > 2) | F.bool_or("partly_paid")).alias("is_split"),
    )
    output_cols = (
        "settlement_id",
        "evidence",
        "kind",
        "record_id",
        "event_time",
        "amount",
    )
    split_settlements = settlements.filter("is_split").drop("is_split")
    return lookup_join(members.select(*output_cols), split_settlements, "settlement_id")


def _find_underpaid_orders(books: Books) -> DataFrame:
    paid_amount = zero_if_null("success_sum")
    orders = books.current(ORDERS).join(
        payment_totals(books.payments), "order_id", "left"
    )
    outstanding = orders.withColumn("order_amount", F.col("order_amount") - paid_amount)
    entries = to_common_schema(
        outstanding, ORDERS, "customer_id", (paid_amount > 0).alias("partly_paid")
    )
    return entries.filter(F.col("event_time").isNotNull() & (F.col("amount") >= CENT))


def _infer_orphan_customers(books: Books) -> DataFrame:
    """Attribute each orphan payment to the customer who used its instrument on the most orders."""
    orphans = to_common_schema(
        stray_payments(books, "instrument_id"), PAYMENTS, "instrument_id"
    )
    orphans = stage(orphans, "stray-payments")
    order_instruments = lookup_join(
        books.parsed(PAYMENTS).select("order_id", "instrument_id").distinct(),
        orphans.select("instrument_id").distinct(),
        "instrument_id",
        "left_semi",
        books.busy(PAYMENTS, "instrument_id"),
    )
    order_customers = books.current(ORDERS).select("order_id", "customer_id").dropna()
    usage = lookup_join(
        order_instruments,
        order_customers,
        "order_id",
        busy=books.busy(PAYMENTS, "order_id"),
    )
    instrument_owners = (
        usage.groupBy("instrument_id", "customer_id")
        .count()
        .groupBy("instrument_id")
        .agg(
            F.max(F.struct("count", "customer_id"))["customer_id"].alias("customer_id")
        )
    )
    return lookup_join(orphans, instrument_owners, "instrument_id", "left").drop(
        "instrument_id"
    )


def _match_by_order_reference(
    orders: DataFrame, payments: DataFrame, max_gap_seconds: int
) -> DataFrame:
    payment_groups = payments.groupBy("kind", "order_id").agg(
        F.min("record_id").alias("record_id"),
        F.min("event_time").alias("event_time"),
        money_sum("amount").alias("amount"),
    )
    # An orphan's order id never matches a known order, so one join covers both orders and payments.
    member_order_ids = F.explode(F.array("order_id", "opener.record_id")).alias(
        "order_id"
    )
    pairs = _match_closest_pairs(orders, payment_groups, max_gap_seconds)
    settlement_lookup = pairs.select(
        F.col("record_id").alias("settlement_id"), member_order_ids
    )
    members = lookup_join(
        union_by_name(orders, payments), settlement_lookup, "order_id"
    )
    return members.withColumn("evidence", F.lit("same_order_id"))


def _filter_to_payers(entries: DataFrame) -> DataFrame:
    payers = (
        entries.filter(F.col("kind") == PAYMENTS.kind).select("customer_id").distinct()
    )
    return lookup_join(entries, payers, "customer_id", "left_semi")


def _filter_to_unambiguous_payers(
    entries: DataFrame, limits: SettlementLimits
) -> DataFrame:
    with_period = entries.withColumn(
        "period", period_number("event_time", limits.last_instalment_within)
    )
    order_counts = (
        with_period.filter(F.col("kind") == ORDERS.kind)
        .groupBy("customer_id", "period")
        .count()
    )
    shared_accounts = order_counts.filter(
        F.col("count") > limits.shared_account_orders
    ).drop("count")
    return lookup_join(
        with_period, shared_accounts, ["customer_id", "period"], "left_anti"
    ).drop("period")


def _match_balanced_ranges(entries: DataFrame, max_span_seconds: int) -> DataFrame:
    timeline = _find_balanced_ranges(
        entries, "customer_id", F.col("amount"), max_span_seconds
    )
    # Scan in reverse time order, selecting a range unless a later range overlaps its end.
    range_start = F.col("opener.position")
    is_selected = range_start.isNotNull() & F.coalesce(
        F.col("reached") > F.col("position"), F.lit(True)
    )
    scanned = scan_groups(
        timeline.withColumn("backwards", -F.col("position")),
        ["customer_id"],
        ["backwards"],
        {"reached": running_min(range_start).before()},
        {
            "stretch": latest(
                F.when(is_selected, F.struct(range_start.alias("begins"), "record_id"))
            )
        },
    )
    return scanned.filter(F.col("position") >= F.col("stretch.begins")).select(
        "kind", "record_id", F.col("stretch.record_id").alias("settlement_id")
    )


def _match_closest_pairs(
    orders: DataFrame, payments: DataFrame, max_gap_seconds: int = FIRST_PAYMENT_WINDOW
) -> DataFrame:
    """Return the payments matched to an order of equal amount, with that order in ``opener``.

    Greedily taking the closest unmatched pair is equivalent to bracket matching, with orders
    opening and payments closing: the closest pair is always adjacent, and removing adjacent pairs
    gives the same result in any sequence. The time limit only drops the pairs matched last.
    """
    entries = union_by_name(orders, payments)
    timeline = _find_balanced_ranges(entries, "amount", F.lit(1), max_gap_seconds)
    return timeline.dropna(subset="opener")


def _find_balanced_ranges(
    entries: DataFrame, group_col: str, weight: Column, max_span_seconds: int
) -> DataFrame:
    """Number each group's entries in time order, and find the ``opener`` of each payment.

    Orders add ``weight`` to a running balance and payments subtract it. A payment's opener is the
    latest order whose starting balance equals the balance after the payment, provided it is at most
    ``max_span_seconds`` earlier. The entries from the opener through the payment net to zero.
    """
    is_order = F.col("kind") == ORDERS.kind
    # On timestamp ties, sort orders first and by descending id so both sides' smallest ids pair up.
    with_sort_keys = entries.withColumns(
        {
            "closes": ~is_order,
            "tie": F.when(is_order, F.bitwise_not("record_id")).otherwise(
                F.col("record_id")
            ),
        }
    )
    running_scans = {
        "position": running_count(),
        "balance": running_sum(F.when(is_order, weight).otherwise(-weight)),
    }
    with_balance = scan_groups(
        with_sort_keys, [group_col], ["event_time", "closes", "tie"], running_scans
    )
    with_level = with_balance.withColumn(
        "level", F.col("balance") - F.when(is_order, weight).otherwise(0)
    )
    lag_scan = {"last": previous("closes", "record_id", "event_time", "position")}
    with_previous = scan_groups(
        with_level, [group_col, "level"], ["position"], lag_scan
    )
    is_within_window = F.col("event_time") - F.col(
        "last.event_time"
    ) <= interval_seconds(max_span_seconds)
    opener = F.when(
        F.col("closes") & ~F.col("last.closes") & is_within_window, F.col("last")
    )
    return with_previous.select(*entries.columns, "position", opener.alias("opener"))

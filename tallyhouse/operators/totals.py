"""Roll payments and refunds up to their order, and set the totals beside each order row.

Money is aggregated before it is joined. An order with millions of payments is thus reduced inside
each map task, and payments never multiply with refunds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import InputError
from tallyhouse.functions.money import money_sum, zero_if_null
from tallyhouse.operators.cleaning import (
    is_success,
    union_by_name,
    filter_successful_payments,
)
from tallyhouse.operators.joins import lookup_join

TOTALS_SCHEMA = (
    "success_sum DECIMAL(38,4), first_success_time TIMESTAMP_NTZ, gateways_used ARRAY<STRING>, "
    "refund_sum DECIMAL(38,4), first_refund_time TIMESTAMP_NTZ"
)


def payment_measures() -> list[Column]:
    """Aggregates over an order's payments. Rows that did not succeed add nothing to them."""
    success = is_success()
    named = F.sort_array(F.collect_set(F.when(success, F.col("gateway"))))
    # A null gateway counts as one, but a set leaves it out.
    has_unnamed = F.bool_or(success & F.col("gateway").isNull())
    gateways = F.when(has_unnamed, F.concat(F.array(F.lit(None)), named)).otherwise(
        named
    )
    return [
        money_sum("paid_amount", success).alias("success_sum"),
        F.min(F.when(success, F.col("payment_datetime"))).alias("first_success_time"),
        F.when(F.size(gateways) > 0, gateways).alias("gateways_used"),
    ]


def refund_measures() -> list[Column]:
    """Aggregates over an order's refunds."""
    return [
        money_sum("refund_amount").alias("refund_sum"),
        F.min("refund_datetime").alias("first_refund_time"),
    ]


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order id with a successful payment: their sum, first time and sorted gateways."""
    return (
        filter_successful_payments(payments)
        .groupBy("order_id")
        .agg(*payment_measures())
    )


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Per order id with a refund: their sum and first time."""
    return refunds.groupBy("order_id").agg(*refund_measures())


def compute_order_totals(
    payments: DataFrame, refunds: DataFrame, *extra: Column
) -> DataFrame:
    """Payment and refund totals per order id in one shuffle, with any ``extra`` aggregates."""
    movements = union_by_name(
        payments.select(
            "order_id",
            "payment_id",
            "payment_datetime",
            "paid_amount",
            "payment_status",
            "gateway",
        ),
        refunds.select("order_id", "refund_id", "refund_datetime", "refund_amount"),
    )
    return movements.groupBy("order_id").agg(
        *payment_measures(), *refund_measures(), *extra
    )


def rollup_measures() -> list[Column]:
    """Aggregates that combine ``order_totals`` of disjoint sets of rows into those of them all."""
    gateways = F.sort_array(F.array_distinct(F.flatten(F.collect_set("gateways_used"))))
    return [
        money_sum("success_sum").alias("success_sum"),
        F.min("first_success_time").alias("first_success_time"),
        F.when(F.size(gateways) > 0, gateways).alias("gateways_used"),
        money_sum("refund_sum").alias("refund_sum"),
        F.min("first_refund_time").alias("first_refund_time"),
    ]


def check_column_conflicts(orders: DataFrame, added: Iterable[str]) -> None:
    """Raise ``InputError`` rather than let a computed column replace one of the caller's."""
    taken = sorted({name.lower() for name in orders.columns} & set(added))
    if taken:
        raise InputError(
            f"The orders input uses reserved column names: {', '.join(taken)}"
        )


def join_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every order row with the totals of its order id, which are null where it has none."""
    check_column_conflicts(orders, set(totals.columns) - {"order_id"})
    return lookup_join(orders, totals, "order_id", "left")


def fill_missing_totals(view: DataFrame) -> DataFrame:
    """An order without payments or refunds has sums of 0. Its times and gateways stay null."""
    sums = [name for name in ("success_sum", "refund_sum") if name in view.columns]
    return view.withColumns({name: zero_if_null(name) for name in sums})


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    return fill_missing_totals(join_totals(orders, totals))


def order_view(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """The reconciled view: each cleaned order row followed by the columns of ``TOTALS_SCHEMA``.

    Differing rows of one order id each carry the full totals. Money for unknown orders is absent.
    """
    return with_totals(
        orders, compute_order_totals(filter_successful_payments(payments), refunds)
    )

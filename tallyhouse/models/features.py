"""Order-level feature engineering shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS
from tallyhouse.operators.cleaning import is_failure
from tallyhouse.operators.totals import fill_missing_totals, compute_order_totals


def build_order_histories(books: Books) -> DataFrame:
    """Return one row per current order with its totals and ``failed_attempts`` count."""
    failed_attempts = F.count_if(is_failure()).alias("failed_attempts")
    totals = compute_order_totals(books.payments, books.refunds, failed_attempts)
    histories = fill_missing_totals(
        books.current(ORDERS).join(totals, "order_id", "left")
    )
    return histories.fillna(0, "failed_attempts")


def signed_log(value: Column) -> Column:
    """Apply ``sign(v) * ln(1 + |v|)`` to compress long-tailed positive and negative amounts."""
    number = value.cast("double")
    return F.signum(number) * F.log1p(F.abs(number))

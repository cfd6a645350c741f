"""Build each materialized result by loading a folder's raw tables as a series of batches.

``state`` is the folder where the result is persisted. It defaults to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS, PAYMENTS
from tallyhouse.incremental.closing import PeriodCloseLedger
from tallyhouse.incremental.current import LatestRecordsTable
from tallyhouse.incremental.history import StatusHistory
from tallyhouse.incremental.restatement import PublishedSummary, diff_flags
from tallyhouse.incremental.view import IncrementalView
from tallyhouse.options import BATCH_CUTOFFS, MIDYEAR_CUTOFF, MIDSUMMER_OPTIONS
from tallyhouse.storage.scratch import new_scratch_path


def upsert_current_orders(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return each order's latest version after merging three batches and replaying the second."""
    first, second, third = Books.in_folder(spark, folder).deliveries(BATCH_CUTOFFS)
    orders = LatestRecordsTable(
        spark, state or new_scratch_path(spark, "current-orders"), ORDERS
    )
    for batch in (first, second, third, second):
        orders.merge(batch.raw(ORDERS))
    return orders.read()


def upsert_current_payments(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return each payment's latest status after three batches, with the second arriving last."""
    first, second, third = Books.in_folder(spark, folder).deliveries(BATCH_CUTOFFS)
    payments = LatestRecordsTable(
        spark, state or new_scratch_path(spark, "current-payments"), PAYMENTS
    )
    for batch in (first, third, second):
        payments.merge(batch.raw(PAYMENTS))
    return payments.read()


def payment_status_history(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return payment status periods after two half-year batches and a replay of the second."""
    first, second = Books.in_folder(spark, folder).deliveries([MIDYEAR_CUTOFF])
    history = StatusHistory(spark, state or new_scratch_path(spark, "status-history"))
    for batch in (first, second, second):
        history.merge(batch.raw(PAYMENTS))
    return history.read()


def incremental_reconcile(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return the flagged order view after merging three batches and replaying the last.

    Each batch is merged by a new instance to simulate separate scheduled runs.
    """
    first, second, third = Books.in_folder(spark, folder).deliveries(BATCH_CUTOFFS)
    state = state or new_scratch_path(spark, "order-view")
    for batch in (first, second, third, third):
        IncrementalView(spark, state).merge(batch)
    return IncrementalView(spark, state).read()


def backfill_daily_summary(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Publish the daily summary as of midyear, then backfill 15 June to 15 July from all data."""
    books = Books.in_folder(spark, folder)
    summary = PublishedSummary(spark, state or new_scratch_path(spark, "daily-summary"))
    summary.publish(books.exported(before=MIDYEAR_CUTOFF))
    summary.restate(
        books, MIDSUMMER_OPTIONS.earliest.date(), MIDSUMMER_OPTIONS.latest.date()
    )
    return summary.read()


def month_end_close(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return month-end postings, with late orders and transactions as prior-period adjustments.

    Closes the first half of the year, then the remainder, then reruns the close as a no-op.
    """
    books = Books.in_folder(spark, folder)
    ledger = PeriodCloseLedger(spark, state or new_scratch_path(spark, "closes"))
    for cutoff in (MIDYEAR_CUTOFF, None, None):
        ledger.close(books, cutoff)
    return ledger.read()


def flag_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flags that later data raised or cleared on orders reported at midyear."""
    books = Books.in_folder(spark, folder)
    return diff_flags(
        books.exported(before=MIDYEAR_CUTOFF).checked_orders(), books.checked_orders()
    )

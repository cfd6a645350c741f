"""Entry points for the ledger reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.feeds import PAYMENTS
from tallyhouse.ledger import accounts, cash, matching
from tallyhouse.options import REPORT_YEAR
from tallyhouse.sources.tables import read_table


def order_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build a statement for each order, with the running balance and its running minimum."""
    return accounts.compute_running_balance(Books.in_folder(spark, folder))


def refund_source_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to its order's latest successful payment at or before it."""
    return accounts.match_refunds_to_payments(Books.in_folder(spark, folder))


def refund_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's refunds to its payments in FIFO order."""
    return accounts.refund_allocation(Books.in_folder(spark, folder))


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated charges for the same order and amount within ten minutes."""
    return accounts.double_charges(Books.in_folder(spark, folder))


def double_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated refunds for the same order and amount within a day."""
    return accounts.double_refunds(Books.in_folder(spark, folder))


def daily_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cash flow by transaction date with revenue booked by order date."""
    return cash.daily_cash_flow(Books.in_folder(spark, folder))


def receivables_ageing(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute outstanding balances at each month end, bucketed by order age."""
    return cash.receivables_ageing(Books.in_folder(spark, folder), year)


def orphan_payment_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most likely unpaid order for each payment with an unknown order id."""
    return matching.find_candidate_orders(Books.in_folder(spark, folder))


def orphan_payment_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments with an unknown order id to unpaid orders one-to-one."""
    return matching.assign_orphan_payments(Books.in_folder(spark, folder))


def split_payment_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of partial orphan payments that together settle underpaid orders."""
    return matching.match_split_settlements(Books.in_folder(spark, folder))


def suspense_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Run split payment matching with ``suspense_payments`` included, to find the arrears they settle.

    Arrears are entered manually, so sums are matched with a one-cent tolerance.
    """
    books = Books.in_folder(spark, folder)
    suspense_payments = read_table(spark, folder, "suspense_payments")
    return matching.match_split_settlements(
        books.pooled(PAYMENTS, suspense_payments),
        matching.SettlementLimits(cents_off=1),
    )

"""Run individual steps and rules on the raw tables in a folder to trace a result to its source.

Each query reads only the feeds that it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, ORDERS, PAYMENTS, Feed
from tallyhouse.operators import cleaning, rules, summaries, totals
from tallyhouse.operators.fences import global_fences_subquery
from tallyhouse.options import MIDSUMMER_OPTIONS, NIGHT_HOURS, RunOptions


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's timestamp string alongside its parsed value."""
    books = Books.in_folder(spark, folder)
    return _compare_raw_and_parsed(
        books, cleaning.parse_timestamps, lambda feed: feed.time_column
    )


def coerce_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's amount string alongside its parsed value."""
    books = Books.in_folder(spark, folder)
    return _compare_raw_and_parsed(
        books, cleaning.coerce_amounts, lambda feed: feed.amount_column
    )


def drop_duplicate_rows(
    spark: SparkSession, folder: str, feed: Feed = ORDERS
) -> DataFrame:
    """Deduplicate a feed after parsing, keeping rows with null keys."""
    return cleaning.parse_values(
        Books.in_folder(spark, folder).raw(feed), feed
    ).distinct()


def require_keys(spark: SparkSession, folder: str, feed: Feed = PAYMENTS) -> DataFrame:
    """Return a feed's parsed rows with non-null keys, including duplicates."""
    return Books.in_folder(spark, folder).parsed(feed)


def orders_from(
    spark: SparkSession, folder: str, date_from: str = MIDSUMMER_OPTIONS.date_from
) -> DataFrame:
    """Return the cleaned orders that pass the ``date_from`` filter."""
    orders_df = Books.in_folder(spark, folder).orders
    return cleaning.filter_by_date_range(
        orders_df, RunOptions(date_from=date_from).earliest, None
    )


def orders_to(
    spark: SparkSession, folder: str, date_to: str = MIDSUMMER_OPTIONS.date_to
) -> DataFrame:
    """Return the cleaned orders that pass the ``date_to`` filter."""
    orders_df = Books.in_folder(spark, folder).orders
    return cleaning.filter_by_date_range(
        orders_df, None, RunOptions(date_to=date_to).latest
    )


def successful_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned payments with a successful status."""
    return cleaning.filter_successful_payments(Books.in_folder(spark, folder).payments)


def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Left join cleaned orders to their payment totals, which are null if nothing was paid."""
    books = Books.in_folder(spark, folder)
    return totals.join_totals(books.orders, totals.payment_totals(books.payments))


def join_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Left join cleaned orders to their refund totals, which are null if nothing was refunded."""
    books = Books.in_folder(spark, folder)
    return totals.join_totals(books.orders, totals.refund_totals(books.refunds))


def payment_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows whose successful payment total differs from the order amount."""
    return totals.fill_missing_totals(join_payments(spark, folder)).filter(
        rules.payment_mismatch()
    )


def over_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows whose refunds exceed the order amount."""
    return totals.fill_missing_totals(join_refunds(spark, folder)).filter(
        rules.over_refund()
    )


def late_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows whose first refund was issued eight or more days after the order."""
    return join_refunds(spark, folder).filter(rules.late_refund())


def multigateway(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows that were paid through more than one gateway."""
    return join_payments(spark, folder).filter(rules.multigateway())


def outlier_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows whose amount lies outside the global IQR fences."""
    orders_df = Books.in_folder(spark, folder).orders
    return orders_df.filter(rules.outlier_amount(global_fences_subquery(orders_df)))


def invalid_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows with a non-positive amount or a negative payment or refund total."""
    return Books.in_folder(spark, folder).order_view().filter(rules.invalid_amount())


def offhours(
    spark: SparkSession, folder: str, time_range: str = NIGHT_HOURS
) -> DataFrame:
    """Return order rows placed within a daily time range."""
    orders_df = Books.in_folder(spark, folder).orders
    return orders_df.filter(
        rules.offhours(RunOptions(offhours=time_range).offhours_span)
    )


def weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows placed on a Saturday or Sunday."""
    return Books.in_folder(spark, folder).orders.filter(rules.weekend())


def flagged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows that violate at least one of the eight rules, with all their columns."""
    return rules.flagged_orders(Books.in_folder(spark, folder).checked_orders())


def flag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order rows that raise each flag, including undated orders."""
    return summaries.flag_totals(Books.in_folder(spark, folder).checked_orders())


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the counts of cleaned orders, payments and refunds."""
    books = Books.in_folder(spark, folder)
    combined_df = cleaning.union_by_name(
        *(cleaning.to_common_schema(books.cleaned(feed), feed) for feed in FEEDS)
    )
    kinds = (feed.kind for feed in FEEDS)
    return combined_df.agg(
        *(F.count_if(F.col("kind") == kind).alias(f"total_{kind}") for kind in kinds)
    )


def describe_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute column statistics for the daily report with all rules enabled, without saving it."""
    checked_df = Books.in_folder(spark, folder).checked_orders()
    return summaries.describe_daily(summaries.daily_report(checked_df))


def _compare_raw_and_parsed(
    books: Books,
    parse: Callable[[DataFrame, Feed], DataFrame],
    get_column_name: Callable[[Feed], str],
) -> DataFrame:
    def compare_feed(feed: Feed) -> DataFrame:
        raw_df = books.raw(feed).withColumn("text", F.col(get_column_name(feed)))
        return parse(raw_df, feed).select(
            F.lit(feed.kind).alias("kind"),
            F.col(feed.id_column).alias("record_id"),
            "text",
            F.col(get_column_name(feed)).alias("value"),
        )

    return cleaning.union_by_name(*map(compare_feed, FEEDS))

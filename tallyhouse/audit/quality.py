"""Data quality checks for silent data loss and double counting in exports, cleaning and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, ORDERS, PAYMENTS, REFUNDS, Feed
from tallyhouse.functions.clock import minutes_between
from tallyhouse.functions.money import TOTAL_TYPE, money_sum, ratio
from tallyhouse.functions.text import column_named, parse_amount, parse_time
from tallyhouse.operators.cleaning import (
    to_common_schema,
    has_keys,
    parse_values,
    union_by_name,
    filter_successful_payments,
)
from tallyhouse.operators.scans import previous, scan_groups
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import checkpoint


def unreadable_values(books: Books) -> DataFrame:
    """Summarize unparseable timestamps and amounts by pattern so they can be fixed upstream.

    The ``shape`` pattern replaces each run of digits with ``9`` and each run of letters with ``a``.
    All raw rows are included, even duplicates and rows with null keys.
    """

    def find_parse_failures(feed: Feed) -> DataFrame:
        parsers = {feed.time_column: parse_time, feed.amount_column: parse_amount}
        invalid_cols = (
            F.when(parse(F.col(col_name)).isNull(), F.col(col_name)).alias(col_name)
            for col_name, parse in parsers.items()
        )
        return (
            books.raw(feed)
            .select(*invalid_cols)
            .unpivot([], list(parsers), "column_name", "text")
        )

    failure_counts = (
        union_by_name(*map(find_parse_failures, FEEDS))
        .dropna()
        .groupBy("column_name", "text")
        .count()
    )
    pattern = F.regexp_replace(
        F.regexp_replace("text", "[0-9]+", "9"), "[A-Za-z]+", "a"
    )
    return failure_counts.groupBy("column_name", pattern.alias("shape")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.min("text").alias("example"),
    )


def conflicting_ids(books: Books) -> DataFrame:
    """Return ids that still have multiple rows after cleaning, and the columns that differ."""

    def find_conflicts(feed: Feed) -> DataFrame:
        duplicate_ids = (
            books.parsed(feed)
            .groupBy(feed.id_column)
            .count()
            .filter(F.col("count") > 1)
        )
        cleaned_df = books.narrowed_to(duplicate_ids.drop("count")).cleaned(feed)
        compare_cols = sorted(set(cleaned_df.columns) - {feed.id_column})
        differing_cols = F.concat_ws(
            ",", *(F.when(_has_multiple_values(c), c) for c in compare_cols)
        )
        amount_spread = F.max(feed.amount_column) - F.min(feed.amount_column)
        grouped = cleaned_df.groupBy(
            F.lit(feed.kind).alias("kind"), F.col(feed.id_column).alias("record_id")
        )
        return grouped.agg(
            F.count("*").alias("versions"),
            differing_cols.alias("differing_columns"),
            amount_spread.cast(TOTAL_TYPE).alias("amount_spread"),
        ).filter(F.col("versions") > 1)

    return union_by_name(
        *run_concurrently(books.raw(ORDERS).sparkSession, find_conflicts, FEEDS)
    )


def _has_multiple_values(col_name: str) -> Column:
    """Check if a group has multiple values, counting null as one, without a distinct aggregate."""
    col = column_named(col_name)
    return (F.min(col) != F.max(col)) | F.count(col).between(1, F.count("*") - 1)


def export_gaps(
    books: Books, interval_minutes: int = 15, min_expected_rows: int = 50
) -> DataFrame:
    """Find gaps between a feed's exports that are long enough to suggest missing data.

    A low-volume feed may skip many scheduled exports while a high-volume feed skips none, so gaps
    are measured in ``expected_rows``: the size of the skipped exports at the feed's average rate.
    """
    export_times = (
        books.raw(feed).select(F.lit(feed.kind).alias("kind"), "exported_at")
        for feed in FEEDS
    )
    exports = checkpoint(
        union_by_name(*export_times).groupBy("kind", "exported_at").count()
    )
    total_minutes = (
        minutes_between(F.min("exported_at"), F.max("exported_at")) + interval_minutes
    )
    # Safe to broadcast: one row per feed.
    rates = F.broadcast(
        exports.groupBy("kind").agg(ratio(F.sum("count"), total_minutes).alias("rate"))
    )

    gap_minutes = minutes_between("last.exported_at", "exported_at")
    lagged_exports = scan_groups(
        exports, ["kind"], ["exported_at"], {"last": previous("exported_at")}
    )
    gaps = lagged_exports.join(rates, "kind").select(
        "kind",
        F.col("last.exported_at").alias("silent_from"),
        F.col("exported_at").alias("silent_until"),
        ((gap_minutes - interval_minutes) * F.col("rate")).alias("expected_rows"),
    )
    return gaps.filter(F.col("expected_rows") >= min_expected_rows)


def orphan_transactions(books: Books) -> DataFrame:
    """Return payments and refunds that reports omit because they have no matching order."""
    orphans = books.orphans(PAYMENTS, REFUNDS)
    return union_by_name(
        to_common_schema(orphans.payments, PAYMENTS, "payment_status", "gateway"),
        to_common_schema(orphans.refunds, REFUNDS),
    )


def overstated_payments(books: Books) -> DataFrame:
    """Return order ids whose ``success_sum`` differs from their current successful payment total.

    The job sums every distinct successful row, so a re-exported payment is counted twice, and one
    that was later reversed or corrected is still counted as originally exported.
    """
    combined_payments = union_by_name(
        filter_successful_payments(books.payments).select(
            "order_id", F.col("paid_amount").alias("counted")
        ),
        filter_successful_payments(books.current(PAYMENTS)).select(
            "order_id", "paid_amount"
        ),
    )
    reported_sum = money_sum("counted")
    current_sum = money_sum("paid_amount")
    order_totals = combined_payments.groupBy("order_id").agg(
        reported_sum.alias("success_sum"),
        current_sum.alias("standing_sum"),
        (reported_sum - current_sum).alias("overstated"),
    )
    return order_totals.filter(F.col("overstated") != 0)


def control_totals(books: Books) -> DataFrame:
    """Reconcile raw export totals with the daily summary totals.

    For successful payments and for refunds: reported = raw - duplicate - keyless - orphan - undated
    + repeated, where repeated is the join fan-out from each additional dated row of an order.
    """
    order_counts = books.orders.groupBy("order_id").agg(
        F.count("order_datetime").alias("dated_rows")
    )
    return union_by_name(
        _reconcile_feed_totals(
            filter_successful_payments(books.raw(PAYMENTS)), PAYMENTS, order_counts
        ),
        _reconcile_feed_totals(books.raw(REFUNDS), REFUNDS, order_counts),
    )


def _reconcile_feed_totals(
    raw_df: DataFrame, feed: Feed, order_counts: DataFrame
) -> DataFrame:
    amount = F.col(feed.amount_column)
    dated_rows = F.col("dated_rows")
    grouped = parse_values(raw_df, feed).groupBy(*map(column_named, raw_df.columns))
    order_totals = (
        grouped.agg(F.count("*").alias("_copies"))
        .groupBy("order_id")
        .agg(
            money_sum(amount * F.col("_copies")).alias("raw"),
            money_sum(amount, ~has_keys(feed)).alias("keyless"),
            money_sum(amount, has_keys(feed)).alias("kept"),
        )
    )
    cleaned_sum = F.col("kept")
    return order_totals.join(order_counts, "order_id", "left").agg(
        F.lit(feed.kind).alias("kind"),
        money_sum("raw").alias("raw_sum"),
        money_sum(F.col("raw") - F.col("keyless") - cleaned_sum).alias("duplicate_sum"),
        money_sum("keyless").alias("keyless_sum"),
        money_sum(cleaned_sum, dated_rows.isNull()).alias("orphan_sum"),
        money_sum(cleaned_sum, dated_rows == 0).alias("undated_sum"),
        money_sum(cleaned_sum * (dated_rows - 1), dated_rows > 1).alias("repeated_sum"),
        money_sum(cleaned_sum * dated_rows).alias("reported_sum"),
    )

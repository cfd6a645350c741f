"""Deduplicate records that were exported more than once, keeping the latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, PAYMENTS, REFUNDS, Feed
from tallyhouse.functions.text import column_named

# Columns that rank a record's versions, in priority order. The highest is kept; nulls rank lowest.
_VERSION_SORT_COLUMNS = {
    ORDERS: ("exported_at", "order_datetime", "order_amount", "customer_id", "channel"),
    PAYMENTS: (
        "exported_at",
        "payment_status",
        "payment_datetime",
        "paid_amount",
        "order_id",
        "gateway",
    ),
    REFUNDS: ("exported_at", "refund_datetime", "refund_amount", "order_id"),
}


def get_ranking_columns(df: DataFrame, feed: Feed) -> list[str]:
    return [name for name in _VERSION_SORT_COLUMNS[feed] if name in df.columns]


def version_rank(df: DataFrame, feed: Feed) -> Column:
    """Build a struct of all non-id columns as a sort key that ranks newer versions higher."""
    ranking_cols = get_ranking_columns(df, feed)
    tiebreaker_cols = sorted(set(df.columns) - {*ranking_cols, feed.id_column})
    return F.struct(*map(column_named, (*ranking_cols, *tiebreaker_cols)))


def get_latest_versions(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently exported row for each id, with all its columns.

    Using ``max`` allows map-side aggregation, ignores duplicates, and gives the same result
    regardless of how the rows were split into batches.
    """
    latest_df = df.groupBy(feed.id_column).agg(
        F.max(version_rank(df, feed)).alias("_version")
    )
    return latest_df.select(feed.id_column, "_version.*").select(
        *map(column_named, df.columns)
    )

"""Standalone load stage: write cleaned tables and reconcile their row counts with the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.operators.cleaning import (
    drop_reason,
    has_keys,
    parse_values,
    union_by_name,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize


def load_clean_tables(
    spark: SparkSession, books: Books, output_folder: str
) -> DataFrame:
    """Write each feed to ``clean_<kind>.parquet`` and return its row count reconciliation.

    Rows with a missing key are quarantined in ``keyless_<kind>.parquet`` with a ``drop_reason``.
    Existing tables are overwritten, but only after all three inputs pass the required-column check.
    For each kind, raw rows = duplicate rows + keyless rows + clean rows.
    """
    for feed in FEEDS:
        feed.check(books.raw(feed))
    return union_by_name(
        *run_concurrently(
            spark, lambda feed: _load_feed(books, feed, output_folder), FEEDS
        )
    )


def _load_feed(books: Books, feed: Feed, output_folder: str) -> DataFrame:
    def write_table(df: DataFrame, prefix: str) -> DataFrame:
        return materialize(
            df, f"{output_folder}/{prefix}_{feed.kind}.parquet", replace=True
        )

    raw_df = books.raw(feed)
    clean_df = write_table(books.cleaned(feed), "clean")
    rejected_df = parse_values(raw_df, feed).filter(~has_keys(feed)).distinct()
    keyless_df = write_table(
        rejected_df.withColumn("drop_reason", drop_reason(feed)), "keyless"
    )
    raw_count, keyless_count = (
        df.agg(F.count("*")).scalar() for df in (raw_df, keyless_df)
    )
    clean_stats_df = clean_df.agg(
        F.count("*").alias("clean_rows"),
        F.count_if(F.col(feed.time_column).isNull()).alias("null_times"),
        F.count_if(F.col(feed.amount_column).isNull()).alias("null_amounts"),
    )
    return clean_stats_df.select(
        F.lit(feed.kind).alias("kind"),
        raw_count.alias("raw_rows"),
        (raw_count - keyless_count - F.col("clean_rows")).alias("duplicate_rows"),
        keyless_count.alias("keyless_rows"),
        "*",
    )

"""A shop's orders, payments and refunds: the input to every job and report."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, PAYMENTS, REFUNDS, Feed
from tallyhouse.functions.clock import in_period
from tallyhouse.functions.text import id_to_string
from tallyhouse.operators import cleaning
from tallyhouse.operators.fences import global_fences_subquery
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.operators.rules import apply_rules
from tallyhouse.operators.totals import order_view
from tallyhouse.operators.versions import get_latest_versions, get_ranking_columns
from tallyhouse.options import ALL_RULES_OPTIONS, RunOptions
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import stage


class Books:
    """The three raw feeds and the standard views derived from them.

    Views are lazy DataFrames and no rows are cached. Each feed is loaded on first access, so a
    payments-only report does not require the orders feed.
    """

    def __init__(self, feed_reader: Callable[[Feed], DataFrame]) -> None:
        self._open_feed = cache(feed_reader)
        self._busy_keys = cache(
            lambda feed, col_name: find_hot_keys(self.raw(feed), col_name)
        )

    @classmethod
    def of(cls, orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> Books:
        """Create Books from raw DataFrames. If any ``order_id`` is a string, cast all to string."""
        raw_dfs = {ORDERS: orders, PAYMENTS: payments, REFUNDS: refunds}
        for feed, df in raw_dfs.items():
            feed.check(df)
        if any(("order_id", "string") in df.dtypes for df in raw_dfs.values()):
            for feed, df in raw_dfs.items():
                order_id_str = id_to_string(
                    F.col("order_id"), dict(df.dtypes)["order_id"]
                )
                raw_dfs[feed] = df.withColumn("order_id", order_id_str)
        return cls(raw_dfs.get)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Books:
        """Create Books from Parquet tables ``raw_orders``, ``raw_payments`` and ``raw_refunds``."""
        return cls(lambda feed: read_table(spark, data_dir, feed.table))

    def exported(self, since: date | None = None, before: date | None = None) -> Books:
        """Return the batch of rows whose ``exported_at`` is in ``[since, before)``."""
        return Books(
            lambda feed: self.raw(feed).filter(in_period("exported_at", since, before))
        )

    def deliveries(self, cutoffs: Sequence[date]) -> list[Books]:
        """Split all rows into consecutive batches at the given export times."""
        return [
            self.exported(since, before)
            for since, before in pairwise([None, *cutoffs, None])
        ]

    def pooled(self, feed: Feed, extra_df: DataFrame) -> Books:
        """Return new Books with the raw rows of ``extra_df`` appended to one feed."""
        combined_df = cleaning.union_by_name(self.raw(feed), extra_df)
        return Books(
            lambda requested: combined_df if requested is feed else self.raw(requested)
        )

    def narrowed_to(self, ids: DataFrame) -> Books:
        """Filter the raw feeds by ``ids`` so that only matching rows are parsed and cleaned.

        ``ids`` is a single column of distinct values, such as ``order_id``. It is materialized
        eagerly so that Spark knows its actual size and broadcasts it only if it is small.
        """
        (join_key,) = ids.columns
        staged_ids = stage(ids, "ids")

        def filter_feed(feed: Feed) -> DataFrame:
            return lookup_join(
                self.raw(feed),
                staged_ids,
                join_key,
                "left_semi",
                self.busy(feed, join_key),
            )

        return Books(filter_feed)

    def raw(self, feed: Feed) -> DataFrame:
        return self._open_feed(feed)

    def parsed(self, feed: Feed) -> DataFrame:
        """Return typed rows with non-null keys, without deduplicating.

        Use this to save a shuffle when duplicates cannot affect the result (e.g. max or distinct).
        """
        return cleaning.drop_null_keys(
            cleaning.parse_values(self.raw(feed), feed), feed
        )

    def cleaned(self, feed: Feed) -> DataFrame:
        return cleaning.clean(self.raw(feed), feed)

    def current(self, feed: Feed) -> DataFrame:
        """Return the latest exported version of each id, without notes or other extra columns.

        Extra columns only break ties between otherwise identical rows, so they are pruned before
        the shuffle.
        """
        df = self.parsed(feed)
        return get_latest_versions(
            df.select(feed.id_column, *get_ranking_columns(df, feed)), feed
        )

    def busy(self, feed: Feed, col_name: str) -> Counter:
        """Return a raw column's hot keys, for salting skewed joins. Scans the column only once."""
        return self._busy_keys(feed, col_name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.cleaned(ORDERS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.cleaned(PAYMENTS)

    @cached_property
    def refunds(self) -> DataFrame:
        return self.cleaned(REFUNDS)

    def order_ids(self, *feeds: Feed) -> DataFrame:
        """Return the distinct order ids referenced by the cleaned rows of the given feeds."""
        return cleaning.union_by_name(
            *(self.parsed(feed).select("order_id") for feed in feeds)
        ).distinct()

    def orphans(self, *feeds: Feed) -> Books:
        """Return the rows of the given feeds that have no matching order."""
        referenced_ids = self.order_ids(*feeds)
        known_ids = self.order_ids(ORDERS)
        return self.narrowed_to(referenced_ids.join(known_ids, "order_id", "left_anti"))

    def refunded(self) -> Books:
        """Filter the feeds to order ids with at least one refund."""
        return self.narrowed_to(self.order_ids(REFUNDS))

    def order_view(self) -> DataFrame:
        """Return every cleaned order row with its payment and refund totals."""
        return order_view(self.orders, self.payments, self.refunds)

    def checked_orders(self, options: RunOptions = ALL_RULES_OPTIONS) -> DataFrame:
        """Return the order view for the configured date range, with the eight flag columns.

        Outlier fences are computed after the date filter is applied.
        """
        orders = cleaning.filter_by_date_range(
            self.orders, options.earliest, options.latest
        )
        fences = global_fences_subquery(orders, options.thresholds.fence_width)
        return apply_rules(
            order_view(orders, self.payments, self.refunds), fences, options
        )

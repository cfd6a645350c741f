"""Restate published figures and track flag changes caused by late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS
from tallyhouse.functions.clock import day_of
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.operators.rules import FLAGS
from tallyhouse.operators.summaries import SUMMARY_SCHEMA, daily_summary
from tallyhouse.operators.totals import order_view
from tallyhouse.storage.tables import KeyedTable


class PublishedSummary:
    """A persisted daily summary whose published rows change only through explicit restatement."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._days = KeyedTable(
            spark, folder, f"{SUMMARY_SCHEMA}, restated BOOLEAN", ["date"]
        )

    def publish(self, books: Books) -> None:
        """Insert summary rows for the dates in ``books`` that are not yet published."""
        new_days = daily_summary(books.order_view()).join(
            self.read(), "date", "left_anti"
        )
        self._days.upsert(
            self._days.next_commit(), new_days.withColumn("restated", F.lit(False))
        )

    def restate(self, books: Books, start_date: date, end_date: date) -> None:
        """Recompute an inclusive range of order dates, using payments and refunds from any date.

        Existing files are not modified, and only dates whose figures change are written.
        """
        in_range = day_of("order_datetime").between(start_date, end_date)
        order_ids = books.parsed(ORDERS).filter(in_range).select("order_id").distinct()
        affected = books.narrowed_to(order_ids)
        view = order_view(
            books.orders.filter(in_range), affected.payments, affected.refunds
        )
        self._days.replace(
            self._days.next_commit(),
            old=self.read().filter(F.col("date").between(start_date, end_date)),
            new=daily_summary(view).withColumn("restated", F.lit(True)),
        )

    def read(self) -> DataFrame:
        return self._days.read()


def diff_flags(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the flags ``raised`` or ``cleared`` between two views, for orders in ``earlier``.

    A flag is set for an order id if it is set on any of that order's rows.
    """
    runs = union_by_name(
        earlier.select("order_id", *FLAGS, F.lit(False).alias("is_later")),
        later.select("order_id", *FLAGS, F.lit(True).alias("is_later")),
    )
    is_later = F.col("is_later")
    changes = []
    for flag in FLAGS:
        was_set = F.bool_or(F.col(flag) & ~is_later)
        is_set = F.bool_or(F.col(flag) & is_later)
        changes.append(
            F.when(is_set > was_set, "raised")
            .when(is_set < was_set, "cleared")
            .alias(flag)
        )
    orders = runs.groupBy("order_id").agg(
        F.bool_or(~is_later).alias("was_reported"), *changes
    )
    unpivoted = orders.filter("was_reported").unpivot(
        "order_id", list(FLAGS), "flag", "change"
    )
    return unpivoted.dropna(subset="change")

"""Read the three feeds as typed streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.operators.cleaning import add_row_key, parse_values, drop_null_keys
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import SharedPath


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives Parquet exports under ``orders``, ``payments`` and ``refunds``.

    Exports may arrive out of order, more than once and arbitrarily late.
    """

    spark: SparkSession
    path: str

    def folder(self, feed: Feed) -> str:
        return f"{self.path}/{feed.kind}"

    def receive(self, delivery: Books, feeds: Sequence[Feed] = FEEDS) -> None:
        """Append a delivery's raw rows to the landing zone as new files."""

        def write_feed(feed: Feed) -> None:
            delivery.raw(feed).write.parquet(self.folder(feed), "append")

        run_concurrently(self.spark, write_feed, feeds)

    def parsed(self, feed: Feed) -> DataFrame:
        """Stream typed rows with a ``row_key`` hash, including duplicates and null-key rows."""
        SharedPath(self.spark, self.folder(feed)).make_folder()
        raw_df = self.spark.readStream.schema(feed.export_schema).parquet(
            self.folder(feed)
        )
        return add_row_key(parse_values(raw_df, feed), feed)

    def keyed(self, feed: Feed, *columns: str) -> DataFrame:
        """Stream rows with non-null keys, selecting ``columns`` and the deduplication columns."""
        return drop_null_keys(self.parsed(feed), feed).select(
            "row_key", *columns, "exported_at"
        )

"""Base classes for streaming jobs, with a job directory, checkpointing and exactly-once results.

State is kept in tables because bounding Spark's state store requires a watermark, which drops late
rows. Instead, each batch reads only the parts of a table that it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.incremental.intake import IngestionJournal
from tallyhouse.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from tallyhouse.storage.scratch import held
from tallyhouse.streaming.arrivals import LandingZone


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    It can be stopped at any time and restarted on the same directory with no loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query, for example with ``processingTime="1 minute"``."""
        writer = self._stream.writeStream.foreachBatch(self._take)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        shuffle_conf = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))}
        with temporary_settings(self.spark, shuffle_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @cached_property
    def _stream(self) -> DataFrame:
        return self._arriving()

    @abstractmethod
    def _arriving(self) -> DataFrame:
        """Build the job's input stream."""

    @abstractmethod
    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to each table under ``batch_id``, so retries are idempotent."""


class FeedJob(StreamJob):
    """A streaming job that processes each distinct row of a landing zone's ``feeds`` once."""

    feeds: tuple[Feed, ...] = FEEDS

    def __init__(self, landing_zone: LandingZone, folder: str) -> None:
        super().__init__(landing_zone.spark, folder)
        self.landing = landing_zone

    def replay(self, deliveries: Iterable[Books]) -> DataFrame:
        """Replay archived deliveries in order, running the query to completion after each one."""
        for delivery in deliveries:
            self.landing.receive(delivery, self.feeds)
            self.catch_up()
        return self.result()

    @cached_property
    def _seen(self) -> IngestionJournal:
        schema = ", ".join(" ".join(column) for column in self._stream.dtypes)
        return IngestionJournal(self.spark, f"{self.folder}/rows", schema, ["row_key"])

    def _all_rows(self) -> DataFrame:
        return self._seen.read().drop("row_key", "day_no")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch: Spark does not prune its columns, so each use would reparse and rehash.
        with held(batch_df.distinct()) as distinct_df:
            self._seen.record(batch_id, distinct_df, distinct_df)
        self._apply(batch_id, self._seen.read_commit(batch_id))

    def _apply(self, batch_id: int, new_df: DataFrame) -> None:
        """Update downstream tables with ``new_df``, the rows first seen in batch ``batch_id``."""

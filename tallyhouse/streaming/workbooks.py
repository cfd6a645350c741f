"""Streaming ingestion of uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, ORDERS, Feed
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import fingerprint
from tallyhouse.incremental.intake import IngestionJournal
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import as_uploads
from tallyhouse.sources.uploads import (
    ParsedUploads,
    rejection_reason,
    select_typed_columns,
)
from tallyhouse.storage.files import SharedPath
from tallyhouse.storage.tables import AppendOnlyTable
from tallyhouse.streaming.jobs import StreamJob

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_ROW_SCHEMA = (
    "record_id STRING, order_id STRING, customer_id STRING, event_time TIMESTAMP_NTZ, "
    "amount DECIMAL(18,4), payment_status STRING, gateway STRING, remark STRING"
)
_SCAN_SCHEMA = (
    f"file_path STRING, kind STRING, part STRING, reason STRING, {_ROW_SCHEMA}"
)


def watch_workbooks(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream ``.xlsx`` files from the ``orders``, ``payments`` and ``refunds`` subfolders."""

    def read_feed_stream(feed: Feed) -> DataFrame:
        folder = f"{inbox}/{feed.kind}"
        SharedPath(spark, folder).make_folder()
        files = spark.readStream.load(
            folder, "binaryFile", _FILE_SCHEMA, pathGlobFilter="*.xlsx"
        )
        return as_uploads(files, feed)

    return union_by_name(*map(read_feed_stream, FEEDS))


class WorkbookIngestion(StreamJob):
    """Append cleaned rows from new workbooks to one table per feed, skipping rows already stored.

    ``uploads`` is a stream of ``file_path``, ``kind`` and ``content``; see ``watch_workbooks``.
    """

    def __init__(self, uploads: DataFrame, folder: str) -> None:
        super().__init__(uploads.sparkSession, folder)
        self._uploads = uploads
        self._scans = AppendOnlyTable(self.spark, f"{folder}/scans", _SCAN_SCHEMA)
        table_schema = f"row_key BINARY, {_ROW_SCHEMA}"
        self._tables = {
            feed: IngestionJournal(
                self.spark,
                f"{folder}/{feed.kind}",
                table_schema,
                ["row_key"],
                time="event_time",
            )
            for feed in FEEDS
        }

    def table(self, feed: Feed) -> DataFrame:
        return self._tables[feed].read().drop("row_key", "day_no")

    def rejected_files(self) -> DataFrame:
        return (
            self._scans.read()
            .dropna(subset="reason")
            .select("file_path", "kind", "reason")
        )

    def result(self) -> DataFrame:
        """Return file counts, row counts, total amount and latest event time for each feed."""
        scans = self._scans.read().select("kind", "part", "reason")
        stored_tables = (
            self.table(feed).withColumns(
                {"kind": F.lit(feed.kind), "part": F.lit("stored")}
            )
            for feed in FEEDS
        )
        part = F.col("part")
        return (
            union_by_name(scans, *stored_tables)
            .groupBy("kind")
            .agg(
                F.count_if((part == "file") & F.col("reason").isNull()).alias(
                    "accepted_files"
                ),
                F.count("reason").alias("rejected_files"),
                F.count_if(part == "row").alias("scanned_rows"),
                F.count_if(part == "stored").alias("stored_rows"),
                money_sum("amount").alias("amount_sum"),
                F.max("event_time").alias("last_event_time"),
            )
        )

    def _arriving(self) -> DataFrame:
        records = ParsedUploads.of_workbooks(self._uploads).records
        reason = rejection_reason().alias("reason")
        return select_typed_columns(records, "file_path", "kind", "part", reason)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scans.append(batch_id, batch_df)
        scanned = self._scans.read_commit(batch_id)

        def ingest_feed(feed: Feed) -> None:
            table = self._tables[feed]
            columns = table.schema.names[1:-1]
            id_columns = ["order_id"] if feed is ORDERS else ["order_id", "record_id"]
            rows = (
                scanned.filter(F.col("kind") == feed.kind)
                .select(*columns)
                .dropna(subset=id_columns)
            )
            table.record(
                batch_id,
                rows.distinct().withColumn("row_key", fingerprint(columns)),
                rows,
            )

        run_concurrently(self.spark, ingest_feed, FEEDS)

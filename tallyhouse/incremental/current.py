"""A persisted table with the latest version of each order or payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.operators.cleaning import parse_values, drop_null_keys, union_by_name
from tallyhouse.operators.versions import version_rank
from tallyhouse.storage.tables import KeyedTable


class LatestRecordsTable:
    """The most recently exported record for each id in a feed. Updates replace the entire row."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        self._feed = feed
        self._table = KeyedTable(spark, folder, feed.clean_schema, [feed.id_column])

    def merge(self, batch: DataFrame) -> None:
        """Upsert the rows in ``batch`` that are new or supersede their stored version."""
        id_column = self._feed.id_column
        incoming = drop_null_keys(parse_values(batch, self._feed), self._feed)
        stored = self._table.lookup(incoming.select(id_column).distinct())
        candidates = union_by_name(
            stored.withColumn("is_stored", F.lit(True)),
            incoming.withColumn("is_stored", F.lit(False)),
        )
        # Prefer the stored row on ties, so that replaying a batch writes nothing.
        rank = F.struct(version_rank(stored, self._feed).alias("version"), "is_stored")
        latest = candidates.groupBy(id_column).agg(F.max(rank).alias("winner"))
        changes = latest.filter(~F.col("winner.is_stored")).select(
            id_column, "winner.version.*"
        )
        self._table.upsert(self._table.next_commit(), changes)

    def read(self) -> DataFrame:
        return self._table.read()

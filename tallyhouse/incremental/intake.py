"""Idempotent ingestion: each row is stored once, even if it is replayed or arrives late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clock import day_of
from tallyhouse.storage.tables import AppendOnlyTable, any_of, covering_ranges


class IngestionJournal(AppendOnlyTable):
    """An append-only journal deduplicated on ``key_columns``.

    Duplicates share the same value in the ``time`` column, so a batch is compared only with
    stored rows from the dates it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_columns: Sequence[str],
        time: str = "exported_at",
    ) -> None:
        # Spark uses Parquet statistics to skip data for numeric columns, but not for TIMESTAMP_NTZ.
        super().__init__(spark, path, f"{schema}, day_no INT", ["day_no"])
        self._identity = key_columns
        self._day_no = F.unix_date(day_of(time)).alias("day_no")

    def record(self, commit_id: int, df: DataFrame, batch: DataFrame) -> None:
        """Append the rows not yet stored. ``df`` must be distinct and derived from ``batch``."""
        if self.next_commit():
            day = F.col("day_no")
            ranges = covering_ranges(batch.select(self._day_no), few=True)
            stored = self.read().filter(
                day.isNull() | any_of(day.between(*bounds) for bounds in ranges)
            )
            join_condition = [
                df[name].eqNullSafe(stored[name]) for name in self._identity
            ]
            df = df.join(stored, join_condition, "left_anti")
        self.append(commit_id, df.select("*", self._day_no))

"""Parquet tables with one numbered commit per delivery or micro-batch.

A commit writes a new segment directory and then a manifest listing all active segments, so an
interrupted commit leaves the previous snapshot readable. Commits are idempotent, and data files are
never modified or deleted. A table supports only one writer at a time.

Whenever ``MERGED_AT_ONCE`` segments of one generation accumulate, they are compacted into a single
sorted segment of the next generation. The number of segments per read and the write amplification
both grow logarithmically with the number of commits.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.files import SharedPath

MERGED_AT_ONCE = 8
# Up to this many commits, a full scan is cheaper than computing ranges for data skipping.
YOUNG_TABLE_COMMITS = 4
# Parquet skips whole pages, so a single-key lookup reads about this many rows per segment.
_PAGE_ROWS = 2000
_MANIFESTS_PER_FOLDER = 1000


class _Segment(NamedTuple):
    """A data directory holding the rows of commits ``first`` through ``last``, inclusive."""

    first: int
    last: int
    generation: int
    folder: str


class AppendOnlyTable:
    """An append-only table whose files are sorted by ``order`` to enable data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._path = path
        self._manifests = SharedPath(spark, f"{path}/_commits")
        self._order = [*order, "_commit"]
        self._stored_schema = StructType.fromDDL(f"{schema}, _commit BIGINT")
        self.schema = self._stored_schema[:-1]

    def next_commit(self) -> int:
        """Return the last completed commit number plus one, or 0 for a new table."""
        return max((segment.last for segment in self._segments()), default=-1) + 1

    def append(self, number: int, df: DataFrame) -> bool:
        """Append ``df`` as commit ``number``. Return False without writing if already committed."""
        segments = self._segments()
        if segments and number <= segments[-1].last:
            return False
        while len(tail := segments[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE:
            if tail[0].generation != tail[-1].generation:
                break
            compacted_df = self._folded(self._scan(tail)).repartitionByRange(
                *self._order
            )
            segment = _Segment(
                tail[0].first,
                tail[-1].last,
                tail[0].generation + 1,
                self._write(compacted_df),
            )
            segments[-MERGED_AT_ONCE:] = [segment]
        segment_dir = self._write(df.withColumn("_commit", F.lit(number)))
        manifest = (
            self._manifests
            / f"{number // _MANIFESTS_PER_FOLDER:09d}"
            / f"{number:012d}"
        )
        manifest.write_text(
            json.dumps([*segments, _Segment(number, number, 0, segment_dir)])
        )
        return True

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Return the rows of the commits in the half-open range ``[since, before)``."""
        return self._with_commits(since, before).drop("_commit")

    def read_commit(self, number: int) -> DataFrame:
        return self.read(since=number, before=number + 1)

    def lookup(self, ids: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``ids``, a single BIGINT column of distinct values.

        If ``before`` is given, exclude that commit and all later ones.
        """
        return self._versions(ids, before).drop("_commit")

    def _versions(
        self, ids: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        df = self._with_commits(before=before)
        return df if ids is None else _filter_by_ids(df, ids, self._segments())

    def _with_commits(self, since: int = 0, before: int | None = None) -> DataFrame:
        segments = [s for s in self._segments() if s.last >= since]
        if before is None:
            return self._scan(segments).filter(
                F.col("_commit") >= since if since else F.lit(True)
            )
        df = self._scan([s for s in segments if s.first < before])
        return df.filter(F.col("_commit").between(since, before - 1))

    def _folded(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting segments."""
        return df

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
            return self._spark.createDataFrame([], self._stored_schema).limit(0)
        segment_paths = (f"{self._path}/{segment.folder}" for segment in segments)
        return self._spark.read.schema(self._stored_schema).parquet(*segment_paths)

    def _write(self, df: DataFrame) -> str:
        segment_dir = uuid.uuid4().hex
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in self._stored_schema
        )
        writer = df.select(*typed_columns).sortWithinPartitions(*self._order).write
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(f"{self._path}/{segment_dir}", compression="zstd")
        return segment_dir

    def _segments(self) -> list[_Segment]:
        """Return the segments in the latest manifest, ignoring partially written manifests."""
        for subdir in reversed(self._manifests.child_names()):
            for name in reversed((self._manifests / subdir).child_names()):
                with suppress(json.JSONDecodeError):
                    manifest_json = (self._manifests / subdir / name).read_text()
                    return [_Segment(*entry) for entry in json.loads(manifest_json)]
        return []


class AggregateTable(AppendOnlyTable):
    """A table of sums per key. Commits append deltas, which are summed during compaction."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema, key)
        self._key = list(key)

    def summed(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Sum the value columns by key, where ``df`` is any subset of this table's rows."""
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self._key
        )
        return df.groupBy(*self._key).agg(*sums, *extra_aggs)

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.summed(df, F.max("_commit").alias("_commit"))


class _ChangeLog(AppendOnlyTable):
    """A log of row versions. Compaction keeps only the latest version of each key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, _removed BOOLEAN", key)
        self._key = list(key)

    def newest(self, ids: DataFrame | None, where: Column | None) -> DataFrame:
        segments = self._segments()
        versions_df = self._scan(segments)
        if where is not None:
            versions_df = versions_df.filter(where)
        if ids is not None:
            versions_df = _filter_by_ids(versions_df, ids, segments)
        # Keys are unique within a segment, so a single segment needs no deduplication.
        return self._folded(versions_df) if len(segments) > 1 else versions_df

    def _folded(self, df: DataFrame) -> DataFrame:
        payload = F.struct(*(name for name in df.columns if name not in self._key))
        latest_df = df.groupBy(*self._key).agg(
            F.max_by(payload, "_commit").alias("newest")
        )
        return latest_df.select(*self._key, "newest.*")


class KeyedTable:
    """A merge-on-read table with one row per key. Commit cost scales with the rows changed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._changes = _ChangeLog(spark, path, schema, key)
        self._columns = self._changes.schema.names[:-1]
        self.key = list(key)

    def next_commit(self) -> int:
        return self._changes.next_commit()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, which later commits do not affect."""
        return self.lookup()

    def lookup(
        self, ids: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the rows matching ``ids``, a single BIGINT key column of distinct values.

        ``where`` is pushed down to the scan, before versions are deduplicated. If it matches one
        version of a row, it must match all later versions.
        """
        return (
            self._changes.newest(ids, where)
            .filter(~F.col("_removed"))
            .select(*self._columns)
        )

    def changed_keys(self, since: int) -> DataFrame:
        """Return the keys written in commit ``since`` or later, one row per key and commit."""
        return self._changes.read(since).select(*self.key)

    def upsert(self, number: int, df: DataFrame) -> bool:
        """Upsert ``df`` by key as commit ``number``."""
        return self._changes.append(number, df.withColumn("_removed", F.lit(False)))

    def replace(self, number: int, old: DataFrame, new: DataFrame) -> bool:
        """Replace the stored rows ``old`` with ``new`` as commit ``number``.

        Keys present only in ``old`` are deleted, and unchanged rows are not written.
        """
        payload = F.struct(*(name for name in self._columns if name not in self.key))
        combined_df = old.select(*self.key, payload.alias("old")).unionByName(
            new.select(*self.key, payload.alias("new")), allowMissingColumns=True
        )
        paired_df = combined_df.groupBy(*self.key).agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
        )
        # Tombstones keep the old values, so any filter matching a row also matches its tombstone.
        changes_df = paired_df.filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        ).withColumns(
            {"row": F.coalesce("new", "old"), "_removed": F.col("new").isNull()}
        )
        return self._changes.append(
            number, changes_df.select(*self.key, "row.*", "_removed")
        )


def covering_ranges(df: DataFrame, few: bool = False) -> list[tuple[int, int]]:
    """Return up to 65 inclusive ranges covering a single integer column, for Parquet data skipping.

    IDs and timestamps increase, and a batch references mostly recent values plus a few old ones.
    The ranges are therefore narrow near the maximum and wider further from it, so most of a long
    history is skipped.

    Finding the maximum takes an extra scan. Set ``few`` to avoid it when the column is known to
    have low cardinality regardless of row count, such as a day column.
    """
    if few:
        values = sorted(value for (value,) in df.dropna().distinct().collect())
        by_bucket = groupby(values, lambda value: (values[-1] - value + 1).bit_length())
        buckets = (list(bucket) for _, bucket in by_bucket)
        return [(bucket[0], bucket[-1]) for bucket in buckets]
    col = F.col(df.columns[0])
    distance = df.agg(F.max(col)).scalar().cast("double") - col
    bucketed_df = df.dropna().withColumn("band", F.floor(F.log2(distance + 1)))
    return [
        row[1:]
        for row in bucketed_df.groupBy("band").agg(F.min(col), F.max(col)).collect()
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _filter_by_ids(
    df: DataFrame, ids: DataFrame, segments: Sequence[_Segment]
) -> DataFrame:
    if segments and segments[-1].last >= YOUNG_TABLE_COMMITS:
        id_column = F.col(ids.columns[0])
        df = df.filter(
            any_of(id_column.between(*bounds) for bounds in covering_ranges(ids))
        )
    return lookup_join(df, ids, ids.columns, "left_semi")

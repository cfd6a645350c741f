"""The flagged order view, materialized and refreshed incrementally after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, ORDERS, PAYMENTS, REFUNDS, Feed
from tallyhouse.functions.money import FENCE_TYPE
from tallyhouse.functions.text import fingerprint
from tallyhouse.incremental.amounts import AmountIndex
from tallyhouse.incremental.intake import IngestionJournal
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import (
    union_by_name,
    filter_successful_payments,
    filter_by_date_range,
)
from tallyhouse.operators.fences import fence_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.totals import (
    TOTALS_SCHEMA,
    rollup_measures,
    compute_order_totals,
    with_totals,
)
from tallyhouse.options import ALL_RULES_OPTIONS, RunOptions
from tallyhouse.session import run_concurrently
from tallyhouse.storage.tables import AppendOnlyTable, KeyedTable

_FLAGS_SCHEMA = ", ".join(f"{flag} BOOLEAN" for flag in rules.FLAGS)
_VIEW_SCHEMA = f"{ORDERS.clean_schema}, {TOTALS_SCHEMA}, weekday INT, {_FLAGS_SCHEMA}"
_FENCES_SCHEMA = f"lower_fence {FENCE_TYPE}, upper_fence {FENCE_TYPE}"


class _OrderVersions(AppendOnlyTable):
    """Versioned order rows. Each commit supersedes all earlier rows with the same order ids."""

    def newest(self) -> DataFrame:
        return self._folded(self._versions()).drop("_commit")

    def _folded(self, df: DataFrame) -> DataFrame:
        latest = df.groupBy("order_id").agg(F.max("_commit").alias("_commit"))
        return lookup_join(df, latest, ["order_id", "_commit"], "left_semi")


class IncrementalView:
    """A materialized view that matches a full recompute over all ingested data after each batch.

    A batch rewrites only orders with new rows, payments or refunds, and those whose outlier status
    changed with the fences. Totals and amount counts are updated incrementally, without rereading
    old exports. Each table processes everything recorded since its own last commit, so a merge can
    safely be interrupted between table writes. Always use the same options for a given folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: RunOptions = ALL_RULES_OPTIONS
    ) -> None:
        self._spark = spark
        self._options = options
        self._rows = {
            feed: IngestionJournal(
                spark,
                f"{folder}/{feed.kind}",
                f"{feed.clean_schema}, rest_key BINARY",
                [*StructType.fromDDL(feed.clean_schema).names, "rest_key"],
            )
            for feed in FEEDS
        }
        self._amounts = AmountIndex(spark, f"{folder}/amounts")
        self._fences = AppendOnlyTable(spark, f"{folder}/fences", _FENCES_SCHEMA)
        self._totals = KeyedTable(
            spark, f"{folder}/totals", f"order_id BIGINT, {TOTALS_SCHEMA}", ["order_id"]
        )
        self._view = _OrderVersions(spark, f"{folder}/view", _VIEW_SCHEMA, ["order_id"])

    def merge(self, batch: Books) -> None:
        """Merge a batch idempotently, ignoring rows that were already ingested."""
        commit_id = self._deliveries()

        def ingest_feed(feed: Feed) -> None:
            df = batch.cleaned(feed)
            if feed is ORDERS:
                df = filter_by_date_range(
                    df, self._options.earliest, self._options.latest
                )
            self._rows[feed].record(
                commit_id, _to_storage_schema(df, feed), batch.raw(feed)
            )

        run_concurrently(self._spark, ingest_feed, FEEDS)
        self.resume()

    def resume(self) -> None:
        """Apply pending journal rows to the view, completing any interrupted merge."""
        pending = (
            journal.read(since=self._view.next_commit())
            for journal in self._rows.values()
        )
        if union_by_name(*(df.select("order_id") for df in pending)).isEmpty():
            return
        commit_id = self._deliveries() - 1
        steps = (self._add_to_totals, self._move_fences)
        run_concurrently(self._spark, lambda step: step(commit_id), steps)
        self._refresh_view(commit_id)

    def read(self) -> DataFrame:
        return self._view.newest()

    def _deliveries(self) -> int:
        return max(journal.next_commit() for journal in self._rows.values())

    def _add_to_totals(self, commit_id: int) -> None:
        since = self._totals.next_commit()
        payments, refunds = (
            self._rows[feed].read(since) for feed in (PAYMENTS, REFUNDS)
        )
        deltas = compute_order_totals(filter_successful_payments(payments), refunds)
        stored = self._totals.lookup(deltas.select("order_id"))
        merged = (
            union_by_name(stored, deltas).groupBy("order_id").agg(*rollup_measures())
        )
        self._totals.upsert(commit_id, merged)

    def _move_fences(self, commit_id: int) -> None:
        self._amounts.catch_up(commit_id, self._rows[ORDERS])
        fences = fence_literal(
            self._amounts.fences(self._options.thresholds.fence_width)
        )
        one_row = self._spark.range(0, 1, numPartitions=1)
        self._fences.append(
            commit_id, one_row.select(fences.alias("fences")).select("fences.*")
        )

    def _refresh_view(self, commit_id: int) -> None:
        since = self._view.next_commit()
        old_fences, new_fences = (
            self._fences.read_commit(n).dropna().first() for n in (since - 1, commit_id)
        )
        new_orders = self._rows[ORDERS].read(since)
        changed_ids = union_by_name(
            new_orders.select("order_id"), self._totals.changed_keys(since)
        )
        if old_fences:
            changed_ids = union_by_name(
                changed_ids, self._amounts.passed_by(old_fences, new_fences)
            )
        affected_ids = changed_ids.distinct()
        # Unlike the view, the journal stores each row once, so there are no versions to resolve.
        existing_orders = self._rows[ORDERS].lookup(affected_ids, before=since)
        # The initial load covers every order, so the totals need no key filter.
        totals = self._totals.lookup(affected_ids if since else None)
        view = with_totals(
            union_by_name(existing_orders, new_orders).drop("rest_key", "day_no"),
            totals,
        )
        self._view.append(
            commit_id, rules.apply_rules(view, fence_literal(new_fences), self._options)
        )


def _to_storage_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast to the feed's schema and add ``rest_key``, a hash of any dropped or converted columns.

    The schema columns and the hash form the deduplication key. Hashes do not compress, so
    ``rest_key`` is null when no column is dropped or converted.
    """
    schema = StructType.fromDDL(feed.clean_schema)
    expected_dtypes = {(field.name, field.dataType.simpleString()) for field in schema}
    mismatched_columns = [
        name for name, dtype in df.dtypes if (name, dtype) not in expected_dtypes
    ]
    rest_key = (
        fingerprint(mismatched_columns)
        if mismatched_columns
        else F.lit(None).cast("binary")
    )
    typed_columns = (F.col(field.name).cast(field.dataType) for field in schema)
    return df.select(*typed_columns, rest_key.alias("rest_key"))

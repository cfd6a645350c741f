"""Streaming jobs over the payment feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import PAYMENTS
from tallyhouse.functions.clock import MINUTE, interval_seconds, period_number
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.cleaning import (
    drop_reason,
    has_keys,
    is_failure,
    is_success,
    union_by_name,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scans import running_max, scan_groups
from tallyhouse.storage.scratch import checkpoint
from tallyhouse.storage.tables import (
    KeyedTable,
    AggregateTable,
    any_of,
    covering_ranges,
)
from tallyhouse.streaming.arrivals import LandingZone
from tallyhouse.streaming.jobs import FeedJob

OUTAGE_ATTEMPTS = 5
SESSION_GAP = 30 * MINUTE

_WINDOW_SCHEMA = (
    "gateway STRING, window_start TIMESTAMP_NTZ, attempts BIGINT, failures BIGINT"
)
_SESSION_SCHEMA = (
    "order_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, payment_rows BIGINT, "
    "failed_rows BIGINT, success_rows BIGINT, success_sum DECIMAL(38,4), "
    "first_period BIGINT, last_period BIGINT"
)
_SESSION_SUMS = ("payment_rows", "failed_rows", "success_rows", "success_sum")


class CleanPayments(FeedJob):
    """Append deduplicated payment rows and quarantine those with missing ids."""

    feeds = (PAYMENTS,)

    def result(self) -> DataFrame:
        return self._all_rows().filter(has_keys(PAYMENTS))

    def set_aside(self) -> DataFrame:
        quarantined = self._all_rows().filter(~has_keys(PAYMENTS))
        return quarantined.withColumn("drop_reason", drop_reason(PAYMENTS))

    def _arriving(self) -> DataFrame:
        return self.landing.parsed(PAYMENTS).drop("kind")


class GatewayFailures(FeedJob):
    """Count attempts and failures per gateway in one-hour windows that slide every 15 minutes.

    Windows never expire, so late rows are counted. There are about 35,000 per gateway per year.
    """

    feeds = (PAYMENTS,)

    def __init__(self, landing: LandingZone, folder: str) -> None:
        super().__init__(landing, folder)
        self._windows = AggregateTable(
            self.spark, f"{folder}/windows", _WINDOW_SCHEMA, ["gateway", "window_start"]
        )

    def result(self) -> DataFrame:
        attempts = F.col("attempts")
        failures = F.col("failures")
        is_outage = (attempts >= OUTAGE_ATTEMPTS) & (failures * 2 > attempts)
        return self._windows.summed(self._windows.read()).withColumn(
            "outage", is_outage
        )

    def _arriving(self) -> DataFrame:
        payments = self.landing.keyed(
            PAYMENTS, "gateway", "payment_datetime", "payment_status"
        )
        return payments.filter(is_success() | is_failure())

    def _apply(self, number: int, batch_df: DataFrame) -> None:
        windows = batch_df.groupBy(
            "gateway", F.window("payment_datetime", "60 minutes", "15 minutes")
        )
        batch_counts = windows.agg(
            F.count("*").alias("attempts"), F.count_if(is_failure()).alias("failures")
        )
        self._windows.append(
            number, batch_counts.withColumn("window_start", F.col("window.start"))
        )


class PaymentSessions(FeedJob):
    """Sessionize each order's payments, starting a new session after a gap of over 30 minutes.

    Spark's session windows either drop late rows or emit all sessions in every batch, and process
    each order in a single task. This job merges a batch only with stored sessions close in time.
    """

    feeds = (PAYMENTS,)

    def __init__(self, landing: LandingZone, folder: str) -> None:
        super().__init__(landing, folder)
        self._sessions = KeyedTable(
            self.spark,
            f"{folder}/sessions",
            _SESSION_SCHEMA,
            ["order_id", "session_start"],
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop(*_periods())

    def _arriving(self) -> DataFrame:
        payment_columns = (
            "order_id",
            "payment_datetime",
            "paid_amount",
            "payment_status",
        )
        return self.landing.keyed(PAYMENTS, *payment_columns).dropna(
            subset="payment_datetime"
        )

    def _apply(self, number: int, batch_df: DataFrame) -> None:
        # Pre-aggregate: an order's rows in the same 30-minute bucket always share a session.
        period = period_number("payment_datetime", SESSION_GAP).alias("period")
        partial_sessions = batch_df.groupBy("order_id", period).agg(
            F.min("payment_datetime").alias("session_start"),
            F.max("payment_datetime").alias("session_end"),
            F.count("*").alias("payment_rows"),
            F.count_if(is_failure()).alias("failed_rows"),
            F.count_if(is_success()).alias("success_rows"),
            money_sum("paid_amount", is_success()).alias("success_sum"),
        )
        start = F.col("session_start")
        end = F.col("session_end")
        time_bounds = partial_sessions.groupBy("order_id").agg(
            (F.min(start) - interval_seconds(SESSION_GAP)).alias("earliest"),
            (F.max(end) + interval_seconds(SESSION_GAP)).alias("latest"),
        )
        # Sessions only grow, so if any version matches this filter, the latest version does too.
        period_filter = any_of(
            (F.col("last_period") >= low - 1) & (F.col("first_period") <= high + 1)
            for low, high in covering_ranges(batch_df.select(period))
        )
        stored = self._sessions.lookup(
            time_bounds.select("order_id"), where=period_filter
        )
        candidates = checkpoint(
            lookup_join(stored, time_bounds, "order_id")
            .filter((end >= F.col("earliest")) & (start <= F.col("latest")))
            .select(*stored.columns)
        )
        merged = merge_sessions(
            union_by_name(candidates, partial_sessions)
        ).withColumns(_periods())
        self._sessions.replace(number, candidates, merged)


def _periods() -> dict[str, Column]:
    """Return session start and end as 30-minute bucket numbers, for Parquet data skipping."""
    return {
        "first_period": period_number("session_start", SESSION_GAP),
        "last_period": period_number("session_end", SESSION_GAP),
    }


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each order's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    start = F.col("session_start")
    is_within_gap = start - F.col("reached") <= interval_seconds(SESSION_GAP)
    labelled = scan_groups(
        _aggregate_sessions(sessions, "session_start"),
        ["order_id"],
        ["session_start"],
        {"reached": running_max(F.col("session_end")).before()},
        {"united_start": running_max(F.when(is_within_gap, None).otherwise(start))},
    )
    return _aggregate_sessions(labelled, "united_start")


def _aggregate_sessions(sessions: DataFrame, start: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SESSION_SUMS)
    grouped = sessions.groupBy("order_id", F.col(start).alias("session_start"))
    return grouped.agg(F.max("session_end").alias("session_end"), *sums)

"""Payment status history with validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import PAYMENTS
from tallyhouse.incremental.intake import IngestionJournal
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.scans import previous, running_sum, scan_groups
from tallyhouse.storage.tables import KeyedTable

_OBSERVATION_COLUMNS = ("payment_id", "exported_at", "payment_status")
_OBSERVATION_SCHEMA = (
    "payment_id BIGINT, exported_at TIMESTAMP_NTZ, payment_status STRING"
)
_PERIOD_SCHEMA = (
    "payment_id BIGINT, period_no INT, payment_status STRING, valid_from TIMESTAMP_NTZ, "
    "valid_to TIMESTAMP_NTZ, is_current BOOLEAN"
)


def get_status_observations(payments: DataFrame) -> DataFrame:
    """Return one status per payment and export, taking the maximum if statuses conflict."""
    grouped = payments.groupBy("payment_id", "exported_at")
    return grouped.agg(F.max("payment_status").alias("payment_status"))


def build_status_periods(payments: DataFrame) -> DataFrame:
    """Collapse a payment's consecutive equal statuses into periods, each valid until the next."""
    starts_period = ~F.col("last").eqNullSafe(F.struct("payment_status"))
    period_starts = scan_groups(
        get_status_observations(payments),
        ["payment_id"],
        ["exported_at"],
        {"last": previous("payment_status")},
        {"opened": running_sum(starts_period.cast("int"))},
    ).filter(starts_period)

    # Each period start also ends the previous period, so emit a row for both.
    period_no = F.explode(
        F.sequence(F.greatest(F.col("opened") - 1, F.lit(1)), "opened")
    )
    is_start = F.col("period_no") == F.col("opened")
    valid_to = F.max(F.when(~is_start, F.col("exported_at")))
    return (
        period_starts.withColumn("period_no", period_no)
        .groupBy("payment_id", "period_no")
        .agg(
            F.max(F.when(is_start, F.col("payment_status"))).alias("payment_status"),
            F.min("exported_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
        .withColumn("period_no", F.col("period_no").cast("int"))
    )


class StatusHistory:
    """The materialized output of ``build_status_periods``, recomputed only for a batch's payments.

    Observations are persisted too, because a late-arriving one can split an existing period.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._sightings = IngestionJournal(
            spark, f"{folder}/sightings", _OBSERVATION_SCHEMA, _OBSERVATION_COLUMNS
        )
        self._periods = KeyedTable(
            spark, f"{folder}/periods", _PERIOD_SCHEMA, ["payment_id", "period_no"]
        )

    def merge(self, batch: DataFrame) -> None:
        PAYMENTS.check(batch)
        commit_id = self._sightings.next_commit()
        self._sightings.record(
            commit_id, get_status_observations(drop_null_keys(batch, PAYMENTS)), batch
        )

        # Also pick up observations left unprocessed by an interrupted merge.
        pending = self._sightings.read(since=self._periods.next_commit())
        if pending.isEmpty():
            return
        affected_ids = pending.select("payment_id").distinct()
        periods = build_status_periods(self._sightings.lookup(affected_ids))
        self._periods.replace(commit_id, self._periods.lookup(affected_ids), periods)

    def read(self) -> DataFrame:
        return self._periods.read()

"""Replay a folder's archived tables through each streaming job, as in an initial backfill.

The archive is loaded one batch at a time. The job processes the available data and stops after
each, so later batches resume from the checkpoint. Landing and job folders use new scratch paths.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.functions.clock import in_period
from tallyhouse.options import BATCH_CUTOFFS, MIDYEAR_CUTOFF
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.streaming import orders, payments
from tallyhouse.streaming.arrivals import LandingZone
from tallyhouse.streaming.workbooks import WorkbookIngestion


def stream_clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned payments, with each distinct row written exactly once on arrival."""
    return payments.CleanPayments(*_new_stream_locations(spark)).replay(
        _deliveries(spark, folder)
    )


def stream_gateway_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts per gateway in one-hour sliding windows, flagging likely outages."""
    return payments.GatewayFailures(*_new_stream_locations(spark)).replay(
        _deliveries(spark, folder)
    )


def stream_payment_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's payment attempts grouped into checkout sessions."""
    return payments.PaymentSessions(*_new_stream_locations(spark)).replay(
        _deliveries(spark, folder)
    )


def stream_order_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for incoming orders, using outlier fences from the first half of the year."""
    job = orders.OrderScreening(*_new_stream_locations(spark))
    job.save_fences(
        Books.in_folder(spark, folder).exported(before=MIDYEAR_CUTOFF).orders
    )
    return job.replay(_deliveries(spark, folder))


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running totals and transaction flags for each order id."""
    return orders.OrderState(*_new_stream_locations(spark)).replay(
        _deliveries(spark, folder)
    )


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily revenue summary, updated incrementally from all three feeds."""
    return orders.DailySummary(*_new_stream_locations(spark)).replay(
        _deliveries(spark, folder)
    )


def stream_unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open alerts for orders that were not paid within an hour."""
    return orders.UnpaidOrders(*_new_stream_locations(spark)).replay(
        _deliveries(spark, folder)
    )


def stream_workbook_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all uploaded workbooks and return ingestion statistics for each feed."""
    archive = read_table(spark, folder, "workbook_uploads")
    inbox = new_scratch_path(spark, "inbox")
    state_path = new_scratch_path(spark, "stream")
    for since, before in pairwise([None, *BATCH_CUTOFFS, None]):
        archive.filter(in_period("uploaded_at", since, before)).write.parquet(
            inbox, "append"
        )
        job = WorkbookIngestion(
            spark.readStream.schema(archive.schema).parquet(inbox), state_path
        )
        job.catch_up()
    return job.result()


def _new_stream_locations(spark: SparkSession) -> tuple[LandingZone, str]:
    return LandingZone(spark, new_scratch_path(spark, "landing")), new_scratch_path(
        spark, "stream"
    )


def _deliveries(spark: SparkSession, folder: str) -> list[Books]:
    return Books.in_folder(spark, folder).deliveries(BATCH_CUTOFFS)

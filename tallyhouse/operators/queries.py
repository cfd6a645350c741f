"""Queries that run each reconciliation stage on the raw tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.operators import explanations, fences, summaries, totals


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, deduplicated orders that have an order id."""
    return Books.in_folder(spark, folder).orders


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, deduplicated payments of any status that have a payment id and an order id."""
    return Books.in_folder(spark, folder).payments


def clean_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, deduplicated refunds that have a refund id and an order id."""
    return Books.in_folder(spark, folder).refunds


def payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum, earliest timestamp and gateways of each order's successful payments."""
    return totals.payment_totals(Books.in_folder(spark, folder).payments)


def refund_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum and earliest timestamp of each order's refunds."""
    return totals.refund_totals(Books.in_folder(spark, folder).refunds)


def order_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cleaned order row with its payment and refund totals."""
    return Books.in_folder(spark, folder).order_view()


def amount_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact order amount quartiles, their IQR fences and the outlier count for each fence."""
    return fences.amount_quartiles(Books.in_folder(spark, folder).orders)


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order view with all eight flags: off-hours 21:00-09:00, weekends on, all dates."""
    return Books.in_folder(spark, folder).checked_orders()


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, payments, refunds and net revenue by order date."""
    return summaries.daily_summary(order_view(spark, folder))


def daily_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that raise each of the eight flags, by order date."""
    return summaries.daily_flag_counts(detect_anomalies(spark, folder))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue metrics and per-rule violation counts by order date."""
    return summaries.daily_report(detect_anomalies(spark, folder))


def flag_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per raised flag, with its reason and evidence."""
    return explanations.flag_reasons(detect_anomalies(spark, folder))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return one nested record per flagged order with reasons, evidence and suggested actions."""
    return explanations.order_details(detect_anomalies(spark, folder))


def preview_flagged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten flagged orders, sorted deterministically."""
    return summaries.preview_flagged_orders(detect_anomalies(spark, folder))

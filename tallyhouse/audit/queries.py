"""Audit report queries. Each reads the raw tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audit import quality, tuning, worklists
from tallyhouse.books import Books


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable timestamp and amount strings by pattern."""
    return quality.unreadable_values(Books.in_folder(spark, data_dir))


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting rows after cleaning, and the columns that differ."""
    return quality.conflicting_ids(Books.in_folder(spark, data_dir))


def export_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed that are long enough to suggest missing exports."""
    return quality.export_gaps(Books.in_folder(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments and refunds with no matching order."""
    return quality.orphan_transactions(Books.in_folder(spark, data_dir))


def overstated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose totals include reversed, corrected or re-exported payments."""
    return quality.overstated_payments(Books.in_folder(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and reported totals, itemizing dropped and double-counted amounts."""
    return quality.control_totals(Books.in_folder(spark, data_dir))


def payment_mismatch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payment mismatches with the amount difference and its cause."""
    return worklists.find_payment_mismatches(Books.in_folder(spark, data_dir))


def over_refund_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders refunded above their amount or payments, and when the amount was exceeded."""
    return worklists.find_over_refunds(Books.in_folder(spark, data_dir))


def late_refund_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all refunds issued after the seven-day limit, not just each order's first refund."""
    return worklists.find_late_refunds(Books.in_folder(spark, data_dir))


def negative_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative payments and refunds, and whether a non-negative order total masks them."""
    return worklists.negative_entries(Books.in_folder(spark, data_dir))


def top_exposure_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five flagged orders per day by financial exposure."""
    return worklists.top_exposure_per_day(Books.in_folder(spark, data_dir).order_view())


def flagged_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 orders per flag, with sampling weights."""
    return worklists.sample_flagged_orders(
        Books.in_folder(spark, data_dir).checked_orders()
    )


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume and flag rates by weekday and hour."""
    return tuning.profile_by_hour_of_week(
        Books.in_folder(spark, data_dir).checked_orders()
    )


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of rules flags the same order."""
    return tuning.flag_overlap(Books.in_folder(spark, data_dir).checked_orders())


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the three tunable rules would flag at four thresholds each."""
    return tuning.sweep_thresholds(Books.in_folder(spark, data_dir))


def iterated_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers until none remain and return the Tukey fences of each iteration."""
    return tuning.compute_iterative_fences(Books.in_folder(spark, data_dir).orders)

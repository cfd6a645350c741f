"""Entry points for the revenue, customer and gateway reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.insights import customers, estimates, gateways, networks, revenue
from tallyhouse.options import REPORT_YEAR
from tallyhouse.storage.scratch import stage


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and flagged orders by month and channel, with subtotals."""
    return revenue.build_revenue_rollup(Books.in_folder(spark, folder).checked_orders())


def unusual_revenue_days(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's daily net revenue, flagging outliers against the preceding four weeks."""
    return revenue.detect_daily_anomalies(
        Books.in_folder(spark, folder).order_view(), year
    )


def time_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact monthly percentiles of the time from order to first successful payment."""
    return revenue.time_to_payment(Books.in_folder(spark, folder))


def refund_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative refunds by monthly order cohort and weeks since the order."""
    return revenue.refund_cohorts(Books.in_folder(spark, folder))


def customer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate amounts and flags per customer."""
    return customers.build_risk_profiles(
        Books.in_folder(spark, folder).checked_orders()
    )


def customer_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order amounts that are outliers among the same customer's orders."""
    return customers.find_amount_outliers(Books.in_folder(spark, folder))


def customer_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that are at least the customer's fourth within an hour."""
    return customers.detect_order_bursts(Books.in_folder(spark, folder))


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers by shared payment instruments and count over-refunded customers per group."""
    return networks.find_customer_components(Books.in_folder(spark, folder))


def over_refund_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer's risk from 0 to 1 by graph proximity to over-refunded customers."""
    return networks.propagate_risk(Books.in_folder(spark, folder))


def gateway_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly volume, success rate and share of payment value per gateway."""
    return gateways.build_scorecard(Books.in_folder(spark, folder))


def gateway_failover(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the gateways used to retry failed payments and the retry success rates."""
    return gateways.summarize_failovers(Books.in_folder(spark, folder))


def multigateway_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize gateway pairs used on the same order and the resulting overpayments."""
    return gateways.summarize_gateway_pairs(Books.in_folder(spark, folder))


def approx_amount_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier fences from approximate quartiles."""
    return estimates.estimate_amount_fences(Books.in_folder(spark, folder).orders)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per flag and month using only stored daily sketches."""
    daily_sketches = estimates.build_daily_customer_sketches(
        Books.in_folder(spark, folder).checked_orders()
    )
    return estimates.estimate_distinct_customers(
        stage(daily_sketches, "customer-sketches")
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers, orders and instruments that account for at least 0.1% of a raw feed."""
    return estimates.find_heavy_hitters(Books.in_folder(spark, folder))


def approx_export_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate export delay percentiles for each feed."""
    return estimates.estimate_export_delay(Books.in_folder(spark, folder))

"""Tests for the physical plan properties that determine how the main queries scale."""

import pytest

from tallyhouse.catalog import discover_queries
from tests.support import executed_plan

QUERIES = discover_queries()

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    "name",
    [
        "detect_anomalies",
        "daily_report",
        "order_details",
        "order_hour_profile",
        "revenue_rollup",
        "customer_risk_profile",
        "daily_cash_flow",
        "control_totals",
        "flagged_audit_sample",
    ],
)
def test_plan_scans_each_feed_once_without_cross_joins_or_python_udfs(
    spark, small_shop, name
):
    plan = executed_plan(QUERIES[name](spark, small_shop))
    assert plan.count("FileScan") == 3
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "Python",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


def test_time_to_payment_reuses_scans_for_counts_and_percentiles(spark, small_shop):
    assert (
        executed_plan(QUERIES["time_to_payment"](spark, small_shop)).count("FileScan")
        == 2
    )


def test_status_filter_is_pushed_down(spark, small_shop):
    scan = executed_plan(QUERIES["payment_totals"](spark, small_shop)).rpartition(
        "FileScan"
    )[2]
    assert "EqualTo(payment_status,SUCCESS)" in scan


def test_unused_note_column_is_pruned(spark, small_shop):
    assert "order_note" not in executed_plan(
        QUERIES["customer_order_bursts"](spark, small_shop)
    )


@pytest.mark.parametrize("name", ["top_exposure_per_day", "flagged_audit_sample"])
def test_rank_limits_apply_before_shuffle(spark, small_shop, name):
    lines = executed_plan(QUERIES[name](spark, small_shop)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)

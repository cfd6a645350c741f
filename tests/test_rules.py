"""Check cleaning, totals and the eight anomaly rules against hand-calculated values."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import FEEDS, ORDERS, Books, InputError, RunOptions, Thresholds
from tallyhouse.operators import rules, summaries
from tallyhouse.operators.cleaning import clean
from tallyhouse.operators.explanations import order_details
from tallyhouse.operators.fences import amount_quartiles
from tests import worked_example
from tests.shops import make_feeds, order, payment, refund
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def books(spark):
    return Books.of(*worked_example.create_raw_dataframes(spark))


def flagged_ids(checked_df):
    rows = checked_df.collect()
    return {
        flag: sorted(row.order_id for row in rows if row[flag]) for flag in rules.FLAGS
    }


def test_cleaning_drops_duplicates_and_null_keys(books):
    assert [books.cleaned(feed).count() for feed in FEEDS] == [16, 18, 6]


def test_cleaning_is_idempotent(books):
    assert_same_rows(
        collect_rows(clean(books.orders, ORDERS)), collect_rows(books.orders)
    )


def test_cleaning_accepts_typed_input(spark):
    timestamp = datetime(2025, 6, 2, 9, 0, 17)
    raw_df = spark.createDataFrame(
        [
            (1, timestamp, 12345678.1),
            (2, timestamp, float("nan")),
            (3, None, float("inf")),
        ],
        "order_id INT, order_datetime TIMESTAMP_NTZ, order_amount DOUBLE",
    )
    assert sorted(map(tuple, clean(raw_df, ORDERS).collect())) == [
        (1, timestamp, Decimal("12345678.1")),
        (2, timestamp, None),
        (3, None, None),
    ]


def test_numeric_order_ids_join_to_matching_string_ids(spark):
    books = make_feeds(spark, [order(7)], [payment(1, 7)])
    orders, payments, refunds = map(books.raw, FEEDS)
    string_id_payments = payments.withColumn(
        "order_id", F.explode(F.lit(["7", "07", "K-7"]))
    )
    assert (
        Books.of(orders, string_id_payments, refunds).order_view().first().success_sum
        == 100
    )


def test_missing_columns_are_listed_in_error(books):
    with pytest.raises(
        InputError, match="orders input lacks .*: order_amount, order_id"
    ):
        clean(books.raw(ORDERS).drop("order_id", "order_amount"), ORDERS)


@pytest.mark.parametrize("name", ["success_sum", "Weekday", "anomaly_weekend"])
def test_input_column_colliding_with_derived_column_raises(spark, name):
    orders, payments, refunds = worked_example.create_raw_dataframes(spark)
    with pytest.raises(InputError, match=name.lower()):
        Books.of(orders.withColumn(name, F.lit(1)), payments, refunds).checked_orders()


def test_quartiles_and_iqr_fences(books):
    assert tuple(amount_quartiles(books.orders).first()) == (
        15,
        100,
        110,
        85,
        125,
        1,
        1,
    )


def test_each_rule_flags_expected_orders(books):
    assert (
        flagged_ids(books.checked_orders()) == worked_example.EXPECTED_ANOMALY_ORDER_IDS
    )


def test_daily_report_is_sorted_by_date(books):
    report = summaries.daily_report(books.checked_orders())
    assert list(map(tuple, report.collect())) == worked_example.EXPECTED_DAILY_REPORT


def test_daily_report_is_invariant_to_duplicates_row_order_and_partitioning(spark):
    shuffled_dfs = (
        raw_df.union(raw_df)
        .repartition(5)
        .sortWithinPartitions(F.hash(*raw_df.columns))
        for raw_df in worked_example.create_raw_dataframes(spark)
    )
    report = summaries.daily_report(Books.of(*shuffled_dfs).checked_orders())
    assert list(map(tuple, report.collect())) == worked_example.EXPECTED_DAILY_REPORT


def test_optional_rules_are_disabled_by_default(books):
    expected = worked_example.EXPECTED_ANOMALY_ORDER_IDS | {
        rules.OFFHOURS: [],
        rules.WEEKEND: [],
    }
    assert flagged_ids(books.checked_orders(RunOptions())) == expected


@pytest.mark.parametrize(
    ("span", "count"), [("09:00-12:00", 4), ("09:00-09:00", 15), ("21:00-24:00", 1)]
)
def test_offhours_range_is_start_inclusive_and_end_exclusive(books, span, count):
    rule = rules.offhours(RunOptions(offhours=span).offhours_span)
    assert books.orders.filter(rule).count() == count


def test_date_only_upper_bound_cuts_off_at_midnight_inclusive(books):
    checked_df = books.checked_orders(RunOptions(date_to="2025-06-07"))
    order_ids = {row.order_id for row in checked_df.collect()}
    assert "O08" in order_ids and not order_ids & {"O09", "O12"}


def test_iqr_fences_are_computed_after_date_filter(books):
    checked_df = books.checked_orders(RunOptions(date_from="2025-06-07"))
    assert flagged_ids(checked_df)[rules.OUTLIER_AMOUNT] == []


def test_thresholds_are_configurable(books):
    thresholds = Thresholds(
        money_places=3, refund_days=6, fence_width=Decimal(20), weekend_days=(0,)
    )
    flagged = flagged_ids(
        books.checked_orders(RunOptions(weekend=True, thresholds=thresholds))
    )
    assert "O07" in flagged[rules.PAYMENT_MISMATCH]
    assert flagged[rules.LATE_REFUND] == ["O06", "O07"]
    assert flagged[rules.OUTLIER_AMOUNT] == ["O09"]
    assert flagged[rules.WEEKEND] == ["O01", "O02", "O03"]


def test_amounts_use_exact_decimals_and_half_even_rounding(spark):
    books = make_feeds(
        spark,
        [order(1, "0.3"), order(2, "10.005"), order(3, "10.015")],
        [payment(1, 1, "0.3"), payment(2, 2, "10.00"), payment(3, 3, "10.01")],
        [refund(1, 1, "0.1"), refund(2, 1, "0.2")],
    )
    flagged = flagged_ids(books.checked_orders())
    assert (flagged[rules.OVER_REFUND], flagged[rules.PAYMENT_MISMATCH]) == ([], [3])


def test_order_details_include_evidence_and_do_not_require_customer_id(spark):
    orders, payments, refunds = worked_example.create_raw_dataframes(spark)
    checked_df = Books.of(
        orders.drop("customer_id"), payments, refunds
    ).checked_orders()
    details = order_details(checked_df).collect()
    evidence = {
        row.order_id: [anomaly.evidence for anomaly in row.anomalies] for row in details
    }
    assert len(details) == 13 and {row.customer_id for row in details} == {None}
    assert evidence["O04"] == ["Order placed at 08:59:00", 'Gateways used: ["A","B"]']
    assert evidence["O09"] == ["Order placed on Saturday", "Order amount: 5000.0000"]
    assert evidence["O11"] == ["Order amount: null, Successful payments sum: 0.0000"]
    assert evidence["O13"] == ['Gateways used: [null,"A"]']

"""Check that incremental results are independent of batch order and of crashes during a merge."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import ORDERS, PAYMENTS, Books
from tallyhouse.incremental.amounts import AmountIndex
from tallyhouse.incremental.closing import PeriodCloseLedger
from tallyhouse.incremental.current import LatestRecordsTable
from tallyhouse.incremental.history import StatusHistory
from tallyhouse.incremental.intake import IngestionJournal
from tallyhouse.incremental.restatement import PublishedSummary
from tallyhouse.incremental.view import IncrementalView
from tallyhouse.operators.fences import compute_amount_fences
from tallyhouse.options import MIDYEAR_CUTOFF
from tallyhouse.storage import tables
from tests.shops import (
    timestamp_str,
    make_feeds,
    order,
    make_overlapping_batches,
    payment,
    refund,
)
from tests.support import (
    Stop,
    assert_same_rows,
    assert_same_table,
    collect_rows,
    rows_scanned_by_commits,
    run_reference_sql,
    crash_before_commit,
)


def rows_in_last_commit(spark, table_dir):
    *_, data_dir = json.loads(max(table_dir.glob("_commits/*/0*")).read_text())[-1]
    return spark.read.parquet(str(table_dir / data_dir)).count()


def test_upsert_handles_out_of_order_batches_replays_and_crashes(
    spark, awkward_shop, tmp_path
):
    first, second, third = make_overlapping_batches(
        Books.in_folder(spark, awkward_shop)
    )
    orders = LatestRecordsTable(spark, str(tmp_path), ORDERS)
    orders.merge(first.raw(ORDERS))
    before_crash = orders.read().toArrow()
    with crash_before_commit("_commits"), pytest.raises(Stop):
        orders.merge(second.raw(ORDERS))
    assert_same_table(orders.read(), before_crash)

    for batch in (third, second, first):
        orders.merge(batch.raw(ORDERS))
    assert_same_table(
        orders.read(), run_reference_sql("upsert_current_orders", awkward_shop)
    )
    assert rows_in_last_commit(spark, tmp_path) == 0


def test_status_history_handles_late_records_and_recovers_from_crash(
    spark, awkward_shop, tmp_path
):
    first, second, third = make_overlapping_batches(
        Books.in_folder(spark, awkward_shop)
    )
    history = StatusHistory(spark, str(tmp_path))
    history.merge(first.raw(PAYMENTS))
    with crash_before_commit("periods"), pytest.raises(Stop):
        history.merge(second.raw(PAYMENTS))
    history.merge(third.raw(PAYMENTS))
    assert_same_table(
        history.read(), run_reference_sql("payment_status_history", awkward_shop)
    )

    files = sorted((tmp_path / "periods").rglob("*"))
    history.merge(second.raw(PAYMENTS))
    assert sorted((tmp_path / "periods").rglob("*")) == files


@pytest.mark.parametrize("table", ["refunds", "cells", "view"])
def test_view_recovers_from_crash_before_any_table_commit(
    spark, awkward_shop, tmp_path, table
):
    first, second = make_overlapping_batches(
        Books.in_folder(spark, awkward_shop), count=2
    )
    view = IncrementalView(spark, str(tmp_path))
    view.merge(first)
    before_crash = view.read().toArrow()
    with crash_before_commit(table), pytest.raises(Stop):
        view.merge(second)
    assert_same_table(view.read(), before_crash)

    IncrementalView(spark, str(tmp_path)).merge(second)
    assert_same_table(view.read(), run_reference_sql("detect_anomalies", awkward_shop))


def test_long_lived_view_matches_reference_after_each_batch(
    spark, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "YOUNG_TABLE_COMMITS", 0)
    first, second = Books.in_folder(spark, awkward_shop).deliveries([MIDYEAR_CUTOFF])
    view = IncrementalView(spark, str(tmp_path))
    view.merge(first)
    assert_same_table(
        view.read(), run_reference_sql("half_year_detect_anomalies", awkward_shop)
    )
    view.merge(second)
    assert_same_table(view.read(), run_reference_sql("detect_anomalies", awkward_shop))


def test_outlier_fence_change_rewrites_only_affected_orders(spark, tmp_path):
    view = IncrementalView(spark, str(tmp_path))

    def get_outlier_ids():
        return [
            row.order_id
            for row in view.read().filter("anomaly_outlier_amount").collect()
        ]

    view.merge(
        make_feeds(
            spark, [*(order(order_id, "10") for order_id in range(8)), order(8, "50")]
        )
    )
    assert get_outlier_ids() == [8]
    view.merge(make_feeds(spark, [order(order_id, "60") for order_id in range(10, 14)]))
    assert get_outlier_ids() == []
    assert rows_in_last_commit(spark, tmp_path / "view") == 5


def test_journal_scans_batch_once_to_find_its_dates(spark, tmp_path):
    schema = "id BIGINT, exported_at TIMESTAMP_NTZ"
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    export_times = [
        None,
        datetime(2025, 1, 1),
        datetime(2025, 6, 1),
        datetime(2025, 6, 2),
    ]
    df = spark.createDataFrame(list(enumerate(export_times)), schema)
    journal = IngestionJournal(spark, str(tmp_path), schema, df.columns)
    journal.record(0, df.filter("id < 3"), df)
    journal.record(1, df, df.mapInArrow(count_rows_read, schema))
    assert [row.id for row in journal.read_commit(1).collect()] == [3]
    assert rows_read.value == len(export_times)


def test_view_refresh_scans_existing_orders_once(spark, tmp_path):
    view = IncrementalView(spark, str(tmp_path))
    orders_batch = make_feeds(spark, [order(order_id) for order_id in range(1000)])
    for batch in (orders_batch, make_feeds(spark, payments=[payment(1, 7)])):
        with rows_scanned_by_commits() as rows_scanned:
            view.merge(batch)
        assert 0 < rows_scanned["view"] < 1100
    assert [
        row.order_id for row in view.read().filter("success_sum > 0").collect()
    ] == [7]


def test_view_matches_full_recompute_after_each_edge_case_batch(spark, tmp_path):
    batches = [
        ([], [payment(1, 1), payment(2, None), payment(None, 2)], [refund(1, 2)]),
        ([order(1), order(1), order(2, None, time=None), order(None)], [], []),
        ([], [payment(3, 1, status="FAILED"), payment(4, 2, status=None)], []),
        ([], [], []),
        ([order(1), order(1, "7")], [payment(1, 1), payment(5, 2)], []),
    ]
    view, cumulative_rows = IncrementalView(spark, str(tmp_path)), ([], [], [])
    for batch in batches:
        view.merge(make_feeds(spark, *batch))
        cumulative_rows = [
            previous_rows + new_rows
            for previous_rows, new_rows in zip(cumulative_rows, batch)
        ]
        assert_same_rows(
            collect_rows(view.read()),
            collect_rows(make_feeds(spark, *cumulative_rows).checked_orders()),
        )


def test_view_and_state_use_under_25_bytes_per_simple_order(spark, tmp_path):
    view = IncrementalView(spark, str(tmp_path))
    view.merge(make_feeds(spark, [order(order_id) for order_id in range(10_000)]))
    assert view.read().count() == 10_000
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 25 * 10_000
    )


def test_rows_differing_only_in_unstored_column_are_not_deduplicated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 2)
    feeds = make_feeds(spark, [order(1)])
    view = IncrementalView(spark, str(tmp_path))
    for till, expected_count in [("a", 1), ("b", 2), ("a", 2), ("c", 3)]:
        view.merge(
            Books(
                lambda feed, till=till: feeds.raw(feed).withColumn("till", F.lit(till))
            )
        )
        assert view.read().count() == expected_count


def test_amount_index_returns_exact_fences_after_each_commit(spark, tmp_path):
    rng = random.Random(1)
    schema = "order_id BIGINT, order_amount DECIMAL(18,4)"
    orders = tables.AppendOnlyTable(spark, f"{tmp_path}/orders", schema)
    index = AmountIndex(spark, f"{tmp_path}/index")
    wide_range_amounts = [
        Decimal(rng.randrange(-(10**n), 10**n)) / 10_000
        for n in range(1, 19)
        for _ in "ab"
    ]
    for commit_id, amounts in enumerate(
        [[None], [Decimal("-0.0001")], wide_range_amounts]
    ):
        orders.append(
            commit_id, spark.createDataFrame(list(enumerate(amounts)), schema)
        )
        index.catch_up(commit_id, orders)
        expected = compute_amount_fences(orders.read()).first().fences
        assert (index.fences(Decimal("1.5")) or (None, None)) == expected


def test_late_exports_do_not_change_closed_month(spark, tmp_path):
    ledger = PeriodCloseLedger(spark, str(tmp_path))
    late_order = order(2, exported=datetime(2025, 7, 3))
    ledger.close(make_feeds(spark, [order(1), late_order]), before=date(2025, 7, 15))
    june_rows = ledger.read().collect()
    ledger.close(
        make_feeds(
            spark,
            [order(1), late_order],
            [payment(1, 1, exported=datetime(2025, 7, 20))],
        )
    )
    assert sorted(ledger.read().collect()) == [
        *june_rows,
        (date(2025, 7, 1), date(2025, 6, 1), 1, 100, 0, 100, True),
    ]


def test_restatement_changes_only_dates_in_range(spark, tmp_path):
    summary = PublishedSummary(spark, str(tmp_path))
    summary.publish(
        make_feeds(
            spark, [order(day, time=timestamp_str(days=day)) for day in (0, 1, 2)]
        )
    )
    published_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    orders = [order(day, time=timestamp_str(days=day)) for day in (0, 2, 3, 4)]
    late_payments = [payment(day, day, exported=datetime(2025, 9, 1)) for day in (0, 2)]
    for _ in range(2):
        summary.restate(
            make_feeds(spark, orders, late_payments), date(2025, 6, 3), date(2025, 6, 5)
        )
    daily_rows = sorted(
        (row.date.day, row.net_revenue, row.restated)
        for row in summary.read().collect()
    )
    assert daily_rows == [(2, 0, False), (4, 100, True), (5, 0, True)]
    assert rows_in_last_commit(spark, tmp_path) == 0
    assert all(
        path.read_bytes() == content for path, content in published_files.items()
    )

"""Check that streams match batch results for any micro-batch split and after a mid-batch crash."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse import ORDERS, PAYMENTS, Books
from tallyhouse.operators.cleaning import has_keys, parse_values
from tallyhouse.operators.summaries import daily_summary
from tallyhouse.options import MIDYEAR_CUTOFF
from tallyhouse.session import run_concurrently
from tallyhouse.sources.queries import scan_workbooks, read_workbook_uploads
from tallyhouse.storage import tables
from tallyhouse.streaming import orders, payments, queries
from tallyhouse.streaming.arrivals import LandingZone
from tallyhouse.streaming.workbooks import WorkbookIngestion, watch_workbooks
from tests.shops import (
    timestamp_str,
    make_feeds,
    order,
    make_overlapping_batches,
    payment,
    refund,
)
from tests.spreadsheets import build_sheet_xml, workbook
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    rows_scanned,
    rows_scanned_by_commits,
    run_reference_sql,
    crash_before_commit,
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, f"{tmp_path}/landing")


@pytest.mark.parametrize(
    ("job_class", "last_table", "name"),
    [
        (payments.GatewayFailures, "windows", "stream_gateway_failures"),
        (payments.PaymentSessions, "sessions", "stream_payment_sessions"),
        (orders.OrderState, "orders", "stream_order_state"),
        (orders.DailySummary, "days", "stream_daily_summary"),
        (orders.DailySummary, "postings", "stream_daily_summary"),
        (orders.UnpaidOrders, "alerts", "stream_unpaid_orders"),
    ],
)
def test_crashed_batch_is_retried_without_duplicates(
    spark, landing, awkward_shop, tmp_path, job_class, last_table, name
):
    first, second, third = make_overlapping_batches(
        Books.in_folder(spark, awkward_shop)
    )
    job = job_class(landing, f"{tmp_path}/job")
    result_before_crash = job.replay([first]).toArrow()
    with crash_before_commit(last_table), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.replay([second])
    assert_same_table(job.result(), result_before_crash)

    restarted_job = job_class(landing, f"{tmp_path}/job")
    restarted_job.catch_up()
    assert_same_table(
        restarted_job.replay([third]), run_reference_sql(name, awkward_shop)
    )


def test_payments_are_cleaned_across_batches(spark, landing, awkward_shop, tmp_path):
    books = Books.in_folder(spark, awkward_shop)
    job = payments.CleanPayments(landing, f"{tmp_path}/job")
    cleaned_df = job.replay(make_overlapping_batches(books))
    assert_same_table(cleaned_df, run_reference_sql("clean_payments", awkward_shop))
    null_key_df = (
        parse_values(books.raw(PAYMENTS), PAYMENTS)
        .filter(~has_keys(PAYMENTS))
        .distinct()
    )
    assert_same_rows(
        collect_rows(job.set_aside().drop("drop_reason")), collect_rows(null_key_df)
    )


def test_each_order_is_screened_once(spark, landing, awkward_shop, tmp_path):
    books = Books.in_folder(spark, awkward_shop)
    job = orders.OrderScreening(landing, f"{tmp_path}/job")
    job.save_fences(books.exported(before=MIDYEAR_CUTOFF).orders)
    alerts = job.replay(make_overlapping_batches(books))
    assert_same_table(alerts, run_reference_sql("stream_order_screening", awkward_shop))


def test_daily_summary_scans_batch_and_existing_postings_once(spark, landing, tmp_path):
    job = orders.DailySummary(landing, f"{tmp_path}/job")
    job.replay([make_feeds(spark, [order(order_id) for order_id in range(1000)])])
    with rows_scanned_by_commits() as scan_counts:
        summary_df = job.replay(
            [make_feeds(spark, payments=[payment(n, n) for n in range(300)])]
        )
    assert scan_counts["days"] == 1000 + 300
    assert [row[1:] for row in summary_df.collect()] == [(1000, 30_000, 0, 30_000)]


def test_daily_summary_matches_full_recompute_after_each_edge_case_batch(
    spark, landing, tmp_path
):
    batches = [
        ([], [payment(1, 1), payment(2, None), payment(None, 2)], [refund(1, 2)]),
        (
            [order(1), order(1), order(2, time=None), order(None)],
            [payment(3, 1, status=None)],
            [],
        ),
        ([], [], []),
        (
            [order(1), order(1, None), order(2, time=timestamp_str(days=1))],
            [payment(1, 1), payment(4, 1)],
            [],
        ),
    ]
    job, cumulative_rows = orders.DailySummary(landing, f"{tmp_path}/job"), ([], [], [])
    for batch in batches:
        summary_df = job.replay([make_feeds(spark, *batch)])
        cumulative_rows = [
            previous + rows for previous, rows in zip(cumulative_rows, batch)
        ]
        expected = daily_summary(make_feeds(spark, *cumulative_rows).order_view())
        assert_same_rows(collect_rows(summary_df), collect_rows(expected))


def test_late_arriving_payment_retracts_unpaid_alert(spark, landing, tmp_path):
    job = orders.UnpaidOrders(landing, f"{tmp_path}/job")
    failed = payment(1, 1, status="FAILED")
    assert (
        job.replay([make_feeds(spark, [order(1)], [failed])]).first().failed_attempts
        == 1
    )
    assert job.replay(
        [make_feeds(spark, payments=[payment(2, 1, time=timestamp_str(60))])]
    ).isEmpty()


def test_streaming_queries_handle_out_of_order_exports_without_data_loss(
    spark, small_shop, monkeypatch
):
    def make_reversed_batches(session, data_dir):
        books = Books.in_folder(session, data_dir)
        return [
            books.exported(since=MIDYEAR_CUTOFF),
            books.exported(before=MIDYEAR_CUTOFF + timedelta(30)),
        ]

    def assert_matches_reference(name):
        assert_same_table(
            getattr(queries, name)(spark.newSession(), small_shop),
            run_reference_sql(name, small_shop),
        )

    monkeypatch.setattr(queries, "_deliveries", make_reversed_batches)
    query_names = [
        name
        for name in vars(queries)
        if name.startswith("stream_") and "workbook" not in name
    ]
    assert len(run_concurrently(spark, assert_matches_reference, query_names)) == 7


@pytest.mark.parametrize(
    "job_class",
    [
        orders.OrderState,
        orders.DailySummary,
        orders.UnpaidOrders,
        payments.PaymentSessions,
    ],
)
def test_small_batch_avoids_full_scan_of_hot_key_history(
    spark, landing, tmp_path, monkeypatch, job_class
):
    def make_hourly_feeds(offsets):
        times = {
            n: (timestamp_str(60 * n), datetime(2025, 6, 3) + timedelta(hours=n))
            for n in offsets
        }
        return make_feeds(
            spark,
            [
                order(n, time=time, exported=exported)
                for n, (time, exported) in times.items()
            ],
            [
                payment(n, 0, time=time, exported=exported)
                for n, (time, exported) in times.items()
            ],
        )

    monkeypatch.setattr(tables, "_PAGE_ROWS", 100)
    monkeypatch.setattr(tables, "YOUNG_TABLE_COMMITS", 0)
    job = job_class(landing, f"{tmp_path}/job")
    job.replay([make_hourly_feeds(range(20_000))])

    scan_counts = []

    def track_scans(write_fn):
        def wrapper(*args):
            scan_counts.append(rows_scanned(args[-1]))
            return write_fn(*args)

        return wrapper

    monkeypatch.setattr(
        tables.AppendOnlyTable, "append", track_scans(tables.AppendOnlyTable.append)
    )
    monkeypatch.setattr(payments, "checkpoint", track_scans(payments.checkpoint))
    job.replay([make_hourly_feeds([5000, 20_000])])
    assert 0 < sum(scan_counts) < 2000


def test_starting_job_does_not_modify_session_conf(spark, landing, tmp_path):
    original_conf = spark.conf.getAll
    payments.CleanPayments(landing, f"{tmp_path}/job").catch_up()
    assert spark.conf.getAll == original_conf


def test_watched_directory_ingests_each_row_exactly_once(spark, tmp_path):
    def upload(name, *order_ids):
        rows = [
            ORDERS.required,
            *([order_id, timestamp_str(), "10"] for order_id in order_ids),
        ]
        (tmp_path / "inbox" / "orders" / name).write_bytes(
            workbook(build_sheet_xml(rows))
        )

    job = WorkbookIngestion(
        watch_workbooks(spark, f"{tmp_path}/inbox"), f"{tmp_path}/job"
    )
    upload("first file.xlsx", "1", "2", "2", None)
    job.catch_up()
    upload("second.xlsx", "2", "3")
    # Simulate a corrupt upload.
    (tmp_path / "inbox" / "orders" / "broken.xlsx").write_text("Not ready yet")
    job.catch_up()
    job.catch_up()

    assert sorted(row.order_id for row in job.table(ORDERS).collect()) == [
        "1",
        "2",
        "3",
    ]
    (rejected,) = job.rejected_files().collect()
    assert (
        rejected.file_path.endswith("broken.xlsx") and rejected.reason == "unreadable"
    )
    assert job.result().collect() == [
        ("orders", 2, 1, 6, 3, 30, datetime(2025, 6, 2, 12))
    ]


def test_workbook_stream_matches_batch_scan(spark, medium_shop):
    files = read_workbook_uploads(spark, medium_shop).verdicts().collect()
    scanned_df = scan_workbooks(spark, medium_shop).drop("file_path", "row_no")
    has_record_id = F.col("record_id").isNotNull() | (F.col("kind") == "orders")
    cleaned_rows = (
        scanned_df.filter(has_record_id).dropna(subset="order_id").distinct().collect()
    )
    results = queries.stream_workbook_intake(spark, medium_shop).collect()
    assert len(results) == 3
    for result in results:
        feed_files = [file for file in files if file.kind == result.kind]
        accepted_files = [file for file in feed_files if file.status == "accepted"]
        feed_rows = [row for row in cleaned_rows if row.kind == result.kind]
        assert result[1:] == (
            len(accepted_files),
            len(feed_files) - len(accepted_files),
            sum(file.data_rows for file in accepted_files),
            len(feed_rows),
            sum(row.amount or 0 for row in feed_rows),
            max(row.event_time for row in feed_rows if row.event_time),
        )

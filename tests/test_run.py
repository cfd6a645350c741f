"""End-to-end tests for reconciliation inputs, output files, reruns and the CLI."""

import csv
import gzip
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import (
    FEEDS,
    Books,
    InputError,
    MissingOutputs,
    RunFolder,
    RunOptions,
    reconcile,
)
from tallyhouse.cli import main
from tallyhouse.operators import rules, summaries
from tallyhouse.operators.explanations import order_details
from tallyhouse.options import ALL_RULES_OPTIONS
from tallyhouse.plans import inspection, queries
from tallyhouse.plans.load import load_clean_tables
from tallyhouse.plans.requests import run_requests
from tallyhouse.plans.run import reconcile_feeds, reconcile_stepwise
from tallyhouse.sources import queries as scans
from tests import worked_example
from tests.shops import make_feeds, order
from tests.spreadsheets import build_sheet_xml, workbook
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    reference_rows,
)

FLAG_TOTALS = {
    flag: len(orders)
    for flag, orders in worked_example.EXPECTED_ANOMALY_ORDER_IDS.items()
}
REQUEST_SCHEMA = (
    "run_id LONG, date_from STRING, date_to STRING, offhours STRING, weekend BOOLEAN"
)


def read_json_lines(directory):
    contents = (part.read_text() for part in directory.glob("part-*"))
    return [json.loads(line) for text in contents for line in text.splitlines()]


def csv_rows(part):
    with part.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_outputs_are_plain_csv_and_json(spark, tmp_path):
    output = tmp_path / "new" / "folder"
    reconcile(
        spark,
        *worked_example.create_raw_dataframes(spark),
        str(output),
        ALL_RULES_OPTIONS,
    )

    (summary,) = map(csv_rows, (output / "summary.csv").glob("part-*"))
    assert [row["date"] for row in summary] == [
        str(row[0]) for row in worked_example.EXPECTED_DAILY_REPORT
    ]
    assert summary[1]["net_revenue"] == "190.0040"

    flagged = [
        row
        for part in (output / "anomalies.csv").glob("part-*")
        for row in csv_rows(part)
    ]
    offhours_order = next(row for row in flagged if row["order_id"] == "O04")
    assert len(flagged) == 13
    assert offhours_order["order_datetime"] == "2025-06-03 08:59:00"
    assert offhours_order["gateways_used"] == '["A","B"]'
    assert list(offhours_order)[-5:] == [
        "hour",
        "minute",
        rules.OFFHOURS,
        "weekday",
        rules.WEEKEND,
    ]

    (report,) = read_json_lines(output / "report.json" / "overview")
    assert datetime.strptime(
        report["metadata"].pop("run_timestamp"), "%Y-%m-%d %H:%M:%S"
    )
    assert report["metadata"] == {
        "total_orders": 16,
        "total_payments": 18,
        "total_refunds": 6,
        "filtered_orders": 16,
        "flagged_orders": 13,
        "anomaly_summary": FLAG_TOTALS,
        "filters": {
            "date_from": None,
            "date_to": None,
            "offhours": "21:00-09:00",
            "weekend": True,
        },
    }
    assert report["anomaly_counts"] == FLAG_TOTALS
    assert [row["date"] for row in report["overall_metrics"]] == [
        row["date"] for row in summary
    ]
    details = read_json_lines(output / "report.json" / "detailed_anomalies")
    assert [row["order_id"] for row in details if row["customer_id"] is None] == ["O12"]


@pytest.mark.parametrize("file_format", ["xlsx", "csv", "parquet"])
def test_each_input_format_produces_expected_report(spark, tmp_path, file_format):
    paths = [tmp_path / f"{feed.kind}.{file_format}" for feed in FEEDS]
    for path, text, df in zip(
        paths, worked_example.INPUT_CSVS, worked_example.create_raw_dataframes(spark)
    ):
        if file_format == "xlsx":
            path.write_bytes(workbook(build_sheet_xml(worked_example.grid(text))))
        elif file_format == "csv":
            path.write_text(text)
        else:
            df.write.parquet(str(path))
    inputs = [f"--{feed.kind}={path}" for feed, path in zip(FEEDS, paths)]
    options = [f"--outdir={tmp_path}/out", "--offhours=21:00-09:00", "--weekend"]
    assert main(["run", *inputs, *options]) == 0
    summary_df = RunFolder(spark, f"{tmp_path}/out").summary()
    assert (
        list(map(tuple, summary_df.collect())) == worked_example.EXPECTED_DAILY_REPORT
    )


def test_flagged_orders_preserve_extra_columns_with_special_names(spark, tmp_path):
    orders, payments, refunds = worked_example.create_raw_dataframes(spark)
    extra_cols = {
        name: F.lit(name)
        for name in ("v.a.t.", "ship to", "a`b", "date", "x_anomaly_note")
    }
    run = reconcile(
        spark, orders.withColumns(extra_cols), payments, refunds, str(tmp_path)
    )
    flagged = run.flagged_orders().collect()
    assert len(flagged) == 11
    assert all(row[name] == name for row in flagged for name in extra_cols)


def test_cli_inspects_run_and_reports_errors(spark, tmp_path, capsys):
    assert main(["inspect", f"--outdir={tmp_path}"]) == 1
    assert "run the reconciliation into it first" in capsys.readouterr().err
    assert (
        main(["run", "--orders=a", "--payments=b", "--refunds=c", "--offhours=night"])
        == 1
    )
    assert "offhours must be" in capsys.readouterr().err

    reconcile(spark, *worked_example.create_raw_dataframes(spark), str(tmp_path))
    assert main(["inspect", f"--outdir={tmp_path}"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("2025-06-02", "O02", "net_revenue", "saved_rows")
    )


def test_cli_lists_and_runs_queries(spark, small_shop, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "refund_totals" in capsys.readouterr().out
    assert (
        main(["query", "refund_totals", small_shop, f"--save={tmp_path}/totals"]) == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/totals")
    assert_same_rows(
        collect_rows(saved_df), reference_rows("refund_totals", small_shop)
    )


def test_interrupted_rerun_is_unreadable_until_retried(spark, tmp_path):
    raw_dfs = worked_example.create_raw_dataframes(spark)
    last_day_options = RunOptions(date_from="2025-06-07", weekend=True)
    run = reconcile(spark, *raw_dfs, str(tmp_path), ALL_RULES_OPTIONS)
    (tmp_path / "notes.txt").write_text("kept")
    steps = reconcile_stepwise(Books.of(*raw_dfs), run, last_day_options)
    assert next(steps) == "summary.csv"
    steps.close()
    with pytest.raises(MissingOutputs, match="has not finished"):
        run.flagged_orders()

    reconcile(spark, *raw_dfs, str(tmp_path), last_day_options)
    counts = sorted(map(tuple, inspection.count_output_rows(run).collect()))
    assert counts == [("anomalies", 2, 2), ("report_details", 2, 2), ("summary", 1, 2)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_invalid_input_leaves_previous_run_readable(spark, tmp_path):
    orders, payments, refunds = worked_example.create_raw_dataframes(spark)
    run = reconcile(spark, orders, payments, refunds, str(tmp_path))
    with pytest.raises(
        InputError, match="payments input lacks required columns: gateway"
    ):
        reconcile(spark, orders, payments.drop("gateway"), refunds, str(tmp_path))
    assert run.summary().count() == 5


def test_unmanaged_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "summary.csv").write_text("written by hand")
    with pytest.raises(FileExistsError, match="summary.csv"):
        reconcile(spark, *worked_example.create_raw_dataframes(spark), str(tmp_path))
    assert (tmp_path / "summary.csv").read_text() == "written by hand"


def test_saved_report_matches_reference_sql(spark, awkward_shop, tmp_path):
    report = (
        queries.run_report_json(spark, awkward_shop, str(tmp_path)).first().asDict()
    )
    (counts,) = reference_rows("run_counts", awkward_shop)
    flags = {
        row["flag"]: row["flagged_rows"]
        for row in reference_rows("flag_totals", awkward_shop)
    }
    assert (counts | flags).items() <= report.items()
    assert (
        report["metric_days"]
        == run_reference_sql("daily_summary", awkward_shop).num_rows
    )
    details = reference_rows("order_details", awkward_shop)
    assert report["detail_records"] == len(details)
    assert_same_rows(collect_rows(RunFolder(spark, str(tmp_path)).details()), details)


def test_each_request_matches_standalone_run(spark, tmp_path):
    valid_options = {
        1: (None, "", None, None),
        2: ("2025-06-07", None, "21:00-09:00", True),
        3: ("2025-06-05", "2025-06-02", None, False),
        4: (None, "2025-06-04 12:00", "9:0-9:0", False),
    }
    rows = [(run_id, *options) for run_id, options in valid_options.items()] + [
        (5, "soon", "", "", True)
    ]
    schema = "run_id LONG, date_from STRING, date_to STRING, offhours STRING, weekend BOOLEAN"
    books = Books.of(*worked_example.create_raw_dataframes(spark))
    results_df = run_requests(spark.createDataFrame(rows, schema), books, str(tmp_path))
    results = {row.run_id: row for row in results_df.collect()}

    rejected = results.pop(5)
    assert (rejected.status, rejected.total_orders) == ("rejected", None)
    assert "date_from" in rejected.reason and not (tmp_path / "run_5").exists()
    for run_id, options in valid_options.items():
        checked_df = books.checked_orders(RunOptions(*options))
        flags = [[row[flag] for flag in rules.FLAGS] for row in checked_df.collect()]
        totals = [sum(row[index] for row in flags) for index in range(len(rules.FLAGS))]
        assert results[run_id] == (
            run_id,
            "done",
            None,
            len(flags),
            sum(map(any, flags)),
            *totals,
        )
        run = RunFolder(spark, f"{tmp_path}/run_{run_id}")
        assert_same_rows(
            collect_rows(run.details()), collect_rows(order_details(checked_df))
        )


def test_spark_job_count_per_additional_request_is_bounded(spark, tmp_path):
    books = Books.of(*worked_example.create_raw_dataframes(spark))
    sc = spark.sparkContext

    def count_jobs(num_requests):
        rows = [
            (hour, None, None, f"{hour}:00-9:00", True) for hour in range(num_requests)
        ]
        output_dir = f"{tmp_path}/{num_requests}"
        sc.setLocalProperty("spark.jobGroup.id", output_dir)
        try:
            run_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), books, output_dir)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(output_dir))

    assert 0 < count_jobs(4) - count_jobs(1) < 3 * 6


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_batched_requests_write_same_metrics_as_standalone_runs(
    spark, tmp_path, request, shop
):
    books = Books.in_folder(spark, request.getfixturevalue(shop))
    unfiltered = (None, "", "21:00-09:00", None)
    date_filtered = ("2025-06-07", None, None, True)
    rows = [(1, *unfiltered), (2, *date_filtered), (3, *unfiltered)]
    run_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), books, str(tmp_path))

    def read_metrics(name):
        (overview,) = read_json_lines(tmp_path / name / "report.json/overview")
        del overview["metadata"]["run_timestamp"]
        return overview, [
            part.read_text() for part in tmp_path.glob(f"{name}/summary.csv/part-*")
        ]

    for run_id, *options in rows[:2]:
        reconcile_feeds(
            books, RunFolder(spark, f"{tmp_path}/alone"), RunOptions(*options)
        )
        assert read_metrics(f"run_{run_id}") == read_metrics("alone")
    assert read_metrics("run_3") == read_metrics("run_1")


def test_rejected_requests_do_not_read_feeds(spark, tmp_path):
    books = Books.of(*worked_example.create_raw_dataframes(spark))
    unreadable = Books(
        lambda feed: books.raw(feed).filter(F.raise_error(F.lit("read")).isNull())
    )
    requests = spark.createDataFrame([(1, "soon", None, None, None)], REQUEST_SCHEMA)
    assert (
        run_requests(requests, unreadable, str(tmp_path)).first().status == "rejected"
    )


def test_request_outputs_are_gzip_compressed_by_default(spark, tmp_path):
    schema = "run_id LONG, date_from STRING, date_to STRING, offhours STRING, weekend BOOLEAN"
    requests = spark.createDataFrame([(1, None, None, "8:00-8:00", True)], schema)
    books = make_feeds(spark, [order(order_id) for order_id in range(2000)])
    run_requests(requests, books, f"{tmp_path}/small")
    run_requests(requests, books, f"{tmp_path}/plain", compression=None)
    for output in ("anomalies.csv", "report.json/detailed_anomalies"):
        compressed, uncompressed = (
            b"".join(
                part.read_bytes()
                for part in tmp_path.glob(f"{name}/run_1/{output}/part-*")
            )
            for name in ("small", "plain")
        )
        assert len(compressed) < len(uncompressed) / 5
        assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
            uncompressed.splitlines()
        )
    assert RunFolder(spark, f"{tmp_path}/small/run_1").flagged_orders().count() == 2000


def feeds_from_scan(scanned_df):
    """Build the feeds that the upload jobs are expected to produce from the scanned rows."""

    def select_feed(feed):
        column_mapping = {"event_time": feed.time_column, "amount": feed.amount_column}
        if feed.id_column != "order_id":
            column_mapping["record_id"] = feed.id_column
        feed_df = scanned_df.filter(F.col("kind") == feed.kind)
        return feed_df.drop("file_path", "row_no").withColumnsRenamed(column_mapping)

    return Books(select_feed)


def test_workbook_job_reconciles_scanned_rows(spark, medium_shop):
    books = feeds_from_scan(scans.scan_workbooks(spark, medium_shop))
    expected = summaries.daily_report(
        books.checked_orders(RunOptions(offhours="21:00-09:00"))
    )
    actual = queries.reconcile_from_workbooks(spark, medium_shop)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_csv_job_reconciles_scanned_rows(spark, medium_shop):
    books = feeds_from_scan(scans.scan_csv_files(spark, medium_shop))
    expected = rules.flagged_orders(books.checked_orders(RunOptions(weekend=True)))
    actual = queries.reconcile_from_csv(spark, medium_shop)
    assert_same_rows(
        collect_rows(actual), collect_rows(expected.select(*actual.columns))
    )


def test_reload_overwrites_tables_and_quarantines_null_key_rows(spark, tmp_path):
    books = Books.of(*worked_example.create_raw_dataframes(spark))
    for _ in range(2):
        load_stats = load_clean_tables(spark, books, str(tmp_path))
    assert ("payments", 21, 1, 2, 18, 1, 0) in load_stats.collect()
    assert (
        spark.read.parquet(f"{tmp_path}/clean_orders.parquet").dtypes
        == books.orders.dtypes
    )
    null_key_rows = spark.read.parquet(f"{tmp_path}/keyless_payments.parquet").collect()
    assert sorted(row.drop_reason for row in null_key_rows) == [
        "no order_id",
        "no payment_id",
    ]


def test_mixed_type_join_keys_match_and_date_bounds_respect_seconds(spark, tmp_path):
    order_time = datetime(2025, 6, 14, 23, 59, 30)
    orders = spark.createDataFrame(
        [
            (order_id, order_time, 10)
            for order_id in ("7", "007", "123456789012345", "7.5", "NaN", "70")
        ],
        "order_id STRING, order_datetime TIMESTAMP_NTZ, order_amount INT",
    )
    float_ids = (7.0, 123456789012345.0, 7.5, float("nan"))
    payments = spark.createDataFrame(
        [(1, order_id, None, 10, "SUCCESS", "A") for order_id in float_ids],
        "payment_id INT, order_id DOUBLE, payment_datetime STRING, paid_amount INT, "
        "payment_status STRING, gateway STRING",
    )
    refunds = spark.createDataFrame(
        [(1, Decimal(7), None, 1), (2, Decimal(70), None, 2)],
        "refund_id INT, order_id DECIMAL(20,2), refund_datetime STRING, refund_amount INT",
    )
    options = RunOptions(date_to="2025-06-14 23:59:59", weekend=True)
    run = reconcile(spark, orders, payments, refunds, str(tmp_path), options)
    flagged = run.flagged_orders().collect()
    assert {row.order_id: (row.success_sum, row.refund_sum) for row in flagged} == {
        "7": (10, 1),
        "007": (0, 0),
        "123456789012345": (10, 0),
        "7.5": (10, 0),
        "NaN": (0, 0),
        "70": (0, 2),
    }


def test_rerun_clears_previous_malformed_records(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "order_id,order_datetime,order_amount\n1,,5\ntoo,short\n"
    )
    orders, payments, refunds = map(make_feeds(spark, [order(1)]).raw, FEEDS)
    malformed_path = tmp_path / "out" / "problems" / "malformed_records.json"
    reconcile(spark, f"{tmp_path}/orders.csv", payments, refunds, f"{tmp_path}/out")
    assert [record["cells"] for record in read_json_lines(malformed_path)] == [
        ["too", "short"]
    ]
    reconcile(spark, orders, payments, refunds, f"{tmp_path}/out")
    assert read_json_lines(malformed_path) == []


def test_requests_reject_bounds_with_seconds_or_t_separator(spark, tmp_path):
    requests = spark.createDataFrame(
        [
            (1, "2025-06-01T10:00", None, None, None),
            (2, None, "2025-06-01 23:59:59", None, None),
        ],
        "run_id BIGINT, date_from STRING, date_to STRING, offhours STRING, weekend BOOLEAN",
    )
    results = run_requests(
        requests, make_feeds(spark, [order(1)]), str(tmp_path)
    ).collect()
    assert [result.status for result in results] == ["rejected"] * 2

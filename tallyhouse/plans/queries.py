"""Jobs that run on the tables in a folder. Each returns rows read back from its saved output.

``output_path`` is where a job writes; it defaults to a new scratch folder.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS
from tallyhouse.operators.rules import FLAGS
from tallyhouse.options import (
    ALL_RULES_OPTIONS,
    MIDSUMMER_OPTIONS,
    NIGHT_HOURS,
    DEFAULT_OPTIONS,
    RunOptions,
)
from tallyhouse.plans import inspection, load
from tallyhouse.plans.outputs import RunFolder
from tallyhouse.plans.requests import run_requests
from tallyhouse.plans.run import reconcile, reconcile_feeds, reconcile_stepwise
from tallyhouse.sources.queries import read_csv_uploads, read_workbook_uploads
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.uploads import ParsedUploads
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.typed_text import write_csv

MIDSUMMER_ALL_RULES_OPTIONS = replace(
    MIDSUMMER_OPTIONS, offhours=NIGHT_HOURS, weekend=True
)


def reconcile_default_run(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Reconcile all dates with the six default rules and return the saved daily summary."""
    return _run(spark, folder, output_path, DEFAULT_OPTIONS).summary()


def reconcile_all_options_run(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    options: RunOptions = MIDSUMMER_ALL_RULES_OPTIONS,
) -> DataFrame:
    """Reconcile a date range with both optional rules and return the saved flagged orders."""
    return _run(spark, folder, output_path, options).flagged_orders()


def reconcile_from_workbooks(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Reconcile uploaded workbooks with the off-hours rule and return the saved daily summary."""
    uploads = read_workbook_uploads(spark, folder)
    return _run_uploads(
        spark, uploads, output_path, RunOptions(offhours=NIGHT_HOURS)
    ).summary()


def reconcile_from_csv(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Reconcile uploaded CSV files with the weekend rule and return the saved flagged orders."""
    run_folder = _run_uploads(
        spark, read_csv_uploads(spark, folder), output_path, RunOptions(weekend=True)
    )
    order_columns = (
        "order_id",
        "customer_id",
        "order_datetime",
        "order_amount",
        "remark",
    )
    return run_folder.flagged_orders().select(
        *order_columns, "success_sum", "refund_sum", *FLAGS
    )


def reconcile_requested_runs(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Run the job once per row of ``run_requests`` and return each request's status and counts."""
    requests_df = read_table(spark, folder, "run_requests")
    feeds = Books.in_folder(spark, folder)
    return run_requests(
        requests_df, feeds, output_path or new_scratch_path(spark, "runs")
    ).drop("reason")


def reconcile_restart(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Simulate recovery: rerun over existing outputs, stop after the first output, and restart.

    Returns the row and flag counts of the saved outputs, which must reflect only the rerun.
    """
    feeds = Books.in_folder(spark, folder)
    run_folder = reconcile_feeds(
        feeds, _resolve_run_folder(spark, output_path), ALL_RULES_OPTIONS
    )
    with closing(
        reconcile_stepwise(feeds, run_folder, MIDSUMMER_OPTIONS)
    ) as interrupted_run:
        next(interrupted_run)
    return inspection.count_output_rows(
        reconcile_feeds(feeds, run_folder, MIDSUMMER_OPTIONS)
    )


def run_report_json(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Reconcile with all rules enabled and return the saved JSON report flattened to one row."""
    return inspection.flatten_report(
        _run(spark, folder, output_path, ALL_RULES_OPTIONS)
    )


def inspect_saved_summary(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Return statistics for each numeric column of a default run's saved summary.

    Also writes the ten earliest days to ``summary_preview.csv`` in the same output folder.
    """
    run_folder = _run(spark, folder, output_path, DEFAULT_OPTIONS)
    profile = inspection.profile_summary(run_folder)
    write_csv(profile.preview, f"{run_folder.path}/summary_preview.csv")
    return profile.statistics


def inspect_saved_anomalies(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Reconcile with all rules enabled and return flag counts from the saved flagged orders."""
    return inspection.count_saved_flags(
        _run(spark, folder, output_path, ALL_RULES_OPTIONS)
    )


def load_clean_tables(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Save the three cleaned tables and return counts of kept, duplicate and missing-key rows."""
    feeds = Books.in_folder(spark, folder)
    return load.load_clean_tables(
        spark, feeds, output_path or new_scratch_path(spark, "clean")
    )


def _resolve_run_folder(spark: SparkSession, output_path: str | None) -> RunFolder:
    return RunFolder(spark, output_path or new_scratch_path(spark, "run"))


def _run(
    spark: SparkSession, folder: str, output_path: str | None, options: RunOptions
) -> RunFolder:
    input_dfs = (read_table(spark, folder, feed.table) for feed in FEEDS)
    return reconcile(
        spark, *input_dfs, output_path or new_scratch_path(spark, "run"), options
    )


def _run_uploads(
    spark: SparkSession,
    uploads: ParsedUploads,
    output_path: str | None,
    options: RunOptions,
) -> RunFolder:
    staged = uploads.staged()
    return reconcile(
        spark,
        staged,
        staged,
        staged,
        output_path or new_scratch_path(spark, "run"),
        options,
    )

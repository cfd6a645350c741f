"""The reconciliation job: clean three feeds, total and flag each order, and save three outputs."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.operators.cleaning import filter_by_date_range
from tallyhouse.operators.explanations import order_details
from tallyhouse.operators.fences import collect_global_fences
from tallyhouse.operators.rules import apply_rules
from tallyhouse.operators.totals import with_totals
from tallyhouse.options import DEFAULT_OPTIONS, RunOptions
from tallyhouse.plans import outputs, report
from tallyhouse.plans.outputs import RunFolder
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import FeedInput, read_feed
from tallyhouse.sources.uploads import ParsedUploads
from tallyhouse.storage.scratch import checkpoint, held

log = logging.getLogger(__name__)

Source = str | DataFrame | ParsedUploads


def reconcile(
    spark: SparkSession,
    orders: Source,
    payments: Source,
    refunds: Source,
    output_folder: str,
    options: RunOptions = DEFAULT_OPTIONS,
    file_format: str | None = None,
) -> RunFolder:
    """Run the whole job and return its saved outputs.

    Each input is a path to Excel, CSV or Parquet files, a DataFrame of raw rows or a
    ``ParsedUploads``; formats and id types may differ between them. The output folder is created if
    needed, and outputs from a previous run are overwritten. Rejected input files and malformed
    records are listed in its ``problems/`` subfolder.
    """

    def open_input(feed: Feed, source: Source) -> FeedInput:
        if isinstance(source, DataFrame):
            return FeedInput(source)
        if isinstance(source, ParsedUploads):
            return FeedInput(source.raw_feed(feed), source)
        return read_feed(spark, feed, source, file_format)

    inputs = list(map(open_input, FEEDS, (orders, payments, refunds)))
    uploads = list(
        dict.fromkeys(feed_input.intake for feed_input in inputs if feed_input.intake)
    )
    feeds = Books.of(*(feed_input.rows for feed_input in inputs))
    return reconcile_feeds(feeds, RunFolder(spark, output_folder), options, uploads)


def reconcile_feeds(
    feeds: Books,
    run_folder: RunFolder,
    options: RunOptions,
    uploads: Sequence[ParsedUploads] = (),
) -> RunFolder:
    for output_name in reconcile_stepwise(feeds, run_folder, options, uploads):
        log.info("Saved %s in %s", output_name, run_folder.path)
    return run_folder


def reconcile_stepwise(
    feeds: Books,
    run_folder: RunFolder,
    options: RunOptions,
    uploads: Sequence[ParsedUploads] = (),
) -> Iterator[str]:
    """Run the job, yielding the name of each output once it is saved.

    Each feed is read and cleaned once; the totals and order view are cached for all outputs.
    An interrupted run leaves the folder marked incomplete and is safe to retry.
    """
    orders_df = filter_by_date_range(feeds.orders, options.earliest, options.latest)
    with (
        held(
            report.compute_totals_with_counts(feeds.payments, feeds.refunds)
        ) as totals_df,
        held(
            with_totals(orders_df, totals_df.drop(*report.ROW_COUNTS))
        ) as order_view_df,
    ):
        fences = collect_global_fences(order_view_df, options.thresholds.fence_width)
        checked_df = apply_rules(order_view_df, fences, options)
        daily_totals_df = checkpoint(report.compute_daily_totals(checked_df))
        yield from save_outputs(
            checked_df,
            daily_totals_df,
            report.row_count_subqueries(totals_df),
            run_folder,
            options,
            uploads,
        )


def save_outputs(
    checked_df: DataFrame,
    daily_totals_df: DataFrame,
    row_counts: Sequence[Column],
    run_folder: RunFolder,
    options: RunOptions,
    uploads: Sequence[ParsedUploads] = (),
) -> Iterator[str]:
    """Save the summary of a flagged order view, then write the larger outputs concurrently.

    ``daily_totals_df`` is ``report.compute_daily_totals`` applied to that view. Two outputs read
    it, so materialize it first.
    """
    overview_df = report.overview(daily_totals_df, row_counts, options, datetime.now())
    concurrent_writes = (
        partial(
            run_folder.save_flagged_orders, report.flagged_rows(checked_df, options)
        ),
        partial(run_folder.save_report, overview_df, order_details(checked_df)),
        partial(run_folder.save_problems, uploads),
    )
    run_folder.begin()
    run_folder.save_summary(report.build_daily_summary(daily_totals_df))
    yield outputs.SUMMARY
    run_concurrently(run_folder.spark, lambda write: write(), concurrent_writes)
    run_folder.finish()
    yield from (outputs.ANOMALIES, outputs.REPORT)

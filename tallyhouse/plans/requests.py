"""Process a table of run requests, each applying its own options to the same feeds."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import is_in_date_range
from tallyhouse.operators.fences import compute_amount_fences, fence_literal
from tallyhouse.operators.rules import FLAGS, apply_rules
from tallyhouse.operators.totals import with_totals
from tallyhouse.options import DEFAULT_OPTIONS, OptionError, RunOptions
from tallyhouse.plans import report
from tallyhouse.plans.outputs import RunFolder
from tallyhouse.plans.run import save_outputs
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import checkpoint, held, new_scratch_path
from tallyhouse.storage.tables import AppendOnlyTable
from tallyhouse.storage.typed_text import read_json, write_json

_REQUESTS_PER_BATCH = 32
_UNSUPPORTED_TIME_PATTERN = re.compile("T|:.*:")
_COUNTS = ("total_orders", "flagged_orders", *FLAGS)
# Requests cannot set thresholds, so an order's other flags are the same in every run.
_OPTION_DEPENDENT_FLAGS = (rules.OUTLIER_AMOUNT, rules.OFFHOURS, rules.WEEKEND)
_OUTCOME_SCHEMA = ", ".join(
    [
        "run_id BIGINT, status STRING, reason STRING",
        *(f"{name} BIGINT" for name in _COUNTS),
    ]
)


class _Request(NamedTuple):
    run_id: int
    options: RunOptions | None
    rejection: str | None


def run_requests(
    requests_df: DataFrame,
    feeds: Books,
    output_folder: str,
    compression: str | None = "gzip",
) -> DataFrame:
    """Validate and run every request, returning one row per request with its status and counts.

    ``requests_df`` has ``run_id``, ``date_from``, ``date_to``, ``offhours`` and ``weekend``. Each
    run writes to ``run_<run_id>`` under the output folder, and the returned table is saved as
    ``requests.json``. A malformed request is ``rejected`` with a ``reason`` and is not executed.

    The feeds are cleaned and joined once for all runs, since no option changes an order's totals.
    Outlier fences and daily totals each take one pass per batch of runs.
    Every run writes its flagged orders twice, so the output can quickly far exceed the input size.
    Those files are therefore compressed unless ``compression`` is ``None``.
    """
    spark = requests_df.sparkSession
    outcomes = AppendOnlyTable(
        spark, new_scratch_path(spark, "outcomes"), _OUTCOME_SCHEMA
    )
    with (
        held(
            report.compute_totals_with_counts(feeds.payments, feeds.refunds)
        ) as totals_df,
        held(
            totals_df.agg(*(F.sum(name).alias(name) for name in report.ROW_COUNTS))
        ) as row_counts_df,
        held(
            with_totals(feeds.orders, totals_df.drop(*report.ROW_COUNTS))
        ) as order_view_df,
    ):
        for batch_id, batch in enumerate(_iter_validated_batches(requests_df)):
            rows = _process_batch(
                batch, order_view_df, row_counts_df, output_folder, compression
            )
            outcomes.append(batch_id, spark.createDataFrame(rows, _OUTCOME_SCHEMA))
    write_json(outcomes.read(), f"{output_folder}/requests.json")
    return read_json(spark, f"{output_folder}/requests.json")


def _iter_validated_batches(requests_df: DataFrame) -> Iterator[list[_Request]]:
    validated = map(_validate, requests_df.toLocalIterator())
    while batch := list(islice(validated, _REQUESTS_PER_BATCH)):
        yield batch


def _validate(row: Row) -> _Request:
    try:
        options = RunOptions(
            row.date_from, row.date_to, row.offhours, bool(row.weekend)
        )
    except OptionError as error:
        return _Request(row.run_id, None, str(error))
    for name in ("date_from", "date_to"):
        if _UNSUPPORTED_TIME_PATTERN.search(row[name] or ""):
            reason = f"a request's {name} must be YYYY-MM-DD or YYYY-MM-DD HH:MM, not {row[name]!r}"
            return _Request(row.run_id, None, reason)
    return _Request(row.run_id, options, None)


def _process_batch(
    batch: Sequence[_Request],
    order_view_df: DataFrame,
    row_counts_df: DataFrame,
    output_folder: str,
    compression: str | None,
) -> list[tuple]:
    spark = order_view_df.sparkSession
    option_sets = list(
        dict.fromkeys(request.options for request in batch if request.options)
    )
    fences_by_range = _compute_fences_by_range(order_view_df, option_sets)
    daily_totals_by_run = _compute_daily_totals_by_run(
        order_view_df, option_sets, fences_by_range
    )
    row_counts = (
        [F.lit(count or 0).cast("bigint") for count in row_counts_df.first()]
        if option_sets
        else []
    )

    def process_request(request: _Request) -> tuple:
        run_id, options, rejection_reason = request
        if options is None:
            return (run_id, "rejected", rejection_reason, *(None for _ in _COUNTS))
        date_range = options.earliest, options.latest
        checked_df = apply_rules(
            order_view_df.filter(is_in_date_range(*date_range)),
            fences_by_range[date_range],
            options,
        )
        run_folder = RunFolder(spark, f"{output_folder}/run_{run_id}", compression)
        list(
            save_outputs(
                checked_df,
                daily_totals_by_run[options],
                row_counts,
                run_folder,
                options,
            )
        )
        overview_df = run_folder.overview().select("metadata.*", "anomaly_counts.*")
        return (run_id, "done", None, *overview_df.select(*_COUNTS).first())

    return run_concurrently(spark, process_request, batch)


def _compute_fences_by_range(
    order_view_df: DataFrame, option_sets: Sequence[RunOptions]
) -> dict[tuple, Column]:
    """Compute the outlier fences for each distinct date range in one grouped quantile search."""
    date_ranges = list(
        dict.fromkeys((options.earliest, options.latest) for options in option_sets)
    )
    if not date_ranges:
        return {}
    range_ids = F.array(
        *(
            F.when(is_in_date_range(*date_range), range_id)
            for range_id, date_range in enumerate(date_ranges)
        )
    )
    amounts_df = order_view_df.select(
        F.explode(F.array_compact(range_ids)).alias("range"), "order_amount"
    )
    # Checkpoint to avoid rescanning the order view at each level of the quantile search.
    counts_df = checkpoint(amounts_df.groupBy("range", "order_amount").count())
    fences_df = compute_amount_fences(counts_df, by=["range"], weight="count")
    fences_by_id = dict(fences_df.select("range", "fences").collect())
    return {
        date_range: fence_literal(fences_by_id.get(range_id))
        for range_id, date_range in enumerate(date_ranges)
    }


def _compute_daily_totals_by_run(
    order_view_df: DataFrame,
    option_sets: Sequence[RunOptions],
    fences_by_range: Mapping[tuple, Column],
) -> dict[RunOptions, DataFrame]:
    """Eagerly compute the daily totals of every run in one pass over the order view."""
    if not option_sets:
        return {}

    def build_run_flags(run_index: int, options: RunOptions) -> Column:
        date_range = options.earliest, options.latest
        rule_columns = rules.build_rule_columns(fences_by_range[date_range], options)
        flags = (rule_columns[flag].alias(flag) for flag in _OPTION_DEPENDENT_FLAGS)
        return F.when(
            is_in_date_range(*date_range),
            F.struct(F.lit(run_index).alias("run"), *flags),
        )

    run_flags = F.array(
        *(
            build_run_flags(run_index, options)
            for run_index, options in enumerate(option_sets)
        )
    )
    exploded_df = apply_rules(
        order_view_df, fence_literal(None), DEFAULT_OPTIONS
    ).select(
        "order_datetime",
        "success_sum",
        "refund_sum",
        *(flag for flag in FLAGS if flag not in _OPTION_DEPENDENT_FLAGS),
        F.inline(F.array_compact(run_flags)),
    )
    run_column = F.col("run")
    daily_totals_df = checkpoint(
        report.compute_daily_totals(exploded_df, also_by=[run_column])
    )
    # Each run has one row per day. A single partition lets its report aggregate without a shuffle.
    return {
        options: daily_totals_df.filter(run_column == run_index).drop("run").coalesce(1)
        for run_index, options in enumerate(option_sets)
    }

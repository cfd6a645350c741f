"""Inspect a completed run using only its output files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import summaries
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.operators.rules import FLAGS, flag_count
from tallyhouse.plans.outputs import RunFolder


class SummaryProfile(NamedTuple):
    """The ten earliest days of a saved summary, and the statistics of its numeric columns."""

    preview: DataFrame
    statistics: DataFrame


def profile_summary(run: RunFolder) -> SummaryProfile:
    summary_df = run.summary()
    return SummaryProfile(
        summaries.preview(summary_df, ["date"]), summaries.describe_daily(summary_df)
    )


def count_saved_flags(run: RunFolder) -> DataFrame:
    """Count the saved records that raise each flag, along with the total number saved."""
    return summaries.flag_totals(run.flagged_orders()).withColumnRenamed(
        "total_rows", "saved_rows"
    )


def flatten_report(run: RunFolder) -> DataFrame:
    """Flatten the saved report into one row of counts, options, flag totals and list lengths."""
    count_fields = (
        "total_orders",
        "total_payments",
        "total_refunds",
        "filtered_orders",
    )
    return run.overview().select(
        "metadata.run_timestamp",
        *(f"metadata.{name}" for name in count_fields),
        "metadata.filters.*",
        "anomaly_counts.*",
        F.size("overall_metrics").cast("bigint").alias("metric_days"),
        run.details().agg(F.count("*")).scalar().alias("detail_records"),
    )


def count_output_rows(run: RunFolder) -> DataFrame:
    """Count the rows and raised flags in each saved output.

    In a valid run the flag counts match across outputs, except that the summary omits undated orders.
    """

    def count_output(
        output_name: str, df: DataFrame, flags_per_row: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(output_name).alias("output"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(flags_per_row), F.lit(0)).alias("flag_count"),
        )

    return union_by_name(
        count_output("summary", run.summary(), sum(map(F.col, FLAGS))),
        count_output("anomalies", run.flagged_orders(), flag_count()),
        count_output("report_details", run.details(), F.size("anomalies")),
    )

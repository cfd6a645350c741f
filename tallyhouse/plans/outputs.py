"""Read and write the output folder of a run.

::

    summary.csv/                      one row per order date, ascending
    anomalies.csv/                    every flagged order row, with all its columns
    report.json/overview/             one object: metadata, daily metrics and flag totals
    report.json/detailed_anomalies/   one object per flagged order row
    problems/                         rejected input files and malformed records
    _STATUS                           "complete" once all of these belong to the same run

The details grow with the data, which is why the report is two JSON Lines outputs and not one
document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.uploads import ParsedUploads
from tallyhouse.storage.files import SharedPath
from tallyhouse.storage.typed_text import read_csv, read_json, write_csv, write_json

SUMMARY = "summary.csv"
ANOMALIES = "anomalies.csv"
REPORT = "report.json"
OVERVIEW = f"{REPORT}/overview"
DETAILS = f"{REPORT}/detailed_anomalies"
PROBLEMS = "problems"

_WRITING, _COMPLETE = "writing", "complete"


class MissingOutputs(FileNotFoundError):
    """Raised when a folder does not contain a completed run."""


class RunFolder:
    """Writes a run's outputs and reads them back with their original schemas.

    Saving overwrites only the outputs listed above. Reads fail between ``begin`` and ``finish``, so
    readers never see a mix of two runs.

    A ``compression`` codec such as ``gzip`` applies to the two outputs that grow with the number of
    orders. It is transparent to readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, compression: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._compression = compression
        self._status = SharedPath(spark, f"{path}/_STATUS")

    def begin(self) -> None:
        self._status.write_text(_WRITING)

    def save_summary(self, summary_df: DataFrame) -> None:
        # One row per day is small enough for the single sorted file that users expect.
        write_csv(
            summary_df.coalesce(1).sortWithinPartitions("date"),
            f"{self.path}/{SUMMARY}",
        )

    def save_flagged_orders(self, flagged_df: DataFrame) -> None:
        write_csv(flagged_df, f"{self.path}/{ANOMALIES}", self._compression)

    def save_report(self, overview_df: DataFrame, details_df: DataFrame) -> None:
        write_args = (
            (overview_df, f"{self.path}/{OVERVIEW}"),
            (details_df, f"{self.path}/{DETAILS}", self._compression),
        )
        run_concurrently(self.spark, lambda args: write_json(*args), write_args)

    def save_problems(self, uploads: Sequence[ParsedUploads]) -> None:
        """Write rejected files and records. With no ``uploads``, clear those of a previous run."""
        problems_path = f"{self.path}/{PROBLEMS}"
        if uploads or SharedPath(self.spark, problems_path).exists():
            ParsedUploads.pooled(self.spark, uploads).report_problems(problems_path)

    def finish(self) -> None:
        self._status.write_text(_COMPLETE)

    def summary(self) -> DataFrame:
        return read_csv(self.spark, self.locate(SUMMARY))

    def flagged_orders(self) -> DataFrame:
        return read_csv(self.spark, self.locate(ANOMALIES))

    def overview(self) -> DataFrame:
        return read_json(self.spark, self.locate(OVERVIEW))

    def details(self) -> DataFrame:
        return read_json(self.spark, self.locate(DETAILS))

    def locate(self, output_name: str) -> str:
        """Return the path of an output, or raise ``MissingOutputs`` if the run is not complete."""
        if not self._status.exists():
            raise MissingOutputs(
                f"No outputs in {self.path}; run the reconciliation into it first"
            )
        if self._status.read_text() != _COMPLETE:
            raise MissingOutputs(
                f"The run into {self.path} has not finished; start it again"
            )
        return f"{self.path}/{output_name}"

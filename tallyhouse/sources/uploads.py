"""Validate uploaded workbooks and CSV files, and parse the valid ones using each file's header.

The input is a batch or streaming DataFrame of whole files with ``file_path``, ``kind`` and
``content``, read from a table or Spark's ``binaryFile`` source. Files are distributed across tasks,
and an invalid file does not affect the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.feeds import FEEDS, ORDERS, Feed
from tallyhouse.functions.text import parse_amount, parse_time
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources import xlsx
from tallyhouse.sources.delimited import split_records
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.typed_text import write_json

log = logging.getLogger(__name__)

# Serialize the xlsx parser with the job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Strings that spreadsheets and data tools write for missing values. They must match the whole cell.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
ACCEPTED = "accepted"
KNOWN_TEXT_COLUMNS = ("customer_id", "payment_status", "gateway", "remark")
_RECORD_SCHEMA = (
    "file_path STRING, kind STRING, status STRING, part STRING, missing_columns STRING, "
    "row_no INT, header ARRAY<STRING>, cells ARRAY<STRING>"
)


def null_if_missing(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


@dataclass(frozen=True)
class ParsedUploads:
    """Records parsed from uploaded files.

    Every row of ``records`` carries its file's ``status`` and ``header``. The ``part`` column holds
    the record type: ``file`` metadata, a data ``row`` or a ``malformed`` record.
    """

    records: DataFrame

    @classmethod
    def of_workbooks(cls, files_df: DataFrame) -> ParsedUploads:
        """Parse the first sheet of each workbook, skipping rows with no values."""
        # Repartition, as parsing costs far more per byte than the scan that sized the partitions.
        repartitioned_df = files_df.select("file_path", "kind", "content").repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_path"
        )
        sheets_df = repartitioned_df.mapInArrow(
            xlsx.unpack_sheets,
            from_arrow_schema(xlsx.SHEET_SCHEMA, prefer_timestamp_ntz=True),
        )
        has_value = F.exists("cells", lambda cell: null_if_missing(cell).isNotNull())
        non_empty_df = sheets_df.where(F.col("row_no").isNull() | has_value)
        return cls(_apply_file_status(non_empty_df, "xlsx", F.lit("row")))

    @classmethod
    def of_csv_files(cls, files_df: DataFrame) -> ParsedUploads:
        """Parse each uploaded CSV file."""
        return cls.of_csv_records(split_records(files_df))

    @classmethod
    def of_csv_records(cls, df: DataFrame) -> ParsedUploads:
        """Validate CSV records, marking a field count mismatch with the header as malformed."""
        df = df.withColumn("times", F.lit(None).cast("array<timestamp_ntz>"))
        is_valid = F.size("cells") == F.size("header")
        return cls(
            _apply_file_status(
                df, "csv", F.when(is_valid, "row").otherwise("malformed")
            )
        )

    @classmethod
    def pooled(
        cls, spark: SparkSession, uploads: Sequence[ParsedUploads]
    ) -> ParsedUploads:
        """Union zero or more sets of parsed uploads."""
        empty_df = spark.createDataFrame([], _RECORD_SCHEMA).limit(0)
        return cls(union_by_name(empty_df, *(upload.records for upload in uploads)))

    def rejecting(self, feed: Feed, files: Sequence[tuple[str, str]]) -> ParsedUploads:
        """Return these uploads plus files rejected before parsing, given as ``(path, status)``."""
        if not files:
            return self
        rows = [
            (path, feed.kind, status, "file", *[None] * 4) for path, status in files
        ]
        rejected_df = self.records.sparkSession.createDataFrame(rows, _RECORD_SCHEMA)
        return ParsedUploads(union_by_name(self.records, rejected_df))

    def staged(self) -> ParsedUploads:
        """Materialize the records in scratch storage so they can be reused without reparsing."""
        return ParsedUploads(stage(self.records, "intake"))

    def rows(self) -> DataFrame:
        """Return the typed data rows of accepted files, in the schema shared by all feeds."""
        return select_typed_columns(self._part("row"), "file_path", "row_no", "kind")

    def verdicts(self) -> DataFrame:
        """Summarize each file's status, missing columns, and valid and malformed row counts."""
        file_columns = ("file_format", "file_path", "kind", "status", "missing_columns")
        is_accepted = F.col("status") == ACCEPTED
        record_type = F.col("part")
        return self.records.groupBy(*file_columns).agg(
            F.when(is_accepted, F.count_if(record_type == "row")).alias("data_rows"),
            F.when(is_accepted, F.count_if(record_type == "malformed")).alias(
                "malformed_rows"
            ),
        )

    def rejected_files(self) -> DataFrame:
        rejected_df = self._part("file").where(F.col("status") != ACCEPTED)
        return rejected_df.select(
            "file_path", "kind", rejection_reason().alias("reason")
        )

    def malformed_records(self) -> DataFrame:
        return self._part("malformed").select(
            "file_path", "kind", "row_no", "header", "cells"
        )

    def report_problems(self, out_dir: str) -> None:
        """Save ``rejected_files.json`` and ``malformed_records.json`` in ``folder``."""
        reports = {
            "rejected_files": self.rejected_files(),
            "malformed_records": self.malformed_records(),
        }

        def write_report(name: str) -> None:
            observation = Observation()
            report_df = reports[name].observe(observation, F.count("*").alias("rows"))
            write_json(report_df, f"{out_dir}/{name}.json")
            if count := observation.get["rows"]:
                log.warning(
                    "Left out %d %s; see %s", count, name.replace("_", " "), out_dir
                )

        run_concurrently(self.records.sparkSession, write_report, reports)

    def raw_feed(self, feed: Feed, keep_unknown: bool = False) -> DataFrame:
        """Return the rows from all of a feed's files, as input for cleaning.

        With ``keep_unknown``, keep every column found in any header, so that it is used in row
        comparisons and appears in the flagged orders. Otherwise, keep only the known columns.
        """
        if keep_unknown:
            headers_df = self._header_names().where(F.col("kind") == feed.kind)
            columns = [
                row.name for row in sorted(headers_df.select("place", "name").collect())
            ]
        else:
            defaults = ("customer_id", "remark") if feed is ORDERS else ("remark",)
            present = [name for kind, name in self._known_names if kind == feed.kind]
            columns = [
                name for name in KNOWN_TEXT_COLUMNS if name in (*defaults, *present)
            ]

        def extract_column(name: str) -> Column:
            text = null_if_missing(_get_value_by_header("cells", name))
            date_cell = _get_value_by_header("times", name)
            if name == feed.time_column:
                return F.coalesce(date_cell, parse_time(text))
            if name in (*feed.required, *KNOWN_TEXT_COLUMNS):
                return text
            return F.coalesce(date_cell.cast("string"), text)

        # Spark column names are case-insensitive, so deduplicate them, keeping the first spelling.
        unique_names: dict[str, str] = {}
        for name in (*feed.required, *columns):
            unique_names.setdefault(name.lower(), name)
        feed_df = self._part("row").where(F.col("kind") == feed.kind)
        return feed_df.select(
            *(extract_column(name).alias(name) for name in unique_names.values())
        )

    def _part(self, record_type: str) -> DataFrame:
        return self.records.where(F.col("part") == record_type)

    def _header_names(self) -> DataFrame:
        """Return the column names in each feed's accepted files, with their lowest position."""
        accepted_df = self._part("file").where(F.col("status") == ACCEPTED)
        df = accepted_df.select("kind", F.posexplode("header").alias("place", "name"))
        return (
            df.where("name <> ''")
            .groupBy("kind", "name")
            .agg(F.min("place").alias("place"))
        )

    @cached_property
    def _known_names(self) -> list[tuple[str, str]]:
        known_df = self._header_names().where(F.col("name").isin(*KNOWN_TEXT_COLUMNS))
        return known_df.select("kind", "name").collect()


def select_typed_columns(
    df: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``passthrough_columns``, followed by the typed columns shared by all feeds."""
    time_column = _lookup_by_kind(lambda feed: feed.time_column)
    header_names = {
        "record_id": _lookup_by_kind(
            lambda feed: None if feed is ORDERS else feed.id_column
        ),
        "order_id": "order_id",
        "customer_id": "customer_id",
        "event_time": time_column,
        "amount": _lookup_by_kind(lambda feed: feed.amount_column),
        "payment_status": "payment_status",
        "gateway": "gateway",
        "remark": "remark",
    }
    # Extract before parsing, so each cell is looked up once however often its text is referenced.
    extracted_df = df.select(
        *passthrough_columns,
        *(
            _get_value_by_header("cells", source).alias(name)
            for name, source in header_names.items()
        ),
        _get_value_by_header("times", time_column).alias("date_cell"),
    )
    typed_columns = {name: null_if_missing(F.col(name)) for name in header_names}
    typed_columns["event_time"] = F.coalesce(
        "date_cell", parse_time(F.col("event_time"))
    )
    typed_columns["amount"] = parse_amount(F.col("amount"))
    return extracted_df.withColumns(typed_columns).drop("date_cell")


def rejection_reason() -> Column:
    """Return the reason a record's file was rejected, or null if it was accepted."""
    return F.when(
        F.col("status") != ACCEPTED, F.concat_ws(": ", "status", "missing_columns")
    )


def _apply_file_status(
    df: DataFrame, file_format: str, data_record_type: Column
) -> DataFrame:
    """Add the file's validation status to each record. Rejected files keep only a metadata row."""
    missing = F.array_except(
        _lookup_by_kind(lambda feed: sorted(feed.required)), "header"
    )
    status = (
        F.when(F.col("header").isNull(), "unreadable")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise(ACCEPTED)
    )
    is_metadata = F.col("row_no").isNull()
    record_type = F.when(is_metadata, "file").otherwise(data_record_type)
    return (
        df.withColumn(
            "missing_columns", F.nullif(F.array_join(missing, ","), F.lit(""))
        )
        .withColumns(
            {"file_format": F.lit(file_format), "status": status, "part": record_type}
        )
        .where(is_metadata | (F.col("status") == ACCEPTED))
    )


def _lookup_by_kind(get_value: Callable[[Feed], object]) -> Column:
    kind = F.col("kind")
    return F.coalesce(
        *(F.when(kind == feed.kind, F.lit(get_value(feed))) for feed in FEEDS)
    )


def _get_value_by_header(array_column: str, name: Column | str) -> Column:
    """Return the element at the first header position matching ``name``, or null if absent."""
    return F.get(array_column, (F.array_position("header", name) - 1).cast("int"))

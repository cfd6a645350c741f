"""Queries over the upload tables in a folder: ``workbook_uploads`` and ``csv_uploads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.resends import find_duplicate_files
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.uploads import ParsedUploads
from tallyhouse.storage.scratch import new_scratch_path


def read_workbook_uploads(spark: SparkSession, folder: str) -> ParsedUploads:
    return ParsedUploads.of_workbooks(read_table(spark, folder, "workbook_uploads"))


def read_csv_uploads(spark: SparkSession, folder: str) -> ParsedUploads:
    return ParsedUploads.of_csv_files(read_table(spark, folder, "csv_uploads"))


def scan_workbooks(
    spark: SparkSession, folder: str, problems_path: str | None = None
) -> DataFrame:
    """Return typed rows from all accepted workbooks, with their file path and sheet row number.

    Rejected files are listed in ``problems_path``, which defaults to a new scratch folder.
    """
    uploads = read_workbook_uploads(spark, folder).staged()
    uploads.report_problems(problems_path or new_scratch_path(spark, "problems"))
    return uploads.rows()


def scan_csv_files(
    spark: SparkSession, folder: str, problems_path: str | None = None
) -> DataFrame:
    """Return typed rows from all accepted CSV files, with any column order, quoting or line ending.

    Rejected files and malformed records are listed in ``problems_path``, which defaults to a new
    scratch folder.
    """
    uploads = read_csv_uploads(spark, folder).staged()
    uploads.report_problems(problems_path or new_scratch_path(spark, "problems"))
    return uploads.rows().drop("row_no")


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's row count and whether it is readable and has the required columns."""
    workbooks = read_workbook_uploads(spark, folder)
    csv_files = read_csv_uploads(spark, folder)
    return workbooks.verdicts().unionByName(csv_files.verdicts())


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return uploaded files whose rows exactly duplicate an earlier file at a different path."""
    workbooks_df = read_table(spark, folder, "workbook_uploads")
    csv_files_df = read_table(spark, folder, "csv_uploads")
    return find_duplicate_files(
        workbooks_df, ParsedUploads.of_workbooks(workbooks_df)
    ).unionByName(
        find_duplicate_files(csv_files_df, ParsedUploads.of_csv_files(csv_files_df))
    )

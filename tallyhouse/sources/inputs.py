"""Read a feed from a path in any supported format."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed, InputError
from tallyhouse.sources.delimited import assemble_records
from tallyhouse.sources.uploads import ACCEPTED, ParsedUploads
from tallyhouse.storage.files import SharedPath

FORMATS = ("xlsx", "csv", "parquet")
# Metadata files written alongside Spark and Hadoop output.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_schema\.json|\..*\.crc")
# File and folder names that Spark's file sources ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")


@dataclass(frozen=True)
class FeedInput:
    """A feed's raw ``rows`` and the parsed uploads (``intake``) that track rejected input."""

    rows: DataFrame
    intake: ParsedUploads | None = None


def read_feed(
    spark: SparkSession, feed: Feed, path: str, file_format: str | None = None
) -> FeedInput:
    """Read a feed from a file, folder or glob, keeping any extra columns.

    The format is inferred from the path's extension unless given. Each workbook or CSV file, of any
    size, is parsed using its own header, and the call fails only if none of them is usable.
    """
    file_format = file_format or path.rstrip("/").rpartition(".")[2].lower()
    if file_format not in FORMATS:
        raise InputError(
            f"Cannot tell the format of {path}; give one of {', '.join(FORMATS)}"
        )
    try:
        if file_format == "parquet":
            return FeedInput(spark.read.parquet(path))
        reader_format = "binaryFile" if file_format == "xlsx" else "text"
        raw_df = spark.read.load(
            path, reader_format, recursiveFileLookup=True, lineSep="\n"
        )
    except AnalysisException as error:
        raise InputError(f"Cannot open the {feed.kind} input: {error}") from error

    if file_format == "xlsx":
        uploads = ParsedUploads.of_workbooks(as_uploads(raw_df, feed))
    else:
        uploads = ParsedUploads.of_csv_records(assemble_records(raw_df, feed.kind))
    uploads = uploads.rejecting(feed, list(_list_skipped_files(spark, path))).staged()
    _require_usable_file(uploads, feed, path)
    return FeedInput(uploads.raw_feed(feed, keep_unknown=True), uploads)


def as_uploads(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the upload schema for ``feed``."""
    return files_df.select(
        F.col("path").alias("file_path"), F.lit(feed.kind).alias("kind"), "content"
    )


def _list_skipped_files(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
    """Yield ``(file_path, reason)`` for each data file under ``path`` that Spark silently skips."""
    for file_path, path_parts, size in SharedPath(spark, path).matching_files():
        if _METADATA_FILE_PATTERN.fullmatch(path_parts[-1]):
            continue
        if any(map(_HIDDEN_FILE_PATTERN.fullmatch, path_parts)):
            yield file_path, "hidden_name"
        elif not size:
            yield file_path, "empty"


def _require_usable_file(uploads: ParsedUploads, feed: Feed, path: str) -> None:
    if uploads.records.filter(F.col("status") == ACCEPTED).isEmpty():
        rejected = uploads.rejected_files().first()
        detail = (
            f"{rejected.file_path} is rejected as {rejected.reason}"
            if rejected
            else "it is empty"
        )
        raise InputError(f"No usable {feed.kind} file at {path}: {detail}")

"""Detect duplicate uploads by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fingerprint
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.sources.uploads import ParsedUploads
from tallyhouse.storage.scratch import stage


def find_duplicate_files(files_df: DataFrame, uploads: ParsedUploads) -> DataFrame:
    """Return files whose rows exactly match an earlier file, each paired with the original.

    A resent file has usually been saved again, so its bytes differ. Typed rows are compared
    instead, ignoring row order, column order and quoting. ``files_df`` supplies ``uploaded_at``.
    """
    upload_times_df = files_df.select("file_path", "uploaded_at")
    digests_df = stage(
        _compute_content_hashes(uploads.rows()).join(upload_times_df, "file_path"),
        "digests",
    )
    first_upload = F.min(F.struct("uploaded_at", "file_path"))
    originals_df = digests_df.groupBy("digest").agg(
        first_upload["file_path"].alias("first_path"),
        first_upload["uploaded_at"].alias("first_uploaded_at"),
    )
    joined_df = lookup_join(
        digests_df, originals_df, "digest", busy=find_hot_keys(digests_df, "digest")
    )
    return joined_df.filter(F.col("file_path") != F.col("first_path")).drop("digest")


def _compute_content_hashes(rows_df: DataFrame) -> DataFrame:
    """Hash each file by summing two 64-bit parts of its row hashes.

    Sums are order-independent, so the rows do not need to be sorted or collected into a list.
    """
    row_hash = F.hex(fingerprint(set(rows_df.columns) - {"file_path", "row_no"}))
    hash_parts = (
        F.conv(row_hash.substr(start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    )
    return rows_df.groupBy("file_path", "kind").agg(
        F.count("*").alias("data_rows"),
        F.concat_ws("-", *map(F.sum, hash_parts)).alias("digest"),
    )

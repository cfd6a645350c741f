"""Helpers for selecting document text and joining results back to the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.session import temporary_settings
from tallyhouse.storage.scratch import stage

# Broadcast row limit for tables with a few numeric columns. Larger tables are shuffled.
BROADCAST_ROWS = 1_000_000
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping rows with no id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    )


def stage_python_scan(df: DataFrame, label: str) -> DataFrame:
    """Stage a Python text transform, using small Arrow batches to limit Python and JVM buffers."""
    with temporary_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return stage(df, label)


def filter_to_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``doc_ids``."""
    return _filter_by_id(docs, doc_ids, "left_semi")


def exclude_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``doc_ids``."""
    return _filter_by_id(docs.filter(F.col("doc_id").isNotNull()), doc_ids, "left_anti")


def _filter_by_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Filter by id, counting the ids first and broadcasting a small list to avoid shuffling text."""
    ids = doc_ids.select(F.col("doc_id").alias("listed_id"))
    lookup = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    return docs.join(lookup, F.col("doc_id") == lookup["listed_id"], how)


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per ``key``, handling key skew.

    A small lookup is broadcast; otherwise hot keys are salted. Pass ``size`` if the lookup contains
    arrays, since its row count would underestimate its size.
    """
    if (lookup.count() if size is None else size) <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, how)
    return lookup_join(df, lookup, key, how, find_hot_keys(df, key))

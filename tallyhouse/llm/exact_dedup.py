"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent within each range, and each text is compared in full with the previous one, so
equality never depends on a hash. The sort key ends with the id, so a heavily duplicated text is
spread over many ranges; its runs are merged afterwards, again by comparing the full bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import texts
from tallyhouse.llm.ranges import (
    array_literal,
    hex_key,
    partition_by_range,
    sample_range_boundaries,
)
from tallyhouse.storage.scratch import stage

# Range boundaries store a prefix and a hash instead of the full text, which bounds their size and
# avoids skew from texts with a common prefix.
_PREFIX_BYTES = 24
_CONTENT_KEY_LENGTH = 2 * _PREFIX_BYTES + 16


def fold_case_and_space(text: Column) -> Column:
    """Lowercase ``text``, collapse whitespace and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Among texts that are equal after ``normalise``, the row with the smallest or largest id is kept.
    Null and empty texts form one group. Identical rows are all counted, but only one is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    sort_order = F.asc if keep == "smallest" else F.desc
    text = normalise(F.col("text")) if normalise else F.col("text")
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    keyed_docs = (
        texts(docs)
        .select("doc_id", text.cast("binary").alias("content"))
        .withColumn(
            "sort_key",
            F.concat(prefix, hex_key(F.xxhash64("content"), F.col("doc_id"))),
        )
    )
    runs = stage(
        _number_duplicate_runs(
            keyed_docs, sample_range_boundaries(keyed_docs), sort_order
        ),
        "equal-runs",
    )

    # About two runs per range touch a boundary, so the partition count bounds this table's size.
    content_window = Window.partitionBy("edge_content")
    ordered_window = content_window.orderBy(sort_order("run_id"), "range")
    merged_runs = runs.filter(F.col("edge_content").isNotNull()).select(
        "range",
        "run",
        F.first("run_id").over(ordered_window).alias("united_id"),
        F.sum("run_size").over(content_window).alias("united_size"),
        (F.row_number().over(ordered_window) == 1).alias("leads"),
    )
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("united_id", "run_id").alias("keep_id"),
        F.coalesce("united_size", "run_size").alias("group_size"),
        (F.col("opens") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _number_duplicate_runs(
    keyed_docs: DataFrame,
    boundaries: Sequence[str],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Number runs of equal texts per range, keeping the text only if a run may cross a boundary."""
    content_bounds = array_literal(
        [key[:_CONTENT_KEY_LENGTH] for key in boundaries], "string"
    )
    is_at_boundary = F.substring("sort_key", 1, _CONTENT_KEY_LENGTH).isin(
        F.get(content_bounds, F.col("range") - 1), F.get(content_bounds, F.col("range"))
    )
    range_window = Window.partitionBy("range").orderBy("content", sort_order("doc_id"))
    with_run_starts = partition_by_range(keyed_docs, boundaries).withColumns(
        {
            "place": F.row_number().over(range_window),
            "opens": ~F.col("content").eqNullSafe(F.lag("content").over(range_window)),
        }
    )
    projected = with_run_starts.select(
        "doc_id",
        "range",
        "place",
        "opens",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("opens") & is_at_boundary, F.col("content")).alias("edge_content"),
    )
    run_window = Window.partitionBy("range", "run")
    return projected.withColumn(
        "run", F.count_if("opens").over(Window.partitionBy("range").orderBy("place"))
    ).withColumns(
        {
            "run_id": F.max(F.when(F.col("opens"), F.col("doc_id"))).over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )

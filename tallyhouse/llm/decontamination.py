"""Detect benchmark contamination in documents.

A single scan keeps the document word shingles that also occur in a benchmark item. An item's
anchors are its highest-weight shingles, chosen so that the rest cannot reach the threshold alone.
Every match therefore contains an anchor, however it was edited. For documents containing an anchor,
a running sum scores every passage against the item. No Python runs on executors, and no text is
shuffled as long as the benchmark shingles can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import BROADCAST_ROWS, skew_safe_join, texts, exclude_doc_ids
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import stage

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Rows with the same id but different text are separate versions. Passages never span versions.
_DOC_ITEM_KEYS = ["doc_id", "version", "item"]
# Weights are fixed-point integers, so their sums are exact regardless of summation order.
_WEIGHT_SCALE = 2**32
# Extend each end of a passage by this fraction of the item length to allow for inserted words.
_MARGIN = 1 / 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` and ``similarity`` per document-item match.

    Words are lowercased runs of letters and digits. A passage is a sliding window 25% longer than
    the item. Similarity is the fraction of the item's shingle weight found in the best passage,
    with ties going to the earliest. A shingle's IDF weight is ``log(1 + items / items containing
    it)``, which downweights instructions shared by many items. ``first_word`` is the word offset
    of the first matching shingle in that passage.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items that are null, a single word or
    shorter than one shingle never match. Duplicate rows in either input count once.
    """
    items = stage(_prepare_benchmark_items(benchmark, shingle_words), "benchmark-items")
    item_shingles = stage(
        _build_weighted_shingles(items, shingle_words, threshold), "benchmark-shingles"
    )
    item_shingle_count = item_shingles.count()
    doc_shingles = _shingles(
        texts(docs).select(
            "doc_id", F.xxhash64("text").alias("version"), _tokenize().alias("words")
        ),
        shingle_words,
    )
    shared_shingles = skew_safe_join(
        doc_shingles,
        item_shingles.select("key").distinct(),
        "key",
        "left_semi",
        size=item_shingle_count,
    )
    hits = stage(shared_shingles, "shared-shingles")

    lookup = (
        F.broadcast(item_shingles)
        if item_shingle_count <= BROADCAST_ROWS
        else item_shingles
    )
    candidates = (
        hits.join(lookup.filter("is_anchor"), "key").select(*_DOC_ITEM_KEYS).distinct()
    )
    matched_shingles = candidates.join(lookup, "item").join(
        hits.distinct(), ["doc_id", "version", "key"]
    )
    passages = _score_passages(matched_shingles).filter(
        F.col("similarity") >= threshold
    )
    best_start = F.min_by("first_word", F.struct(-F.col("similarity"), "first_word"))
    matches = passages.groupBy("doc_id", "item_id").agg(
        best_start.alias("first_word"), F.max("similarity").alias("similarity")
    )
    return stage(matches, "leaks")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, forwarding ``options`` to it."""
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, **options))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _shingles(df: DataFrame, size: int) -> DataFrame:
    """Replace ``words`` with one row per shingle, with its ``start`` offset and 64-bit ``key``."""
    words = (F.get("words", F.col("start") + offset) for offset in range(size))
    last_start = F.size("words") - size
    return (
        df.withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("key", F.xxhash64(*words))
        .drop("words")
    )


def _prepare_benchmark_items(benchmark: DataFrame, shortest: int) -> DataFrame:
    """Tokenize and deduplicate benchmark items, dropping short ones and adding word counts."""
    return (
        benchmark.select("item_id", F.col("text").cast("string"))
        .select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") >= max(shortest, 2))
        .distinct()
        .withColumns(
            {"item": F.xxhash64("item_id", "words"), "length": F.size("words")}
        )
    )


def _build_weighted_shingles(
    items: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Return ``weight``, the item's ``total`` weight and ``is_anchor`` for each item and shingle.

    ``reach`` is the offset in words from a passage's first shingle to its last.
    """
    shingles = _shingles(items, size).drop("start").distinct()
    weight = F.round(F.log1p(items.count() / F.count("*")) * _WEIGHT_SCALE).cast("long")
    weights = shingles.groupBy("key").agg(weight.alias("weight"))
    item_window = Window.partitionBy("item")
    length = F.col("length")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "key"))
    return (
        lookup_join(shingles, weights, "key")
        .withColumn("total", F.sum("weight").over(item_window))
        .withColumn("is_anchor", cumulative_weight / F.col("total") >= threshold)
        .withColumn("reach", (length + 2 * F.ceil(length * _MARGIN) - size).cast("int"))
    )


def _score_passages(matched_shingles: DataFrame) -> DataFrame:
    """Compute ``similarity`` for the passage starting (``first_word``) at each matched shingle.

    No other passage can score higher. As the window slides, a shingle's weight is added once it is
    within ``reach`` and its previous occurrence has left the window, and subtracted when it leaves.
    """
    start = F.col("start")
    weight = F.col("weight")
    is_exit = F.col("goes")
    previous_start = F.lag(start).over(
        Window.partitionBy(*_DOC_ITEM_KEYS, "key").orderBy(start)
    )
    preceding_window = (
        Window.partitionBy(*_DOC_ITEM_KEYS)
        .orderBy("first_word", is_exit)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passage_weight = F.sum(F.when(is_exit, -weight).otherwise(weight)).over(
        preceding_window
    )
    return (
        matched_shingles.withColumn(
            "comes_at", F.greatest(start - F.col("reach"), previous_start + 1)
        )
        .withColumn("goes", F.explode(F.lit([False, True])))
        .withColumn("first_word", F.when(is_exit, start).otherwise(F.col("comes_at")))
        .withColumn("similarity", passage_weight / F.col("total"))
        .filter(is_exit)
    )

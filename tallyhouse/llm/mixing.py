"""Weighted source mixing with a per-source epoch cap.

A word budget is allocated by weight using capped water-filling: sources that would exceed the
epoch limit are capped, and the excess is redistributed until no source is over its cap.
Each source's target is then met with full epochs plus a seeded sample for the final partial epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import skew_safe_join, texts
from tallyhouse.llm.ranges import array_literal, hex_key, with_prefix_sums
from tallyhouse.storage.scratch import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    source_name = F.col("source").cast("string")
    sort_key = F.coalesce(F.concat(F.lit("0"), F.hex(source_name)), F.lit("1"))
    sources = stage(texts(docs, source_name).select("source").distinct(), "sources")
    ranked = with_prefix_sums(
        sources.withColumns({"sort_key": sort_key, "size": F.lit(1)})
    )
    weight = array_literal(cycle, "double")[
        (F.col("position") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


class Mixture:
    """A sampling plan that sets each document's copy count to approximate per-source targets.

    Each source deviates from its target by at most half of one of its documents. Null is treated
    as a regular source. Sources with no positive weight or no words are not sampled. If the budget
    exceeds the epoch limit, every weighted source stops at its cap. Duplicate rows are counted
    separately and get the same copy count. Sampling depends only on ``seed``, ids and sizes.

    Args:
        docs: documents with a ``source`` column.
        weights: ``source`` and ``weight`` columns. Weights for duplicate sources are summed.
        budget_share: the mixture size, as a multiple of the total word count of ``docs``.
        max_epochs: the most a source may contribute, as a multiple of its own size.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ) -> None:
        self._docs = docs.filter(F.col("doc_id").isNotNull())
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 1
        )
        doc_sizes = texts(docs, _source_key()).select(
            "doc_id",
            "source_key",
            self._draw.alias("draw"),
            F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size"),
        )
        self._sizes = stage(doc_sizes, "word-counts")
        targets = _water_fill(self._sizes, weights, budget_share, max_epochs)
        self._sources = stage(_with_sampling_cutoff(self._sizes, targets), "mix-plan")

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``copies`` per row."""
        return skew_safe_join(self._sizes, self._sources, "source_key").select(
            "doc_id", "size", "source_size", "target", _copies().alias("copies")
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` with all columns, each repeated by its copy count."""
        keyed_docs = self._docs.select(
            F.struct("*").alias("row"), _source_key(), self._draw.alias("draw")
        )
        joined = skew_safe_join(keyed_docs, self._sources, "source_key")
        return joined.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copies()))
        ).select("row.*")


def _source_key() -> Column:
    """Build a fixed-length join key for ``source`` that distinguishes null from any string."""
    prefixed = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    return F.substring(F.sha2(prefixed, 256), 1, 32).alias("source_key")


def _copies() -> Column:
    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    return (F.col("passes") + is_sampled.cast("int")).cast("int")


def _water_fill(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and number of full epochs (``passes``)."""
    source_weights = weights.select(_source_key(), F.col("weight").cast("double"))
    sources = stage(
        doc_sizes.select("source_key", "size")
        .unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull()),
        "source-sizes",
    )
    cap = F.col("source_size") * float(max_epochs)
    # The level is the word allocation per unit of weight. It rises whenever sources are capped.
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_level = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(cap, F.col("weight") * level)
    full_epochs = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    return sources.select(
        "source_key", "source_size", target.alias("target"), full_epochs.alias("passes")
    )


def _with_sampling_cutoff(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``last_draw``, the inclusive cutoff for the partial epoch; null if nothing is sampled.

    The partial epoch orders a source's documents by ``draw`` and includes each one whose midpoint
    in the cumulative word count is below the target.
    """
    keyed_sizes = doc_sizes.withColumn(
        "sort_key", F.concat("source_key", hex_key(F.col("draw")))
    )
    doc_offsets = stage(with_prefix_sums(keyed_sizes), "draw-offsets")
    source_starts = doc_offsets.groupBy("source_key").agg(
        F.min("offset").alias("start")
    )
    targets = stage(targets.join(source_starts, "source_key"), "source-targets")
    cumulative_words = (
        F.col("passes") * F.col("source_size") + F.col("offset") - F.col("start")
    )
    cutoffs = (
        skew_safe_join(doc_offsets, targets, "source_key")
        .filter(cumulative_words + F.col("size") / 2 < F.col("target"))
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.drop("start").join(cutoffs, "source_key", "left")

"""Near-duplicate detection using bottom-k MinHash, verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Similar sets share many sketch values, so each is indexed only by its rarest (prefix filtering).
   This keeps common passages out of the inverted index, and most documents share no posting list.
3. The remaining candidates are packed into bounded-size blocks that group likely duplicates. Two
   blocks that share a posting list form a tile. A task counts a tile's overlaps, filters them by
   the union sketch, verifies exact Jaccard similarity, and emits only edges that merge components.
4. The connected components of the resulting graph are the duplicate clusters.

A candidate group that spans many blocks is first linked through a random chain of its blocks.
Blocks in the same component need no tile between them, so a large cluster takes linear work. If an
oversized group remains, such as short texts sharing one passage, much larger sketches prune members
with too little overlap with any other document. The rest are compared block by block; none are
skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bottom_k import SimilarityConfig, SketchIndex
from tallyhouse.llm.corpus import (
    skew_safe_join,
    stage_python_scan,
    texts,
    filter_to_doc_ids,
    exclude_doc_ids,
)
from tallyhouse.llm.words import iter_text_chunks
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import stage

# Short documents count as this many shingles, which also caps the number of documents per block.
_MIN_DOC_WEIGHT = 1000
_EDGES_PER_BATCH = 10_000
_REFINED_SKETCH_FACTOR = 8


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the duplicate cluster, and that document is kept. Text is
    split on ASCII whitespace, with A to Z lowercased. Null text and text without words match
    nothing. Duplicate rows get the same result. ``block_shingles`` controls per-task memory and
    does not affect the result.
    """
    doc_texts = texts(docs)
    sketches = stage_python_scan(_compute_sketches(doc_texts, similarity), "sketches")
    distinct_sketches = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "distinct-sketches",
    )
    candidates = stage(_find_candidates(distinct_sketches, similarity), "suspects")
    candidate_texts = stage(filter_to_doc_ids(doc_texts, candidates), "suspect-texts")
    components = _find_duplicate_components(
        candidates, candidate_texts, similarity, block_shingles
    )

    representatives = distinct_sketches.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("node")
    )
    doc_nodes = skew_safe_join(
        sketches.drop("sketch"), representatives, "digest", "left"
    ).select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    component_id = F.coalesce("component", "node")
    return skew_safe_join(doc_nodes, components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicates``, deduplicated by ``doc_id``."""
    results_by_id = near_duplicates(docs, similarity).groupBy("doc_id")
    duplicate_ids = stage(
        results_by_id.agg(
            F.max("kept").alias("kept"), F.count("*").alias("rows")
        ).filter("NOT kept OR rows > 1"),
        "near-duplicates",
    )
    unique_docs = exclude_doc_ids(docs, duplicate_ids)
    repeated_kept_ids = duplicate_ids.filter("kept")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_to_doc_ids(docs, repeated_kept_ids).dropDuplicates(["doc_id"])
    )


def _compute_sketches(doc_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return doc_texts.mapInArrow(partial(_sketch_batches, similarity), schema)


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = list(similarity.shingle_sets(chunk["text"]))
        sketches = [
            shingles[: similarity.sketch_size].view(np.int64)
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _find_candidates(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate documents with their shared posting ``lists``, ``weight`` and ``family``.

    Two sketches that share ``n`` values still share one after each drops its ``n - 1`` most
    frequent. No margin for sampling error is needed when a set is small enough that its matches
    also have complete sketches. ``family`` is the smallest id of any document with one of the
    remaining values; it is only used to group candidates into blocks.
    """
    sketch_values = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = stage(
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first"))
        .filter("holders > 1"),
        "shared-values",
    )
    numerator, denominator = similarity.ratio()
    exact_min_overlap = F.ceil(F.col("n_shingles") * numerator / denominator)
    is_small = F.col("n_shingles") * denominator <= similarity.sketch_size * numerator
    min_overlap = F.when(is_small, exact_min_overlap).otherwise(
        F.least(exact_min_overlap, F.lit(similarity.least_overlap()))
    )
    return (
        lookup_join(sketch_values, shared_values, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "value", "first"))).alias(
                "shared"
            )
        )
        .filter(F.size("shared") >= min_overlap)
        .withColumn(
            "rarest",
            F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int")),
        )
        .select(
            "doc_id",
            F.greatest("n_shingles", F.lit(_MIN_DOC_WEIGHT)).alias("weight"),
            F.array_min("rarest.first").alias("family"),
            F.col("rarest.value").alias("lists"),
        )
    )


def _find_duplicate_components(
    suspects: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for every candidate connected to a smaller id."""
    oversized_groups = _find_oversized_groups(suspects, "family", block_shingles)
    known_components = suspects.sparkSession.createDataFrame(
        [], "node long, component long"
    )
    doc_blocks = suspects.withColumns(
        {"block": F.col("family"), "party": F.col("family")}
    )
    if not oversized_groups.isEmpty():
        overlapping_tiles = _build_overlapping_tiles(
            skew_safe_join(suspects, oversized_groups, "family")
        )
        known_components = connected_components(
            _links(overlapping_tiles, contents, similarity)
        )
        find_false_positives = partial(
            _find_false_candidates, suspects, contents, similarity
        )
        doc_blocks = stage(
            _repack_blocks(
                suspects, known_components, find_false_positives, block_shingles
            ),
            "blocks",
        )
    edges = _links(_assign_tiles(doc_blocks), contents, similarity)
    return connected_components(edges.union(known_components))


def _find_oversized_groups(
    suspects: DataFrame, group: str, block_shingles: int
) -> DataFrame:
    """Return the groups that exceed one block, with the number of buckets needed (``pieces``)."""
    num_buckets = F.ceil(F.sum("weight") / block_shingles).alias("pieces")
    return stage(
        suspects.groupBy(group).agg(num_buckets).filter("pieces > 1"), "oversized"
    )


def _piece(group: str, salt: str) -> Column:
    """Hash each row uniformly to one of its group's bucket ids, independently for each ``salt``."""
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.coalesce("pieces", F.lit(1)))
    return F.xxhash64(group, F.lit(salt), bucket)


def _build_overlapping_tiles(candidates: DataFrame) -> DataFrame:
    """Bucket each oversized group twice, so the overlapping tiles connect across buckets."""
    tiles = F.explode(F.array(_piece("family", "across"), _piece("family", "along")))
    return candidates.select(
        "doc_id", tiles.alias("tile"), F.lit(0).cast("long").alias("block")
    )


def _find_false_candidates(
    suspects: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    crowd: DataFrame,
) -> DataFrame:
    """Return the ids in ``crowd`` ruled out by larger sketches of all docs on its posting lists."""
    refined_config = replace(
        similarity, sketch_size=_REFINED_SKETCH_FACTOR * similarity.sketch_size
    )
    value = F.explode("lists").alias("value")
    neighbors = lookup_join(
        suspects.select("doc_id", value), crowd.select(value).distinct(), "value"
    )
    neighbor_texts = contents.join(neighbors.select("doc_id").distinct(), "doc_id")
    refined_candidates = _find_candidates(
        stage_python_scan(
            _compute_sketches(neighbor_texts, refined_config), "crowd-sketches"
        ),
        refined_config,
    )
    return crowd.select("doc_id").join(refined_candidates, "doc_id", "left_anti")


def _repack_blocks(
    suspects: DataFrame,
    known_components: DataFrame,
    cleared: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Add ``block`` and ``party``. Only blocks of the same oversized component share ``party``."""
    labelled = suspects.join(
        known_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = stage(
        labelled.withColumn("component", F.coalesce("component", "doc_id")), "labelled"
    )
    oversized_components = _find_oversized_groups(labelled, "component", block_shingles)
    remaining = skew_safe_join(labelled, oversized_components, "component", "left_anti")
    oversized_groups = _find_oversized_groups(remaining, "family", block_shingles)
    if not oversized_groups.isEmpty():
        remaining = exclude_doc_ids(
            remaining,
            stage(
                cleared(skew_safe_join(remaining, oversized_groups, "family")),
                "cleared",
            ),
        )
        oversized_groups = _find_oversized_groups(remaining, "family", block_shingles)
    remaining = skew_safe_join(remaining, oversized_groups, "family", "left")
    component_blocks = skew_safe_join(
        labelled, oversized_components, "component"
    ).withColumns(
        {"block": _piece("component", "united"), "party": F.xxhash64("component")}
    )
    block_columns = dict.fromkeys(["block", "party"], _piece("family", "loose"))
    return component_blocks.unionByName(remaining.withColumns(block_columns))


def _assign_tiles(doc_blocks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``tile`` and ``block`` for within-block and cross-block comparisons.

    Distinct ``party`` values that share a posting list are paired before expanding to their
    blocks, so blocks with the same ``party`` are never paired.
    """
    postings = stage(
        doc_blocks.select(
            F.explode("lists").alias("value"), "party", "block"
        ).distinct(),
        "block-lists",
    )
    other_postings = postings.toDF("value", "rival", "other")
    tile_blocks = (
        postings.join(other_postings.drop("other").distinct(), "value")
        .filter("party < rival")
        .join(other_postings, ["value", "rival"])
        .groupBy("block", "other")
        .agg(F.collect_list("value").alias("values"))
        .select(
            F.xxhash64("block", "other").alias("tile"),
            F.explode(F.array("block", "other")).alias("block"),
            "values",
        )
    )
    cross_block = doc_blocks.join(tile_blocks, "block").filter(
        F.arrays_overlap("lists", "values")
    )
    within_block = doc_blocks.filter("party = block").withColumn(
        "tile", F.xxhash64("block")
    )
    return cross_block.select("doc_id", "tile", "block").union(
        within_block.select("doc_id", "tile", "block")
    )


def _links(
    tiles: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Repartition texts by tile and return the edges connecting near duplicates in each tile."""
    return (
        tiles.join(contents, "doc_id")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(partial(_find_tile_edges, similarity), "node long, component long")
    )


def _find_tile_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in iter_text_chunks(batches)
        for row in zip(
            *(chunk[name].to_pylist() for name in ("tile", "block", "doc_id")),
            similarity.shingle_sets(chunk["text"]),
        )
        if len(row[-1])
    )
    edges: list[tuple[int, int]] = []
    for _, tile_rows in groupby(rows, key=lambda row: row[0]):
        _, blocks, ids, shingle_sets = zip(*tile_rows)
        roots = _find_tile_components(
            SketchIndex(shingle_sets, similarity), np.array(blocks)
        )
        edges += [
            (doc_id, ids[root])
            for doc_id, root in zip(ids, roots)
            if doc_id != ids[root]
        ]
        if len(edges) >= _EDGES_PER_BATCH:
            yield _edges_to_batch(edges)
            edges = []
    yield _edges_to_batch(edges)


def _find_tile_components(index: SketchIndex, blocks: np.ndarray) -> np.ndarray:
    """Return the smallest index in each document's connected component within a tile.

    Skips pairs that are already connected or are compared in another tile.
    """
    roots = np.arange(len(blocks))
    is_single_block = (blocks == blocks[0]).all()
    for probe in range(len(blocks) - 1):
        eligible = (roots != roots[probe]) & (
            is_single_block | (blocks != blocks[probe])
        )
        eligible[:probe] = False
        if eligible.any() and len(matches := index.similar_to(probe, eligible)):
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"node": endpoints[:, 0], "component": endpoints[:, 1]})

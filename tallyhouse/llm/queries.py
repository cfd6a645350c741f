"""Predefined corpus reports over a directory of Parquet tables.

The directory contains ``documents`` and, for the reports that need them, ``benchmark``, ``labels``
and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.extraction import extract_text
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.mixing import Mixture, assign_cyclic_weights
from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.secrets import (
    KNOWN_SECRET_PATTERNS,
    RANDOM,
    secret_spans,
    text_version_hash,
)
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.suffix_tree import score_texts
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.sources.tables import read_table

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def fold() -> Column:
    """Assign each row to one of five folds by hashing its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and the ``labels`` table, excluding the test fold."""
    labels = read_table(spark, sf_dir, "labels")
    return fit_toxicity(docs, labels.filter(fold() != TOXICITY_TEST_FOLD))


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with 1.5x the word count of ``docs`` and at most two epochs per source."""
    return Mixture(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Assign rows to eight shards. Shards are balanced by bytes, so assignments are not stable."""
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and highest similarity."""
    docs = read_table(spark, sf_dir, "documents")
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("items"), F.max("similarity").alias("best")
    )
    return (
        texts(docs)
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.coalesce("items", F.lit(0)).alias("n_items"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
        )
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards of equal byte size."""
    return shard_manifest(read_table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest ID as the one to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mixture."""
    decisions = build_standard_mixture(
        read_table(spark, sf_dir, "documents")
    ).decisions()
    sampled_words = F.col("size") * F.col("copies")
    return decisions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's known-pattern secrets, and all secret spans.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """
    docs = read_table(spark, sf_dir, "documents")
    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]
    rank = F.array_position(F.lit([*known_kinds, RANDOM]), F.col("kind"))
    span = F.struct(F.col("match_start").alias("start"), rank, "kind", "end")
    sorted_spans = F.sort_array(F.collect_list(span))
    spans_by_doc = (
        secret_spans(docs).groupBy("doc_id", "version").agg(sorted_spans.alias("found"))
    )
    versioned_docs = texts(docs).withColumn("version", text_version_hash())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(
            F.coalesce("found", F.array()), lambda span: span["kind"].isin(*kinds)
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return versioned_docs.join(spans_by_doc, ["doc_id", "version"], "left").select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(filter_spans(*known_kinds, RANDOM)).alias("spans"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positions of each document's explicit license mentions, and all licenses found."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    max_containment = F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))
    return find_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        train_toxicity_model(spark, docs, sf_dir)
        .score(docs)
        .select(
            "doc_id",
            (fold() == TOXICITY_TEST_FOLD).alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fit on four of five folds."""
    return score_texts(
        read_table(spark, sf_dir, "documents"), fold() != LANGUAGE_MODEL_TEST_FOLD
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, with the smallest ID as the one to keep."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))

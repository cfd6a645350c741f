"""Pipeline that turns raw documents into a sharded training mixture.

Each stage consumes the full output of the previous one. Outputs are written as Parquet to the
shared scratch directory and read back, so executor loss never recomputes an earlier stage.

Every stage except the last preserves its input columns, including extra ones. Null text is treated
as empty, rows with a null ``doc_id`` are dropped, and empty input produces empty output. The
near-duplicate stage collapses rows that share an id; mixing then intentionally upsamples documents,
and each copy is assigned its own slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import (
    shard_manifest,
    build_standard_mixture,
    train_toxicity_model,
)
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to approximate its source's target share."""
    return build_standard_mixture(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row of the mixture."""
    return shard_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs

"""Split a globally ordered corpus into shards of roughly equal byte size.

Documents are sorted by a seeded hash of their text, which randomises the order and keeps duplicates
adjacent. Prefix sums give each document its byte offset, and each shard is a contiguous range
between evenly spaced boundaries. Shard assignment shuffles only ids and sizes, not the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import texts
from tallyhouse.llm.ranges import hex_key, with_prefix_sums
from tallyhouse.storage.scratch import stage


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    ``size`` is the text's UTF-8 length plus one separator byte, so a null or empty text has size 1
    and checksum 0. Slots are consecutive from 0, and each duplicate row gets its own slot.

    A shard deviates from the target size by at most the size of the largest document. Within that
    bound, duplicate texts stay in one shard: a duplicate group is split only if its total size
    exceeds the largest document. With fewer documents than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sizes_df = stage(
        texts(docs).select(
            "doc_id",
            (F.octet_length("text").cast("long") + 1).alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.xxhash64(F.lit(seed), "text").alias("group"),
        ),
        "sizes",
    )
    total, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    keyed_df = sizes_df.withColumn("sort_key", hex_key(F.col("group"), F.col("doc_id")))
    offsets_df = stage(with_prefix_sums(keyed_df), "offsets")

    def shard_at_midpoint(offset: Column, size: Column) -> Column:
        midpoint_x2 = (2 * offset + size).cast("decimal(20,0)")
        return F.call_function(
            "div", midpoint_x2 * num_shards, F.lit(2 * (total or 1))
        ).cast("int")

    doc_shard = shard_at_midpoint(F.col("offset"), F.col("size"))
    # Each boundary splits at most one group, so both broadcasts have at most num_shards rows.
    split_groups_df = (
        offsets_df.groupBy("group")
        .agg(
            shard_at_midpoint(F.min("offset"), F.sum("size")).alias("group_shard"),
            ((F.min(doc_shard) < F.max(doc_shard)) & (F.sum("size") <= max_size)).alias(
                "is_cut"
            ),
        )
        .filter("is_cut")
    )
    sharded_df = offsets_df.join(
        F.broadcast(split_groups_df), "group", "left"
    ).withColumn("shard", F.coalesce("group_shard", doc_shard))
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet to a new ``path``, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    texts_df = (
        texts(docs)
        .withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
        .dropDuplicates(["doc_id", "text_crc32"])
    )
    (
        assign_shards(docs, num_shards, seed)
        .join(texts_df, ["doc_id", "text_crc32"])
        .select("shard", "slot", "doc_id", "text")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )

"""Tests for the tokenization, range partitioning and document id join helpers."""

from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.ranges import hex_key, with_prefix_sums
from tallyhouse.llm.words import TokenizedTexts, iter_text_chunks
from tests.llm.corpora import documents, tokenize_lowercase
from tests.support import executed_plan


@settings(deadline=None)
@given(st.lists(st.text("aAb\0é \n\x0b\x1c", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(texts)
    expected = [word for text in texts for word in tokenize_lowercase(text)]
    assert tokenized.counts.tolist() == [
        len(tokenize_lowercase(text)) for text in texts
    ]
    pairs = set(zip(expected, tokenized.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokenized.hashes().tolist()))


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    words = [
        "a" * 40,
        "a" * 39 + "b",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(TokenizedTexts.of(words).hashes().tolist())) == 4


def test_chunking_keeps_rows_intact_and_in_order():
    texts = ["a" * 30, "", "b" * 500, "c" * 30, "d" * 30]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})], size=100))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(500).withColumns(
        {"size": F.col("id") % 7, "sort_key": hex_key(F.col("id"))}
    )
    actual = (
        with_prefix_sums(df)
        .withColumn("task", F.spark_partition_id())
        .orderBy("id")
        .collect()
    )
    assert [row.position for row in actual] == list(range(500))
    assert [row.offset for row in actual] == [0, *accumulate(n % 7 for n in range(499))]
    assert len({row.task for row in actual}) == 4


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_broadcasts_doc_ids_only_within_row_limit(
    spark, as_on_a_cluster, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", limit)
    docs = documents(spark, [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")])
    doc_ids = spark.createDataFrame([(2,), (4,)], "doc_id long")
    results = {
        (2, 2): corpus.filter_to_doc_ids(docs, doc_ids),
        (1, 3): corpus.exclude_doc_ids(docs, doc_ids),
        (1, 2, 2, 3): corpus.skew_safe_join(
            corpus.texts(docs), doc_ids, "doc_id", "left"
        ),
    }
    for expected_ids, df in results.items():
        assert ("BroadcastHashJoin" in executed_plan(df)) == is_broadcast
        assert tuple(sorted(row.doc_id for row in df.collect())) == expected_ids

"""Tests for exact deduplication against Python and SQL reference implementations."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup, queries, statements
from tallyhouse.llm.exact_dedup import find_exact_duplicates, fold_case_and_space
from tests.llm.corpora import documents, normalize_rows, edge_case_rows, query_documents
from tests.support import assert_same_table


def reference_exact_dedup(rows, pick):
    ids_by_text = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        ids_by_text[text].append(doc_id)
    return sorted(
        (
            doc_id,
            pick(ids),
            len(ids),
            n == ids.index(pick(ids)),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for n, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_skewed_duplicates_across_range_partitions(spark, keep, pick):
    common_prefix = "A beginning that is longer than what a splitter holds, and then "
    rows = [
        (n, common_prefix + ("the flood" if n % 3 else str(n % 120)))
        for n in range(-200, 400)
    ]
    rows += [*edge_case_rows(), rows[-1], rows[0]]
    actual = find_exact_duplicates(documents(spark, rows), keep=keep).collect()
    assert sorted(map(tuple, actual)) == reference_exact_dedup(rows, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "hex_key", lambda _, doc_id: F.lpad(F.hex(doc_id), 32, "0")
    )
    rows = [(n, "x" * 40 + "abc"[n % 3]) for n in range(90)]
    actual = find_exact_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == reference_exact_dedup(rows, min)


def test_applies_normalizer_before_comparing_texts(spark):
    docs = documents(
        spark, [(1, " Hello\n World"), (2, "hello world"), (3, "hello, world")]
    )
    actual = find_exact_duplicates(docs, fold_case_and_space).collect()
    assert Counter(row.keep_id for row in actual) == {1: 2, 3: 1}


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_shop):
    expected = query_documents(statements.EXACT_DUPLICATES_SQL, medium_shop)
    assert_same_table(queries.exact_copies(spark, medium_shop), expected)

"""Tests for source mixing and document sampling, using hand-computed water-filling targets."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import Mixture, assign_cyclic_weights
from tallyhouse.llm.queries import build_standard_mixture
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    normalize_rows,
    edge_case_rows,
)


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight int")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"a": 10, "b": 45, "c": 200, None: 145, "unweighted": 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "word " * 10, source) for n, source in enumerate(sources)]
    weights = make_weights_df(
        spark, [("a", 3), ("a", 2), ("b", 2), ("c", 2), (None, 1), ("absent", 9)]
    )
    docs = documents(spark, rows)
    mixture = Mixture(docs, weights, budget_share=0.8, max_epochs=2)
    decisions = mixture.decisions().collect()

    # With a 4,000-word budget, "a" is capped immediately and "b" only after redistribution.
    targets = {"a": 200, "b": 900, "c": 2900 * 2 / 3, None: 2900 / 3, "unweighted": 0}
    assert {sources[row.doc_id]: row.target for row in decisions} == pytest.approx(
        targets
    )
    for source, target in targets.items():
        copies = [row.copies for row in decisions if sources[row.doc_id] == source]
        assert abs(10 * sum(copies) - target) <= 5 and max(copies) - min(copies) <= 1

    mixed_df = mixture.documents()
    assert mixed_df.schema.names == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {r.doc_id: r.copies for r in decisions}
    )


def test_sampling_depends_on_seed_not_row_order(spark):
    rng = random.Random(3)
    rows = [(n, "word " * rng.randint(0, 50), "only") for n in range(200)]
    weights = make_weights_df(spark, [("only", 1)])

    def sample_doc_ids(input_rows, seed):
        mixed_df = Mixture(
            documents(spark, input_rows), weights, budget_share=0.5, seed=seed
        ).documents()
        return {row.doc_id for row in mixed_df.collect()}

    assert (
        sample_doc_ids(rows, 1)
        == sample_doc_ids(rows[::-1], 1)
        != sample_doc_ids(rows, 2)
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "a10", "a2", "é", "￿", "🧾", None]
    docs = documents(spark, [(n, "x", name) for n, name in enumerate(names[::-1] * 2)])
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(names, (5, 2, 1) * 3)
    )


def test_edge_case_rows_with_budget_exceeding_caps(spark):
    rows = [
        (doc_id, text, "worded" if text and text.split() else None)
        for doc_id, text in edge_case_rows()
    ]
    weights = make_weights_df(spark, [("worded", 1), (None, 1), ("worded", None)])
    decisions = Mixture(
        documents(spark, rows), weights, budget_share=9, max_epochs=2
    ).decisions()
    sizes = [
        (doc_id, len(tokenize_lowercase(text)))
        for doc_id, text, _ in normalize_rows(rows)
    ]
    assert sorted(decisions.select("doc_id", "size", "copies").collect()) == sorted(
        (doc_id, size, 2 if size else 0) for doc_id, size in sizes
    )


def test_empty_input(spark):
    assert build_standard_mixture(documents(spark, [])).decisions().collect() == []

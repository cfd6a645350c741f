"""Tests for the toxicity classifier: finite-difference gradient checks and held-out accuracy.

The insults are nonsense words made up for these tests.
"""

import random

import numpy as np
import pytest

from tallyhouse.llm import gru, toxicity
from tallyhouse.llm.corpus import texts
from tallyhouse.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity
from tests.llm.corpora import documents, normalize_rows, edge_case_rows, prose


def with_insult(chance, words, ending=None):
    ending = ending or chance.choice(["", "er", "ish", "ling", "ed"])
    position = chance.randint(0, words)
    insult = chance.choice(["Grumf", "blerg"]) + ending
    return f"{prose(chance, position)} {insult}! {prose(chance, words - position)}"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 4 else with_insult)(rng, rng.randint(3, 200)))
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows()), make_labels_df(spark, labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w + rng.normal(0, 0.1, w.shape)
        for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    output_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.run(weights, inputs)[1](output_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = rng.normal(size=values.shape) * 1e-6
        baseline = gru.run(weights, inputs)[0] @ output_grads
        values += perturbation
        delta = gru.run(weights, inputs)[0] @ output_grads - baseline
        values -= perturbation
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_generalizes_to_unseen_texts_and_inflections(spark, model):
    rng = random.Random(2)
    rows = [
        (n, with_insult(rng, 150, "ington") if n % 2 else prose(rng, 150))
        for n in range(300)
    ]
    scores = model.score(documents(spark, rows)).collect()
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in scores) >= 295


def test_detects_single_insult_at_any_offset(spark, model):
    rng = random.Random(3)
    rows = [(n, f"{prose(rng, n)} grumfer") for n in (*range(60), 20_000)]
    assert drop_toxic(documents(spark, rows), model).isEmpty()


def test_threshold_is_midway_between_classes_despite_label_noise():
    logits = np.array([-6, -5, 2, 2, 2, 10, 10, 10, -8.0])
    assert toxicity._find_best_threshold(logits, np.arange(9) >= 5) == pytest.approx(
        6, abs=0.1
    )


def test_stem_in_both_classes_has_high_log_odds_when_repeated_in_toxic_texts():
    rng = random.Random(4)
    is_toxic = np.arange(80) % 2 == 1
    contents = [prose(rng, 100) + " grumf" * (3 if label else 1) for label in is_toxic]
    features, log_odds = toxicity._compute_feature_log_odds(
        toxicity._EncodedTexts.of(contents), is_toxic
    )
    stem_mask = np.isin(features, toxicity._EncodedTexts.of(["grumf"]).features)
    assert log_odds[stem_mask].min() > 4 > 2 > log_odds[~stem_mask].max()


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = documents(spark, edge_case_rows())
    scores = model.score(docs).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in normalize_rows(edge_case_rows())
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert dict(scores)[10_000] == pytest.approx(dict(scores)[10_001])
    assert drop_toxic(docs, model).collect() == docs.dropna(subset="doc_id").collect()
    assert model.score(docs.limit(0)).collect() == []


def test_scores_are_independent_of_row_order(spark, model):
    rows = [(n, prose(random.Random(n), 40)) for n in range(30)]
    forward_scores, reversed_scores = (
        dict(model.score(documents(spark, input_rows).coalesce(1)).collect())
        for input_rows in (rows, rows[::-1])
    )
    assert forward_scores == pytest.approx(reversed_scores, rel=1e-5)


def test_training_sample_respects_row_and_byte_limits(spark):
    rows = [(n, prose(random.Random(n), 10 if n % 2 else 100)) for n in range(200)]
    labels = make_labels_df(spark, [(n, n % 2) for n, _ in rows])
    contents, is_toxic = toxicity._sample_training_texts(
        texts(documents(spark, rows)), labels, TrainingConfig(30, 5000)
    )
    assert sum(is_toxic) == 30
    clean_bytes = sum(
        len(text.encode()) for text, label in zip(contents, is_toxic) if not label
    )
    assert 4000 < clean_bytes <= 5000


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, is_toxic):
    docs = documents(spark, [(1, "some words"), (2, None)])
    first, second = (
        fit_toxicity(docs, make_labels_df(spark, labels)).score(docs).collect()
    )
    assert first.score == second.score and (first.score >= 0.5) == is_toxic

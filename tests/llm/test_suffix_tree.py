"""Tests for the distributed suffix tree against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import ngrams, parcels
from tallyhouse.llm.queries import language_model_scores
from tallyhouse.llm.suffix_tree import SuffixTreeConfig, score_texts
from tallyhouse.storage.scratch import scratch_root, stage
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    normalize_rows,
    edge_case_rows,
    prose,
)
from tests.support import plan_metric


class ReferenceSuffixTree:
    def __init__(self, contents, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        tokens = [token for text in contents for token in self.tokens(text)]
        for contexts, word in tokens:
            for context in contexts:
                self.after[context][word] += 1
        self.total = Counter(
            {context: words.total() for context, words in self.after.items()}
        )
        min_count = settings.min_count
        gains = Counter()
        for contexts, word in tokens:
            candidates = [
                context for context in contexts[1:] if self.total[context] >= min_count
            ]
            probs = self.chances(candidates, word, left_out=1)
            for context, backoff_prob, prob in zip(candidates, probs, probs[1:]):
                gains[context] += math.log(prob / backoff_prob)
        selected = [
            c
            for c, gain in gains.items()
            if gain > settings.min_divergence * self.total[c]
        ]
        self.retained = {
            context[n:] for context in selected for n in range(len(context))
        }
        self.pruned = set(gains) - self.retained

    def tokens(self, text):
        symbols = ["start", *tokenize_lowercase(text), "end"]
        for pos in range(1, len(symbols)):
            depths = range(min(pos, self.settings.max_depth) + 1)
            yield [tuple(symbols[pos - depth : pos]) for depth in depths], symbols[pos]

    def chances(self, contexts, word, left_out=0):
        def get_counts(context):
            count = self.after[context][word] - left_out
            num_distinct = len(self.after[context]) - (left_out and count == 0)
            return count, num_distinct, self.total[context] - left_out

        count, num_distinct, total = get_counts(())
        probs = [(count + 0.5) / (total + 0.5 * (num_distinct + 1))]
        discount = self.settings.discount
        for count, num_distinct, total in map(get_counts, contexts):
            probs.append(
                (max(count - discount, 0) + discount * num_distinct * probs[-1]) / total
            )
        return probs

    def score(self, text):
        sums = Counter()
        for contexts, word in self.tokens(text):
            probs = self.chances([c for c in contexts if c in self.retained], word)
            sums.update(n_tokens=1, n_known=int(word in self.after[()]))
            sums.update(base_score=math.log10(probs[0]), score=math.log10(probs[-1]))
        return sums


@pytest.mark.parametrize(
    ("settings", "recipients"),
    [(SuffixTreeConfig(), 400), (SuffixTreeConfig(max_depth=2, min_share=0.004), 2)],
)
def test_scores_match_reference_model(spark, monkeypatch, settings, recipients):
    monkeypatch.setattr(parcels, "MOST_RECIPIENTS", recipients)
    rng = random.Random(1)
    phrases = ["New York City", "new ideas", "york ham", "in the", "the", "of"]

    def random_text():
        return " ".join(
            rng.choice([*phrases, prose(rng, 2)]) for _ in range(rng.randint(0, 40))
        )

    rows = (
        [(n, random_text()) for n in range(300)]
        + edge_case_rows(10_001)
        + [(303, "unseen " * 3000)]
    )
    is_train = F.col("doc_id") % 3 != 0
    reference = ReferenceSuffixTree(
        [text for doc_id, text in normalize_rows(rows) if doc_id % 3], settings
    )
    assert (b"new", b"york") in reference.retained and reference.pruned
    vocabulary = [*reference.after[()], "any other word"]
    assert sum(
        reference.chances([(b"york",)], word)[-1] for word in vocabulary
    ) == pytest.approx(1)

    expected = defaultdict(Counter)
    for doc_id, content in normalize_rows(rows):
        expected[doc_id].update(reference.score(content))
    scored = score_texts(documents(spark, rows), is_train, settings).collect()
    assert sorted(row.doc_id for row in scored) == sorted(expected)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id % 3 == 0,
            reference.total[()],
        )
        sums = dict(expected[row.doc_id])
        assert {name: row[name] for name in sums} == pytest.approx(sums)


@pytest.mark.parametrize("min_share", [0.02, 0.9])
def test_learns_rare_word_passage_regardless_of_min_share(spark, min_share):
    rng = random.Random(2)
    passage = "quaint zebras vex jumpy oxen"
    rows = [(n, f"{prose(rng, 60)} {passage * (n < 6)}") for n in range(150)]
    settings = SuffixTreeConfig(min_share=min_share)
    reference = ReferenceSuffixTree([text for _, text in rows[1:]], settings)
    assert (b"quaint", b"zebras", b"vex") in reference.retained
    scored = score_texts(documents(spark, rows), F.col("doc_id") > 0, settings)
    expected = {doc_id: reference.score(text)["score"] for doc_id, text in rows}
    assert dict(scored.select("doc_id", "score").collect()) == pytest.approx(expected)


def test_staged_data_is_smaller_than_input_for_rare_word_corpus(spark):
    rng = random.Random(3)
    scratch_dir = Path(scratch_root(spark))
    rows = [(n, prose(rng, 500)) for n in range(400)]
    existing_paths = set(scratch_dir.iterdir())
    scored = score_texts(
        documents(spark, rows), F.lit(True), SuffixTreeConfig(min_share=0.01)
    )
    assert scored.agg(F.sum("n_tokens")).first()[0] == 400 * 501
    part_files = [
        part
        for path in set(scratch_dir.iterdir()) - existing_paths
        for part in path.glob("part-*")
    ]
    assert (
        0
        < sum(part.stat().st_size for part in part_files)
        < sum(len(text) for _, text in rows)
    )


def test_rare_context_row_count_scales_linearly_with_corpus_size(spark, monkeypatch):
    rng, row_counts = random.Random(4), Counter()
    phrases = [f"left{n} right{n}" for n in range(600)]

    def stage_spy(df, label):
        if label == "context-sums":
            row_counts[size] += plan_metric(
                df, "FlatMapGroupsInArrow", "pythonNumRowsReceived"
            )
        return stage(df, label)

    # At this shard size, the two corpora span 4 and 20 shards.
    monkeypatch.setattr(ngrams, "_SHARD_TOKENS", 4000)
    monkeypatch.setattr(ngrams, "stage", stage_spy)
    for size in (300, 1500):
        rows = [(n - 100, " ".join(rng.choices(phrases, k=25))) for n in range(size)]
        reference = ReferenceSuffixTree([text for _, text in rows], SuffixTreeConfig())
        scored = score_texts(documents(spark, rows), F.lit(True))
        expected = {doc_id: reference.score(text)["score"] for doc_id, text in rows}
        assert dict(scored.select("doc_id", "score").collect()) == pytest.approx(
            expected
        )
    assert 0 < row_counts[1500] < 6 * row_counts[300]


def test_contexts_improve_held_out_scores(spark, medium_shop):
    held_out = language_model_scores(spark, medium_shop).filter("held_out")
    base_score, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert 0.95 * base_score < score < 0


def test_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert sorted(score_texts(docs, F.lit(None)).collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []

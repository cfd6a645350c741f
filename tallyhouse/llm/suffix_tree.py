"""Score texts with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context is a candidate
if it precedes a minimum number of training tokens. It is retained if its next-word distribution
diverges from that of its shorter suffix, or if it is a suffix of a longer retained context. Each
token is scored using its longest retained context. Next-word distributions use exact counts over
all the training text, smoothed by absolute discounting and interpolated with the shorter context.

Only frequent contexts are sent to every task. Each rare context is evaluated in the shard that
holds its tokens, and the resulting score deltas are added to the document scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import texts
from tallyhouse.llm.ngrams import ROOT, CountedCorpus, CountedTokens, FrequentSequences
from tallyhouse.llm.parcels import Columns
from tallyhouse.llm.words import combine_hashes

_ROOT_PSEUDO_COUNT = 0.5
_SCORES_SCHEMA = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for building the suffix tree.

    Attributes:
        max_depth: maximum context length in words.
        min_share: contexts covering this fraction of the tokens are sent to every task if they
            would otherwise skew a shard. Does not affect results.
        min_count: minimum number of training tokens that a context must precede.
        min_divergence: minimum divergence from the shorter context, in nats per token. Uses a
            leave-one-out estimate, since the plug-in estimate is positive for any context when
            most words are rare.
        discount: count subtracted from each observed word and reassigned to the shorter context.
    """

    max_depth: int = 3
    min_share: float = 1e-5
    min_count: int = 4
    min_divergence: float = 0.01
    discount: float = 0.9

    def __post_init__(self) -> None:
        if self.min_share <= 0 or self.min_count < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "Need min_share above 0, min_count from 2 and discount between 0 and 1"
            )


def score_texts(
    docs: DataFrame, is_train: Column, settings: SuffixTreeConfig = SuffixTreeConfig()
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, then score every document.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is added; a
    null or empty text has only that token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, and two log10 probabilities: the unigram ``base_score`` with
    add-0.5 smoothing, and the tree's ``score``. Both are 0 if there are no training rows. Duplicate
    rows each count in training and are summed into one output row.
    """
    texts_df = texts(docs, F.coalesce(is_train, F.lit(False)).alias("learn"))
    corpus = CountedCorpus(
        texts_df, settings.max_depth, settings.min_share, settings.min_count
    )
    tree, candidates = corpus.tree, corpus.candidates
    train_tokens = int(tree.count[ROOT])
    num_nodes = len(tree.keys)

    followers = np.rint(corpus.sum_by_node(partial(_count_distinct_successors, tree)))
    model = _SuffixTreeModel(tree, followers, settings.discount, retained=candidates)
    base_gains = corpus.sum_by_node(lambda tokens: model.held_back(tokens)[0])
    shard_gains_df = corpus.sum_by_context(partial(_evaluate_shard, model, settings))
    node, gain = shard_gains_df.where("of_node").select("id", "gain").toArrow().columns
    gains = base_gains + np.bincount(node.to_numpy(), gain.to_numpy(), num_nodes)
    retained = np.zeros(num_nodes, bool)
    retained[
        tree.suffixes[:, candidates & (gains > settings.min_divergence * tree.count)]
    ] = True

    deltas_df = shard_gains_df.where("not of_node").selectExpr(
        "id as doc_id", "gain as score"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    )
    return (
        corpus.by_document(replace(model, retained=retained).score, _SCORES_SCHEMA)
        .unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg((~F.max("learn")).alias("held_out"), *sums)
        .withColumn("train_tokens", F.lit(train_tokens).cast("long"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def _iter_contexts(
    tree: FrequentSequences, tokens: CountedTokens
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the token indices, context nodes and n-gram counts for each context length from 1."""
    context_lengths = tree.length[tokens.state]
    for depth, counts in enumerate(tokens.counts[1:], 1):
        idx = np.flatnonzero(context_lengths >= depth)
        yield idx, tree.suffixes[depth][tokens.state[idx]], counts[idx]


def _count_distinct_successors(
    tree: FrequentSequences, tokens: CountedTokens
) -> np.ndarray:
    """Count distinct successors per context: a word seen ``n`` times adds ``1 / n`` each time."""
    followers = np.zeros(len(tree.keys))
    followers[ROOT] = (tokens.learn / np.maximum(tokens.counts[0], 1)).sum()
    for idx, node, counts in _iter_contexts(tree, tokens):
        np.add.at(followers, node, tokens.learn[idx] / np.maximum(counts, 1))
    return followers


def _evaluate_shard(
    model: _SuffixTreeModel, settings: SuffixTreeConfig, shard: Iterator[CountedTokens]
) -> Columns:
    """Compute a shard's contribution to the node gains and document scores.

    A node that is a suffix of a retained rare context gets infinite gain, so it is retained too.
    """
    gains, parts = np.zeros(len(model.retained)), []
    for tokens in shard:
        _, loo_prob = model.held_back(tokens)
        token_columns = (tokens.doc_id, tokens.state, tokens.learn, tokens.word)
        parts.append((*token_columns, loo_prob, model.chances(tokens), *tokens.rare))
    doc_id, state, is_train, word, loo_prob, prob, *rare_keys = map(
        np.concatenate, zip(*parts)
    )
    parts.clear()

    levels = list(
        _iter_rare_context_levels(settings, rare_keys, is_train, word, loo_prob, prob)
    )
    is_scored = np.zeros(len(word), bool)
    score_delta = np.zeros(len(word))
    for idx, context, retained, refined in reversed(levels):
        retained[context[is_scored[idx]]] = True
        is_longest = retained[context] & ~is_scored[idx]
        idx = idx[is_longest]
        is_scored[idx], score_delta[idx] = True, np.log10(
            refined[is_longest] / prob[idx]
        )
    gains[state[is_scored]] = np.inf

    nodes, (doc_idx, doc_ids) = np.flatnonzero(gains), pd.factorize(doc_id[is_scored])
    return [
        np.append(nodes, doc_ids),
        np.repeat([True, False], [len(nodes), len(doc_ids)]),
        np.append(gains[nodes], np.bincount(doc_idx, score_delta[is_scored])),
    ]


def _iter_rare_context_levels(
    settings: SuffixTreeConfig,
    rare_keys: list[np.ndarray],
    is_train: np.ndarray,
    word: np.ndarray,
    loo_prob: np.ndarray,
    prob: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Evaluate the rare candidate contexts one depth at a time.

    Yields the indices of tokens with a candidate, their context ids, a mask of divergent contexts,
    and the token probabilities. ``loo_prob`` and ``prob`` are the leave-one-out and full-count
    probabilities given the frequent contexts.
    """
    loo_prob = loo_prob.copy()
    prob = prob.copy()
    can_extend = np.ones(len(word), bool)
    for keys in rare_keys:
        idx = np.flatnonzero(can_extend & (keys != 0))
        context, _ = pd.factorize(keys[idx])
        total = np.bincount(context, is_train[idx])
        can_extend[idx] = is_candidate = total[context] >= settings.min_count
        idx = idx[is_candidate]
        context = context[is_candidate]
        train_mask, (ngram, _) = is_train[idx], pd.factorize(
            combine_hashes(keys[idx], word[idx])
        )
        counts = np.bincount(ngram, train_mask)[ngram]
        followers = np.rint(np.bincount(context, train_mask / np.maximum(counts, 1)))
        refine = partial(
            _discounted_probability,
            settings.discount,
            counts,
            followers[context],
            total[context],
        )
        refined = refine(loo_prob[idx], train_mask)
        gains = np.bincount(
            context, train_mask * np.log(refined / loo_prob[idx]), len(total)
        )
        loo_prob[idx], prob[idx] = refined, refine(prob[idx], False)
        yield idx, context, gains > settings.min_divergence * total, prob[idx]


def _discounted_probability(
    discount: float,
    counts: np.ndarray,
    followers: np.ndarray,
    total: np.ndarray,
    shorter: np.ndarray,
    left_out: np.ndarray | bool,
) -> np.ndarray:
    """Return P(word | context), interpolated with the lower-order probability ``shorter``."""
    followers = followers - (left_out & (counts == 1))
    discounted_counts = np.maximum(counts - left_out - discount, 0)
    return (discounted_counts + discount * followers * shorter) / (total - left_out)


@dataclass(frozen=True)
class _SuffixTreeModel:
    tree: FrequentSequences
    followers: np.ndarray
    discount: float
    retained: np.ndarray

    def held_back(self, tokens: CountedTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the leave-one-out log-likelihood gain per node and probability per token."""
        gains = np.zeros(len(self.retained))
        is_train = tokens.learn
        prob = self._at_root(tokens.counts[0], left_out=is_train)
        for idx, node, counts in _iter_contexts(self.tree, tokens):
            refined = self._refine(prob[idx], node, counts, left_out=is_train[idx])
            np.add.at(gains, node, is_train[idx] * np.log(refined / prob[idx]))
            prob[idx] = refined
        return gains, prob

    def chances(self, tokens: CountedTokens) -> np.ndarray:
        """Return the probability of each token given its longest retained context."""
        prob = self._at_root(tokens.counts[0])
        for idx, node, counts in _iter_contexts(self.tree, tokens):
            backoff_prob = prob[idx]
            prob[idx] = np.where(
                self.retained[node],
                self._refine(backoff_prob, node, counts),
                backoff_prob,
            )
        return prob

    def score(self, tokens: CountedTokens) -> pa.RecordBatch:
        unigram_prob = self._at_root(tokens.counts[0])
        prob = self.chances(tokens)
        doc_idx, doc_ids = pd.factorize(tokens.doc_id)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "learn": np.bincount(doc_idx, tokens.learn) > 0,
                "n_tokens": np.bincount(doc_idx),
                "n_known": np.bincount(doc_idx, tokens.counts[0] > 0).astype(np.int64),
                "base_score": np.bincount(doc_idx, np.log10(unigram_prob)),
                "score": np.bincount(doc_idx, np.log10(prob)),
            }
        )

    def _at_root(
        self, counts: np.ndarray, left_out: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return smoothed unigram probabilities, with one vocabulary entry for all unseen words."""
        vocab_size = self.followers[ROOT] + 1 - (left_out & (counts == 1))
        total = self.tree.count[ROOT] - left_out + _ROOT_PSEUDO_COUNT * vocab_size
        return (counts - left_out + _ROOT_PSEUDO_COUNT) / total

    def _refine(
        self,
        shorter: np.ndarray,
        node: np.ndarray,
        counts: np.ndarray,
        left_out: np.ndarray | bool = False,
    ) -> np.ndarray:
        followers = self.followers[node]
        total = self.tree.count[node]
        return _discounted_probability(
            self.discount, counts, followers, total, shorter, left_out
        )

"""Score toxicity with a recurrent network over overlapping word windows.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so unseen
inflections of a known stem are recognised. A text's score is the maximum over its windows. Labels
only indicate that a text contains a toxic window, so training alternates between selecting each
text's highest-scoring window and fitting on it (multiple-instance learning). The decision threshold
is calibrated on a validation set held out from a separate fit.

The network is fitted on a bounded sample of the labelled rows. Scoring covers every row, in a
single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import gru
from tallyhouse.llm.bottom_k import SimilarityConfig
from tallyhouse.llm.corpus import stage_python_scan, texts, exclude_doc_ids
from tallyhouse.llm.ranges import array_literal
from tallyhouse.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    combine_hashes,
    spans,
    start_offsets,
    tally,
    iter_text_chunks,
)
from tallyhouse.storage.scratch import stage

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
_EMBEDDING, _UNITS = 6, 8
_PREFIX_BYTES, _INNER_BYTES = np.arange(3, 9), 5
_SCORED_AT_ONCE, _BATCH, _TURNS = 512, 96, 4
_NETWORK_RATE = 0.02
_EMBEDDING_RATE = 0.5
_FEATURE_DROPOUT = 0.1
_MIN_LOG_ODDS = 1.5
# A feature is frequent in a text if it occurs at least twice and at least once per this many words.
_DWELLING_WORDS = 200
# Calibration holds out every Nth text, and requires a minimum number of held-out texts per label.
_TRIAL_PERIOD, _LEAST_TRIAL_TEXTS = 4, 5


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training sample, and the number of training steps.

    Attributes:
        max_rows: maximum number of texts per label, sampled by a seeded hash of their ids.
        max_bytes: maximum total bytes per label. Texts that do not fit are skipped, not truncated.
        steps: number of gradient steps.
    """

    max_rows: int = 2000
    max_bytes: int = 4 << 20
    steps: int = 320
    seed: int = 0


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as windows of word ids, with a sequence of hashed features per distinct word.

    A word's first feature is the hash of the whole word. The id after the last word id is padding.
    """

    windows: np.ndarray
    windows_per_text: np.ndarray
    features: np.ndarray
    features_per_word: np.ndarray

    @classmethod
    def of(cls, contents: pa.Array | list[str]) -> _EncodedTexts:
        words = TokenizedTexts.of(contents, ALPHANUMERIC)
        word_ids, hashes = pd.factorize(words.hashes())
        window_counts = 1 + -(
            -np.maximum(words.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        positions = WINDOW_STRIDE * spans(0, window_counts)[:, None] + np.arange(
            WINDOW_WORDS
        )
        in_bounds = positions < np.repeat(words.counts, window_counts)[:, None]
        positions += np.repeat(start_offsets(words.counts), window_counts)[:, None]
        windows = np.append(word_ids, len(hashes))[np.where(in_bounds, positions, -1)]

        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_idx]
        lengths = words.lengths[occurrence_idx]
        n_prefix = np.maximum(_PREFIX_BYTES.searchsorted(lengths, "right"), 1)
        n_inner = np.maximum(lengths - _INNER_BYTES, 0)
        feature_counts = np.append(1 + n_prefix + n_inner, 2)
        offsets = start_offsets(feature_counts)[:-1]
        prefix_bytes = np.minimum(
            _PREFIX_BYTES[spans(0, n_prefix)], np.repeat(lengths, n_prefix)
        )
        prefix_ngrams = words.bytes_at(np.repeat(starts, n_prefix), prefix_bytes)
        inner_ngrams = words.bytes_at(spans(starts + 1, n_inner), _INNER_BYTES)
        features = np.zeros(feature_counts.sum(), np.uint64)
        features[offsets] = hashes
        features[spans(offsets + 1, n_prefix)] = combine_hashes(
            prefix_ngrams, np.array(1)
        )
        features[spans(offsets + 1 + n_prefix, n_inner)] = combine_hashes(
            inner_ngrams, np.array(2)
        )
        return cls(windows, window_counts, features, feature_counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature vocabulary, embeddings and network weights. Unknown features get a zero embedding."""

    features: np.ndarray
    embeddings: np.ndarray
    weights: gru.Weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on its text.

        A null or empty text is scored as one window of padding.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab = pd.Index(self.features)
            for chunk in iter_text_chunks(batches, 2 << 20):
                score = gru.sigmoid(
                    self.worst_logits(chunk["text"], vocab).astype(np.float64)
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": score})

        return texts(docs).mapInArrow(score_batches, "doc_id long, score double")

    def word_vectors(
        self, feature_ids: np.ndarray, feature_counts: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's own embedding with the sum of its n-gram embeddings."""
        offsets = (start_offsets(feature_counts)[:, None] + np.arange(2)).ravel()
        sums = [
            np.add.reduceat(dimension[feature_ids], offsets)
            for dimension in self.embeddings
        ]
        return np.stack(sums, axis=1).reshape(len(feature_counts), -1)

    def logits(self, encoded: _EncodedTexts, feature_ids: np.ndarray) -> np.ndarray:
        """Return one logit per window. ``feature_ids`` holds each feature's embedding index."""
        vectors = self.word_vectors(feature_ids, encoded.features_per_word)
        batches = np.array_split(
            encoded.windows, -(-len(encoded.windows) // _SCORED_AT_ONCE)
        )
        inputs = (vectors.take(batch.T, axis=0).swapaxes(1, 2) for batch in batches)
        return np.concatenate([gru.run(self.weights, x)[0] for x in inputs])

    def worst_logits(
        self, contents: pa.Array | list[str], vocab: pd.Index
    ) -> np.ndarray:
        """Return the maximum window logit for each text. ``vocab`` is an index of ``features``."""
        encoded = _EncodedTexts.of(contents)
        logits = self.logits(encoded, vocab.get_indexer(encoded.features))
        return np.maximum.reduceat(logits, start_offsets(encoded.windows_per_text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels for unknown documents are ignored, and conflicting labels resolve to 1.
    Unless both classes are present, the score is constant: high if all labels are 1, otherwise low.
    """
    contents, is_toxic = _sample_training_texts(texts(docs), labels, config)
    return _fit_and_calibrate(contents, np.array(is_toxic, bool), config)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    toxic_df = stage_python_scan(
        model.score(docs).where(F.col("score") >= threshold), "toxic"
    )
    return exclude_doc_ids(docs, toxic_df)


def _sample_training_texts(
    df: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[int]]:
    """Sample texts and labels, dropping near-duplicates, whose rare words would look predictive."""
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
    )
    clean_df, toxic_df = (
        labelled_df.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_rows)
        for label in (0, 1)
    )
    sampled_df = stage(
        df.join(F.broadcast(clean_df.union(toxic_df)), "doc_id").distinct(),
        "training-sample",
    )
    remaining_bytes = [config.max_bytes] * 2
    selected = []
    sizes_df = sampled_df.groupBy("draw", "toxic").agg(F.sum(F.octet_length("text")))
    for sample_key, label, size in sorted(sizes_df.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append(sample_key)
    selected_df = sampled_df.where(
        F.array_contains(array_literal(selected, "long"), F.col("draw"))
    )
    sample = sorted(selected_df.select("draw", "text", "toxic").collect())

    contents, sample_labels, seen = [], [], set()
    for row, shingles in zip(
        sample, SimilarityConfig().shingle_sets([row.text for row in sample])
    ):
        sketch = {(row.toxic, value) for value in shingles[:6].tolist()}
        if len(sketch & seen) < 2:
            contents.append(row.text)
            sample_labels.append(row.toxic)
        seen |= sketch
    return contents, sample_labels


def _fit_and_calibrate(
    contents: list[str], is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit the network, then shift its output bias by a second model's best validation threshold.

    A network learns to ignore toxic-looking words in its own clean training texts, so only held-out
    texts show how high a clean text can score.
    """
    model = _fit_network(contents, is_toxic, config)
    is_val = np.arange(len(is_toxic)) % _TRIAL_PERIOD == 0
    if np.bincount(is_toxic[is_val], minlength=2).min() >= _LEAST_TRIAL_TEXTS:
        trial = _fit_network(
            list(compress(contents, ~is_val)), is_toxic[~is_val], config
        )
        logits = trial.worst_logits(
            list(compress(contents, is_val)), pd.Index(trial.features)
        )
        model.weights["offset"] -= _find_best_threshold(logits, is_toxic[is_val])
    return model


def _find_best_threshold(logits: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the threshold with the lowest sigmoid-smoothed error, which favours a wide margin."""
    thresholds = np.linspace(logits.min(), logits.max(), 200)
    margins = np.where(is_toxic, 1, -1) * (logits - thresholds[:, None])
    return float(thresholds[gru.sigmoid(-margins).sum(axis=1).argmin()])


def _fit_network(
    contents: list[str], is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train on an equal mix of top-scoring toxic, top-scoring clean and random clean windows."""
    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(2 * _EMBEDDING, _UNITS, rng)
    if is_toxic.all() or not is_toxic.any():
        weights["offset"][:] = 5 if is_toxic.any() else -5
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros((_EMBEDDING, 1), np.float32), weights
        )

    encoded = _EncodedTexts.of(contents)
    features, log_odds = _compute_feature_log_odds(encoded, is_toxic)
    embeddings = np.zeros((_EMBEDDING, len(features) + 1), np.float32)
    embeddings[0, :-1] = np.maximum(log_odds - _MIN_LOG_ODDS, 0) / 2
    model = ToxicityModel(features, embeddings, weights)
    trainer = _Trainer(model, encoded, rng)

    window_counts = encoded.windows_per_text
    text_idx = np.repeat(np.arange(len(is_toxic)), window_counts)
    word_scores = model.word_vectors(trainer.rows, encoded.features_per_word).sum(
        axis=1
    )
    window_scores = word_scores[encoded.windows].max(axis=1)
    targets = np.repeat(np.float32([1, 0, 0]), _BATCH // 3)
    for round_idx, steps in enumerate(np.array_split(np.arange(config.steps), _TURNS)):
        if round_idx:
            window_scores = model.logits(encoded, trainer.rows)
        top_windows = np.lexsort((-window_scores, text_idx))[
            start_offsets(window_counts)
        ]
        pools = (
            top_windows[is_toxic],
            top_windows[~is_toxic],
            np.flatnonzero(~is_toxic[text_idx]),
        )
        for step in steps:
            batch = np.concatenate([rng.choice(pool, _BATCH // 3) for pool in pools])
            trainer.step(batch, targets, pace=1 - step / config.steps)
    return model


def _compute_feature_log_odds(
    encoded: _EncodedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in at least three texts, and lower bounds on their log odds ratios.

    The bounds initialise the embeddings and guide window selection in the first training round.
    Each is the larger of two: one for the feature being present in a text, and one for it being
    frequent there. The latter detects stems that also occur occasionally in long clean texts.
    """
    feature_ids, features = pd.factorize(encoded.features)
    offsets = start_offsets(encoded.features_per_word)
    present, frequent = np.zeros((2, 2, len(features)))
    windows_by_text = np.split(encoded.windows, np.cumsum(encoded.windows_per_text))
    for label, windows in zip(is_toxic.astype(int), windows_by_text):
        words = np.append(windows[:-1, :WINDOW_STRIDE], windows[-1])
        ids, freqs = tally(
            feature_ids[spans(offsets[words], encoded.features_per_word[words])]
        )
        present[label, ids] += 1
        frequent[label, ids[freqs >= max(2, len(words) / _DWELLING_WORDS)]] += 1
    common = (present.sum(axis=0) >= 3) & (features != 0)
    bounds = [
        _log_odds_lower_bound(counts[:, common], is_toxic)
        for counts in (present, frequent)
    ]
    return features[common], np.maximum(*bounds)


def _log_odds_lower_bound(counts: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the log odds ratios of ``counts`` (label, feature), minus two standard errors."""
    present = counts + 0.5
    absent = np.bincount(is_toxic)[:, None] + 1 - present
    log_odds = np.diff(np.log(present / absent), axis=0)[0]
    return log_odds - 2 * np.sqrt((1 / present + 1 / absent).sum(axis=0))


class _Trainer:
    """Apply gradient updates to a model in place.

    Embeddings use plain SGD, so a rare feature gets small updates and cannot memorise its text.
    """

    def __init__(
        self, model: ToxicityModel, encoded: _EncodedTexts, rng: np.random.Generator
    ):
        self._model = model
        self._encoded = encoded
        self._random = rng
        self._optimiser = gru.Adam(model.weights)
        self._first_features = start_offsets(encoded.features_per_word)
        self.rows = pd.Index(model.features).get_indexer(encoded.features)

    def step(self, batch: np.ndarray, targets: np.ndarray, pace: float) -> None:
        word_ids, inverse = np.unique(
            self._encoded.windows[batch].T, return_inverse=True
        )
        feature_counts = self._encoded.features_per_word[word_ids]
        feature_ids = self.rows[spans(self._first_features[word_ids], feature_counts)]
        feature_ids[self._random.random(len(feature_ids)) < _FEATURE_DROPOUT] = -1
        vectors = self._model.word_vectors(feature_ids, feature_counts)
        logits, backward = gru.run(self._model.weights, vectors[inverse].swapaxes(1, 2))
        weight_grads, input_grads = backward(
            (gru.sigmoid(logits) - targets) / len(batch)
        )
        self._optimiser.step(weight_grads, _NETWORK_RATE * pace)

        word_grads = [
            np.bincount(inverse.ravel(), g.ravel()) for g in input_grads.swapaxes(0, 1)
        ]
        updates = np.float32(_EMBEDDING_RATE * pace * np.stack(word_grads, axis=1))
        repeats = np.column_stack(
            [np.ones_like(feature_counts), feature_counts - 1]
        ).ravel()
        for dimension, update in zip(
            self._model.embeddings, updates.reshape(-1, _EMBEDDING).T
        ):
            np.subtract.at(dimension, feature_ids, np.repeat(update, repeats))
            dimension[-1] = 0

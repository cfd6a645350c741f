"""Bottom-k sketches of shingle sets, and similarity search within a single task.

Each shingle is represented by a 64-bit hash, and a set's sketch is its ``k`` smallest hashes. The
smallest hashes across two sets are a random sample of their union, so the fraction present in both
estimates the Jaccard similarity (Broder, 1997).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.words import (
    TokenizedTexts,
    combine_hashes,
    is_run_start,
    spans,
    start_offsets,
)

_MAX_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and sketch accuracy settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of near duplicates.
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        sketch_size: ``k``. Larger sketches cost more but produce fewer false positives.
        miss_chance: Maximum false negative probability per sketch filter for a pair exactly at
            the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.least_overlap() < 1
        ):
            raise ValueError(
                f"{self} is out of range, or its sketch is too small for its threshold"
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as ``(numerator, denominator)`` for exact comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def least_overlap(self) -> int:
        """Return the overlap that full sketches of similar sets reach, subject to ``miss_chance``."""
        k, (numerator, denominator) = self.sketch_size, self.ratio()
        binomial_terms = (
            math.comb(k, n) * numerator**n * (denominator - numerator) ** (k - n)
            for n in range(k)
        )
        return sum(
            total / denominator**k <= self.miss_chance
            for total in accumulate(binomial_terms)
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        words = TokenizedTexts.of(texts)
        padding = self.shingle_words - 1
        offsets = start_offsets(words.counts + padding)
        # Zero-pad between texts so a short text still produces one complete shingle.
        padded = np.zeros((words.counts + padding).sum() + padding, np.uint64)
        padded[spans(offsets, words.counts)] = words.hashes()
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = combine_hashes(shingles, padded[shift : shift + len(shingles)])
        counts = np.maximum(words.counts - padding, words.counts > 0)
        for offset, count in zip(offsets.tolist(), counts.tolist()):
            sorted_hashes = np.sort(shingles[offset : offset + count])
            yield sorted_hashes[is_run_start(sorted_hashes)]


class SketchIndex:
    """Inverted index over the sketches of non-empty shingle sets."""

    def __init__(
        self, shingle_sets: Sequence[np.ndarray], config: SimilarityConfig
    ) -> None:
        self._k = config.sketch_size
        self._least_overlap = config.least_overlap()
        self._part, self._whole = config.ratio()
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._firsts = start_offsets(self._sizes)
        hashes = np.concatenate(shingle_sets)
        self._shingles, unique_hashes = pd.factorize(hashes)
        self._marked = np.zeros(len(unique_hashes), bool)

        self._retained = np.minimum(self._sizes, self._k)
        sketch_indices = spans(self._firsts, self._retained)
        set_ids = np.repeat(np.arange(len(shingle_sets)), self._retained)
        self._sketches = np.full((len(shingle_sets), self._k), _MAX_HASH)
        self._sketches[set_ids, spans(0, self._retained)] = hashes[sketch_indices]
        self._lists = set_ids[np.argsort(self._shingles[sketch_indices])]
        self._list_lengths = np.bincount(self._shingles[sketch_indices])
        self._list_starts = start_offsets(self._list_lengths)

    def similar_to(self, query_index: int, eligible: np.ndarray) -> np.ndarray:
        """Return indices of ``eligible`` sets whose similarity to the query meets the threshold."""
        query_size = self._sizes[query_index]
        query_shingles = self._shingles[self._firsts[query_index] :][:query_size]
        sketch = query_shingles[: self._k]
        postings = self._lists[
            spans(self._list_starts[sketch], self._list_lengths[sketch])
        ]
        overlaps = np.bincount(postings, minlength=len(eligible))
        candidates = np.flatnonzero(eligible & (overlaps > 0))

        # Two sketches contain every hash in the union up to the smaller of their maximum values.
        cutoffs = np.minimum(
            self._sketches[candidates, -1], self._sketches[query_index, -1]
        )
        candidate_counts = (self._sketches[candidates] <= cutoffs[:, None]).sum(1)
        query_counts = self._sketches[query_index, : len(sketch)].searchsorted(
            cutoffs, "right"
        )
        sample_sizes = (
            np.minimum(candidate_counts, self._retained[candidates])
            + query_counts
            - overlaps[candidates]
        )
        candidates = candidates[
            overlaps[candidates] * self._k >= self._least_overlap * sample_sizes
        ]

        candidate_sizes = self._sizes[candidates]
        self._marked[query_shingles] = True
        is_shared = self._marked[
            self._shingles[spans(self._firsts[candidates], candidate_sizes)]
        ]
        self._marked[query_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, start_offsets(candidate_sizes), dtype=np.int64
        )
        return candidates[
            intersection_sizes * self._whole
            >= self._part * (query_size + candidate_sizes - intersection_sizes)
        ]

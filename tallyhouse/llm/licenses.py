"""License notice detection using an exact set-similarity join of text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Blocks are sliding word windows with 50% overlap and at least twice the template's length,
so a notice always fits entirely within one block, regardless of line wrapping.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
adapted for containment. Words are sorted by ascending corpus frequency, and the length, prefix and
positional filters prune only pairs that cannot reach the threshold. Templates are sent to every
task for a map-side join, so only their word counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import texts
from tallyhouse.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    spans,
    start_offsets,
    tally,
    iter_text_chunks,
)

# (label, phrase) pairs for phrases that explicitly name a license.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# (label, template) pairs for standard license notices and opening clauses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "under CC BY-SA"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
    "blocks array<struct<label: string, word: long, containment: double>>"
)
_PHRASE_FIELDS = [("label", pa.string()), ("word", pa.int64())]
_BLOCK_FIELDS = [*_PHRASE_FIELDS, ("containment", pa.float64())]

LabelledTexts = Sequence[tuple[str, str]]


def find_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and two arrays of license matches for each input row.

    ``phrases`` holds the ``label`` and starting ``word`` index of every exact phrase match.
    ``blocks`` holds the ``label``, starting ``word`` index and ``containment`` of every block that
    matches a template. Indices are zero-based. A word is a run of ASCII alphanumeric and non-ASCII
    characters. Null or empty text yields zero words and empty arrays.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    doc_texts = texts(docs)
    template_words = _hash_labelled_texts(templates)
    phrase_words = _hash_labelled_texts(phrases)
    word_hashes = {
        word for _, words in (*template_words, *phrase_words) for word in words
    }
    vocabulary = _sort_by_frequency(
        doc_texts, pd.Index(sorted(word_hashes), dtype=np.uint64)
    )
    scanner = _LicenseScanner(
        vocabulary,
        [
            _Template.of(label, vocabulary.get_indexer(w), threshold)
            for label, w in template_words
        ],
        [(label, vocabulary.get_indexer(words)) for label, words in phrase_words],
    )
    return doc_texts.mapInArrow(
        lambda batches: map(scanner.scan, iter_text_chunks(batches)), _RESULT_SCHEMA
    )


def _hash_labelled_texts(labelled_texts: LabelledTexts) -> list[tuple[str, np.ndarray]]:
    hashed = [
        (label, TokenizedTexts.of([text], ALPHANUMERIC).hashes())
        for label, text in labelled_texts
    ]
    if not all(len(words) for _, words in hashed):
        raise ValueError("Every template and phrase needs at least one word")
    return hashed


def _sort_by_frequency(doc_texts: DataFrame, vocabulary: pd.Index) -> pd.Index:
    """Sort ``vocabulary`` by ascending corpus frequency."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for chunk in iter_text_chunks(batches):
            word_ids = vocabulary.get_indexer(
                TokenizedTexts.of(chunk["text"], ALPHANUMERIC).hashes()
            )
            counts += np.bincount(word_ids[word_ids >= 0], minlength=len(counts))
        yield pa.record_batch({"word": np.arange(len(counts)), "count": counts})

    totals = (
        doc_texts.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count"))
    )
    frequency = dict(totals.collect())
    return vocabulary[
        sorted(range(len(vocabulary)), key=lambda word: frequency.get(word, 0))
    ]


@dataclass(frozen=True)
class _Template:
    """A template's distinct words as sorted frequency ranks, and the minimum overlap to match."""

    label: str
    ranks: np.ndarray
    needed: int
    stride: int

    @classmethod
    def of(cls, label: str, word_ranks: np.ndarray, threshold: float) -> _Template:
        ranks = np.unique(word_ranks)
        min_overlap = math.ceil(round(threshold * len(ranks), 9))
        return cls(
            label, ranks, min_overlap, stride=1 << (len(word_ranks) - 1).bit_length()
        )


class _BlockIndex:
    """Inverted index of the distinct template words in each window of ``2 * stride`` words.

    Other words cannot contribute to an overlap, so omitting them only tightens the filters.
    """

    def __init__(
        self,
        counts: np.ndarray,
        text: np.ndarray,
        place: np.ndarray,
        word_ranks: np.ndarray,
        stride: int,
    ) -> None:
        blocks_per_text = np.maximum(-(-counts // stride) - 1, 1)
        self.text = np.repeat(np.arange(len(counts)), blocks_per_text)
        self.first_word = spans(0, blocks_per_text) * stride
        self._base = int(word_ranks.max(initial=0)) + 1
        stride_idx = place // stride
        keys = (
            start_offsets(blocks_per_text)[text] + stride_idx
        ) * self._base + word_ranks
        block_keys = np.concatenate(
            [
                keys[stride_idx < blocks_per_text[text]],
                keys[stride_idx > 0] - self._base,
            ]
        )
        self._keys = tally(block_keys)[0]
        self._block, ranks = np.divmod(self._keys, self._base)
        self._sizes = np.bincount(self._block, minlength=len(self.text))
        self._ends = np.cumsum(self._sizes)
        self._by_rank = np.argsort(
            ranks.astype(np.min_scalar_type(self._base)), kind="stable"
        )
        self._listed_ranks = ranks[self._by_rank]

    def containing(self, template: _Template) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks that match the template and their containment scores."""
        ranks = template.ranks
        min_overlap = template.needed
        # Prefix filter: a block with none of the rarest words cannot reach the minimum overlap.
        prefix = ranks[: len(ranks) - min_overlap + 1]
        starts = self._listed_ranks.searchsorted(prefix)
        lengths = self._listed_ranks.searchsorted(prefix, "right") - starts
        postings = np.sort(self._by_rank[spans(starts, lengths)])
        # Length filter.
        postings = postings[self._sizes[self._block[postings]] >= min_overlap]
        # Positional filter: only words at or after a block's first shared word can overlap.
        blocks, first_match = np.unique(self._block[postings], return_index=True)
        blocks = blocks[self._ends[blocks] - postings[first_match] >= min_overlap]

        lookup_keys = blocks[:, None] * self._base + ranks[ranks < self._base]
        is_present = self._keys.searchsorted(
            lookup_keys, "right"
        ) > self._keys.searchsorted(lookup_keys)
        overlap = is_present.sum(axis=1)
        return blocks[overlap >= min_overlap], overlap[overlap >= min_overlap] / len(
            ranks
        )


@dataclass(frozen=True)
class _LicenseScanner:
    vocabulary: pd.Index
    templates: list[_Template]
    phrases: list[tuple[str, np.ndarray]]

    def scan(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(chunk["text"], ALPHANUMERIC)
        word_ranks = self.vocabulary.get_indexer(words.hashes())
        in_vocab_idx = np.flatnonzero(word_ranks >= 0)
        text_idx = words.texts()[in_vocab_idx]
        positions = in_vocab_idx - start_offsets(words.counts)[text_idx]

        phrase_matches = [[] for _ in words.counts]
        for label, ranks in self.phrases:
            candidates = np.flatnonzero(
                (word_ranks[in_vocab_idx] == ranks[0])
                & (positions + len(ranks) <= words.counts[text_idx])
            )
            for hit in candidates[
                (
                    word_ranks[in_vocab_idx[candidates, None] + np.arange(len(ranks))]
                    == ranks
                ).all(1)
            ]:
                phrase_matches[text_idx[hit]].append((label, positions[hit]))

        block_matches = [[] for _ in words.counts]
        strides = {template.stride for template in self.templates}
        index_by_stride = {
            s: _BlockIndex(
                words.counts, text_idx, positions, word_ranks[in_vocab_idx], s
            )
            for s in strides
        }
        for template in self.templates:
            index = index_by_stride[template.stride]
            for block, containment in zip(*index.containing(template)):
                block_matches[index.text[block]].append(
                    (template.label, index.first_word[block], containment)
                )

        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "phrases": pa.array(
                    phrase_matches, pa.list_(pa.struct(_PHRASE_FIELDS))
                ),
                "blocks": pa.array(block_matches, pa.list_(pa.struct(_BLOCK_FIELDS))),
            }
        )

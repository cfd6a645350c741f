"""Vectorized NumPy tokenization of text batches within a task, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking the bytes that are part of a word. All non-ASCII bytes are included.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``first`` must already contain hashes."""
    return mix64(first * _GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments: the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        if len(ends):
            num_chunks = -(-ends[-1] // size)
            chunk_starts = np.flatnonzero(
                is_run_start((ends - 1) * num_chunks // ends[-1])
            )
            for start, count in zip(
                chunk_starts, np.diff(chunk_starts, append=len(ends))
            ):
                yield batch.slice(start, count)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as flat arrays with A to Z lowercased.

    Attributes:
        data: the texts' UTF-8 bytes, with one space before each text and eight after the last.
        starts: byte offset of each word in ``data``.
        lengths: length of each word in bytes.
        counts: number of words in each text.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | Sequence[str], word_bytes: bytes = NOT_SPACE
    ) -> TokenizedTexts:
        encoded = pa.array(texts, pa.large_string()).cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 7]).lower()
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(starts.searchsorted(ends), prepend=0),
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = mix64(self.bytes_at(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * spans(1, n_extra)
        blocks = self.bytes_at(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            combine_hashes(mix64(blocks), offsets), start_offsets(n_extra)
        )
        return hashes

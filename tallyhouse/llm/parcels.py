"""Shuffle integer columns at a few bytes per token, compared with dozens for Spark rows.

Each task sorts about a million tokens by destination group and emits one compressed binary payload
per group. This is only efficient for large payloads, so a task's fan-out is capped at
``MOST_RECIPIENTS`` groups. Larger group counts use multiple shuffles, as in a radix sort: each
shuffle resolves one digit of the group ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.words import tally

PAYLOAD_SCHEMA = "group int, parcel binary"
MOST_RECIPIENTS = 400
_UNPACK_CHUNK_SIZE = 6 << 20

Columns = list[np.ndarray]
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RadixGroups:
    """Shuffle groups whose IDs have ``digits`` digits in radix ``base``."""

    base: int
    digits: int

    @classmethod
    def at_least(cls, count: int) -> RadixGroups:
        digits = max(1, math.ceil(math.log(count, MOST_RECIPIENTS)))
        return cls(math.ceil(count ** (1 / digits)), digits)

    @property
    def count(self) -> int:
        return self.base**self.digits

    def send(
        self, columns: Columns, hashes: np.ndarray, source_group: int, digit: int = 0
    ) -> pa.RecordBatch:
        """Pack rows by destination: ``source_group`` with one digit replaced from ``hashes``."""
        stride = self.base**digit
        target_digits = (hashes // np.uint64(stride) % np.uint64(self.base)).astype(
            np.uint16
        )
        order, (values, sizes) = np.argsort(target_digits, kind="stable"), tally(
            target_digits
        )
        buckets = zip(
            *(np.split(column[order], np.cumsum(sizes)[:-1]) for column in columns)
        )
        group_offset = (
            source_group % self.count - source_group // stride % self.base * stride
        )
        groups = group_offset + stride * values.astype(np.int32)
        return pa.record_batch(
            {"group": groups, "parcel": list(map(_encode_payload, buckets))}
        )

    def deliver(
        self,
        payloads: DataFrame,
        hash_fn: Callable[[Columns], np.ndarray],
        process_group: Callable[[int, list[bytes]], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``payloads`` on the remaining digits, then apply ``process_group`` per group."""

        def forward(digit: int, group: int, group_payloads: list[bytes]) -> Batches:
            return (
                self.send(columns, hash_fn(columns), group, digit)
                for columns in decode_payloads(group_payloads)
            )

        for digit in range(1, self.digits):
            payloads = self._per_group(
                payloads, partial(forward, digit), PAYLOAD_SCHEMA
            )
        return self._per_group(payloads, process_group, schema)

    def _per_group(
        self, payloads: DataFrame, process_group: Callable, schema: str
    ) -> DataFrame:
        def apply_to_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return process_group(key[0].as_py(), list(iter_payloads(batches)))

        partitioned = payloads.repartitionById(self.count, "group")
        return partitioned.groupBy("group").applyInArrow(apply_to_group, schema)


def iter_payloads(batches: Batches) -> Iterator[bytes]:
    return (payload.as_py() for batch in batches for payload in batch["parcel"])


def decode_payloads(payloads: Iterable[bytes]) -> Iterator[Columns]:
    """Decode payloads and concatenate their columns into batches of bounded size."""
    return rebatch_columns(map(_decode_payload, payloads))


def rebatch_columns(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate column chunks into non-empty batches of bounded size."""
    buffer, size = [], 0
    for columns in chunks:
        buffer.append(columns)
        size += len(columns[0]) * len(columns)
        if size >= _UNPACK_CHUNK_SIZE:
            columns = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield columns
    if size:
        yield list(map(np.concatenate, zip(*buffer)))


def _encode_payload(columns: Sequence[np.ndarray]) -> bytes:
    """Pack ``columns``, applying delta and zigzag encoding to the IDs in the first column."""
    deltas = np.diff(columns[0], prepend=0)
    return pack([(deltas << 1) ^ (deltas >> 63), *columns[1:]])


def _decode_payload(parcel: bytes) -> Columns:
    zigzag_deltas, *value_columns = unpack(parcel)
    shifted = (zigzag_deltas.view(np.uint64) >> np.uint64(1)).view(np.int64)
    return [np.cumsum(shifted ^ -(zigzag_deltas & 1)), *value_columns]


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress each column as a bitmap of its nonzero values followed by their byte planes."""
    header = [len(columns), len(columns[0])]
    chunks = []
    for column in columns:
        is_nonzero = column != 0
        values = (column if is_nonzero.all() else column.compress(is_nonzero)).astype(
            "<u8"
        )
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
        chunks.append(
            pa.compress(
                np.packbits(is_nonzero).tobytes() + planes.tobytes(), "zstd", True
            )
        )
        header += [len(values), width, len(chunks[-1])]
    return b"".join([np.array(header, "<u4").tobytes(), *chunks])


def unpack(packed: bytes) -> Columns:
    n_columns, n_rows = np.frombuffer(packed, "<u4", 2).tolist()
    column_headers = np.frombuffer(packed, "<u4", 3 * n_columns, offset=8)
    columns = []
    offset = 8 + column_headers.nbytes
    mask_bytes = (n_rows + 7) // 8
    for n_nonzero, width, size in column_headers.reshape(-1, 3).tolist():
        raw = pa.decompress(
            packed[offset : offset + size], mask_bytes + n_nonzero * width, "zstd"
        )
        raw = np.frombuffer(raw, np.uint8)
        values = np.zeros((n_nonzero, 8), np.uint8)
        for byte_index, plane in enumerate(raw[mask_bytes:].reshape(width, n_nonzero)):
            values[:, byte_index] = plane
        column = values = values.view("<i8").ravel()
        if n_nonzero < n_rows:
            column = np.zeros(n_rows, np.int64)
            column[np.unpackbits(raw, count=n_rows).view(bool).nonzero()] = values
        columns.append(column)
        offset += size
    return columns

"""SimHash fingerprints of sliding word windows, and a multi-index for Hamming search.

Bit ``b`` of a window's fingerprint is set if it is set in the majority of its bigram hashes. With
unigrams, a few frequent words would make unrelated windows look similar. The per-bit counters are
packed into a few long integers (lanes), so one addition updates many counters at once. With prefix
sums of the lanes over the text, the counts for a window of any size are the difference between two
rows. Everything is implemented as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.ranges import array_literal

# The number of counters that fit in six lanes for windows of up to 62 bigrams.
BITS = 54
# Prefix sums reset after this many words, which bounds the sums and the rows a task must buffer.
_SEGMENT_WORDS = 8192


@dataclass(frozen=True)
class _PackedCounters:
    """Bit-packed counters of ``width`` bits each, for prefix sums over up to ``most_words`` words.

    Carries between counters cancel on subtraction, so only a lane's last counter needs headroom.
    """

    width: int
    most_words: int

    def layout(self) -> list[tuple[int, int]]:
        """Return each lane's lowest hash bit and a mask of its counters' lowest bits."""
        counters_per_lane = (63 - self.most_words.bit_length()) // self.width + 1
        lanes = []
        for residue in range(self.width):
            bits = range(residue, BITS, self.width)
            for start in range(0, len(bits), counters_per_lane):
                lane_bits = bits[start : start + counters_per_lane]
                lanes.append(
                    (lane_bits[0], sum(1 << (bit - lane_bits[0]) for bit in lane_bits))
                )
        return lanes

    def votes(self, hash_cols: Sequence[str]) -> list[Column]:
        """Return one expression per lane, counting the set bits in ``hash_cols`` by position."""
        return [
            reduce(
                add,
                (
                    F.shiftrightunsigned(name, shift).bitwiseAND(mask)
                    for name in hash_cols
                ),
            )
            for shift, mask in self.layout()
        ]

    def bias(self, num_hashes: int) -> int:
        """Return the bias that sets a counter's top bit if the count exceeds ``num_hashes / 2``."""
        return (1 << (self.width - 1)) - 1 - num_hashes // 2

    def majority(self, lanes: Sequence[Column], bias: Column) -> Column:
        """Build the fingerprint by moving each biased counter's top bit to its bit position."""
        parts = (
            F.shiftleft(
                F.shiftright(lane + bias * mask, self.width - 1).bitwiseAND(mask), shift
            )
            for lane, (shift, mask) in zip(lanes, self.layout())
        )
        return reduce(lambda left, right: left.bitwiseOR(right), parts)


def compute_window_fingerprints(
    df: DataFrame, keys: Sequence[str], sizes: Sequence[int], stride: int
) -> DataFrame:
    """Return ``keys``, ``start``, ``size`` and ``fingerprint`` per window of the ``words`` array.

    A window's size is its bigram count, one less than its word count. A window of each size starts
    every ``stride`` words, and all ``sizes`` must be multiples of ``stride``. ``keys`` must
    uniquely identify a row. No shuffle is needed if ``df`` is already partitioned by them.
    """
    segment_size = _SEGMENT_WORDS // stride * stride
    counters = _PackedCounters(
        max(6, (max(sizes) + 1).bit_length()), segment_size + max(sizes)
    )
    segment = F.col("segment")
    num_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    starts = F.sequence(
        segment, F.least(segment + counters.most_words, num_bigrams), F.lit(stride)
    )
    words = {
        f"word_{n}": F.xxhash64(F.get("words", F.col("start") + n))
        for n in range(stride + 1)
    }
    bigrams = {f"pair_{n}": F.xxhash64(*pair) for n, pair in enumerate(pairwise(words))}
    lanes = {f"lane_{n}": lane for n, lane in enumerate(counters.votes(list(bigrams)))}
    stride_counts_df = (
        df.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), num_bigrams, F.lit(segment_size)))
        )
        .withColumn("start", F.explode(starts))
        .withColumns(words)
        .withColumns(bigrams)
        .select(
            *keys,
            "segment",
            "start",
            *(lane.alias(name) for name, lane in lanes.items()),
        )
    )

    segment_window = Window.partitionBy(*keys, "segment").orderBy("start")
    preceding = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = (
        F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name) for name in lanes
    )
    ends = {
        f"end_{size}": F.lead("before", size // stride).over(segment_window)
        for size in sizes
    }
    windows_df = (
        stride_counts_df.withColumn("before", F.struct(*prefix_sums))
        .withColumns(ends)
        .filter(F.col("start") < segment + segment_size)
        .select(
            *keys, "start", "before", F.posexplode(F.array(*ends)).alias("nth", "after")
        )
        .filter(F.col("after").isNotNull())
        .withColumn("size", array_literal(sizes, "int")[F.col("nth")])
        .withColumn(
            "bias", array_literal(map(counters.bias, sizes), "long")[F.col("nth")]
        )
    )
    window_counts = [F.col("after")[name] - F.col("before")[name] for name in lanes]
    fingerprint = counters.majority(window_counts, F.col("bias"))
    return windows_df.select(*keys, "start", "size", fingerprint.alias("fingerprint"))


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // blocks`` bits in
    at least one block. The indexed side enumerates every such variant of each block, so an
    equi-join on the block key finds every pair. Use fewer, wider blocks for a larger index.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.blocks <= BITS:
            raise ValueError(
                f"radius must not be negative, and blocks must be 2 to {BITS}"
            )

    @property
    def entries_per_fingerprint(self) -> int:
        return self.blocks * len(self._flips())

    def matches(self, probe_df: DataFrame, indexed_df: DataFrame) -> DataFrame:
        """Join rows of equal ``size`` whose ``fingerprint`` values are within the Hamming radius.

        A pair may appear once per block. ``indexed_df`` is broadcast, so the caller must limit its
        size.
        """
        entries_df = (
            self._with_block_keys(indexed_df)
            .withColumn("flip", F.explode(array_literal(self._flips(), "long")))
            .withColumn("block_key", F.col("block_key").bitwiseXOR(F.col("flip")))
            .withColumnRenamed("fingerprint", "indexed")
            .drop("flip", "size")
        )
        distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed")))
        joined_df = self._with_block_keys(probe_df).join(
            F.broadcast(entries_df), "block_key"
        )
        return joined_df.filter(distance <= self.radius).drop("block_key", "indexed")

    def _flips(self) -> list[int]:
        return [
            sum(1 << bit for bit in bits)
            for count in range(self.radius // self.blocks + 1)
            for bits in combinations(range(BITS // self.blocks), count)
        ]

    def _with_block_keys(self, df: DataFrame) -> DataFrame:
        """Explode to one row per block, packing the size, block index and bits into a join key."""
        width = BITS // self.blocks

        def block_key(block: int) -> Column:
            bits = F.shiftright("fingerprint", block * width).bitwiseAND(
                (1 << width) - 1
            )
            table_id = F.col("size").cast("long") * self.blocks + block
            return F.shiftleft(table_id, width).bitwiseOR(bits)

        return df.withColumn(
            "block_key", F.explode(F.array(*map(block_key, range(self.blocks))))
        )

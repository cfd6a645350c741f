"""Exact training-set n-gram counts for every token in a corpus.

Documents are read once and stored in blocks, in input order, at about three bytes per token. Each
block looks up the global count of its distinct words, and later of its distinct (frequent context,
next word) pairs. Lookups are deduplicated within a block, so no hot key can overload a shard. Words
are also dictionary-encoded as compact integer IDs, which all later steps use.

The number of contexts above a fixed share of all tokens is small regardless of corpus size, so they
are sent to every task. All other contexts stay distributed: tokens are sharded by their shortest
rare context, which co-locates all tokens that share that context or an extension of it. The
resulting gains, at most one value per token, are shuffled back in the same packed format and
aggregated before being converted to rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.parcels import (
    PAYLOAD_SCHEMA,
    Batches,
    Columns,
    RadixGroups,
    rebatch_columns,
    pack,
    unpack,
    decode_payloads,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    combine_hashes,
    mix64,
    spans,
    start_offsets,
    iter_text_chunks,
)
from tallyhouse.session import get_shuffle_partitions, temporary_settings
from tallyhouse.storage.scratch import stage, staged_briefly

ROOT = 0
_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_BYTES = 6 << 20
_SHARD_TOKENS = 1_000_000
# A context with less than this fraction of a shard's tokens is handled by a single shard.
_MAX_SHARD_FRACTION = 0.25
# Shards are processed in this many rounds per shuffle needed to reach them. Only one round's
# shuffle files are on disk at a time.
_SHUFFLE_ROUNDS = 2
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TEXT_BLOCK_SCHEMA = "texts binary, codes binary"
_GAINS_SCHEMA = "of_node boolean, id long, gain double"


class _SymbolSequence:
    """A block's documents as a flat symbol array: a start marker, words and an end marker for each.

    Attributes:
        codes: each symbol's index into the block's distinct symbols.
        totals: each distinct symbol's count across all training documents.
        numbers: each distinct symbol's corpus-wide ID, starting at 1.
        place: each symbol's position within its document.
    """

    def __init__(self, block: dict) -> None:
        self._doc_ids, is_train, self._lengths = unpack(block["texts"])
        (self.codes,) = unpack(block["codes"])
        self.totals, self.numbers = unpack(block["words"])
        self.place = spans(0, self._lengths)
        self.learn = np.repeat(is_train.astype(bool), self._lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        return mix64(self.numbers.view(np.uint64))[self.codes]

    @cached_property
    def tokens(self) -> np.ndarray:
        """Indices of the scored symbols, i.e. all except the start markers."""
        return np.flatnonzero(self.place)

    @cached_property
    def token_documents(self) -> np.ndarray:
        return np.repeat(self._doc_ids, self._lengths - 1)

    def extend(
        self, ends: np.ndarray, keys: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the ``length``-grams ending at ``ends`` one symbol left; drop any that cannot."""
        can_extend = self.place[ends] >= length
        ends = ends[can_extend]
        return ends, combine_hashes(keys[can_extend], self.hashes[ends - length])

    def walk(
        self, key_index: pd.Index, longest: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and node IDs of n-grams in ``key_index``, per length from 1."""
        ends = np.arange(len(self.hashes))
        keys = self.hashes
        for length in range(1, longest + 1):
            nodes = key_index.get_indexer(keys)
            matched = np.flatnonzero(nodes > ROOT)
            yield ends[matched], nodes[matched]
            ends, keys = self.extend(ends[matched], keys[matched], length)


def _iter_blocks(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _shard_count(spark: SparkSession, items: int) -> int:
    return max(get_shuffle_partitions(spark), math.ceil(items / _SHARD_TOKENS))


@contextmanager
def _encode_blocks(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield the encoded blocks, with word counts and IDs in ``words``, and the token count."""
    tokenized = rows.mapInArrow(
        _tokenize_batches,
        f"{_TEXT_BLOCK_SCHEMA}, tally binary, n_words long, n_tokens long",
    )
    tokenized = tokenized.withColumn("block", F.monotonically_increasing_id())
    with ExitStack() as stack:
        with staged_briefly(tokenized, "text-blocks") as blocks:
            n_words, n_tokens = (
                n or 0 for n in blocks.groupBy().sum("n_words", "n_tokens").first()
            )
            local_counts = blocks.select("block", "tally")
            word_totals = _totals(
                local_counts,
                lambda block: unpack(block["tally"]),
                n_words,
                numbered=True,
            )
            with staged_briefly(
                word_totals.toDF("block", "words"), "word-totals"
            ) as totals:
                joined = _join_block_totals(
                    blocks.select("block", "texts", "codes"), totals, n_tokens
                )
                encoded = stack.enter_context(staged_briefly(joined, "numbered-blocks"))
        yield encoded, n_tokens


def _tokenize_batches(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, _BLOCK_BYTES):
        words = TokenizedTexts.of(chunk["text"])
        is_train = chunk["learn"].to_numpy(zero_copy_only=False)
        lengths = words.counts + 2
        hashes = np.full(lengths.sum(), _END)
        hashes[start_offsets(lengths)] = _START
        hashes[spans(start_offsets(lengths) + 1, words.counts)] = words.hashes()
        codes, distinct = pd.factorize(hashes)
        train_counts = np.bincount(
            codes[np.repeat(is_train, lengths)], minlength=len(distinct)
        )
        yield pa.record_batch(
            {
                "texts": [pack([chunk["doc_id"].to_numpy(), is_train, lengths])],
                "codes": [pack([codes])],
                "tally": [pack([distinct, train_counts])],
                "n_words": [len(distinct)],
                "n_tokens": [len(codes) - len(lengths)],
            }
        )


def _totals(
    blocks: DataFrame,
    tally: Callable[[dict], Columns],
    size: int,
    numbered: bool = False,
) -> DataFrame:
    """Sum counts by key across all blocks, and return the ``totals`` for each ``block``'s keys.

    ``tally`` returns a block's keys and local counts, and ``size`` estimates the number of keys
    summed over all blocks. If ``numbered`` is set, a unique ID for each key is packed after the
    totals; more frequent keys tend to get smaller IDs.
    """
    shards = RadixGroups.at_least(_shard_count(blocks.sparkSession, size))

    def hash_by_block(columns: Columns) -> np.ndarray:
        return mix64(columns[1].view(np.uint64))

    def hash_by_key(columns: Columns) -> np.ndarray:
        return mix64(columns[2].view(np.uint64))

    def get_local_counts(block: dict) -> Columns:
        keys, counts = tally(block)
        return [np.arange(len(keys)), np.full(len(keys), block["block"]), keys, counts]

    def send_local_counts(batches: Batches) -> Batches:
        for columns in rebatch_columns(map(get_local_counts, _iter_blocks(batches))):
            hashes = hash_by_key(columns)
            yield shards.send(columns, hashes, int(hashes.sum()))

    def sum_by_key(shard: int, parcels: list[bytes]) -> Batches:
        positions, block_ids, keys, counts = map(
            np.concatenate, zip(*decode_payloads(parcels))
        )
        codes, distinct = pd.factorize(keys)
        totals = np.bincount(codes, counts).astype(np.int64)
        columns = [positions, block_ids, totals[codes]]
        if numbered:
            # Break ties by key so that a retried task assigns the same IDs.
            ranks = np.argsort(np.lexsort((distinct, -totals)))
            columns.append(ranks[codes] * shards.count + shard + 1)
        yield shards.send(columns, hash_by_block(columns), shard)

    def gather_by_block(_: int, parcels: list[bytes]) -> Batches:
        positions, block_ids, *value_columns = map(
            np.concatenate, zip(*decode_payloads(parcels))
        )
        block_codes, distinct_blocks = pd.factorize(block_ids)
        sizes = np.bincount(block_codes)
        order = np.empty_like(positions)
        order[start_offsets(sizes)[block_codes] + positions] = np.arange(len(positions))
        for block_id, indices in zip(
            distinct_blocks, np.split(order, np.cumsum(sizes)[:-1])
        ):
            totals = pack([column[indices] for column in value_columns])
            yield pa.record_batch({"block": [block_id], "totals": [totals]})

    key_totals = shards.deliver(
        blocks.mapInArrow(send_local_counts, PAYLOAD_SCHEMA),
        hash_by_key,
        sum_by_key,
        PAYLOAD_SCHEMA,
    )
    return shards.deliver(
        key_totals, hash_by_block, gather_by_block, "block long, totals binary"
    )


def _join_block_totals(
    blocks: DataFrame, totals: DataFrame, n_tokens: int
) -> DataFrame:
    """Left-join blocks to their totals. Blocks are large rows, so each task gets only a few."""
    n_partitions = _shard_count(blocks.sparkSession, n_tokens // 4)
    left, right = (df.repartition(n_partitions, "block") for df in (blocks, totals))
    return left.join(right.hint("merge"), "block", "left")


@dataclass(frozen=True)
class FrequentSequences:
    """A suffix tree of frequent sequences. Node 0 is the empty sequence, which counts all tokens.

    Attributes:
        keys: each node's hash.
        length: each node's length in symbols.
        count: each node's count in the training documents.
        suffixes: ``suffixes[n, node]`` is the node for the last ``n`` symbols of ``node``.
        occurrences: approximate total count of the non-root nodes, including held-out documents.
    """

    keys: np.ndarray
    length: np.ndarray
    count: np.ndarray
    suffixes: np.ndarray
    occurrences: int


def _find_frequent_sequences(
    blocks: DataFrame, longest: int, share: float
) -> FrequentSequences:
    """Find every sequence with at least ``share`` of the training tokens, or of all tokens.

    Each block reports the sequences that reach half that share locally, so a frequent sequence's
    reported counts sum to at least half the global threshold. Excluding start markers, at most
    ``4 / share`` sequences of each length can qualify, which bounds the size of the tree. A second
    pass computes their exact counts.
    """
    local_counts = blocks.mapInArrow(
        partial(_find_locally_frequent, longest, share / 2),
        "key long, suffix long, length long, trained long, seen long",
    )
    totals = local_counts.groupBy("key", "suffix", "length").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
    )
    totals = stage(totals, "frequent-sequences")
    n_train_tokens, n_tokens = totals.where("length = 0").select(
        "trained", "seen"
    ).first() or (0, 0)
    is_frequent = (F.col("trained") > n_train_tokens * share / 2) | (
        F.col("seen") > n_tokens * share / 2
    )
    sequences = (
        totals.where(is_frequent & (F.col("length") > 0)).toArrow().sort_by("key")
    )
    keys, suffix_keys, length, approx_counts = (
        np.append(0, sequences[name].to_numpy())
        for name in ("key", "suffix", "length", "seen")
    )
    parent = pd.Index(keys).get_indexer(suffix_keys)
    suffixes = np.tile(np.arange(len(keys)), (longest + 1, 1))
    for depth in reversed(range(longest)):
        longer = suffixes[depth + 1]
        suffixes[depth] = np.where(length[longer] > depth, parent[longer], longer)

    keys = keys.view(np.uint64)
    count = _sum_by_node(
        blocks, partial(_count_known_sequences, keys, longest), len(keys)
    ).astype(np.int64)
    count[ROOT] = n_train_tokens
    return FrequentSequences(
        keys, length.astype(np.int16), count, suffixes, int(approx_counts.sum())
    )


def _sum_by_node(rows: DataFrame, partial_sums: Callable, nodes: int) -> np.ndarray:
    """Sum the per-node arrays that ``partial_sums`` yields for each partition."""

    def sum_partition(batches: Batches) -> Batches:
        sums = sum(partial_sums(batches), np.zeros(nodes))
        node_ids = np.flatnonzero(sums)
        yield pa.record_batch({"node": node_ids, "value": sums[node_ids]})

    partition_sums = rows.mapInArrow(sum_partition, "node long, value double")
    node_ids, sums = partition_sums.groupBy("node").sum("value").toArrow().columns
    return np.bincount(node_ids.to_numpy(), sums.to_numpy(), nodes)


def _find_locally_frequent(longest: int, share: float, batches: Batches) -> Batches:
    names = ["key", "suffix", "length", "trained", "seen"]
    for symbols in map(_SymbolSequence, _iter_blocks(batches)):
        is_token = symbols.place > 0
        n_train_tokens = int((is_token & symbols.learn).sum())
        n_tokens = int(is_token.sum())
        yield pa.record_batch([[0], [0], [0], [n_train_tokens], [n_tokens]], names)
        ends = np.arange(len(is_token))
        keys = symbols.hashes
        prev_keys = np.zeros(len(is_token), np.int64)
        for length in range(1, longest + 1):
            codes, distinct = pd.factorize(keys.view(np.int64))
            counts = np.bincount(codes)
            train_counts = np.bincount(
                codes[symbols.learn[ends]], minlength=len(counts)
            )
            suffix_keys = np.empty_like(distinct)
            suffix_keys[codes] = prev_keys[ends]
            is_frequent = (train_counts > n_train_tokens * share) | (
                counts > n_tokens * share
            )
            columns = (
                distinct,
                suffix_keys,
                np.full(len(counts), length),
                train_counts,
                counts,
            )
            yield pa.record_batch([column[is_frequent] for column in columns], names)
            ends = ends[is_frequent[codes]]
            keys = keys[is_frequent[codes]]
            prev_keys[ends] = keys.view(np.int64)
            ends, keys = symbols.extend(ends, keys, length)


def _count_known_sequences(
    keys: np.ndarray, longest: int, batches: Batches
) -> Iterator[np.ndarray]:
    key_index = pd.Index(keys)
    for symbols in map(_SymbolSequence, _iter_blocks(batches)):
        for ends, nodes in symbols.walk(key_index, longest):
            yield np.bincount(nodes[symbols.learn[ends]], minlength=len(keys))


@dataclass(frozen=True)
class CountedTokens:
    """A batch of tokens with their contexts and the training counts used to score them.

    Attributes:
        learn: whether the token's document is in the training set.
        state: the tree node of the token's longest candidate context.
        counts: ``counts[n]`` is how often the token's word follows the last ``n`` symbols of that
            context.
        word: the token's word ID. Only set when aggregating by context.
        rare: for each context length from 1, the context's hash if it is not in the tree, else 0.
            Also 0 if the context contains a word too rare for it to be a candidate. Only set when
            aggregating by context.
    """

    doc_id: np.ndarray
    learn: np.ndarray
    state: np.ndarray
    counts: Sequence[np.ndarray]
    word: np.ndarray | None = None
    rare: Sequence[np.ndarray] = ()


class CountedCorpus:
    """All tokens in ``rows`` with their counts, materialized for multiple passes.

    Attributes:
        tree: the contexts of up to ``longest`` symbols that account for ``min_share`` of the tokens
            and would skew a shard.
        candidates: mask of the tree nodes with a training count of at least ``min_count``.
    """

    def __init__(
        self, rows: DataFrame, longest: int, min_share: float, min_count: int
    ) -> None:
        spark = rows.sparkSession
        self._min_count = min_count
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF), _encode_blocks(rows) as (
            blocks,
            n_tokens,
        ):
            self._shards = _shard_count(spark, n_tokens)
            share = max(min_share, _MAX_SHARD_FRACTION / self._shards)
            self.tree = tree = _find_frequent_sequences(blocks, longest, share)
            self.candidates = tree.count >= min_count
            pair_totals = _totals(
                blocks, partial(_count_context_word_pairs, tree), tree.occurrences
            )
            with staged_briefly(pair_totals, "pair-totals") as totals:
                counted = _join_block_totals(blocks, totals, n_tokens).mapInArrow(
                    partial(_attach_token_counts, tree),
                    f"{_TEXT_BLOCK_SCHEMA}, words binary, counts binary",
                )
                self._blocks = stage(counted, "counted-blocks")

    def sum_by_node(
        self, metric_fn: Callable[[CountedTokens], np.ndarray]
    ) -> np.ndarray:
        """Sum the per-node values returned by ``metric_fn`` over all tokens."""
        partial_sums = partial(_map_blocks, self.tree, self.candidates, metric_fn)
        return _sum_by_node(self._blocks, partial_sums, len(self.tree.keys))

    def sum_by_context(
        self, gain_fn: Callable[[Iterator[CountedTokens]], Columns]
    ) -> DataFrame:
        """Sum the gains from ``gain_fn`` over the tokens that may have a rare candidate context.

        Each such context is confined to one shard. For each shard, ``gain_fn`` returns IDs, flags
        that distinguish node IDs from document IDs, and gains. A document's tokens span many
        shards, so a second step aggregates the gains by ID. Returns ``of_node``, ``id`` and
        ``gain``, with at most one row per ID from each of a few shuffle rounds.
        """
        tree, results = self.tree, []
        n_rounds = _SHUFFLE_ROUNDS * RadixGroups.at_least(self._shards).digits
        shards = RadixGroups.at_least(math.ceil(self._shards / n_rounds))
        route = partial(_route_tokens, tree, self._min_count, shards, n_rounds)

        def compute_shard_gains(shard: int, parcels: list[bytes]) -> Batches:
            ids, is_node, gains = gain_fn(
                map(partial(_decode_routed_tokens, tree), decode_payloads(parcels))
            )
            if len(ids):
                # Sorted IDs compress best. Gains are bit-cast to int64 to avoid rounding.
                order = np.argsort(ids)
                columns = [ids[order], is_node[order], gains[order].view(np.int64)]
                yield shards.send(columns, _gain_shard_hash(columns), shard)

        for round_index in range(n_rounds):
            routed = self._blocks.mapInArrow(
                partial(route, round_index), PAYLOAD_SCHEMA
            )
            shard_gains = shards.deliver(
                routed,
                partial(_token_shard_hash, tree),
                compute_shard_gains,
                PAYLOAD_SCHEMA,
            )
            sums = shards.deliver(
                shard_gains, _gain_shard_hash, _sum_gains, _GAINS_SCHEMA
            )
            with temporary_settings(routed.sparkSession, _SHUFFLE_CLEANUP_CONF):
                results.append(stage(sums, "context-sums"))
        return reduce(DataFrame.union, results)

    def by_document(
        self, summary_fn: Callable[[CountedTokens], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``summary_fn`` to each block. Documents are never split across blocks."""
        summarize_blocks = partial(_map_blocks, self.tree, self.candidates, summary_fn)
        return self._blocks.mapInArrow(summarize_blocks, schema)


def _extract_context_word_pairs(
    tree: FrequentSequences, symbols: _SymbolSequence
) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
    """Return each token's longest frequent context, and all (frequent context, next word) pairs.

    Each pair is represented by a (context length - 1, token) index and a key.
    """
    longest = len(tree.suffixes) - 1
    context_nodes = np.zeros(len(symbols.codes), np.int32)
    for ends, nodes in symbols.walk(pd.Index(tree.keys), longest):
        context_nodes[ends] = nodes
    context_nodes = context_nodes[symbols.tokens - 1]
    level, token = np.nonzero(
        tree.length[context_nodes] > np.arange(longest, dtype=np.int16)[:, None]
    )
    word_ids = symbols.numbers[symbols.codes[symbols.tokens[token]]]
    keys = word_ids * len(tree.keys) + tree.suffixes[level + 1, context_nodes[token]]
    return context_nodes, (level, token), keys


def _count_context_word_pairs(tree: FrequentSequences, block: dict) -> Columns:
    symbols = _SymbolSequence(block)
    _, (_, token), keys = _extract_context_word_pairs(tree, symbols)
    codes, distinct = pd.factorize(keys, sort=True)
    is_train = symbols.learn[symbols.tokens[token]]
    return [distinct, np.bincount(codes[is_train], minlength=len(distinct))]


def _attach_token_counts(tree: FrequentSequences, batches: Batches) -> Batches:
    """Map the global counts of each block's (context, word) pairs back to its tokens."""
    for block in _iter_blocks(batches):
        context_nodes, pair_indices, keys = _extract_context_word_pairs(
            tree, _SymbolSequence(block)
        )
        counts = np.zeros((len(tree.suffixes) - 1, len(context_nodes)), np.int64)
        if len(keys):
            (totals,), (codes, _) = unpack(block["totals"]), pd.factorize(
                keys, sort=True
            )
            counts[pair_indices] = totals[codes]
        passthrough = {name: [block[name]] for name in ("texts", "codes", "words")}
        yield pa.record_batch(
            {**passthrough, "counts": [pack([context_nodes, *counts])]}
        )


def _map_blocks(
    tree: FrequentSequences, candidates: np.ndarray, apply: Callable, batches: Batches
) -> Iterator:
    state_by_node = np.zeros(len(tree.keys), np.int64)
    for suffix in tree.suffixes:
        state_by_node = np.where(candidates[suffix], suffix, state_by_node)
    for block in _iter_blocks(batches):
        symbols, (context_nodes, *counts) = _SymbolSequence(block), unpack(
            block["counts"]
        )
        is_train = symbols.learn[symbols.tokens]
        totals = symbols.totals[symbols.codes[symbols.tokens]]
        state = state_by_node[context_nodes]
        yield apply(
            CountedTokens(symbols.token_documents, is_train, state, [totals, *counts])
        )


def _route_tokens(
    tree: FrequentSequences,
    min_count: int,
    shards: RadixGroups,
    turns: int,
    turn: int,
    batches: Batches,
) -> Batches:
    """Route each token in round ``turn`` with its counts, word ID and the words before its state.

    A context cannot be more frequent than any part of it, so context extension stops at the first
    word or frequent suffix whose count is below ``min_count``.
    """
    longest = len(tree.suffixes) - 1
    node_extendable = (tree.count >= min_count) & (tree.length < longest)

    def select_round_tokens(block: dict) -> Columns:
        symbols, (state, *counts) = _SymbolSequence(block), unpack(block["counts"])
        eligible_ids = (symbols.numbers * (symbols.totals >= min_count))[symbols.codes]
        indices = symbols.tokens
        depth = tree.length[state]
        extension_ids = eligible_ids[indices - depth - 1]
        hashes = combine_hashes(tree.keys[state], extension_ids)
        in_round = (hashes >> np.uint64(48)).astype(np.uint16) % turns == turn
        can_extend = (
            node_extendable[state]
            & (extension_ids > 0)
            & (depth < symbols.place[indices])
        )
        selected = np.flatnonzero(in_round & can_extend)
        indices = indices[selected]
        depth = depth[selected]
        codes = symbols.codes[indices]
        positions = symbols.place[indices]
        is_valid = np.ones(len(selected), bool)
        columns = [
            symbols.token_documents[selected],
            symbols.learn[indices],
            state[selected],
        ]
        columns += [
            symbols.totals[codes],
            *(count[selected] for count in counts),
            symbols.numbers[codes],
        ]
        for lag in range(1, longest + 1):
            prev_ids = eligible_ids[np.maximum(indices - lag, 0)]
            is_valid &= (lag <= positions) & (prev_ids > 0)
            columns.append(prev_ids * (is_valid & (depth < lag)))
        return [*columns, hashes[selected]]

    for *columns, hashes in rebatch_columns(
        map(select_round_tokens, _iter_blocks(batches))
    ):
        yield shards.send(columns, hashes, int(hashes.sum()))


def _decode_routed_tokens(tree: FrequentSequences, columns: Columns) -> CountedTokens:
    doc_id, is_train, state, *rest = columns
    counts, (word_ids, *history) = (
        rest[: len(tree.suffixes)],
        rest[len(tree.suffixes) :],
    )
    keys, rare_hashes = tree.keys[state], []
    for prev_ids in history:
        keys = np.where(prev_ids > 0, combine_hashes(keys, prev_ids), keys)
        rare_hashes.append(keys * (prev_ids > 0))
    return CountedTokens(
        doc_id, is_train.astype(bool), state, counts, word_ids, rare_hashes
    )


def _token_shard_hash(tree: FrequentSequences, columns: Columns) -> np.ndarray:
    """Return each routed token's shard key: the hash of its shortest rare context."""
    rare_hashes = _decode_routed_tokens(tree, columns).rare
    return reduce(
        lambda shorter, longer: np.where(shorter != 0, shorter, longer), rare_hashes
    )


def _gain_shard_hash(columns: Columns) -> np.ndarray:
    """Return the shard key used to aggregate each gain: the hash of its ID."""
    return mix64(columns[0].view(np.uint64))


def _sum_gains(_: int, parcels: list[bytes]) -> Batches:
    ids, is_node, gain_bits = map(np.concatenate, zip(*decode_payloads(parcels)))
    gains = pd.DataFrame(
        {"of_node": is_node > 0, "id": ids, "gain": gain_bits.view(np.float64)}
    )
    yield pa.record_batch(gains.groupby(["of_node", "id"], as_index=False).sum())

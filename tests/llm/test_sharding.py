"""Tests for shard balance, contiguous slots, determinism and the write/read round trip."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.llm.corpora import documents, normalize_rows, edge_case_rows, prose


def assert_contiguous_slots(assignments):
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )


def test_shards_are_balanced_despite_duplicate_skew(spark):
    rng = random.Random(1)
    duplicate_pairs = [prose(rng, rng.randint(1, 30)) for _ in range(300)] * 2
    rows = list(
        enumerate([*duplicate_pairs, prose(rng, 80), *["the flood " * 10] * 300])
    )
    assignments = assign_shards(documents(spark, rows), 8).collect()
    assert_contiguous_slots(assignments)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    max_doc_size = max(row.size for row in assignments)
    assert sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size - shard_sizes.total() / 8) <= max_doc_size
        for size in shard_sizes.values()
    )
    assert all(len(shards_by_text[text]) == 1 for text in duplicate_pairs)

    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "7"}):
        rerun_assignments = assign_shards(documents(spark, rows[::-1]), 8).collect()
    assert sorted(rerun_assignments) == sorted(assignments)


def test_assigns_size_and_slot_to_edge_case_rows(spark):
    assignments = assign_shards(documents(spark, edge_case_rows()), 8).collect()
    assert_contiguous_slots(assignments)
    assert sorted(row[:3] for row in assignments) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in normalize_rows(edge_case_rows())
    )
    assert all(0 <= row.shard < 8 for row in assignments)


def test_writes_documents_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(prose(random.Random(n), 20) for n in range(100)),
        (7000, None),
        (7000, None),
    ]
    write_shards(documents(spark, rows), f"{tmp_path}/out", 3)
    actual = []
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        actual += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(actual) == normalize_rows(rows)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []

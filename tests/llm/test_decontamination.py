"""Tests for SimHash fingerprints, Hamming radius search and benchmark contamination detection."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, simhash
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.simhash import BITS, HammingIndex, compute_window_fingerprints
from tests.llm.corpora import documents, mutate_text, edge_case_rows, prose


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@pytest.mark.parametrize(("sizes", "stride"), [([4, 60], 4), ([1, 7, 130], 1)])
def test_window_fingerprints_match_reference_simhash(spark, monkeypatch, sizes, stride):
    monkeypatch.setattr(simhash, "_SEGMENT_WORDS", 100)
    words = [*prose(random.Random(1), 170).split(), *["same"] * 140]
    docs = spark.createDataFrame([(0, words), (1, [])], "id int, words array<string>")
    bigrams = spark.createDataFrame(list(pairwise(words)), "a string, b string")
    hashes = [
        row[0]
        for row in bigrams.select(
            F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))
        ).collect()
    ]

    def reference_simhash(window):
        return sum(
            1 << bit
            for bit in range(BITS)
            if 2 * sum(h >> bit & 1 for h in window) > len(window)
        )

    assert sorted(
        compute_window_fingerprints(docs, ["id"], sizes, stride).collect()
    ) == sorted(
        (0, start, size, reference_simhash(hashes[start : start + size]))
        for size in sizes
        for start in range(0, len(hashes) - size + 1, stride)
    )


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(radius=5, blocks=2)])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(spark, index):
    rng = random.Random(2)
    target = rng.getrandbits(BITS)
    probes = [
        (n, 8, target ^ sum(1 << bit for bit in rng.sample(range(BITS), n % 10)))
        for n in range(2000)
    ]
    matches = index.matches(
        spark.createDataFrame(
            [*probes, (-1, 12, target)], "n int, size int, fingerprint long"
        ),
        spark.createDataFrame([(8, target)], "size int, fingerprint long"),
    )
    assert {row.n for row in matches.collect()} == {
        n for n in range(2000) if n % 10 <= index.radius
    }


def test_detects_items_of_any_length_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 2000)
    rng = random.Random(3)
    items = [prose(rng, size) for size in (5, 11, 12, 14, 33, 200)]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        for prefix_len, suffix_len in ((0, 0), (1, 9), (2, 0), (3, 5), (8190, 2)):
            reformatted = item.upper().replace(" ", ",\n", 2)
            rows.append(
                (
                    len(rows),
                    f"{prose(rng, prefix_len)} {reformatted}. {prose(rng, suffix_len)}",
                )
            )
            expected.append((len(rows) - 1, item_id, prefix_len, 1.0))
    reversed_item = " ".join(reversed(items[4].split()))
    rows += [
        *edge_case_rows(),
        rows[0],
        (900, reversed_item),
        (901, f"{items[3]} {items[3]} {items[2]}"),
    ]
    expected += [(901, 2, 28, 1.0), (901, 3, 0, 1.0)]
    benchmark = make_benchmark_df(spark, [*items, None, "", "too short"])
    matches = find_contamination(documents(spark, rows), benchmark.union(benchmark))
    assert sorted(matches.collect()) == expected


def test_similarity_is_idf_weighted_shingle_containment(spark):
    rng = random.Random(4)
    instruction = prose(rng, 24)
    items = [f"{instruction} {prose(rng, 10)}" for _ in range(4)] + [prose(rng, 120)]
    rows = [
        (0, items[0].rpartition(" ")[0] + " other"),
        (1, f"{instruction} {prose(rng, 10)}"),
    ]
    rows += [
        (n, f"{prose(rng, n)} {mutate_text(rng, items[4], 1)} and on")
        for n in range(2, 22)
    ]
    matches = sorted(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        ).collect()
    )
    shared_idf = math.log1p(5 / 4)
    unique_idf = math.log1p(5)
    assert matches[0] == (
        0,
        0,
        0,
        pytest.approx(
            (20 * shared_idf + 9 * unique_idf) / (20 * shared_idf + 10 * unique_idf)
        ),
    )
    assert [row[:2] for row in matches[1:]] == [(n, 4) for n in range(2, 22)]


def test_insertions_reduce_similarity_only_by_broken_shingles(spark):
    rng = random.Random(5)
    item = prose(rng, 120).split()
    rows = [
        (
            offset,
            " ".join(
                [
                    prose(rng, 30),
                    *item[:offset],
                    "as they say",
                    *item[offset:],
                    "and on",
                ]
            ),
        )
        for offset in (8, 112)
    ]
    matches = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [" ".join(item)])
    )
    assert sorted(matches.collect()) == [
        (n, 0, 30, pytest.approx(112 / 116)) for n, _ in rows
    ]


def test_detects_all_edited_copies_at_or_above_threshold(spark):
    rng = random.Random(6)
    items = [prose(rng, size).split() for size in range(14, 60, 3)]
    items += [items[0] * 3, items[5] + items[1]]
    # Apply synthetic edits: substitution, truncation, rotation and insertion.
    copies = []
    for item in items * 3:
        offset = rng.randrange(len(item))
        copies += [mutate_text(rng, " ".join(item), num_edits) for num_edits in (2, 3)]
        copies += [
            " ".join(item[: len(item) * 4 // 5]),
            " ".join(item[offset:] + item[:offset]),
        ]
        copies += [
            " ".join([*item[:offset], prose(rng, n), *item[offset:]]) for n in (4, 20)
        ]
    rows = [(n, f"{prose(rng, n % 7)} {copy} and on") for n, copy in enumerate(copies)]

    def make_shingles(words):
        return [tuple(words[n : n + 5]) for n in range(len(words) - 4)]

    doc_freq = Counter(
        shingle for item in items for shingle in set(make_shingles(item))
    )
    expected = {}
    for item_id, item in enumerate(items):
        weights = {
            shingle: math.log1p(len(items) / doc_freq[shingle])
            for shingle in make_shingles(item)
        }
        span = len(item) + 2 * math.ceil(len(item) / 8) - 4
        for doc_id, text in rows:
            doc_shingles = make_shingles(text.split())
            overlaps = (
                weights.keys() & doc_shingles[n : n + span]
                for n in range(len(doc_shingles))
            )
            max_weight = max(
                math.fsum(map(weights.get, overlap)) for overlap in overlaps
            )
            if (
                similarity := round(max_weight / math.fsum(weights.values()), 12)
            ) >= 0.75:
                expected[doc_id, item_id] = similarity
    matches = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, map(" ".join, items))
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches.collect()}
    assert len(actual) == len(expected) > 200
    assert actual == pytest.approx(expected)


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b c d e")])
    benchmark = make_benchmark_df(spark, ["a b c d e"])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert decontaminate(docs, benchmark.limit(0)).collect() == docs.collect()

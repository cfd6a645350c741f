"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm import near_dedup, queries, statements
from tallyhouse.llm.bottom_k import SimilarityConfig
from tallyhouse.llm.near_dedup import near_duplicates
from tests.llm.corpora import (
    documents,
    mutate_text,
    tokenize_lowercase,
    normalize_rows,
    edge_case_rows,
    query_documents,
    prose,
)
from tests.support import assert_same_table, reference_connected_components


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in normalize_rows(rows):
        words = tokenize_lowercase(text)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
        }
    components = reference_connected_components(
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= 75 * (len(set_a) + len(set_b) - overlap)
    )
    return sorted(
        (n, len(shingles[n]), components.get(n, n), components.get(n, n) == n)
        for n, _ in normalize_rows(rows)
    )


def generate_near_duplicates(rng):
    """Generate edit chains, clusters spanning the threshold, shared passages and boundary pairs."""
    contents = [prose(rng, 150)]
    for _ in range(25):
        contents.append(mutate_text(rng, contents[-1], 3))
    base, passage = prose(rng, 140), prose(rng, 70)
    contents += [mutate_text(rng, base, rng.randint(0, 5)) for _ in range(70)]
    contents += [f"{passage} {prose(rng, rng.randint(1, 40))}" for _ in range(40)]
    for num_shingles in (4, 8, 48, 64, 68, 400, 4000):
        for num_dropped in (num_shingles // 4, num_shingles // 4 + 1):
            words = prose(rng, num_shingles + 4).split()
            contents += [" ".join(words), " ".join(words[num_dropped:])]
    contents += ["a b", "A\tB", "a b c", "b a", "a a a a a", "a a a a a a a", "É", "é"]
    return rng.sample(contents, len(contents))


@pytest.mark.parametrize("block_shingles", [9_000, 500_000])
def test_clusters_match_brute_force(spark, block_shingles):
    rows = [
        *enumerate(generate_near_duplicates(random.Random(block_shingles))),
        *edge_case_rows(),
    ]
    rows += rows[:20]
    actual = near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_dedup(rows)


@pytest.fixture
def tile_sizes(monkeypatch):
    sizes, original_links = [], near_dedup._links

    def links_spy(tiles, *args):
        sizes.extend(row["count"] for row in tiles.groupBy("tile").count().collect())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return sizes


def test_work_is_linear_when_many_documents_share_a_passage(spark, tile_sizes):
    rng = random.Random(3)
    passage = prose(rng, 70)
    contents = [f"{passage} {prose(rng, 35)}" for _ in range(1500)]
    docs = documents(spark, enumerate([*contents, mutate_text(rng, contents[7], 1)]))
    duplicates = (
        near_duplicates(docs, block_shingles=30_000).filter("NOT kept").collect()
    )
    assert [(row.doc_id, row.component_id) for row in duplicates] == [(1500, 7)]
    assert sum(tile_sizes) <= 3 * 1500


def test_work_is_linear_and_tiles_stay_small_for_large_cluster(spark, tile_sizes):
    rng = random.Random(2)
    base = prose(rng, 120)
    docs = documents(spark, [(n, mutate_text(rng, base, 1)) for n in range(1500)])
    actual = near_duplicates(docs, block_shingles=30_000).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(tile_sizes) <= 3 * 1500 and max(tile_sizes) < 90


def test_rejects_sketch_size_too_small_for_threshold():
    assert SimilarityConfig().least_overlap() == 29
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.2, sketch_size=16)


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_shop):
    expected = query_documents(statements.NEAR_DUPLICATES_SQL, medium_shop)
    assert_same_table(queries.near_copies(spark, medium_shop), expected)

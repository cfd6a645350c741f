"""Tests that the filtered join matches a brute-force comparison of all blocks and templates."""

import random
import re

import pytest

from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.queries import license_scan
from tests.llm.corpora import documents, normalize_rows, edge_case_rows, prose


def tokenize(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def reference_license_matches(text, templates, threshold):
    words, matches = tokenize(text), []
    for label, template in templates:
        template_words = set(tokenize(template))
        stride = 1
        while stride < len(tokenize(template)):
            stride *= 2
        for start in range(0, max(len(words) - stride, 1), stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                matches.append((label, start, containment))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def random_text(count):
        return " ".join(rng.choices("abcdefghijklmnopqrst", range(20, 0, -1), k=count))

    templates = [(f"t{size}", random_text(size)) for size in (1, 3, 4, 7, 12, 20)]
    rows = [(n, random_text(rng.randint(0, 90))) for n in range(80)] + edge_case_rows()
    actual = find_licenses(
        documents(spark, rows), templates, [("p", "a a")], threshold
    ).collect()
    for row, (doc_id, text) in zip(
        sorted(actual), sorted(normalize_rows(rows)), strict=True
    ):
        words = tokenize(text)
        assert (row.doc_id, row.n_words) == (doc_id, len(words))
        assert sorted(map(tuple, row.blocks)) == reference_license_matches(
            text, templates, threshold
        )
        assert [hit.word for hit in row.phrases] == [
            pos for pos in range(len(words)) if words[pos : pos + 2] == [b"a", b"a"]
        ]


def test_license_scan_matches_hand_computed_results(spark, tmp_path):
    reworded_bsd = (
        "Redistribution and usage in source\n * and binary forms, with or without modification,\n"
        " * are permitted provided that the following conditions are met"
    )
    contents = [
        "Under the MIT\nlicense; CC-BY-NC, (cc by nc)",
        f"{prose(random.Random(1), 20_000)} {reworded_bsd}",
        "and it ends with cc by",
        "nc is how this begins, under the mit licensed",
        None,
    ]
    documents(spark, enumerate(contents)).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(license_scan(spark, str(tmp_path)).collect()) == [
        (0, 10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 20_021, 0, None, None, "", "bsd", 18 / 19),
        (2, 6, 0, None, None, "", "", 0.0),
        (3, 9, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input(spark):
    assert find_licenses(documents(spark, [])).collect() == []

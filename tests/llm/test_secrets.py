"""Tests for secret spans against Python regexes, and for randomness checks on random tokens.

All credentials in this file are fake.
"""

import hashlib
import random
import re
from string import ascii_letters, digits

import pytest

from tallyhouse.llm.queries import secret_scan
from tallyhouse.llm.randomness import ENCODINGS, filter_random_tokens, with_randomness
from tallyhouse.llm.secrets import secret_spans
from tests.llm.corpora import documents, normalize_rows, edge_case_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)
NON_SECRET_TOKENS = (
    "internationalizationsupport",
    "getDefaultConnectionTimeoutMillis",
    "THIS_IS_A_LONG_CONSTANT_NAME",
    "usr/local/share/applications/editor",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ab1ab1ab1ab1ab1ab1ab1",
    "-" * 40,
)


def find_secrets_by_regex(text):
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )


def test_known_pattern_offsets_match_python_regex(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *(
            "🧾",
            " ",
            "\n",
            "é",
            "token=abc",
            "TOKEN=",
            "token=secret: longenough",
            "ſecret=abcdefg",
        ),
        *(
            "Api_Key\" : 'q1w2e3r4'",
            "AKIA" + "Q" * 15,
            "AKIA" + "7Z" * 8,
            "0f" * 12,
            "a" * 23,
        ),
    ]
    rows = [(n, "".join(rng.choices(fragments, k=8))) for n in range(150)]
    rows += [*edge_case_rows(), rows[0], (500, "passwd=abcdef " * 5000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(secret_scan(spark, str(tmp_path)).collect())
    for row, (doc_id, text) in zip(actual, sorted(normalize_rows(rows)), strict=True):
        spans = [
            f"{kind}:{start}:{end}"
            for start, _, kind, end in find_secrets_by_regex(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == spans


def test_scan_reports_full_matches_and_spans_include_value_offsets(spark, tmp_path):
    docs = documents(spark, [(1, "🧾 token = '" + "0f" * 12)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_scan(spark, str(tmp_path)).collect()
    assert row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    (span,) = secret_spans(docs).where("kind = 'assign'").collect()
    assert (span.match_start, span.start, span.end) == (2, 11, 35)


def test_distinct_texts_with_same_doc_id_are_scanned_separately(spark, tmp_path):
    rows = [(1, "passwd=abcdef"), (1, "my secret: qwerty"), (1, "nothing")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = secret_scan(spark, str(tmp_path)).select("n_assign", "spans").collect()
    assert sorted(actual) == [(0, ""), (1, "assign:0:13"), (1, "assign:3:17")]


def test_detects_random_keys_and_ignores_ordinary_tokens(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 70)))
        for _ in range(200)
    ]
    rows = [(n, f"é🧾 {token}.") for n, token in enumerate([*keys, *NON_SECRET_TOKENS])]
    spans = secret_spans(documents(spark, rows)).where("kind = 'random'").collect()
    assert len(spans) >= 195
    assert all(rows[span.doc_id][1][span.start : span.end] in keys for span in spans)


def test_random_token_p_values_are_approximately_uniform_per_encoding(spark):
    rng = random.Random(3)
    rows = [
        (name, "".join(rng.choices(alphabet, k=64)))
        for name, _, alphabet in ENCODINGS * 400
    ]
    tokens = spark.createDataFrame(rows, "drawn_from string, token string")
    scored_pdf = with_randomness(tokens).toPandas()
    for name, group in scored_pdf.groupby("drawn_from"):
        assert group.encoding.mode()[0] == name
        assert (group.log_p < -3).mean() == pytest.approx(0.05, abs=0.04)
        assert (group.log_p < -0.7).mean() == pytest.approx(0.5, abs=0.1)


def test_p_value_cutoff_is_computed_per_length_bucket(spark):
    # A p-value of 0.018 is rejected when the rest of its bucket is tiny, but not when it is large.
    rows = [(20, -4.0), *[(20, -99.0)] * 9, (40, -4.0), *[(40, -0.5)] * 9]
    actual = filter_random_tokens(
        spark.createDataFrame(rows, "length int, log_p double"), 0.05
    ).collect()
    assert sorted(actual) == rows[10:]


def test_empty_input(spark):
    assert secret_spans(documents(spark, [])).collect() == []

"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "size shard slot score kept words digest sketch range sort_key draw row col copies learn toxic "
    "kind start end item item_id listed_id source_key passes content a.b"
).split()
_SYLLABLES = "ka lo mi ra ten su vo ne pi da ör zé".split()


def prose(chance: random.Random, words: int) -> str:
    return " ".join(
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(words)
    )


def mutate_text(chance: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = f"x{chance.getrandbits(30)}"
    return " ".join(words)


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering null, empty, blank and long texts, duplicates, and extreme or null ids."""
    long_text = prose(random.Random(99), 30_000)
    texts = [None, "", " \t\r\n", "One", "ÄB c\0d 🧾", "z" * 50_000, long_text]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 50, "The very same row comes twice in here")] * 2,
        (None, "A row without any id"),
        (-(2**63), "The smallest id"),
        (2**63 - 1, "The largest id"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` rows, plus columns to test name collisions."""
    padded = [(*row, None)[:3] for row in rows]
    docs = spark.createDataFrame(padded, "doc_id long, text string, source string")
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Drop rows with null ids and replace null text with an empty string, as the operators do."""
    return [
        (doc_id, text or "", *rest)
        for doc_id, text, *rest in rows
        if doc_id is not None
    ]


def tokenize_lowercase(text: str) -> list[bytes]:
    return text.encode().lower().split()


def query_documents(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return pa.table(connection.sql(sql))

"""Detect credentials in text using known regex patterns and randomness tests.

A single scan extracts the matches for every pattern, along with every long token of key-like
characters. Those tokens go through a suite of randomness tests and are reported as secrets unless
the tests reject randomness. Only the matches are shuffled, and no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import texts
from tallyhouse.llm.randomness import filter_random_tokens, with_randomness
from tallyhouse.storage.scratch import stage


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule that finds the leftmost non-overlapping matches of ``pattern``.

    The secret is capture group ``group``, which must end where the match ends. If the secret has
    fewer than ``shortest`` characters, the match still consumes its input but is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM = "random"


def secret_spans(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """Return one row per detected secret.

    The columns are ``doc_id``, ``kind``, ``start``, ``end``, ``encoding``, ``p_value``,
    ``match_start`` and ``version``.

    The span ``[start, end)`` covers only the secret value, in zero-based code points. The full
    match, including the key of an assignment, begins at ``match_start``. Spans of different kinds
    may overlap. Tokens classified as random have the kind ``random``, and are the only rows with an
    encoding and a p-value. Texts without secrets, including null and empty texts, produce no rows.
    Spans from duplicate rows are deduplicated, and ``version`` holds the ``text_version_hash``,
    which distinguishes different texts with the same id.
    """
    token_pattern = SecretPattern(RANDOM, f"[A-Za-z0-9+/_-]{{{min_token_length},}}")
    matches_df = _extract_matches(texts(docs), [*patterns, token_pattern])
    is_token = F.col("kind") == RANDOM
    tested_df = with_randomness(
        matches_df.withColumn("token", F.when(is_token, F.col("value")))
    )
    # Drop the secret values so they never reach shuffle files or scratch tables.
    spans_df = stage(
        _with_match_offsets(tested_df.drop("value", "token")), "secret-spans"
    )
    secrets_df = spans_df.filter(~is_token).unionByName(
        filter_random_tokens(spans_df.filter(is_token), false_discovery_rate)
    )
    return secrets_df.select(
        "doc_id",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        "encoding",
        F.exp("log_p").alias("p_value"),
        (F.col("end") - F.col("match_length")).alias("match_start"),
        "version",
    )


def text_version_hash() -> Column:
    return F.xxhash64("text")


def _extract_matches(df: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per match, with its ``value`` and its index in the text (``number``).

    ``step`` is the distance from the end of the previous match to the end of this one.
    """

    def match_struct(rule: SecretPattern) -> Column:
        regex = F.lit(rule.pattern)
        pieces = F.arrays_zip(
            F.split("text", rule.pattern).alias("before"),
            F.regexp_extract_all("text", regex, 0).alias("match"),
            F.regexp_extract_all("text", regex, rule.group).alias("value"),
        )
        matches = F.when(F.col("text").rlike(rule.pattern), pieces)
        return F.struct(F.lit(rule.kind).alias("kind"), matches.alias("pieces"))

    min_lengths = F.create_map(
        *(F.lit(item) for p in patterns for item in (p.kind, p.shortest))
    )
    return (
        df.withColumn("version", text_version_hash())
        .select("doc_id", "version", F.inline(F.array(*map(match_struct, patterns))))
        .select(
            "doc_id", "version", "kind", F.posexplode("pieces").alias("number", "piece")
        )
        .filter(F.col("piece.match").isNotNull())
        .select(
            "doc_id",
            "version",
            "kind",
            "number",
            "piece.value",
            (F.length("piece.before") + F.length("piece.match")).alias("step"),
            F.length("piece.value").alias("length"),
            F.length("piece.match").alias("match_length"),
            (F.length("piece.value") >= min_lengths[F.col("kind")]).alias(
                "long_enough"
            ),
        )
    )


def _with_match_offsets(matches_df: DataFrame) -> DataFrame:
    """Compute ``end`` as a running sum of ``step``, then drop the matches that are too short."""
    match_window = Window.partitionBy("doc_id", "version", "kind").orderBy("number")
    return (
        matches_df.distinct()
        .withColumn("end", F.sum("step").over(match_window))
        .filter("long_enough")
        .select(
            "doc_id",
            "version",
            "kind",
            "end",
            "length",
            "match_length",
            "encoding",
            "log_p",
        )
    )

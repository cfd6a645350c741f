"""Statistical tests of whether a token was drawn at random from its alphabet.

The encoding is inferred from the token's characters. Four tests then look for structure:

* a chi-squared test of the symbol counts against a uniform distribution;
* a chi-squared test of the character class counts (digits, uppercase and other), which has power
  even on tokens shorter than their alphabet;
* a runs test on those classes, since words and identifiers have too few runs;
* a serial correlation test on adjacent symbols, which detects sequential patterns.

Fisher's method combines them into one p-value. All tests are implemented as column expressions.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
# (name, pattern, alphabet) for each encoding; the first match is used. Single-case tokens with no
# digits are far more likely to be words than keys, so they are tested against base62.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", digits + "abcdef"),
    ("hex", "^[0-9A-F]+$", digits + "ABCDEF"),
    ("base32", "^(?=.*[2-7])[A-Z2-7]+$", "234567" + ascii_uppercase),
    ("base36", "^(?=.*[0-9])[0-9A-Z]+$", digits + ascii_uppercase),
    ("base36", "^(?=.*[0-9])[0-9a-z]+$", digits + ascii_lowercase),
    ("base62", "^[0-9A-Za-z]+$", _ALPHANUMERIC),
    ("base64", "", _ALPHANUMERIC + "+/"),
)
# For false discovery rate control, p-values are rounded up into log-spaced bins.
_BINS_PER_LOG_UNIT = 20
_MIN_LOG_P = -50.0


def with_randomness(df: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and ``log_p``, the log p-value of the randomness tests.

    Tokens must contain two or more standard or URL-safe base64 characters, without padding. Both
    columns are null for a null token.
    """
    normalized = F.translate("token", "-_", "+/")
    encoding_matches = (
        F.when(F.col("token").rlike(pattern), _encoding_struct(name, alphabet))
        for name, pattern, alphabet in ENCODINGS
    )
    features = df.withColumns(
        {"standard": normalized, "code": F.coalesce(*encoding_matches)}
    ).withColumns(
        {
            "n": F.length("token").cast("double"),
            "ranks": F.transform(
                F.split("standard", ""),
                lambda symbol: F.position(symbol, F.col("code.alphabet")),
            ),
            "classes": F.translate(
                "standard", _ALPHANUMERIC + "+/", "0" * 10 + "A" * 26 + "a" * 28
            ),
        }
    )
    log_p_values = (
        _symbol_uniformity_log_p(),
        _class_uniformity_log_p(),
        _class_runs_log_p(),
        _serial_correlation_log_p(),
    )
    neg_log_p_sum = F.col("surprise")
    series = sum(
        neg_log_p_sum**power / math.factorial(power)
        for power in range(len(log_p_values))
    )
    return features.withColumn("surprise", -sum(log_p_values)).select(
        *df.columns,
        F.col("code.name").alias("encoding"),
        (F.log(series) - neg_log_p_sum).alias("log_p"),
    )


def filter_random_tokens(scored: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the rows for which the Benjamini-Hochberg procedure does not reject randomness.

    Rejected tokens are treated as ordinary text, and at most ``false_discovery_rate`` of them are
    expected to actually be random. Test power increases with ``length``, so tokens are grouped into
    power-of-two length bands, each with a cutoff computed from all its tokens.
    """
    binned = scored.withColumns(
        {
            "band": F.floor(F.log2("length")),
            "grade": F.ceil(
                F.greatest("log_p", F.lit(_MIN_LOG_P)) * _BINS_PER_LOG_UNIT
            ),
        }
    )
    band_window = Window.partitionBy("band")
    cumulative_share = F.sum("count").over(band_window.orderBy("grade")) / F.sum(
        "count"
    ).over(band_window)
    is_rejected = (
        F.exp(F.col("grade") / _BINS_PER_LOG_UNIT)
        <= false_discovery_rate * cumulative_share
    )
    # The aggregate is small: at most a thousand p-value bins in each of 31 length bands.
    cutoffs = (
        binned.groupBy("band", "grade")
        .count()
        .select("band", F.when(is_rejected, F.col("grade")).alias("rejected"))
        .groupBy("band")
        .agg(F.max("rejected").alias("cutoff"))
    )
    not_rejected = F.col("cutoff").isNull() | (F.col("grade") > F.col("cutoff"))
    return (
        binned.join(F.broadcast(cutoffs), "band")
        .filter(not_rejected)
        .select(*scored.columns)
    )


def _encoding_struct(name: str, alphabet: str) -> Column:
    n_digits = sum(map(str.isdigit, alphabet))
    n_uppercase = sum(map(str.isupper, alphabet))
    class_sizes = (n_digits, n_uppercase, len(alphabet) - n_digits - n_uppercase)
    return F.struct(
        F.lit(name).alias("name"),
        F.lit(alphabet).alias("alphabet"),
        F.lit([size / len(alphabet) for size in class_sizes]).alias("shares"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda total, value: total + F.coalesce(value, F.lit(0))
    )


def _count_occurrences(column: str, symbol: Column) -> Column:
    return F.col("n") - F.length(F.replace(F.col(column), symbol))


def _log_normal_sf(z: Column) -> Column:
    """Approximate ``log P(Z > |z|)``, within 0.3% of P (Borjesson and Sundberg, 1979)."""
    denominator = 0.661 * F.abs(z) + 0.339 * F.sqrt(z**2 + 5.51)
    return -(z**2) / 2 - F.log(denominator * math.sqrt(2 * math.pi))


def _log_two_sided_p(z: Column) -> Column:
    return F.transform(F.array(z), lambda value: _log_normal_sf(value) + math.log(2))[0]


def _log_chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    z = (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)

    def log_upper_tail(value: Column) -> Column:
        log_tail = _log_normal_sf(value)
        return F.when(value >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))

    return F.transform(F.array(z), log_upper_tail)[0]


def _symbol_uniformity_log_p() -> Column:
    alphabet_size = F.length("code.alphabet")
    symbols = F.split("code.alphabet", "")
    sum_squares = _array_sum(
        F.transform(symbols, lambda symbol: _count_occurrences("standard", symbol) ** 2)
    )
    return _log_chi_squared_sf(
        sum_squares * alphabet_size / F.col("n") - F.col("n"), alphabet_size - 1
    )


def _class_uniformity_log_p() -> Column:
    def chi_squared_term(symbol: Column, p: Column) -> Column:
        expected = F.col("n") * p
        return F.try_divide(
            (_count_occurrences("classes", symbol) - expected) ** 2, expected
        )

    statistic = _array_sum(
        F.zip_with(F.lit(["0", "A", "a"]), "code.shares", chi_squared_term)
    )
    return _log_chi_squared_sf(
        statistic, F.size(F.array_remove("code.shares", 0.0)) - 1
    )


def _class_runs_log_p() -> Column:
    p_same_pair = _array_sum(F.transform("code.shares", lambda p: p**2))
    p_same_triple = _array_sum(F.transform("code.shares", lambda p: p**3))
    n_pairs = F.col("n") - 1
    n_transitions = F.regexp_count("classes", F.lit("0+|A+|a+")) - 1
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return _log_two_sided_p(
        F.try_divide(n_transitions - n_pairs * (1 - p_same_pair), F.sqrt(variance))
    )


def _serial_correlation_log_p() -> Column:
    alphabet_size = F.length("code.alphabet")
    mean = (alphabet_size + 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    next_ranks = F.slice("ranks", 2, F.length("token"))
    products = F.zip_with(
        "ranks", next_ranks, lambda left, right: (left - mean) * (right - mean)
    )
    return _log_two_sided_p(
        F.try_divide(_array_sum(products), variance * F.sqrt(F.col("n") - 1))
    )

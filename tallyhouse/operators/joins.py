"""Skew-resistant joins that salt hot keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column_named
from tallyhouse.session import get_shuffle_partitions

HOT_KEY_FRACTION = 0.02
_SALTS_PER_PARTITION = 8
_ROWS_PER_SALT = 50
ROWS_PER_PIECE = 2000


def frequent_values(column: str, min_fraction: float) -> Column:
    """Aggregate ``(item, count)`` for values that make up at least ``min_fraction`` of a column.

    Uses a single-pass frequent-items sketch whose size depends only on ``min_fraction``. The
    frequency error is below ``min_fraction / 4`` and the threshold is lowered by that amount, so
    no qualifying value is missed and none below ``min_fraction / 2`` is returned.
    """
    k = round(2 / min_fraction)
    max_tracked = round(12 / min_fraction)
    top_items = F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max_tracked)
    )
    min_count = F.count(column) * (0.75 * min_fraction)
    return F.filter(
        top_items,
        lambda entry: entry["item"].isNotNull() & (entry["count"] >= min_count),
    )


def find_hot_keys(df: DataFrame, column: str) -> Counter:
    """Return approximate row counts for up to ``2 / HOT_KEY_FRACTION`` hot keys in ``column``."""
    return Counter(dict(df.agg(frequent_values(column, HOT_KEY_FRACTION)).first()[0]))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    busy: Mapping[object, int] | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to a ``lookup`` with one or two rows per key.

    ``busy`` maps hot keys in the first join column to their row counts. Those keys are salted in
    proportion to their counts, and only their lookup rows are replicated. ``busy`` affects
    performance, never the result.

    Other keys are left to adaptive query execution, which splits a skewed partition only if both
    sides come directly from a shuffle. A lookup that was just aggregated by the key does not, so
    the salt is part of the join key for every row.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Use a non-foldable zero: the optimizer would drop a literal from the join key.
    row_salt = lookup_salt = F.hash(*keys).bitwiseAND(0)
    if busy:
        num_salts = _salt_count(df, keys[0], busy, _ROWS_PER_SALT)
        row_salt = _salt(df, num_salts)
        lookup_salt = _explode_salts(num_salts)
    joined = df.withColumn("_salt", row_salt).join(
        lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"], how
    )
    lookup_columns = [
        name for name in joined.columns if name not in (*df.columns, "_salt")
    ]
    return joined.select(*map(column_named, (*df.columns, *lookup_columns)))


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, busy: Iterable
) -> DataFrame:
    """Inner equi-join two DataFrames that may both have many rows per ``key``.

    Rows for the hot keys in ``busy`` are counted on both sides and salted into buckets of a target
    size. Each row is replicated once per bucket on the other side, so there are far fewer replicas
    than result rows.
    """
    sides = (left, right)
    tagged = (
        side.select(key, F.lit(side_index).alias("_side"))
        for side_index, side in enumerate(sides)
    )
    hot_key_rows = DataFrame.union(*tagged).filter(F.col(key).isin(list(busy)))
    counts: tuple[dict, dict] = ({}, {})
    for value, side_index, count in (
        hot_key_rows.groupBy(key, "_side").count().collect()
    ):
        counts[side_index][value] = count
    salt_counts = [
        _salt_count(side, key, side_counts, ROWS_PER_PIECE)
        for side, side_counts in zip(sides, counts)
    ]

    def salt_and_replicate(index: int, other_index: int) -> DataFrame:
        salted = sides[index].withColumn(
            f"_piece_{index}", _salt(sides[index], salt_counts[index])
        )
        return salted.withColumn(
            f"_piece_{other_index}", _explode_salts(salt_counts[other_index])
        )

    salt_columns = ["_piece_0", "_piece_1"]
    return (
        salt_and_replicate(0, 1)
        .join(salt_and_replicate(1, 0), [key, *salt_columns])
        .drop(*salt_columns)
    )


def _salt_count(
    df: DataFrame, key: str, counts: Mapping[object, int], size: int
) -> Column:
    """Return each key's salt count: one per ``size`` rows, capped at a few per partition."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salts_by_key = {
        value: min(math.ceil(count / size), max_salts)
        for value, count in counts.items()
    }
    return F.coalesce(
        *(F.when(F.col(key) == value, n) for value, n in salts_by_key.items()), F.lit(1)
    )


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _salt(df: DataFrame, num_salts: Column) -> Column:
    """Compute a hash-based salt that, unlike a random one, is stable across task retries.

    The hash includes the partition ID to spread out exact duplicates from different partitions.
    """
    return F.pmod(
        F.hash(F.spark_partition_id(), *map(column_named, df.columns)), num_salts
    )

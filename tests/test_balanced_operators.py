"""Skew-resistant joins, scans, quantiles and connected components: correctness and load balance."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import components, joins, scans
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import find_hot_keys, lookup_join, many_to_many_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.session import temporary_settings
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    rows_shuffled,
    reference_connected_components,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with hot key 7, many rare keys, and some null keys and values."""
    row_id = F.col("id")
    return spark.range(0, 4000, numPartitions=8).select(
        "id",
        F.when(row_id % 10 < 7, 7).when(row_id % 100 > 9, row_id % 500).alias("key"),
        F.when(row_id % 3 > 0, F.hash(row_id) % 50).alias("value"),
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_dominant_keys(lopsided):
    assert find_hot_keys(lopsided, "key") == {7: 2800}
    assert (
        find_hot_keys(lopsided, "id") == find_hot_keys(lopsided.limit(0), "key") == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("busy", [None, {7: 2800, 18: 99, 19: 1, -1: 99}])
def test_lookup_join_matches_builtin_join(spark, lopsided, how, busy):
    # The narrower join key type (INT vs. BIGINT) must not affect the result.
    lookup_df = spark.createDataFrame(
        [(7, 1), (7, 2), (18, 3), (None, 4)], "key INT, found INT"
    )
    assert_same_rows(
        collect_rows(lookup_join(lopsided, lookup_df, "key", how, busy)),
        collect_rows(lopsided.join(lookup_df, "key", how)),
    )


def test_lookup_join_spreads_hot_key_across_partitions(lopsided):
    totals_df = lopsided.groupBy("key").agg(F.sum("id").alias("total"))
    assert max_partition_fraction(lopsided.join(totals_df, "key")) > 0.7
    assert (
        max_partition_fraction(lookup_join(lopsided, totals_df, "key", busy={7: 2800}))
        < 0.4
    )


def test_aqe_can_split_undeclared_hot_key(spark, lopsided):
    totals_df = lopsided.groupBy("key").agg(F.sum("id").alias("total"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, skew_join_conf):
        assert "skew=true" not in executed_plan(lopsided.join(totals_df, "key", "left"))
        assert "skew=true" in executed_plan(
            lookup_join(lopsided, totals_df, "key", "left")
        )


def test_many_to_many_join_spreads_key_skewed_on_both_sides(lopsided, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    left_df = lopsided.filter("id < 400")
    right_df = lopsided.filter("id < 100").select(
        F.col("key").cast("int"), F.col("id").alias("other")
    )
    joined_df = many_to_many_join(left_df, right_df, "key", [7, 18, -1])
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    assert max_partition_fraction(joined_df) < 0.45


def test_salted_joins_have_low_shuffle_overhead(spark):
    large_df = spark.range(5000).withColumn("key", F.col("id") * 0)
    single_row_df = large_df.filter("id = 0").select("key")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert (
            rows_shuffled(many_to_many_join(single_row_df, large_df, "key", [0])) < 5010
        )
        assert (
            rows_shuffled(
                lookup_join(
                    large_df, single_row_df, "key", busy=find_hot_keys(large_df, "key")
                )
            )
            <= 5100
        )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("large_group_rows", [500, 200_000])
def test_scans_match_window_functions(
    spark, lopsided, monkeypatch, by, large_group_rows
):
    monkeypatch.setattr(scans, "LARGE_GROUP_ROWS", large_group_rows)
    value_col = F.col("value")
    sparse_col = F.when(F.col("id") % 1900 == 0, F.col("id"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        scanned_df = scans.scan_groups(
            lopsided,
            by,
            ["id"],
            {
                "number": scans.running_count(),
                "total": scans.running_sum(value_col),
                "high": scans.running_max(value_col).before(),
                "seen": scans.latest(sparse_col),
                "last": scans.previous("id", "value"),
            },
            {"low": scans.running_min(F.col("total"))},
        )
    window = Window.partitionBy(*by).orderBy("id")
    expected_df = lopsided.withColumns(
        {
            "number": F.row_number().over(window),
            "total": F.sum(value_col).over(window),
            "high": F.max(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "seen": F.last(sparse_col, ignorenulls=True).over(window),
            "last": F.lag(F.struct("id", "value")).over(window),
        }
    ).withColumn("low", F.min("total").over(window))
    assert sorted(scanned_df.collect()) == sorted(expected_df.collect())


def test_scan_shuffles_small_groups_once(lopsided):
    steps = {"number": scans.running_count()}, {
        "high": scans.running_max(F.col("number"))
    }
    assert rows_shuffled(scans.scan_groups(lopsided, ["key"], ["id"], *steps)) == 4000


def test_scan_splits_large_group_across_partitions(spark, lopsided, monkeypatch):
    monkeypatch.setattr(scans, "LARGE_GROUP_ROWS", 500)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        scanned_df = scans.scan_groups(
            lopsided, ["key"], ["id"], {"number": scans.running_count()}
        )
        assert max_partition_fraction(scanned_df.filter("number > 0")) < 0.07


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(3)
    groups = {
        "single": [5],
        "pair": [1, 2],
        "equal": [-4] * 9,
        "dense": [rng.randrange(-20, 20) for _ in range(500)],
        "wide": [
            rng.randrange(-(2**bits), 2**bits)
            for bits in range(1, 63)
            for _ in range(3)
        ],
        "cell edges": [
            boundary - offset
            for boundary in (-(2**42), 0, 2**21, 2**42)
            for offset in (0, 1)
        ],
        "extremes": [-(2**63), 2**63 - 1],
    }
    fractions = {
        f"p{percent}": Decimal(percent) / 100 for percent in (0, 25, 50, 75, 99, 100)
    }

    def reference_quantile(values, fraction):
        sorted_values, (rank, remainder) = sorted(values), divmod(
            (len(values) - 1) * fraction, 1
        )
        low = sorted_values[int(rank)]
        high = sorted_values[int(rank) + (remainder > 0)]
        return low + (high - low) * remainder

    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("only nulls", None)], "name STRING, value LONG")
    expected = [
        {"name": name, "value_count": len(values)}
        | {
            column: reference_quantile(values, fraction)
            for column, fraction in fractions.items()
        }
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(exact_quantiles(df, F.col("value"), fractions, ["name"])), expected
    )
    counts_df = df.groupBy("name", "value").count()
    weighted_df = exact_quantiles(
        counts_df, F.col("value"), fractions, ["name"], weight="count"
    )
    assert_same_rows(collect_rows(weighted_df), expected)


@pytest.mark.parametrize("links_per_merge", [300, 1_000_000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, links_per_merge
):
    monkeypatch.setattr(components, "LINKS_PER_MERGE", links_per_merge)
    rng = random.Random(5)
    chain = rng.sample(range(1000), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 2400)),
        (9, 9),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()
    )
    assert actual == {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }


def test_connected_components_accepts_string_ids(spark):
    edges_df = spark.createDataFrame(
        [("c", "b"), ("c", "a"), ("y", "x")], "a STRING, b STRING"
    )
    assert dict(connected_components(edges_df).collect()) == {
        "b": "a",
        "c": "a",
        "y": "x",
    }

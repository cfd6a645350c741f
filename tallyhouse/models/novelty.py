"""Detect anomalous orders that no rule flags.

Order features are binned, and their joint distribution is learned as a Chow-Liu tree
("Approximating discrete probability distributions with dependence trees", 1968). Binning avoids
distributional assumptions, and the tree detects rare combinations of individually common values.
Training takes one counting pass, model size depends only on the bins, and every score includes an
explanation.
"""

from __future__ import annotations

from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import REVERSED
from tallyhouse.functions.clock import HOUR, minutes_between, periods_between
from tallyhouse.functions.money import ratio
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import is_failure, is_success
from tallyhouse.operators.fences import global_fences_subquery
from tallyhouse.operators.totals import compute_order_totals, with_totals
from tallyhouse.options import ALL_RULES_OPTIONS

# Inclusive lower bin edges per feature. Bin 0 holds nulls and bin 1 holds values below all edges.
FEATURE_BIN_EDGES = {
    "order_amount": (10, 25, 50, 100, 250, 1000),
    "order_hour": (6, 9, 13, 17, 21),
    "hours_to_export": (0, 1, 24, 168, 720),
    "payment_rows": (1, 2, 3, 5, 8),
    "failed_attempts": (1, 2, 3, 5),
    "successes": (1, 2, 3, 5),
    "reversals": (1, 2),
    "minutes_to_payment": (0, 5, 30, 120, 1440, 10080),
    "hours_paying": (1, 24, 168, 720),
    "refund_rows": (1, 2, 3),
    "percent_refunded": (0, 1, 50, 99, 101),
    "hours_to_refund": (0, 1, 24, 192, 720),
}
_SMOOTHING = 0.5
_TREE_SCHEMA = "parent STRING, trait STRING, bits ARRAY<ARRAY<DOUBLE>>"


class _TreeEdge(NamedTuple):
    """An edge where ``bits[p][b]`` is the surprisal of feature bin ``b`` given parent bin ``p``."""

    parent: str | None
    trait: str
    bits: list[list[float]]


def bin_order_features(books: Books) -> DataFrame:
    """Return each cleaned order row's binned features and whether any rule ``flagged`` it."""
    count_aggs = {
        "payment_rows": F.count("payment_id"),
        "failed_attempts": F.count_if(is_failure()),
        "successes": F.count_if(is_success()),
        "reversals": F.count_if(F.col("payment_status") == REVERSED),
        "refund_rows": F.count("refund_id"),
    }
    payment_span = periods_between(
        F.min("payment_datetime"), F.max("payment_datetime"), HOUR
    )
    extra_aggs = (
        payment_span.alias("hours_paying"),
        *(count.alias(name) for name, count in count_aggs.items()),
    )
    orders_with_totals = with_totals(
        books.orders, compute_order_totals(books.payments, books.refunds, *extra_aggs)
    )
    rule_results = rules.apply_rules(
        orders_with_totals, global_fences_subquery(books.orders), ALL_RULES_OPTIONS
    )
    features = rule_results.fillna(0, list(count_aggs)).withColumns(
        {
            "order_hour": F.hour("order_datetime"),
            "hours_to_export": periods_between("order_datetime", "exported_at", HOUR),
            "minutes_to_payment": minutes_between(
                "order_datetime", "first_success_time"
            ),
            "percent_refunded": 100 * ratio(F.col("refund_sum"), F.col("order_amount")),
            "hours_to_refund": periods_between(
                "order_datetime", "first_refund_time", HOUR
            ),
        }
    )
    return features.select(
        "order_id",
        rules.any_flag().alias("flagged"),
        *map(_bucketize, FEATURE_BIN_EDGES),
    )


def fit_tree(features: DataFrame) -> DataFrame:
    """Fit the tree by greedily maximizing mutual information, returning one row per feature."""
    joint_counts = _build_contingency_tables(features)
    root, *remaining = FEATURE_BIN_EDGES
    edges = [
        _TreeEdge(
            None,
            root,
            _conditional_surprisal(
                joint_counts[remaining[0], root].sum(axis=0, keepdims=True)
            ),
        )
    ]
    while remaining:
        candidates = ((edge.trait, feature) for edge in edges for feature in remaining)
        parent, feature = max(
            candidates, key=lambda pair: _mutual_information(joint_counts[pair])
        )
        edges.append(
            _TreeEdge(
                parent, feature, _conditional_surprisal(joint_counts[parent, feature])
            )
        )
        remaining.remove(feature)
    return features.sparkSession.createDataFrame(edges, _TREE_SCHEMA)


def score_surprisal(features: DataFrame, tree: DataFrame) -> DataFrame:
    """Return each row's ``surprise_bits`` (negative log2 probability) and rarest ``pattern``."""

    def score_edge(edge: _TreeEdge) -> Column:
        parent_bin = F.lit(0)
        label = _bin_label(edge.trait)
        if edge.parent:
            parent_bin = F.col(edge.parent)
            label = F.concat_ws(" with ", label, _bin_label(edge.parent))
        table = np.array(edge.bits)
        bits = F.lit(table.ravel())[parent_bin * table.shape[1] + F.col(edge.trait)]
        return F.struct(bits.alias("bits"), label.alias("pattern"))

    edge_scores = [
        score_edge(_TreeEdge(*row))
        for row in sorted(tree.collect(), key=lambda row: row.trait)
    ]
    return features.select(
        "order_id",
        "flagged",
        sum(score["bits"] for score in edge_scores).alias("surprise_bits"),
        F.greatest(*edge_scores)["pattern"].alias("pattern"),
    )


def find_unflagged_anomalies(scores: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Return the top-scoring row of each anomalous order that has no flagged rows.

    A score is anomalous if it is more than ``num_stddevs`` standard deviations above the mean.
    """
    threshold = scores.agg(
        F.avg("surprise_bits") + num_stddevs * F.stddev_pop("surprise_bits")
    ).scalar()
    anomalies = scores.filter(F.col("surprise_bits") > threshold)
    top_anomalies = anomalies.groupBy("order_id").agg(
        F.max(F.struct("surprise_bits", "pattern")).alias("row")
    )
    flagged_ids = scores.filter("flagged").select("order_id").distinct()
    return top_anomalies.join(flagged_ids, "order_id", "left_anti").select(
        "order_id", "row.*"
    )


def _bucketize(trait: str) -> Column:
    value = F.col(trait)
    lower_edges = F.filter(
        F.lit(list(FEATURE_BIN_EDGES[trait])), lambda edge: edge <= value
    )
    return F.when(value.isNull(), 0).otherwise(F.size(lower_edges) + 1).alias(trait)


def _build_contingency_tables(features: DataFrame) -> dict[tuple[str, str], np.ndarray]:
    """Collect smoothed counts per feature pair: a few thousand cells regardless of input size."""
    pairs = list(combinations(FEATURE_BIN_EDGES, 2))
    cells = F.posexplode(F.array(*(F.array(*pair) for pair in pairs)))
    combination_counts = features.groupBy(*FEATURE_BIN_EDGES).count()
    grouped_cells = combination_counts.select(cells, "count").groupBy(
        "pos", F.col("col")[0], F.col("col")[1]
    )

    joint_counts = {}
    for first, second in pairs:
        shape = len(FEATURE_BIN_EDGES[first]) + 2, len(FEATURE_BIN_EDGES[second]) + 2
        joint_counts[first, second] = np.full(shape, _SMOOTHING)
        joint_counts[second, first] = joint_counts[first, second].T
    for pair_index, first_bin, second_bin, order_count in grouped_cells.sum(
        "count"
    ).collect():
        joint_counts[pairs[pair_index]][first_bin, second_bin] += order_count
    return joint_counts


def _mutual_information(counts: np.ndarray) -> float:
    joint_probs = counts / counts.sum()
    independent_probs = np.outer(joint_probs.sum(axis=1), joint_probs.sum(axis=0))
    return (joint_probs * np.log2(joint_probs / independent_probs)).sum()


def _conditional_surprisal(counts: np.ndarray) -> list[list[float]]:
    return (-np.log2(counts / counts.sum(axis=1, keepdims=True))).tolist()


def _bin_label(trait: str) -> Column:
    edges = FEATURE_BIN_EDGES[trait]
    range_labels = (f"{low} <= {trait} < {high}" for low, high in pairwise(edges))
    labels = [
        f"no {trait}",
        f"{trait} < {edges[0]}",
        *range_labels,
        f"{trait} >= {edges[-1]}",
    ]
    return F.lit(labels)[F.col(trait)]

"""Connected components for graphs with high-degree nodes and long chains.

Edges are rewired until every component is a star around its smallest node, using the large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in chain length, and the edge count never grows. Between iterations,
each task also merges bounded batches of edges locally, so sparse graphs converge early.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.storage.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_MERGE = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it.

    ``input_edges`` must have two non-null columns of the same type. The output has no row for a
    component's smallest node.
    """
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("parent"),
    ).where(F.col("node") != F.col("parent"))
    edges = _merge_within_partitions(edges.distinct())
    while not _has_converged(edges):
        num_partitions = math.ceil(edges.count() / LINKS_PER_MERGE)
        if num_partitions > 1:
            edges = _small_star(
                stage(_large_star(edges).distinct(), "components")
            ).distinct()
        edges = _merge_within_partitions(edges.coalesce(num_partitions))
    return edges.withColumnRenamed("parent", "component")


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    # Sort for determinism: a retried task must merge the same edges and emit the same stars.
    sorted_edges = edges.sortWithinPartitions("parent", "node")
    return stage(
        sorted_edges.mapInPandas(_merge_edges, edges.schema).distinct(), "components"
    )


def _rebatch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_MERGE:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each bounded batch of edges with star graphs that preserve its connectivity."""
    for edges in _rebatch(batches):
        nodes, endpoints = np.unique(
            np.concatenate([edges.node, edges.parent]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        has_parent = root != np.arange(len(nodes))
        yield pd.DataFrame(
            {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
        )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.where((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(
        edges, grandparents, "parent", "left", find_hot_keys(edges, "parent")
    )
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = lookup_join(
        edges, _get_min_parents(edges), "node", busy=find_hot_keys(edges, "node")
    )
    child = F.coalesce(F.nullif("parent", "smallest"), "node")
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))

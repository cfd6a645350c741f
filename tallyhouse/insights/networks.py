"""Graph analysis of customers linked by shared payment instruments (cards and wallets).

A customer is linked to an instrument if one of their order rows shares an order id with a payment
made with that instrument, regardless of payment status.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS, PAYMENTS
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import find_hot_keys, lookup_join, many_to_many_join
from tallyhouse.operators.totals import refund_totals, with_totals
from tallyhouse.storage.scratch import stage

CUSTOMER = "customer_id"
INSTRUMENT = "instrument_id"
_FEED_BY_NODE_TYPE = {CUSTOMER: ORDERS, INSTRUMENT: PAYMENTS}
# Orders whose customer and instrument counts both exceed this are never expanded into edges.
HIGH_FANOUT_THRESHOLD = 16


def flag_over_refunded_customers(books: Books) -> DataFrame:
    """Return one row per customer, flagging whether any of their order rows is ``over_refunded``."""
    min_amounts = (
        books.parsed(ORDERS)
        .dropna(subset=CUSTOMER)
        .groupBy("order_id", CUSTOMER)
        .agg(F.min("order_amount").alias("order_amount"))
    )
    order_view = with_totals(min_amounts, refund_totals(books.refunds))
    return order_view.groupBy(CUSTOMER).agg(
        F.bool_or(rules.over_refund()).alias("over_refunded")
    )


def find_customer_components(books: Books) -> DataFrame:
    """Assign each customer to a connected component of the shared-instrument graph."""
    components = connected_components(_build_customer_edges(books)).withColumnRenamed(
        "node", CUSTOMER
    )
    group_id = F.coalesce("component", CUSTOMER).alias("group_id")
    customers = flag_over_refunded_customers(books).join(components, CUSTOMER, "left")
    members = stage(
        customers.select(CUSTOMER, group_id, "over_refunded"), "group-members"
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_if("over_refunded").alias("over_refund_customers"),
    )
    hot_keys = find_hot_keys(members, "group_id")
    return lookup_join(
        members.drop("over_refunded"), group_stats, "group_id", busy=hot_keys
    )


def _build_customer_edges(books: Books) -> DataFrame:
    """Build edges connecting customers who share an instrument, bounded by the input row count.

    Each customer on a paid order is linked to the order's representative, its minimum customer id.
    That representative is linked to the minimum representative of each of the order's instruments.
    """
    order_customers, order_instruments = _get_nodes_by_order(books).values()
    order_reps = order_customers.groupBy("order_id").agg(
        F.min(CUSTOMER).alias("first_buyer")
    )
    paid_orders = lookup_join(
        order_instruments, order_reps, "order_id", busy=books.busy(PAYMENTS, "order_id")
    )
    paid_orders = stage(paid_orders, "paid-orders")
    instrument_reps = paid_orders.groupBy(INSTRUMENT).agg(
        F.min("first_buyer").alias(CUSTOMER)
    )
    edges = union_by_name(
        lookup_join(
            order_customers, paid_orders.drop(INSTRUMENT).distinct(), "order_id"
        ),
        lookup_join(
            paid_orders,
            instrument_reps,
            INSTRUMENT,
            busy=find_hot_keys(paid_orders, INSTRUMENT),
        ),
    )
    return edges.select(CUSTOMER, "first_buyer")


def propagate_risk(books: Books, steps: int = 10) -> DataFrame:
    """Propagate risk scores through the graph from over-refunded customers, whose base risk is 1.

    Each iteration sets an instrument's risk to the mean of its customers, then a customer's risk to
    half their base risk plus half the mean of their instruments. An instrument with one customer
    always has that customer's risk, so only shared instruments are included in the propagation.
    Customers with no shared instrument keep their base risk.
    """
    base_risk = F.col("over_refunded").cast("double")
    total = F.col("total")
    count = F.col("count")
    customers = stage(
        flag_over_refunded_customers(books).withColumn("value", base_risk), "customers"
    )
    graph, unshared_counts = _CustomerInstrumentGraph.of(books).split_off_unshared()

    scores = customers.join(unshared_counts, CUSTOMER, "left").fillna(0, "unshared")
    mean_risk = (total + F.col("unshared") * F.col("value")) / (
        count + F.col("unshared")
    )
    for _ in range(steps):
        instrument_scores = graph.pass_on(scores, CUSTOMER, INSTRUMENT).withColumn(
            "value", total / count
        )
        aggregated = scores.join(
            graph.pass_on(instrument_scores, INSTRUMENT, CUSTOMER), CUSTOMER
        )
        scores = stage(
            aggregated.withColumn("value", (base_risk + mean_risk) / 2).drop(
                total, count
            ),
            "risk",
        )

    risks = scores.select(CUSTOMER, F.col("value").alias("risk"))
    with_risk = customers.join(risks, CUSTOMER, "left")
    return with_risk.select(
        CUSTOMER, "over_refunded", F.coalesce("risk", base_risk).alias("risk")
    )


@dataclass(frozen=True)
class _CustomerInstrumentGraph:
    """Bipartite graph of customers and the instruments they use, with deduplicated edges.

    Most edges are stored explicitly in ``pairs``. High-fanout orders would produce too many, so
    their customers and instruments are grouped into supernodes (``crowds``), keyed by a hash of the
    set of high-fanout orders they appear on. ``crowd_pairs`` holds the supernode pairs that share
    an order; each pair implies an edge from every member of one to every member of the other.
    """

    pairs: DataFrame
    busy: dict[str, Counter]
    crowds: dict[str, DataFrame] | None = None
    crowd_pairs: DataFrame | None = None

    @classmethod
    def of(cls, books: Books) -> _CustomerInstrumentGraph:
        nodes = _get_nodes_by_order(books)
        high_customer_fanout, high_instrument_fanout = (
            df.groupBy("order_id")
            .count()
            .filter(F.col("count") > HIGH_FANOUT_THRESHOLD)
            .select("order_id")
            for df in nodes.values()
        )
        high_fanout_orders = stage(
            high_customer_fanout.join(high_instrument_fanout, "order_id"),
            "crowded-orders",
        )
        low_fanout_customers = lookup_join(
            nodes[CUSTOMER], high_fanout_orders, "order_id", "left_anti"
        )
        hot_order_ids = books.busy(PAYMENTS, "order_id") + books.busy(
            ORDERS, "order_id"
        )
        edges = many_to_many_join(
            nodes[INSTRUMENT], low_fanout_customers, "order_id", hot_order_ids
        )
        graph = cls(
            edges,
            {
                id_col: books.busy(feed, id_col)
                for id_col, feed in _FEED_BY_NODE_TYPE.items()
            },
        )
        if not high_fanout_orders.isEmpty():
            graph = graph._with_crowds(nodes, high_fanout_orders, hot_order_ids)
        return replace(
            graph, pairs=stage(graph.pairs.select(*nodes).distinct(), "usage")
        )

    def _with_crowds(
        self, nodes: dict[str, DataFrame], high_fanout_orders: DataFrame, busy: Counter
    ) -> _CustomerInstrumentGraph:
        edges = self.pairs
        supernodes = {}
        supernode_orders = []
        # Sum the hashes to fingerprint a set of orders without collecting it.
        hash_sums = (
            F.sum(F.xxhash64(F.lit(salt), "order_id").cast("decimal(20,0)"))
            for salt in "ab"
        )
        digest = F.concat_ws("/", *hash_sums)
        for id_col, df in nodes.items():
            members = lookup_join(df, high_fanout_orders, "order_id", "left_semi")
            supernodes[id_col] = stage(
                members.groupBy(id_col).agg(digest.alias(_crowd(id_col))), "crowds"
            )
            edges = lookup_join(
                edges, supernodes[id_col], id_col, "left", self.busy[id_col]
            )
            labeled = lookup_join(
                members, supernodes[id_col], id_col, busy=self.busy[id_col]
            )
            supernode_orders.append(labeled.drop(id_col).distinct())
        superedges = (
            many_to_many_join(*supernode_orders, "order_id", busy)
            .drop("order_id")
            .distinct()
        )
        superedges = stage(superedges, "crowds")
        explicit_edges = lookup_join(edges, superedges, superedges.columns, "left_anti")
        return _CustomerInstrumentGraph(
            explicit_edges, self.busy, supernodes, superedges
        )

    def split_off_unshared(self) -> tuple[_CustomerInstrumentGraph, DataFrame]:
        """Return the graph without single-customer instruments, and their count per customer."""
        degrees = self.pairs.groupBy(INSTRUMENT).agg(F.count("*"), F.min(CUSTOMER))
        unshared = degrees.toDF(INSTRUMENT, "users", CUSTOMER).filter(
            F.col("users") == 1
        )
        if self.crowds:
            unshared = unshared.join(self.crowds[INSTRUMENT], INSTRUMENT, "left_anti")
        shared_edges = lookup_join(
            self.pairs, unshared, INSTRUMENT, "left_anti", self.busy[INSTRUMENT]
        )
        unshared_counts = unshared.groupBy(CUSTOMER).agg(F.count("*").alias("unshared"))
        return replace(self, pairs=stage(shared_edges, "usage")), unshared_counts

    def pass_on(self, values: DataFrame, source: str, target: str) -> DataFrame:
        """Aggregate ``value`` over each ``target``'s ``source`` neighbors as ``total`` and ``count``."""
        aggs = (F.sum("total").alias("total"), F.sum("count").alias("count"))
        messages = values.select(
            source, F.col("value").alias("total"), F.lit(1).alias("count")
        )
        incoming = lookup_join(self.pairs, messages, source, busy=self.busy[source])
        if self.crowds:
            source_totals = (
                self.crowds[source]
                .join(messages, source)
                .groupBy(_crowd(source))
                .agg(*aggs)
            )
            supernode_messages = lookup_join(
                self.crowd_pairs, source_totals, _crowd(source)
            )
            target_totals = supernode_messages.groupBy(_crowd(target)).agg(*aggs)
            incoming = union_by_name(
                incoming,
                lookup_join(self.crowds[target], target_totals, _crowd(target)),
            )
        return incoming.groupBy(target).agg(*aggs)


def _crowd(id_col: str) -> str:
    return f"{id_col}_crowd"


def _get_nodes_by_order(books: Books) -> dict[str, DataFrame]:
    """Return the distinct customers and instruments per order id, keyed by node id column."""
    return {
        id_col: books.parsed(feed).select("order_id", id_col).dropna().distinct()
        for id_col, feed in _FEED_BY_NODE_TYPE.items()
    }

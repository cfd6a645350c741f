"""Compare customer components and risk scores with pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tallyhouse.insights import networks, queries
from tallyhouse.insights.networks import HIGH_FANOUT_THRESHOLD
from tallyhouse.session import SHUFFLE_PARTITIONS, temporary_settings
from tallyhouse.storage.scratch import stage
from tests.shops import (
    generate_edge_case_rows,
    make_feeds,
    order,
    payment,
    write_dataset,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    rows_shuffled,
    reference_connected_components,
    reference_rows,
)


@pytest.fixture(scope="module")
def pooled_shop(tmp_path_factory):
    """Write three high-fanout order IDs with partially overlapping customers and instruments."""
    rng = random.Random(8)
    orders, payments, refunds = generate_edge_case_rows(seed=2)
    for order_id in (1, 2, 3):
        customers, cards = (
            rng.sample(range(20, 90), 2 * HIGH_FANOUT_THRESHOLD) for _ in range(2)
        )
        orders += [
            order(order_id, "1000000", customer=customer) for customer in customers
        ]
        payments += [payment(card, order_id, instrument=card) for card in cards]
    return write_dataset(tmp_path_factory.mktemp("pooled"), orders, payments, refunds)


@pytest.fixture(params=["pooled_shop", "medium_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def over_refunded(data_dir):
    flag_by_customer = defaultdict(bool)
    for row in reference_rows("detect_anomalies", data_dir):
        if row["customer_id"] is not None:
            flag_by_customer[row["customer_id"]] |= row["anomaly_over_refund"]
    return flag_by_customer


def links(data_dir):
    customers_by_instrument = defaultdict(list)
    instruments_by_customer = defaultdict(list)
    for row in reference_rows("instrument_users", data_dir):
        customers_by_instrument[row["instrument_id"]].append(row["customer_id"])
        instruments_by_customer[row["customer_id"]].append(row["instrument_id"])
    return customers_by_instrument, instruments_by_customer


def test_customer_components_match_reference(spark, shop):
    customers, (users, _) = over_refunded(shop), links(shop)
    components = reference_connected_components(
        (ids[0], user) for ids in users.values() for user in ids
    )
    group_ids = {customer: components.get(customer, customer) for customer in customers}
    sizes = Counter(group_ids.values())
    flagged_counts = Counter(
        group_ids[customer] for customer, flagged in customers.items() if flagged
    )
    expected = [
        {
            "customer_id": customer,
            "group_id": group_id,
            "group_size": sizes[group_id],
            "over_refund_customers": flagged_counts[group_id],
        }
        for customer, group_id in group_ids.items()
    ]
    assert max(sizes.values()) > 5
    assert_same_rows(collect_rows(queries.linked_customers(spark, shop)), expected)


def test_risk_propagation_matches_reference(spark, shop):
    base_risk, (users, instruments) = over_refunded(shop), links(shop)
    risk = {customer: float(flagged) for customer, flagged in base_risk.items()}
    for _ in range(10):
        card_risk = {
            card: fmean(risk[user] for user in user_ids)
            for card, user_ids in users.items()
        }
        for customer, cards in instruments.items():
            risk[customer] = (
                base_risk[customer] + fmean(card_risk[card] for card in cards)
            ) / 2
    expected = [
        {
            "customer_id": customer,
            "over_refunded": base_risk[customer],
            "risk": risk[customer],
        }
        for customer in base_risk
    ]
    assert_same_rows(
        collect_rows(queries.over_refund_risk_spread(spark, shop)), expected
    )


def test_skewed_order_with_single_instrument_has_bounded_shuffle(spark, monkeypatch):
    shuffle_counts = []

    def stage_spy(df, label):
        shuffle_counts.append(rows_shuffled(df))
        return stage(df, label)

    monkeypatch.setattr(networks, "stage", stage_spy)
    orders = [order(1, customer=customer_id) for customer_id in range(5000)]
    payments = [payment(payment_id, 1, instrument=7) for payment_id in range(5000)]
    settings = {SHUFFLE_PARTITIONS: "200", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        graph = networks._CustomerInstrumentGraph.of(
            make_feeds(spark, orders, payments)
        )
    assert graph.pairs.count() == 5000
    assert sum(shuffle_counts) < 3 * len(orders + payments)

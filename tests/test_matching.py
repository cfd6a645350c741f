"""Tests for matching orphan payments to their intended orders."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyhouse.functions.clock import DAY
from tallyhouse.ledger import matching, queries
from tests.shops import timestamp_str, make_feeds, order, payment, write_dataset
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_reference_sql,
    reference_rows,
)

UNKNOWN_ORDER_ID = 9000


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """Write many unpaid orders and orphan payments that share two amounts and a few timestamps."""
    rng = random.Random(2)

    def sample_amount_and_time():
        minutes = rng.randrange(12) * 480 + rng.choice([0, 0, 1])
        return rng.choice(["10", "10", "20"]), timestamp_str(minutes)

    orders = [
        order(order_id, *sample_amount_and_time()) for order_id in range(-50, 100)
    ]
    payments = [
        payment(payment_id, UNKNOWN_ORDER_ID, *sample_amount_and_time())
        for payment_id in range(-50, 100)
    ]
    return write_dataset(tmp_path_factory.mktemp("crowded"), orders, payments)


def settlements(rows):
    """Return sorted (evidence, order IDs, payment IDs) tuples, one per settlement."""
    members = defaultdict(lambda: {"orders": [], "payments": []})
    for row in sorted(rows, key=lambda row: row["record_id"]):
        members[row["settlement_id"], row["evidence"]][row["kind"]].append(
            row["record_id"]
        )
    return sorted(
        (evidence, ids["orders"], ids["payments"])
        for (_, evidence), ids in members.items()
    )


def test_orphan_payment_candidate_counts_match_reference(
    spark, as_on_a_cluster, crowded_shop
):
    expected = run_reference_sql("orphan_payment_candidates", crowded_shop)
    assert_same_table(queries.orphan_payment_candidates(spark, crowded_shop), expected)


@pytest.mark.parametrize("shop", ["crowded_shop", "awkward_shop", "medium_shop"])
def test_assignment_matches_greedy_reference(spark, as_on_a_cluster, request, shop):
    data_dir = request.getfixturevalue(shop)
    pairs = reference_rows("candidate_pairs", data_dir)
    pairs.sort(
        key=lambda pair: (pair["gap_minutes"], pair["payment_id"], pair["order_id"])
    )
    expected = []
    matched_payment_ids = set()
    matched_order_ids = set()
    for pair in pairs:
        if (
            pair["payment_id"] not in matched_payment_ids
            and pair["order_id"] not in matched_order_ids
        ):
            expected.append(pair)
            matched_payment_ids.add(pair["payment_id"])
            matched_order_ids.add(pair["order_id"])
    assert len(pairs) > len(expected) > 0
    assert_same_rows(
        collect_rows(queries.orphan_payment_assignment(spark, data_dir)), expected
    )


def test_matches_split_settlements_and_ignores_coincidental_sums(
    spark, as_on_a_cluster
):
    orders = [
        order(1, "100"),
        order(2, "80"),
        order(3, "55"),
        order(4, "5", timestamp_str(days=-9), customer=7),
        order(5, "30", customer=7),
        order(6, "45", timestamp_str(days=2), customer=7),
        order(7, "64", customer=8),
        order(8, "33"),
    ]
    payments = [
        # Twenty-five instalments referencing the same unknown order ID.
        *(
            payment(100 + day, UNKNOWN_ORDER_ID, "4", timestamp_str(5, days=day))
            for day in range(25)
        ),
        # An orphan payment for a partially paid order's balance, and a simple one-to-one match.
        payment(20, 2, "60"),
        payment(21, UNKNOWN_ORDER_ID + 1, "20"),
        payment(30, UNKNOWN_ORDER_ID + 2, "55"),
        # A known payment instrument settles two orders using two different unknown order IDs.
        payment(40, 4, "5", instrument=77),
        payment(41, UNKNOWN_ORDER_ID + 3, "50", timestamp_str(days=3), instrument=77),
        payment(42, UNKNOWN_ORDER_ID + 4, "25", timestamp_str(days=20), instrument=77),
        # The totals match, but the payments come from unrelated payers or predate the order.
        payment(50, UNKNOWN_ORDER_ID + 5, "40", instrument=1),
        payment(51, UNKNOWN_ORDER_ID + 6, "24", instrument=2),
        payment(60, UNKNOWN_ORDER_ID + 7, "11", timestamp_str(-9)),
        payment(61, UNKNOWN_ORDER_ID + 7, "22", timestamp_str(-5)),
    ]
    assert settlements(
        collect_rows(
            matching.match_split_settlements(make_feeds(spark, orders, payments))
        )
    ) == [
        ("same_order_id", [1], list(range(100, 125))),
        ("same_order_id", [2], [21]),
        ("same_payer", [5, 6], [41, 42]),
    ]


def test_settlements_are_balanced_and_disjoint(spark, as_on_a_cluster):
    rng = random.Random(4)

    def sample_amount_and_time(amounts):
        return rng.choice(amounts), timestamp_str(rng.randrange(60) * 720)

    orders = [
        order(n, *sample_amount_and_time(["20", "30", "50"]), customer=n % 5)
        for n in range(150)
    ]
    payments = [payment(-1 - n, n, "10", instrument=n) for n in range(5)]
    payments += [
        payment(
            n,
            UNKNOWN_ORDER_ID + n // 2,
            *sample_amount_and_time(["10", "20", "25"]),
            instrument=n % 6,
        )
        for n in range(300)
    ]
    rows = collect_rows(
        matching.match_split_settlements(make_feeds(spark, orders, payments))
    )
    assert {row["evidence"] for row in rows} == {"same_order_id", "same_payer"}
    assert len({(row["kind"], row["record_id"]) for row in rows}) == len(rows)
    amounts = defaultdict(list)
    for row in rows:
        amounts[row["settlement_id"], row["kind"]].append(row["amount"])
    for row in rows:
        order_amounts, payment_amounts = (
            amounts[row["settlement_id"], kind] for kind in ("orders", "payments")
        )
        assert sum(order_amounts) == sum(payment_amounts) == row["settled_amount"]
        assert (len(order_amounts), len(payment_amounts)) == (
            row["order_count"],
            row["payment_count"],
        )


def test_matches_split_settlements_among_unrelated_records(spark):
    rng = random.Random(6)
    orders, payments, expected = [], [], []

    def add_order(customer, cents, day):
        orders.append(
            order(
                len(orders),
                f"{cents / 100:.2f}",
                timestamp_str(days=day),
                customer=customer,
            )
        )
        return len(orders) - 1

    def add_payment(customer, cents, day, order_id=None):
        order_ref = UNKNOWN_ORDER_ID + len(payments) if order_id is None else order_id
        payments.append(
            payment(
                len(payments),
                order_ref,
                f"{cents / 100:.2f}",
                timestamp_str(days=day),
                instrument=customer,
            )
        )
        return len(payments) - 1

    for customer in range(100):
        add_payment(customer, 100, -5, add_order(customer, 100, -5))
        amounts = [rng.randrange(2000, 90_000) for _ in range(rng.randint(1, 2))]
        split_points = [
            0,
            *sorted(rng.sample(range(1, sum(amounts)), rng.randint(1, 3))),
            sum(amounts),
        ]
        order_ids = [
            add_order(customer, cents, day) for day, cents in enumerate(amounts)
        ]
        payment_ids = [
            add_payment(customer, high - low, 10 + day)
            for day, (low, high) in enumerate(pairwise(split_points))
        ]
        expected.append(("same_payer", order_ids, payment_ids))
        for day in (0.5, *range(2, 10), 10.5):
            add_order(customer, rng.randrange(10**6, 10**8), day)
        for _ in range(2):
            add_payment(customer, rng.randrange(10**6, 10**8), rng.uniform(9, 14))

    feeds = make_feeds(spark, orders, payments)
    assert (
        settlements(collect_rows(matching.match_split_settlements(feeds))) == expected
    )
    strict_limits = matching.SettlementLimits(last_instalment_within=11 * DAY)
    expected_in_window = [
        settlement for settlement in expected if len(settlement[2]) == 2
    ]
    assert (
        settlements(
            collect_rows(matching.match_split_settlements(feeds, strict_limits))
        )
        == expected_in_window
    )


def test_allows_one_cent_tolerance_but_prefers_exact_match(spark):
    orphan_amounts = {
        1: ["10", "19.99"],
        2: ["10", "20.01"],
        3: ["10", "19.98"],
        4: ["10", "19.99", "20"],
    }
    orders, payments = [], []
    for payer, amounts in orphan_amounts.items():
        orders += [
            order(payer, "30", timestamp_str(days=0), customer=payer),
            order(100 + payer, "5", timestamp_str(days=-5), customer=payer),
        ]
        payments.append(
            payment(payer, 100 + payer, "5", timestamp_str(days=-5), instrument=payer)
        )
        payments += [
            payment(
                n,
                UNKNOWN_ORDER_ID + n,
                amount,
                timestamp_str(days=5 + n % 10),
                instrument=payer,
            )
            for n, amount in enumerate(amounts, 10 * payer)
        ]
    feeds = make_feeds(spark, orders, payments)
    lenient_limits = matching.SettlementLimits(cents_off=1)
    assert settlements(
        collect_rows(matching.match_split_settlements(feeds, lenient_limits))
    ) == [
        ("same_payer", [1], [10, 11]),
        ("same_payer", [2], [20, 21]),
        ("same_payer", [4], [40, 42]),
    ]


def test_matches_sequences_longer_than_search_window(spark):
    rng = random.Random(8)
    orders, payments, expected = [], [], []

    def add_order(customer, cents, day):
        orders.append(
            order(
                len(orders),
                f"{cents / 100:.2f}",
                timestamp_str(days=day),
                customer=customer,
            )
        )
        return len(orders) - 1

    def add_payment(customer, cents, day, order_id=None):
        order_ref = UNKNOWN_ORDER_ID + len(payments) if order_id is None else order_id
        payments.append(
            payment(
                len(payments),
                order_ref,
                f"{cents / 100:.2f}",
                timestamp_str(days=day),
                instrument=customer,
            )
        )
        return len(payments) - 1

    def add_settlement(
        customer, order_count, payment_count, delta_cents=0, order_ref=None
    ):
        add_payment(customer, 100, -5, add_order(customer, 100, -5))
        amounts = [rng.randrange(10**5, 10**6) for _ in range(order_count)]
        split_points = rng.sample(range(10, sum(amounts) - 10, 10), payment_count - 1)
        intervals = pairwise([0, *sorted(split_points), sum(amounts) + delta_cents])
        order_ids = [
            add_order(customer, cents, day) for day, cents in enumerate(amounts)
        ]
        payment_ids = [
            add_payment(customer, high - low, day, order_ref)
            for day, (low, high) in enumerate(intervals, 15)
        ]
        add_order(customer, rng.randrange(10**8, 10**9), 15.5)
        expected.append(("same_payer", order_ids, payment_ids))

    add_settlement(1, 1, 7)
    add_settlement(2, 1, 40, delta_cents=-1)
    add_settlement(3, 2, 8, delta_cents=1)
    add_settlement(4, 9, 1, delta_cents=1)
    add_settlement(5, 8, 9)
    # An unrelated payment between instalments that reference the same order ID.
    add_settlement(6, 1, 10, order_ref=UNKNOWN_ORDER_ID - 1)
    add_payment(6, 77_777_777, 19.5)
    # A second settlement interleaved with the instalments.
    add_settlement(7, 1, 10)
    interleaved_payment_ids = [
        add_payment(7, 3_000_001, 19.25),
        add_payment(7, 4_000_002, 21.5),
    ]
    expected.append(
        ("same_payer", [add_order(7, 7_000_003, 3)], interleaved_payment_ids)
    )
    # A burst of unrelated orders long after the settlement.
    add_settlement(8, 1, 3)
    for _ in range(51):
        add_order(8, rng.randrange(10**8, 10**9), 280)

    feeds = make_feeds(spark, orders, payments)
    lenient_limits = matching.SettlementLimits(cents_off=1)
    actual = settlements(
        collect_rows(matching.match_split_settlements(feeds, lenient_limits))
    )
    assert len(actual) == len(expected)
    assert actual == expected

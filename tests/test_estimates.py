"""Check sketch error bounds and that audit sampling is unbiased and deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import FEEDS
from tallyhouse.audit.queries import flagged_audit_sample
from tallyhouse.audit.worklists import sample_flagged_orders
from tallyhouse.insights import queries
from tallyhouse.operators.rules import FLAGS
from tests.support import sample_folder, run_reference_sql, reference_rows


@pytest.fixture(params=["awkward", "large"])
def shop(request, awkward_shop):
    """Return the edge-case dataset or one large enough to exceed sketch capacity."""
    return awkward_shop if request.param == "awkward" else sample_folder("sf0.1")


def assert_near_rank(estimate, sorted_values, fraction, rank_error):
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (fraction + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (fraction - rank_error) * len(sorted_values) - 1
    )


def raised_flags(data_dir):
    rows = reference_rows("flagged_orders", data_dir)
    return [(flag, row) for row in rows for flag in FLAGS if row[flag]]


def test_approx_amount_fences_within_error_bounds(spark, shop):
    amounts = sorted(
        run_reference_sql("clean_orders", shop)["order_amount"].drop_null().to_pylist()
    )
    (row,) = queries.approx_amount_fences(spark, shop).collect()
    assert_near_rank(row.q1, amounts, 0.25, 0.001)
    assert_near_rank(row.q3, amounts, 0.75, 0.001)
    margin = Decimal("1.5") * (row.q3 - row.q1)
    assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
    assert row.amount_count == len(amounts)
    assert row.outlier_count == sum(
        not row.lower_fence <= x <= row.upper_fence for x in amounts
    )


def test_approx_distinct_customers_within_error_bounds(spark, shop):
    customers = defaultdict(list)
    for flag, row in raised_flags(shop):
        if row["order_datetime"] and row["customer_id"] is not None:
            for month in (row["order_datetime"].date().replace(day=1), None):
                customers[flag, month].append(row["customer_id"])
    rows = queries.approx_distinct_customers(spark, shop).collect()
    assert len(rows) == len(customers)
    for flag, month, flagged_rows, estimate in rows:
        distinct_count = len(set(customers[flag, month]))
        assert flagged_rows == len(customers[flag, month])
        assert estimate >= 1 and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_approx_heavy_keys_within_error_bounds(spark, shop):
    rows = queries.approx_heavy_keys(spark, shop).collect()
    feed_by_column = {
        "customer_id": "orders",
        "order_id": "payments",
        "instrument_id": "payments",
    }
    for column, kind in feed_by_column.items():
        values = (
            pq.read_table(f"{shop}/raw_{kind}.parquet")[column].drop_null().to_pylist()
        )
        counts, total = Counter(values), len(values)
        heavy_hitters = {row.key_value: row for row in rows if row.key_column == column}
        assert {
            key for key, count in counts.items() if count >= 0.001 * total
        } <= heavy_hitters.keys()
        for key, row in heavy_hitters.items():
            assert row.total_rows == total and counts[key] >= 0.0005 * total
            assert abs(row.rows_estimate - counts[key]) <= 0.0005 * total


def test_approx_export_delay_within_error_bounds(spark, shop):
    delays = defaultdict(list)
    for feed in FEEDS:
        table = run_reference_sql(f"clean_{feed.kind}", shop).select(
            [feed.time_column, "exported_at"]
        )
        for event_time, exported_at in zip(*table.drop_null().to_pydict().values()):
            month = exported_at.date().replace(day=1)
            delays[feed.kind, month].append(
                (exported_at - event_time) // timedelta(minutes=1)
            )
    rows = queries.approx_export_delay(spark, shop).collect()
    assert len(rows) == len(delays)
    for kind, month, row_count, *estimates, max_delay in rows:
        sorted_delays = sorted(delays[kind, month])
        assert (row_count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for estimate, fraction in zip(estimates, (0.5, 0.95, 0.99)):
            assert_near_rank(estimate, sorted_delays, fraction, 0.002)


def test_audit_sample_is_stratified_by_flag(spark, awkward_shop):
    populations = defaultdict(set)
    for flag, row in raised_flags(awkward_shop):
        populations[flag].add(row["order_id"])
    sample = flagged_audit_sample(spark, awkward_shop).collect()
    for flag, population in populations.items():
        sampled_rows, sample_size = [row for row in sample if row.flag == flag], min(
            25, len(population)
        )
        assert sorted(row.draw_no for row in sampled_rows) == list(
            range(1, sample_size + 1)
        )
        assert len({row.order_id for row in sampled_rows} & population) == sample_size
        assert {row[3:] for row in sampled_rows} == {
            (len(population), len(population) / sample_size)
        }


def test_audit_sample_is_not_biased_toward_small_or_duplicate_ids(spark):
    ids_df = spark.range(2000).select(F.col("id").alias("order_id"))
    skewed_ids_df = ids_df.union(spark.range(20_000).select(F.col("id") % 1000))
    all_flags = dict.fromkeys(FLAGS, F.lit(True))
    sample = sample_flagged_orders(skewed_ids_df.withColumns(all_flags)).collect()
    assert 70 < sum(row.order_id < 1000 for row in sample) < 130
    repartitioned_sample = sample_flagged_orders(
        ids_df.repartition(7).withColumns(all_flags)
    ).collect()
    assert sorted(repartitioned_sample) == sorted(sample)

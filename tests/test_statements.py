"""Check that each query exactly matches its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.session import temporary_settings
from tallyhouse.statements import has_statement
from tests.support import CLUSTER_LIKE_CONF, assert_same_table, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
CASES = [
    *(
        (shop, name)
        for shop in ("awkward_shop", "empty_shop")
        for name in QUERIES_WITH_SQL
    ),
    ("medium_shop", "detect_anomalies"),
    ("medium_shop", "order_details"),
    ("medium_shop", "reconcile_default_run"),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a mapping from each selected test case to a future for its query result.

    Small queries are dominated by single-threaded planning, so several run concurrently, each in
    its own Spark session.
    """
    selected = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["shop"], params["name"]) for params in selected]
    data_dirs = {shop: request.getfixturevalue(shop) for shop, _ in cases}

    def run_query(shop, name):
        session = spark.newSession()
        with temporary_settings(
            session, CLUSTER_LIKE_CONF if shop == "awkward_shop" else {}
        ):
            return QUERIES[name](session, data_dirs[shop]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_query_matches_reference_sql(request, results, shop, name):
    expected = run_reference_sql(name, request.getfixturevalue(shop))
    assert expected.num_rows > 0 or shop == "empty_shop"
    assert_same_table(results[shop, name].result(), expected)


@pytest.mark.parametrize("shop", ["empty_shop"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(results, shop, name):
    expected_counts = {
        "run_report_json": 1,
        "approx_amount_fences": 1,
        "daily_order_forecast": 31,
    }
    assert results[shop, name].result().num_rows == expected_counts.get(name, 0)

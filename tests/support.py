"""Test helpers for DuckDB reference SQL, result comparison, plan inspection and fault injection."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.feeds import FEEDS
from tallyhouse.statements import build_statement
from tallyhouse.storage.files import SharedPath
from tallyhouse.storage.tables import AppendOnlyTable

# Disable partition coalescing and auto-broadcast joins so small data is planned like large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement on DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for feed in FEEDS:
            conn.read_parquet(f"{data_dir}/{feed.table}.parquet").create_view(
                feed.table
            )
        return pa.table(conn.sql(build_statement(name)))


def reference_rows(name: str, data_dir: str) -> list[dict]:
    return run_reference_sql(name, data_dir).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats have a tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and the rows match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _describe_schema(table.schema) == _describe_schema(expected.schema)
    assert_same_rows(table.to_pylist(), expected.to_pylist())


def _row_sort_key(row: dict) -> list[str]:
    def format_value(value: object) -> str:
        if isinstance(value, float):
            return ""
        return f"{value:.8f}" if isinstance(value, Decimal) else repr(value)

    return [format_value(row[name]) for name in sorted(row)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def _describe_schema(fields: Iterable[pa.Field]) -> list:
    def describe_type(dtype: pa.DataType) -> object:
        if pa.types.is_list(dtype):
            return [describe_type(dtype.value_type)]
        return _describe_schema(dtype) if pa.types.is_struct(dtype) else str(dtype)

    return [(field.name, describe_type(field.type)) for field in fields]


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_lines, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        final_lines.append(line)
    return "\n".join(final_lines)


def plan_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Run a query and sum a metric over the operators whose name starts with ``operator_prefix``.

    Operators in a cached plan are counted once, even if the query scans the cache repeatedly.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    seen_cached_ids = set()
    total = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith(operator_prefix):
            total += node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "InMemoryTableScan":
            cached_plan = node.relation().cachedPlan()
            if cached_plan.id() not in seen_cached_ids:
                seen_cached_ids.add(cached_plan.id())
                stack.append(cached_plan)
        stack += [children.apply(i) for i in range(children.size())]
    return total


def rows_scanned(df: DataFrame) -> int:
    return plan_metric(df, "Scan parquet", "numOutputRows")


def rows_shuffled(df: DataFrame) -> int:
    return plan_metric(df, "Exchange", "shuffleRecordsWritten")


@contextmanager
def rows_scanned_by_commits() -> Iterator[Counter]:
    """Count the Parquet rows scanned by appends, keyed by the target table's directory name."""
    original_append = AppendOnlyTable.append
    scan_counts = Counter()

    def count_and_append(
        table: AppendOnlyTable, commit_number: int, df: DataFrame
    ) -> bool:
        scan_counts[os.path.basename(table._path)] += rows_scanned(df)
        return original_append(table, commit_number, df)

    with patch.object(AppendOnlyTable, "append", count_and_append):
        yield scan_counts


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict[object, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


class Stop(Exception):
    """Raised to simulate a crash."""


def crash_before_commit(table: str) -> AbstractContextManager:
    """Simulate a crash after a table's data files are written but before they are committed."""
    original_write_text = SharedPath.write_text

    def write_or_crash(file: SharedPath, text: str) -> None:
        if f"/{table}/" in str(file):
            raise Stop(table)
        original_write_text(file, text)

    return patch.object(SharedPath, "write_text", write_or_crash)

"""Tests for scratch storage, persistent tables and schema-preserving text files."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.storage import scratch, tables
from tallyhouse.storage.files import SharedPath
from tallyhouse.storage.tables import AppendOnlyTable, KeyedTable, AggregateTable
from tallyhouse.storage.typed_text import read_csv, write_csv
from tests.support import assert_same_rows, executed_plan, collect_rows, rows_scanned

SCHEMA = "name STRING, value INT"


def test_staging_uses_configured_checkpoint_dir(spark):
    root = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        root in path for path in scratch.stage(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_staging_deletes_only_its_own_files_on_exit(spark):
    staged_df = scratch.stage(spark.range(3), "numbers")
    root = scratch.scratch_root(spark)
    entries_before = SharedPath(spark, root).child_names()
    with scratch.staged_briefly(spark.range(5), "numbers") as temp_df:
        assert temp_df.count() == 5
    assert (
        SharedPath(spark, root).child_names() == entries_before
        and staged_df.count() == 3
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(mock_spark)


def test_append_only_table_ignores_duplicate_and_failed_commits(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    assert table.read().collect() == []
    assert table.append(0, df) and not table.append(0, df)
    with pytest.raises(PySparkException):
        table.append(1, df.withColumn("value", F.raise_error("name")))
    assert (table.next_commit(), table.read().collect()) == (1, [("a", 1)])
    table.append(1, df.withColumn("value", F.lit(2)))
    assert table.read(since=1).collect() == [("a", 2)]


def test_truncated_manifest_is_ignored(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.append(0, df)
    (manifest,) = tmp_path.glob("_commits/*/0*")
    manifest.with_name(f"{1:012d}").write_text(manifest.read_text()[:-3])
    assert table.next_commit() == 1
    assert table.append(1, df) and table.read().count() == 2


def test_compaction_preserves_commit_range_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 2)
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    commit_ids = (0, 1, 2, 999, 1000, 2500)
    for commit_id in commit_ids:
        table.append(commit_id, spark.range(commit_id, commit_id + 1))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
    assert sorted(row.id for row in table.read().collect()) == list(commit_ids)
    assert sorted(row.id for row in table.read(since=2, before=2500).collect()) == [
        2,
        999,
        1000,
    ]


def test_lookup_scan_does_not_grow_with_commit_count_even_for_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_PAGE_ROWS", 100)
    table = AggregateTable(spark, str(tmp_path), "id BIGINT, rows BIGINT", ["id"])
    scan_counts = {}
    for commit_id in range(26):
        new_ids = spark.range(5000 * commit_id + 1, 5000 * (commit_id + 1))
        table.append(
            commit_id,
            spark.range(1).union(new_ids).coalesce(1).withColumn("rows", F.lit(1)),
        )
        if commit_id in (7, 25):
            keys_df = spark.createDataFrame([[0], [5000 * commit_id + 7]], "id BIGINT")
            totals_df = table.summed(table.lookup(keys_df))
            scan_counts[commit_id] = rows_scanned(totals_df)
            assert dict(totals_df.collect()) == {
                0: commit_id + 1,
                5000 * commit_id + 7: 1,
            }
    assert scan_counts[25] <= scan_counts[7] <= 1000


@pytest.mark.parametrize("merged_at_once", [2, 100])
def test_keyed_table_returns_latest_record_per_key(
    spark, tmp_path, monkeypatch, merged_at_once
):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", merged_at_once)

    def make_df(values):
        return spark.createDataFrame(list(values.items()), SCHEMA)

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(0, make_df({"a": 1, "b": 1, "c": 1, None: 1}))
    initial_snapshot = table.read()
    table.replace(
        1, make_df({"a": 1, "b": 1, None: 1}), make_df({"a": 1, "d": 2, None: None})
    )
    assert dict(table.read().collect()) == {"a": 1, "c": 1, "d": 2, None: None}
    table.upsert(2, make_df({"b": 3, "c": 3}))
    assert dict(table.read().collect()) == {"a": 1, "b": 3, "c": 3, "d": 2, None: None}
    assert dict(initial_snapshot.collect()) == {"a": 1, "b": 1, "c": 1, None: 1}


def test_lookup_pushes_down_key_ranges_after_many_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, batch INT", ["id"])
    for batch_id in range(9):
        overlapping_df = spark.range(100 * batch_id, 100 * batch_id + 150)
        table.upsert(batch_id, overlapping_df.withColumn("batch", F.lit(batch_id)))
    ids = spark.createDataFrame(
        [[-(2**63)], [3], [820], [940], [2**63 - 1], [None]], "id BIGINT"
    )
    assert dict(table.lookup(ids).collect()) == {3: 0, 820: 8, 940: 8}
    assert table.lookup(ids.limit(0)).isEmpty()
    plan = executed_plan(table.lookup(ids.filter("id BETWEEN 0 AND 1000")))
    assert "And(GreaterThanOrEqual(id,820),LessThanOrEqual(id,820))" in plan


@pytest.mark.parametrize(
    "days", [[], [None], [5], [None, -700_000, 0, 0, *range(900, 1000, 3)]]
)
def test_covering_ranges_small_input_path_matches_default(spark, days):
    days_df = spark.createDataFrame([[day] for day in days], "day INT")
    assert tables.covering_ranges(days_df, few=True) == sorted(
        tables.covering_ranges(days_df)
    )


def test_csv_round_trip_preserves_schema_and_values(spark, tmp_path):
    texts = [
        "#first",
        " both ",
        'a,"b"',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        "null",
        "🧾\0",
        '""',
    ]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    amount = Decimal("-0.0001")
    rows = [
        (text, timestamp, date(1, 1, 1), amount, [None, "", text], b"\xff")
        for text in texts
    ]
    rows += [("x" * 100_000, None, None, None, [], None), (None,) * 6]
    df = spark.createDataFrame(
        rows,
        "`a.note` STRING, time TIMESTAMP_NTZ, day DATE, amount DECIMAL(38,4), list ARRAY<STRING>, "
        "blob BINARY",
    )
    write_csv(df, str(tmp_path))
    saved_df = read_csv(spark, str(tmp_path))
    assert saved_df.dtypes == df.dtypes
    assert_same_rows(collect_rows(saved_df), collect_rows(df))

"""Builders for small shop datasets. All rows are synthetic, including the deliberately bad text."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse import FEEDS, Books
from tallyhouse.feeds import Feed

EXPORTED_AT = datetime(2025, 6, 10)
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_OTHER_TABLES = (
    "suspense_payments",
    "workbook_uploads",
    "csv_uploads",
    "order_reviews",
    "run_requests",
)


def timestamp_str(
    minutes: float = 0, days: float = 0, start: datetime = datetime(2025, 6, 2, 12)
) -> str:
    """Format the timestamp at an offset from ``start``, which defaults to noon on a Monday."""
    return (start + timedelta(days=days, minutes=minutes)).strftime("%d-%m-%Y %H:%M")


def order(
    order_id,
    amount="100",
    time=timestamp_str(),
    customer=1,
    channel="web",
    note=None,
    exported=EXPORTED_AT,
):
    return order_id, customer, time, amount, channel, note, exported


def payment(
    payment_id,
    order_id,
    amount="100",
    time=timestamp_str(5),
    status="SUCCESS",
    gateway="A",
    instrument=None,
    exported=EXPORTED_AT,
):
    return payment_id, order_id, time, amount, status, gateway, instrument, exported


def refund(
    refund_id,
    order_id,
    amount="10",
    time=timestamp_str(days=1),
    reason=None,
    exported=EXPORTED_AT,
):
    return refund_id, order_id, time, amount, reason, exported


def raw_table(feed: Feed, rows: Sequence[tuple]) -> pa.Table:
    fields = (field.split() for field in feed.export_schema.split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_feeds(spark: SparkSession, orders=(), payments=(), refunds=()) -> Books:
    tables = map(raw_table, FEEDS, (orders, payments, refunds))
    return Books.of(
        *(
            spark.createDataFrame(rows, feed.export_schema)
            for feed, rows in zip(FEEDS, tables)
        )
    )


def write_dataset(output_dir: Path, orders=(), payments=(), refunds=()) -> str:
    for feed, rows in zip(FEEDS, (orders, payments, refunds)):
        pq.write_table(raw_table(feed, rows), output_dir / f"{feed.table}.parquet")
    return str(output_dir)


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    for table in (*(feed.table for feed in FEEDS), *_OTHER_TABLES):
        schema = pq.read_schema(f"{source_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{table}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int, size: int = 300) -> tuple[list, list, list]:
    """Generate low-cardinality orders, payments and refunds that often hit ties and boundaries.

    Every column except the export time is nullable. Keys are skewed: one customer, one order and
    one instrument each account for a third of the rows. IDs are duplicated, and some timestamps
    fall in a daylight saving time gap.
    """
    rng = random.Random(seed)
    start_times = [
        datetime(1969, 12, 31, 23, 30),
        datetime(2025, 3, 9, 1, 45),
        datetime(2025, 6, 15),
        datetime(2025, 6, 23),
        datetime(2025, 7, 7),
        datetime(2025, 11, 1, 20, 30),
    ]
    offsets = [
        0,
        0,
        1,
        10,
        11,
        30,
        31,
        60,
        61,
        540,
        1440,
        1441,
        11519,
        11520,
        43200,
        43201,
    ]
    amounts = [
        "10",
        "10.00",
        "1e1",
        "20",
        "20",
        "30",
        " 5 ",
        "10.005",
        "10.015",
        "19.9999",
        "0",
    ]
    amounts += ["-10", "-0.005", "45.5", "900", "12345678901.2345", "n/a", ""]
    export_times = [
        datetime(2025, month, day) for month in (3, 6, 7, 11, 12) for day in (1, 20)
    ]
    notes = [None, "", " padded ", 'a,"b"\\', "one\r\ntwo\rthree\n", "naïve 🧾", "null"]

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_choice(values):
        return maybe_null(rng.choice(values))

    def random_key(count, skewed=False):
        return maybe_null(
            1 if skewed and rng.random() < 1 / 3 else rng.randrange(-2, count)
        )

    def random_amount():
        return random_choice(amounts)

    def random_time():
        if rng.random() < 0.05:
            return random_choice(["31-02-2025 10:00", "2025-06-15 10:00", ""])
        return maybe_null(
            timestamp_str(rng.choice(offsets), start=rng.choice(start_times))
        )

    def generate_rows(count, make_row):
        base_rows = [(*make_row(), rng.choice(export_times)) for _ in range(count)]
        return base_rows + rng.choices(base_rows, k=count // 10)

    channels = ["web", "WEB ", "app", ""]
    statuses = ["SUCCESS"] * 5 + [
        "FAILED",
        "FAILED",
        "REVERSED",
        " success",
        "ſuccess",
        "",
    ]
    gateways = ["A", "A", "A", "B", "b ", "Ö", ""]
    orders = generate_rows(
        size,
        lambda: (
            random_key(size),
            random_key(40, True),
            random_time(),
            random_amount(),
            random_choice(channels),
            random_choice(notes),
        ),
    )
    payments = generate_rows(
        2 * size,
        lambda: (
            random_key(size),
            random_key(size, True),
            random_time(),
            random_amount(),
            random_choice(statuses),
            random_choice(gateways),
            random_key(size, True),
        ),
    )
    refunds = generate_rows(
        size,
        lambda: (
            random_key(size),
            random_key(size, True),
            random_time(),
            random_amount(),
            random_choice(notes),
        ),
    )
    hot_key_orders = [
        order(1, price, timestamp_str(start=start_times[2]))
        for price in ("20", "900", None)
    ]
    return orders + hot_key_orders, payments, refunds


def make_overlapping_batches(books: Books, count: int = 3) -> list[Books]:
    """Split all rows into batches by hash rather than by time. Some rows appear in every batch."""

    def make_batch(batch_index: int) -> Books:
        bucket = F.pmod(F.hash("*"), F.lit(count + 1))
        return Books(
            lambda feed: books.raw(feed).filter(bucket.isin(batch_index, count))
        )

    return [make_batch(batch_index) for batch_index in range(count)]

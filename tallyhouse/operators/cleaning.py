"""Parse raw export rows, drop those with null keys and deduplicate."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FAILED, PAYMENTS, REFUNDS, SUCCESS, Feed
from tallyhouse.functions.clock import moment
from tallyhouse.functions.text import fingerprint, parse_amount, parse_time

_TIME_TYPES = ("timestamp", "timestamp_ntz", "date")


def parse_timestamps(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's time column. Date and timestamp columns are cast to ``timestamp_ntz``."""
    time = F.col(feed.time_column)
    if raw.schema[feed.time_column].dataType.typeName() in _TIME_TYPES:
        return raw.withColumn(feed.time_column, time.cast("timestamp_ntz"))
    return raw.withColumn(feed.time_column, parse_time(time.cast("string")))


def coerce_amounts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Convert the feed's string or numeric amount column to an exact decimal."""
    text = F.col(feed.amount_column).cast("string")
    return raw.withColumn(feed.amount_column, parse_amount(text))


def parse_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse times and amounts, keeping all rows. Unparseable values and NaN keys become null."""
    feed.check(raw)
    for name, dtype in raw.dtypes:
        if name in feed.keys and dtype in ("float", "double"):
            raw = raw.withColumn(name, F.nanvl(name, F.lit(None)))
    return coerce_amounts(parse_timestamps(raw, feed), feed)


def has_keys(feed: Feed) -> Column:
    return reduce(and_, (F.col(key).isNotNull() for key in feed.keys))


def drop_reason(feed: Feed) -> Column:
    """Words for the ids that a row lacks, such as ``no payment_id, order_id``."""
    missing_keys = F.concat_ws(
        ", ", *(F.when(F.col(key).isNull(), key) for key in feed.keys)
    )
    return F.concat(F.lit("no "), missing_keys)


def drop_null_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a null record ID or order ID."""
    return df.filter(has_keys(feed))


def clean(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse values, drop rows with null keys and remove exact duplicates.

    Parsing runs first, so ``100`` and ``100.00`` are duplicates. IDs may still repeat afterwards.
    The shuffle is keyed on all columns and follows map-side deduplication, so neither a hot key
    nor a heavily duplicated row can overload a task.
    """
    return drop_null_keys(parse_values(raw, feed), feed).distinct()


def add_row_key(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``kind`` and ``row_key``, a row hash used to deduplicate later deliveries."""
    return df.withColumns(
        {"kind": F.lit(feed.kind), "row_key": fingerprint(df.columns)}
    )


def is_in_date_range(start: datetime | None, end: datetime | None) -> Column:
    """Check the order time against inclusive bounds. Either bound excludes null timestamps."""
    in_range = F.lit(True)
    if start:
        in_range &= F.col("order_datetime") >= moment(start)
    if end:
        in_range &= F.col("order_datetime") <= moment(end)
    return in_range


def filter_by_date_range(
    orders: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    return orders.filter(is_in_date_range(start, end))


def is_success() -> Column:
    """Match the success status exactly: ``success`` and ``SUCCESS `` do not count as paid."""
    return F.col("payment_status") == SUCCESS


def is_failure() -> Column:
    return F.col("payment_status") == FAILED


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(is_success())


def to_common_schema(
    df: DataFrame, feed: Feed, *extra_columns: Column | str
) -> DataFrame:
    """Project a feed onto a common schema so that feeds can be unioned."""
    return df.select(
        F.lit(feed.kind).alias("kind"),
        F.col(feed.id_column).alias("record_id"),
        "order_id",
        F.col(feed.time_column).alias("event_time"),
        F.col(feed.amount_column).alias("amount"),
        *extra_columns,
    )


def union_payments_and_refunds(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Union successful payments and all refunds using the common schema."""
    return union_by_name(
        to_common_schema(filter_successful_payments(payments), PAYMENTS),
        to_common_schema(refunds, REFUNDS),
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

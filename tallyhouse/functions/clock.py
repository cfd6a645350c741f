"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Exports have no time zone. Several Spark functions (``timestampdiff``, ``date_format``,
``date_trunc``) first convert such timestamps to the session time zone, which shifts them around
DST transitions. These expressions do not, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def moment(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_period(time: str, since: date | None, before: date | None) -> Column:
    """Check whether a timestamp is in ``[since, before)``. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if since:
        condition &= F.col(time) >= moment(since)
    if before:
        condition &= F.col(time) < moment(before)
    return condition


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def periods_between(
    start: Column | str, end: Column | str, period_seconds: int
) -> Column:
    """Return the number of whole periods from ``start`` to ``end``, rounded down."""
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    elapsed = end - start
    truncated = elapsed.cast("bigint")
    floored_seconds = truncated - (elapsed < truncated.cast("interval second")).cast(
        "int"
    )
    return F.floor(floored_seconds / period_seconds)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return periods_between(start, end, MINUTE)


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing ``time``, from the Unix epoch."""
    return periods_between(moment(date(1970, 1, 1)), time, period_seconds)


def day_of(time: str) -> Column:
    return F.col(time).cast("date")


def month_of(time: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def minute_of_day(time: str) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per ``date`` in the inclusive range, with a zero-based ``day_no``."""
    day_no = F.col("id").cast("int")
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), day_no).alias("date"), day_no.alias("day_no")
    )


def time_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return (F.col(time) if isinstance(time, str) else time).cast("string").substr(1, 19)

"""Approximate aggregations using mergeable sketches with bounded memory."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, ORDERS, PAYMENTS, Feed
from tallyhouse.functions.clock import day_of, minutes_between, month_of
from tallyhouse.functions.money import AMOUNT_TYPE, AMOUNT_SCALE_FACTOR, to_units
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import to_common_schema, union_by_name
from tallyhouse.operators.fences import tukey_fences
from tallyhouse.operators.joins import frequent_values
from tallyhouse.storage.scratch import checkpoint

_KLL_SIZE = 16_384  # rank error of about 0.02%
_HLL_BITS = 14  # standard error of about 0.8%, in at most 16 KiB
_DELAY_ACCURACY = 10_000  # rank error of at most 0.01%
_MONITORED_KEYS = (
    (ORDERS, "customer_id"),
    (PAYMENTS, "order_id"),
    (PAYMENTS, "instrument_id"),
)


def estimate_amount_fences(orders: DataFrame) -> DataFrame:
    """Return one row with approximate quartiles, their fences and the exact count outside them.

    The sketch stores integer ten-thousandths, so each estimate is an amount present in the data.
    """
    amounts = checkpoint(orders.select("order_amount").dropna())
    sketch = F.kll_sketch_agg_bigint(to_units(F.col("order_amount")), _KLL_SIZE)
    quartiles = F.kll_sketch_get_quantile_bigint(sketch, F.lit([0.25, 0.75]))
    # The sketch is nondeterministic, so collect the quartiles once and reuse them as literals.
    q1, q3 = (
        F.lit(None if units is None else Decimal(units) / AMOUNT_SCALE_FACTOR).cast(
            AMOUNT_TYPE
        )
        for units in amounts.agg(F.when(F.count("*") > 0, quartiles)).first()[0]
        or (None, None)
    )
    fences = tukey_fences(q1, q3)
    return amounts.agg(
        F.count("*").alias("amount_count"),
        q1.alias("q1"),
        q3.alias("q3"),
        fences["lower_fence"].alias("lower_fence"),
        fences["upper_fence"].alias("upper_fence"),
        F.count_if(rules.outlier_amount(fences)).alias("outlier_count"),
    )


def build_daily_customer_sketches(checked_orders: DataFrame) -> DataFrame:
    """Count flagged rows with a customer and build a customer HLL sketch per date and flag."""
    has_date_and_customer = (
        F.col("order_datetime").isNotNull() & F.col("customer_id").isNotNull()
    )
    flagged = rules.explode_flags(checked_orders, only_if=has_date_and_customer)
    return flagged.groupBy(day_of("order_datetime").alias("date"), "flag").agg(
        F.count("*").alias("flagged_rows"),
        F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into customer estimates per flag and month (null month = all dates)."""
    flag, month = F.col("flag"), F.col("month")
    monthly = sketches.withColumn("month", month_of("date"))
    return monthly.groupingSets([[flag, month], [flag]], flag, month).agg(
        F.sum("flagged_rows").alias("flagged_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )


def find_heavy_hitters(books: Books, min_share: float = 0.001) -> DataFrame:
    """Find customers, orders and instruments with at least ``min_share`` of a raw feed's rows."""

    def find_frequent_keys(feed: Feed, column: str) -> DataFrame:
        frequencies = books.raw(feed).agg(
            frequent_values(column, min_share).alias("values"),
            F.count(column).alias("total_rows"),
        )
        return frequencies.select(
            F.lit(column).alias("key_column"),
            F.inline("values").alias("key_value", "rows_estimate"),
            "total_rows",
        )

    return union_by_name(
        *(find_frequent_keys(feed, column) for feed, column in _MONITORED_KEYS)
    )


def estimate_export_delay(books: Books) -> DataFrame:
    """Estimate event-to-export delay percentiles, in minutes, per feed and export month."""
    events = union_by_name(
        *(to_common_schema(books.cleaned(feed), feed, "exported_at") for feed in FEEDS)
    )
    delay = minutes_between("event_time", "exported_at")
    percentiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], _DELAY_ACCURACY)
    dated_events = events.dropna(subset="event_time")
    return dated_events.groupBy("kind", month_of("exported_at").alias("month")).agg(
        F.count("*").alias("row_count"),
        percentiles[0].alias("p50_minutes"),
        percentiles[1].alias("p95_minutes"),
        percentiles[2].alias("p99_minutes"),
        F.max(delay).alias("max_minutes"),
    )

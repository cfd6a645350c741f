"""Subset-sum matching of each customer's unmatched payments to their outstanding order amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.clock import interval_seconds, period_number
from tallyhouse.functions.money import CENT, to_units
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scans import latest, running_count, running_sum, scan_groups
from tallyhouse.storage.scratch import checkpoint

_MEMBER_KEYS = ["kind", "record_id"]
_SIDE_KEYS = ["customer_id", "kind"]
_SERIES_KEYS = [*_SIDE_KEYS, "series"]
_ALL_ENTRIES_SERIES = ""


def match_by_subset_sum(
    entries: DataFrame,
    window_size: int,
    max_span_seconds: int,
    tolerance_cents: int = 0,
) -> DataFrame:
    """Return ``kind``, ``record_id`` and ``settlement_id`` for orders and payments whose sums match.

    Each side of a match is either a subset of ``window_size`` consecutive entries of the same kind
    and customer, or a run of any length: consecutive orders, consecutive payments, or consecutive
    payments among those referencing one order id. Any number of entries may lie between the sides.
    A match starts with an order and ends with a payment at most ``max_span_seconds`` later. The two
    sums may differ by up to ``tolerance_cents`` whole cents. Conflicts are resolved by smallest
    difference, then fewest members, and the customer's remaining entries are then retried.
    """
    settlements = []
    while True:
        running_totals = checkpoint(_with_running_totals(entries))
        long_series = running_totals.filter(
            F.col("position") == window_size + 1
        ).select(*_SERIES_KEYS)
        candidates = _find_subset_matches(
            _enumerate_subset_sums(running_totals, window_size, max_span_seconds),
            max_span_seconds,
            tolerance_cents,
        )
        if not long_series.filter(F.col("kind") != ORDERS.kind).isEmpty():
            candidates = union_by_name(
                candidates,
                _find_payment_run_matches(
                    running_totals,
                    long_series,
                    window_size,
                    max_span_seconds,
                    tolerance_cents,
                ),
            )
        candidates = checkpoint(candidates)
        best_candidates = candidates.groupBy(*_MEMBER_KEYS).agg(
            F.min("claim").alias("claim")
        )
        accepted = checkpoint(
            best_candidates.groupBy("claim")
            .agg(F.collect_list(F.struct(*_MEMBER_KEYS)).alias("members"))
            .filter(F.size("members") == F.col("claim.size"))
            .select(F.inline("members"), "claim.settlement_id")
        )
        settlements.append(accepted)
        # Removing matched entries can make the remaining ones consecutive, creating new runs.
        long_series_candidates = candidates.join(
            long_series, "customer_id", "left_semi"
        )
        rejected = candidates.join(accepted, _MEMBER_KEYS, "left_anti")
        retry_customers = (
            union_by_name(rejected, long_series_candidates)
            .select("customer_id")
            .distinct()
        )
        if retry_customers.isEmpty():
            return union_by_name(*settlements)
        entries = entries.join(accepted, _MEMBER_KEYS, "left_anti")
        entries = checkpoint(
            lookup_join(entries, retry_customers, "customer_id", "left_semi")
        )


def _with_running_totals(entries: DataFrame) -> DataFrame:
    """Compute each entry's ``position`` and ``running`` total in every ``series`` it belongs to.

    Each customer has one series of orders, one of all payments, and one of payments per order id.
    """
    order_id_series = F.when(
        F.col("kind") != ORDERS.kind, F.concat(F.lit("#"), F.col("order_id"))
    )
    series_entries = entries.select(
        *_SIDE_KEYS,
        "record_id",
        "event_time",
        to_units(F.col("amount")).alias("units"),
        F.explode(
            F.array_compact(F.array(F.lit(_ALL_ENTRIES_SERIES), order_id_series))
        ).alias("series"),
    ).dropna(subset="units")
    scans = {
        "position": running_count(),
        "running": running_sum(F.col("units").cast("decimal(20, 0)")),
    }
    return scan_groups(series_entries, _SERIES_KEYS, ["event_time", "record_id"], scans)


def _enumerate_subset_sums(
    running_totals: DataFrame, window_size: int, max_span_seconds: int
) -> DataFrame:
    """Return the ``members`` and ``total`` of each sliding-window subset and longer run of orders."""
    position = F.col("position")
    member = F.struct("position", "event_time", *_MEMBER_KEYS, "units")
    entries = running_totals.filter(F.col("series") == _ALL_ENTRIES_SERIES)
    bitmasks_with_last_entry = F.sequence(
        F.lit(1), F.pow(2, F.size("recent")).cast("int") - 1, F.lit(2)
    )
    subsets = (
        entries.withColumn(
            "ends_at", F.explode(F.sequence(position, position + window_size - 1))
        )
        .groupBy(*_SIDE_KEYS, "ends_at")
        .agg(F.sort_array(F.collect_list(member), asc=False).alias("recent"))
        .filter(F.col("recent")[0]["position"] == F.col("ends_at"))
        .withColumn("choice", F.explode(bitmasks_with_last_entry))
        .withColumn(
            "members",
            F.filter("recent", lambda _, index: F.getbit("choice", index) == 1),
        )
    )
    lookback_window = (
        Window.partitionBy(*_SIDE_KEYS)
        .orderBy(period_number("event_time", 1))
        .rangeBetween(-max_span_seconds, 0)
    )
    order_runs = (
        entries.filter(F.col("kind") == ORDERS.kind)
        .withColumn(
            "recent",
            F.sort_array(F.collect_list(member).over(lookback_window), asc=False),
        )
        .withColumn(
            "recent", F.filter("recent", lambda other: other["position"] <= position)
        )
        .filter(F.size("recent") > window_size)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(window_size + 1), F.size("recent")))
        )
        .select(*_SIDE_KEYS, F.slice("recent", 1, F.col("length")).alias("members"))
    )
    total = F.aggregate("members.units", F.lit(0).cast("long"), F.try_add)
    return (
        union_by_name(subsets.select(*_SIDE_KEYS, "members"), order_runs)
        .select(
            *_SIDE_KEYS,
            "members",
            total.alias("total"),
            F.array_min("members.event_time").alias("begins"),
            F.array_max("members.event_time").alias("ends"),
        )
        .filter(
            F.col("total").isNotNull()
            & (F.col("ends") - F.col("begins") <= interval_seconds(max_span_seconds))
        )
    )


def _find_subset_matches(
    subset_sums: DataFrame, max_span_seconds: int, tolerance_cents: int
) -> DataFrame:
    """Pair each payment sum with the latest preceding equal order sum, returning a row per member.

    An as-of join on customer and total avoids enumerating every pair of equal sums. Each payment
    sum is exploded into one row per total within the tolerance.
    """
    is_order = F.col("kind") == ORDERS.kind
    tolerance = F.when(is_order, 0).otherwise(tolerance_cents)
    timeline = subset_sums.withColumn(
        "gap", F.explode(F.sequence(-tolerance, tolerance))
    ).withColumns(
        {
            "total": F.try_add("total", F.col("gap") * to_units(F.lit(CENT))),
            "pays": ~is_order,
            "brevity": -F.size("members"),
            "lot": F.xxhash64("members.record_id"),
        }
    )
    scans = {"owed": latest(F.when(is_order, F.struct("begins", "members")))}
    matched = scan_groups(
        timeline, ["customer_id", "total"], ["ends", "pays", "brevity", "lot"], scans
    )
    first_order_time = F.col("owed.begins")
    members = F.concat("members", "owed.members")
    candidate = F.struct(
        F.abs("gap").alias("cents_off"),
        F.size(members).alias("size"),
        "lot",
        "gap",
        F.col("members")[0]["record_id"].alias("settlement_id"),
    )
    is_within_span = (first_order_time <= F.col("begins")) & (
        F.col("ends") - first_order_time <= interval_seconds(max_span_seconds)
    )
    return (
        matched.filter(F.col("pays") & is_within_span)
        .select("customer_id", candidate.alias("claim"), F.inline(members))
        .select("customer_id", "claim", *_MEMBER_KEYS)
    )


def _find_payment_run_matches(
    running_totals: DataFrame,
    long_series: DataFrame,
    window_size: int,
    max_span_seconds: int,
    tolerance_cents: int,
) -> DataFrame:
    """Pair each order sum with the best matching run of more than ``window_size`` payments.

    The order sum and the first payment determine the running total at which the run must end, so
    an equi-join finds the last payment regardless of run length.
    """
    long_payment_series = long_series.filter(F.col("kind") != ORDERS.kind)
    payments = running_totals.join(long_payment_series, _SERIES_KEYS, "left_semi")
    orders = running_totals.filter(F.col("kind") == ORDERS.kind).join(
        long_payment_series, "customer_id", "left_semi"
    )
    order_sums = _enumerate_subset_sums(orders, window_size, max_span_seconds).drop(
        "kind"
    )
    run_starts = payments.selectExpr(
        *_SERIES_KEYS,
        "position as first",
        "event_time as first_time",
        "running - units as before",
    )
    run_ends = payments.selectExpr(
        *_SERIES_KEYS,
        "running",
        "position as last",
        "event_time as last_time",
        "record_id as last_id",
    )
    first_order_time = F.col("begins")
    gap = F.col("gap")
    length = F.col("last") - F.col("first") + 1
    rank_cols = (F.abs(gap).alias("cents_off"), length.alias("length"), "last_time")
    runs = (
        run_starts.join(order_sums, "customer_id")
        .filter(
            (F.col("first_time") - first_order_time).between(
                interval_seconds(0), interval_seconds(max_span_seconds)
            )
        )
        .withColumn(
            "gap",
            F.explode(F.sequence(F.lit(-tolerance_cents), F.lit(tolerance_cents))),
        )
        .withColumn(
            "running", F.col("before") + F.col("total") - gap * to_units(F.lit(CENT))
        )
        .join(run_ends, [*_SERIES_KEYS, "running"])
        .filter((length > window_size) & (F.col("ends") <= F.col("last_time")))
        .filter(
            F.col("last_time") - first_order_time <= interval_seconds(max_span_seconds)
        )
        .groupBy(*_SIDE_KEYS, "members")
        .agg(
            F.min(
                F.struct(*rank_cols, "series", "first", "last", "last_id", "gap")
            ).alias("best")
        )
        .select(*_SIDE_KEYS, "members", "best.*")
    )
    candidate = F.struct(
        "cents_off",
        (F.col("length") + F.size("members")).cast("int").alias("size"),
        F.xxhash64("members.record_id", "series", "first").alias("lot"),
        "gap",
        F.col("last_id").alias("settlement_id"),
    )
    runs = checkpoint(runs.withColumn("claim", candidate))
    run_positions = runs.withColumn("position", F.explode(F.sequence("first", "last")))
    sides = (
        runs.select("customer_id", "claim", F.inline("members")),
        run_positions.join(running_totals, [*_SERIES_KEYS, "position"]),
    )
    return union_by_name(
        *(side.select("customer_id", "claim", *_MEMBER_KEYS) for side in sides)
    )

"""Streaming jobs over orders, whose payments and refunds may arrive before or after the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, PAYMENTS, REFUNDS
from tallyhouse.functions.clock import HOUR, day_of, interval_seconds, period_number
from tallyhouse.functions.money import AMOUNT_TYPE, money_sum
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import is_failure, is_success, union_by_name
from tallyhouse.operators.fences import compute_amount_fences, fence_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.summaries import SUMMARY_SCHEMA
from tallyhouse.operators.totals import (
    TOTALS_SCHEMA,
    rollup_measures,
    payment_measures,
    refund_measures,
)
from tallyhouse.options import ALL_RULES_OPTIONS, RunOptions
from tallyhouse.storage.scratch import held
from tallyhouse.storage.tables import (
    AppendOnlyTable,
    KeyedTable,
    AggregateTable,
    any_of,
    covering_ranges,
)
from tallyhouse.streaming.arrivals import LandingZone
from tallyhouse.streaming.jobs import FeedJob

PAYMENT_TIMEOUT = HOUR

_TRANSACTION_FLAGS = (
    rules.PAYMENT_MISMATCH,
    rules.OVER_REFUND,
    rules.LATE_REFUND,
    rules.MULTIGATEWAY,
)
_STATE_SCHEMA = (
    f"order_id BIGINT, order_rows BIGINT, priced_rows BIGINT, smallest {AMOUNT_TYPE}, largest {AMOUNT_TYPE}, "
    f"order_datetime TIMESTAMP_NTZ, {TOTALS_SCHEMA}, "
) + ", ".join(f"{flag} BOOLEAN" for flag in _TRANSACTION_FLAGS)
_POSTING_SCHEMA = "order_id BIGINT, date DATE, order_rows BIGINT, paid DECIMAL(38,4), refunded DECIMAL(38,4)"
_ATTEMPT_SCHEMA = (
    "order_id BIGINT, hour BIGINT, payment_id BIGINT, "
    "payment_datetime TIMESTAMP_NTZ, payment_status STRING"
)
_ALERT_SCHEMA = (
    "order_id BIGINT, order_datetime TIMESTAMP_NTZ, hour BIGINT, failed_attempts BIGINT"
)


class OrderScreening(FeedJob):
    """Flag orders on arrival, using the rules that do not depend on payments.

    Quartiles are not known in advance, so call ``save_fences`` with historical orders first.
    """

    feeds = (ORDERS,)

    def __init__(
        self, landing: LandingZone, folder: str, options: RunOptions = ALL_RULES_OPTIONS
    ) -> None:
        super().__init__(landing, folder)
        self._options = options

    def save_fences(self, historical_orders: DataFrame) -> None:
        """Compute and save outlier fences from cleaned orders. Call once per job folder."""
        fences = compute_amount_fences(
            historical_orders, self._options.thresholds.fence_width
        )
        fences.select("fences.*").write.parquet(f"{self.folder}/fences")

    def result(self) -> DataFrame:
        return self._all_rows()

    def _arriving(self) -> DataFrame:
        fences = fence_literal(self.spark.read.parquet(f"{self.folder}/fences").first())
        rule_columns = rules.build_rule_columns(fences, self._options)
        flags = {
            rules.OUTLIER_AMOUNT: rule_columns[rules.OUTLIER_AMOUNT],
            "nonpositive_amount": rules.nonpositive_amount(),
            rules.OFFHOURS: rule_columns[rules.OFFHOURS],
            rules.WEEKEND: rule_columns[rules.WEEKEND],
        }
        output_columns = ("order_id", "customer_id", "order_datetime", "order_amount")
        screened = self.landing.keyed(ORDERS, *output_columns).withColumns(flags)
        return screened.filter(rules.any_flag(list(flags)))


class OrderState(FeedJob):
    """Maintain totals and transaction flags per order id, upserting changes after each batch.

    State has a fixed size however many order rows share an id. The minimum and maximum amounts,
    the presence of a null amount and the earliest timestamp determine whether any row breaks a rule.
    """

    def __init__(self, landing: LandingZone, folder: str) -> None:
        super().__init__(landing, folder)
        self._orders = KeyedTable(
            self.spark, f"{folder}/orders", _STATE_SCHEMA, ["order_id"]
        )

    def result(self) -> DataFrame:
        gateway_count = F.coalesce(F.array_size("gateways_used"), F.lit(0)).alias(
            "gateway_count"
        )
        totals = (
            "order_rows",
            "success_sum",
            "refund_sum",
            gateway_count,
            "first_refund_time",
        )
        return self._orders.read().select("order_id", *totals, *_TRANSACTION_FLAGS)

    def _arriving(self) -> DataFrame:
        return _union_feed_streams(self.landing)

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        batch_totals = batch_df.groupBy("order_id").agg(
            F.count_if(F.col("kind") == ORDERS.kind).alias("order_rows"),
            F.count("order_amount").alias("priced_rows"),
            F.min("order_amount").alias("smallest"),
            F.max("order_amount").alias("largest"),
            F.min("order_datetime").alias("order_datetime"),
            *payment_measures(),
            *refund_measures(),
        )
        state = (
            union_by_name(
                self._orders.lookup(batch_totals.select("order_id")), batch_totals
            )
            .groupBy("order_id")
            .agg(
                *(F.sum(name).alias(name) for name in ("order_rows", "priced_rows")),
                *(F.min(name).alias(name) for name in ("smallest", "order_datetime")),
                F.max("largest").alias("largest"),
                *rollup_measures(),
            )
        )
        mismatch = (
            (F.col("priced_rows") < F.col("order_rows"))
            | rules.payment_mismatch(amount="smallest")
            | rules.payment_mismatch(amount="largest")
        )
        checks = (
            mismatch,
            rules.over_refund("smallest"),
            rules.late_refund(),
            rules.multigateway(),
        )
        has_order = F.col("order_rows") > 0
        flags = {
            flag: has_order & check for flag, check in zip(_TRANSACTION_FLAGS, checks)
        }
        self._orders.upsert(batch_id, state.withColumns(flags))


class DailySummary(FeedJob):
    """Update the daily summary incrementally by appending each batch's deltas.

    A new order row adds all payments and refunds for its order id to its date. New payments and
    refunds are added to the dates of existing order rows. Amounts that arrive before their order
    stay in the postings table and are counted once it arrives.
    """

    def __init__(self, landing: LandingZone, folder: str) -> None:
        super().__init__(landing, folder)
        self._postings = AggregateTable(
            self.spark, f"{folder}/postings", _POSTING_SCHEMA, ["order_id", "date"]
        )
        self._days = AggregateTable(
            self.spark, f"{folder}/days", SUMMARY_SCHEMA, ["date"]
        )

    def result(self) -> DataFrame:
        return self._days.summed(self._days.read()).orderBy("date")

    def _arriving(self) -> DataFrame:
        return _union_feed_streams(self.landing)

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        incoming = batch_df.groupBy(
            "order_id", day_of("order_datetime").alias("date")
        ).agg(
            F.count("order_datetime").alias("order_rows"),
            money_sum("paid_amount", is_success()).alias("paid"),
            money_sum("refund_amount").alias("refunded"),
        )
        # Both sets of postings are reused several times and are limited to this batch's orders.
        with held(incoming):
            self._postings.append(batch_id, incoming)
            order_ids = incoming.select("order_id").distinct()
            with held(self._postings.lookup(order_ids, before=batch_id)) as existing:
                self._days.append(
                    batch_id, self._days.summed(self._additions(incoming, existing))
                )

    def _additions(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        postings = union_by_name(incoming.withColumn("is_new", F.lit(True)), existing)
        is_new = F.col("is_new")
        row_count = F.col("order_rows")
        measures = ("paid", "refunded")
        order_totals = postings.groupBy("order_id").agg(
            *(money_sum(measure).alias(f"all_{measure}") for measure in measures),
            *(
                money_sum(measure, is_new).alias(f"new_{measure}")
                for measure in measures
            ),
        )
        paid, refunded = (
            row_count
            * F.when(is_new, F.col(f"all_{measure}")).otherwise(F.col(f"new_{measure}"))
            for measure in measures
        )
        return lookup_join(
            postings.filter(row_count > 0), order_totals, "order_id"
        ).select(
            "date",
            F.when(is_new, row_count).otherwise(0).alias("orders_placed"),
            paid.alias("payments_success_sum"),
            refunded.alias("refunds_sum"),
            (paid - refunded).alias("net_revenue"),
        )


class UnpaidOrders(FeedJob):
    """Maintain an alert for each order id and timestamp with no successful payment within an hour.

    Alerts depend only on event time, so an on-time payment that arrives late retracts its alert.
    Attempts are stored because a stream-stream join cannot retract rows. Each batch reads only
    the attempts for its own orders, in the hours around its event times.
    """

    feeds = (ORDERS, PAYMENTS)

    def __init__(self, landing: LandingZone, folder: str) -> None:
        super().__init__(landing, folder)
        self._attempts = AppendOnlyTable(
            self.spark, f"{folder}/attempts", _ATTEMPT_SCHEMA, ["order_id", "hour"]
        )
        self._alerts = KeyedTable(
            self.spark,
            f"{folder}/alerts",
            _ALERT_SCHEMA,
            ["order_id", "order_datetime"],
        )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("hour")

    def _arriving(self) -> DataFrame:
        attempt_columns = (
            "order_id",
            "payment_id",
            "payment_datetime",
            "payment_status",
        )
        events = union_by_name(
            self.landing.keyed(ORDERS, "order_id", "order_datetime"),
            self.landing.keyed(PAYMENTS, *attempt_columns).filter(
                is_success() | is_failure()
            ),
        )
        hour = period_number(
            F.coalesce("order_datetime", "payment_datetime"), PAYMENT_TIMEOUT
        )
        return events.withColumn("hour", hour)

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self._attempts.append(batch_id, batch_df.dropna(subset="payment_datetime"))
        order_ids = batch_df.select("order_id").distinct()
        hour_ranges = covering_ranges(batch_df.select("hour"))

        def build_hour_filter(hours_after: int) -> Column:
            return any_of(
                F.col("hour").between(low - 1, high + hours_after)
                for low, high in hour_ranges
            )

        open_alerts = self._alerts.lookup(order_ids, where=build_hour_filter(0))
        candidates = (
            union_by_name(batch_df, open_alerts)
            .select(*self._alerts.key, "hour")
            .dropna()
            .distinct()
        )
        attempts = self._attempts.lookup(order_ids).filter(build_hour_filter(1))
        self._alerts.replace(
            batch_id, open_alerts, _find_overdue_orders(candidates, attempts)
        )


def _find_overdue_orders(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each ``(order_id, order_datetime)`` not paid on time, with its failed attempt count.

    Adding the ``hour`` bucket to the join key spreads a skewed order id across tasks and limits
    each payment to matching orders from two hourly buckets.
    """
    hour = F.col("hour")
    order_buckets = orders.withColumn("hour", F.explode(F.array(hour, hour + 1)))
    payment_delay = F.col("payment_datetime") - F.col("order_datetime")
    on_time_attempts = lookup_join(
        attempts, order_buckets, ["order_id", "hour"]
    ).filter(
        payment_delay.between(interval_seconds(0), interval_seconds(PAYMENT_TIMEOUT))
    )
    outcomes = (
        union_by_name(orders, on_time_attempts)
        .groupBy("order_id", "order_datetime")
        .agg(
            F.min(hour).alias("hour"),
            F.count_if(is_success()).alias("successes"),
            F.count_distinct(F.when(is_failure(), F.col("payment_id"))).alias(
                "failed_attempts"
            ),
        )
    )
    return outcomes.filter(F.col("successes") == 0).drop("successes")


def _union_feed_streams(landing: LandingZone) -> DataFrame:
    """Union the order, payment and refund streams, selecting only the required columns."""
    payment_columns = ("payment_datetime", "paid_amount", "payment_status", "gateway")
    return union_by_name(
        landing.keyed(ORDERS, "kind", "order_id", "order_datetime", "order_amount"),
        landing.keyed(PAYMENTS, "kind", "order_id", *payment_columns),
        landing.keyed(REFUNDS, "kind", "order_id", "refund_datetime", "refund_amount"),
    )

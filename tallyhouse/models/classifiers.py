"""Binary classifiers for review triage and refund propensity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS, REFUNDS
from tallyhouse.functions.clock import DAY, interval_seconds, in_period, moment
from tallyhouse.functions.text import normalize_label
from tallyhouse.models.features import build_order_histories, signed_log
from tallyhouse.operators import rules
from tallyhouse.operators.cleaning import union_by_name
from tallyhouse.operators.fences import global_fences_subquery
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scans import running_sum, scan_groups
from tallyhouse.options import ALL_RULES_OPTIONS
from tallyhouse.storage.files import SharedPath
from tallyhouse.storage.scratch import checkpoint

REFUND_HORIZON = 30 * DAY
_CHANNEL_SLOTS = 32
# Prior used to smooth each customer's refund rate, and its weight as a pseudo-count of orders.
_USUAL_REFUND_RATE, _PRIOR_ORDERS = 0.1, 4


def fit_classifier(examples: DataFrame, model_dir: str) -> None:
    """Train and save a model predicting ``label`` from ``inputs`` on the ``train`` split.

    The model is a lightly regularized logistic regression. If either class is missing from the
    training data, only the base rate is saved. ``model_dir`` must not already exist.
    """
    train_df = examples.filter(F.col("split") == "train").select(
        F.col("label").cast("double"), array_to_vector("inputs").alias("features")
    )
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate is None:
        base_rate = 0.5
    elif 0 < base_rate < 1:
        classifier = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(
            train_df
        )
        classifier.save(f"{model_dir}/classifier")
    SharedPath(examples.sparkSession, f"{model_dir}/base_rate").write_text(
        repr(base_rate)
    )


def apply_classifier(examples: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``inputs`` with ``score``, the saved model's positive-class probability."""
    base_rate = float(
        SharedPath(examples.sparkSession, f"{model_dir}/base_rate").read_text()
    )
    output_columns = [name for name in examples.columns if name != "inputs"]
    if not SharedPath(examples.sparkSession, f"{model_dir}/classifier").exists():
        return examples.select(*output_columns, F.lit(base_rate).alias("score"))
    classifier = LogisticRegressionModel.load(f"{model_dir}/classifier")
    scored = classifier.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return scored.select(
        *output_columns, vector_to_array("probability")[1].alias("score")
    )


def build_triage_examples(
    books: Books, reviews: DataFrame, train_before: date
) -> DataFrame:
    """Build features for each order, labelled by its latest ``confirmed`` or ``cleared`` review."""
    resolved_reviews = reviews.filter(F.col("verdict").isin("confirmed", "cleared"))
    latest_reviews = resolved_reviews.groupBy("order_id").agg(
        F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("review")
    )
    split = (
        F.when(F.col("review").isNull(), "unreviewed")
        .when(F.col("review.reviewed_at") < moment(train_before), "train")
        .otherwise("test")
    )
    features = _assemble_features(
        *map(F.col, rules.FLAGS),
        F.least("failed_attempts", F.lit(4)),
        F.col("order_amount").isNull(),
        signed_log(F.col("order_amount")),
        signed_log(F.abs(F.col("success_sum") - F.col("order_amount"))),
        F.col("refund_sum") > F.col("success_sum"),
    )
    rule_results = rules.apply_rules(
        build_order_histories(books),
        global_fences_subquery(books.orders),
        ALL_RULES_OPTIONS,
    )
    return rule_results.join(latest_reviews, "order_id", "left").select(
        "order_id",
        split.alias("split"),
        (F.col("review.verdict") == "confirmed").alias("label"),
        features,
    )


def build_refund_examples(
    books: Books, train_before: date, test_period: tuple[date, date]
) -> DataFrame:
    """Build features for each dated current order and label whether it was refunded in 30 days.

    To avoid leakage, features use only what was known at order time: the order's own values and
    the refund rate of the customer's strictly earlier orders.
    """
    order_time = F.col("order_datetime")
    split = (
        F.when(order_time < moment(train_before), "train")
        .when(in_period("order_datetime", *test_period), "test")
        .otherwise("other")
    )
    order_count, refund_count = (
        F.coalesce(name, F.lit(0)) for name in ("earlier_orders", "earlier_refunds")
    )
    refund_rate = (refund_count + _USUAL_REFUND_RATE * _PRIOR_ORDERS) / (
        order_count + _PRIOR_ORDERS
    )
    features = _assemble_features(
        F.log(refund_rate),
        F.col("order_amount").isNull(),
        signed_log(F.abs("order_amount")),
        F.hour(order_time) < 6,
        *(F.col("channel_slot") == bucket for bucket in range(_CHANNEL_SLOTS)),
    )
    # Channels are free text, so use feature hashing instead of a fixed vocabulary.
    bucket = F.pmod(F.xxhash64(normalize_label("channel")), F.lit(_CHANNEL_SLOTS))
    examples = _with_customer_history(_with_refund_time(books)).withColumn(
        "channel_slot", bucket
    )
    label = F.col("refunded_at").isNotNull().alias("label")
    return examples.select("order_id", split.alias("split"), label, features)


def _with_refund_time(books: Books) -> DataFrame:
    orders = checkpoint(books.current(ORDERS).dropna(subset="order_datetime"))
    refunds = lookup_join(
        books.parsed(REFUNDS).select("order_id", "refund_datetime").distinct(),
        orders.select("order_id", "order_datetime"),
        "order_id",
        busy=books.busy(REFUNDS, "order_id"),
    )
    refund_delay = F.col("refund_datetime") - F.col("order_datetime")
    refunds_in_horizon = refunds.filter(
        refund_delay.between(interval_seconds(0), interval_seconds(REFUND_HORIZON))
    )
    first_refunds = refunds_in_horizon.groupBy("order_id").agg(
        F.min("refund_datetime").alias("refunded_at")
    )
    return orders.join(first_refunds, "order_id", "left")


def _with_customer_history(orders: DataFrame) -> DataFrame:
    events = orders.dropna(subset="customer_id").unpivot(
        "customer_id", ["order_datetime", "refunded_at"], "what", "time"
    )
    is_refund = F.col("what") == "refunded_at"
    event_counts = (
        events.dropna(subset="time")
        .groupBy("customer_id", F.col("time").alias("order_datetime"))
        .agg(
            F.count_if(~is_refund).alias("orders"),
            F.count_if(is_refund).alias("refunds"),
        )
    )
    # Order rows have null counts and sort first, so their running sums exclude same-minute events.
    return scan_groups(
        union_by_name(orders, event_counts),
        ["customer_id"],
        ["order_datetime", "orders", "order_id"],
        {
            "earlier_orders": running_sum(F.col("orders")),
            "earlier_refunds": running_sum(F.col("refunds")),
        },
    ).dropna(subset="order_id")


def _assemble_features(*columns: Column) -> Column:
    numeric_columns = (
        F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns
    )
    return F.array(*numeric_columns).alias("inputs")

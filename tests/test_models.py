"""Evaluate models on held-out data and check for data leakage."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyhouse import Books
from tallyhouse.models import classifiers, forecast, outliers, queries, segments
from tallyhouse.sources.tables import read_table
from tests.shops import timestamp_str, make_feeds, order, payment, refund, write_dataset
from tests.support import sample_folder, run_reference_sql

OCTOBER = date(2025, 10, 1)


def roc_auc(scored_pdf, label_col):
    """Return the probability that a random positive outscores a random negative (ties count 0.5)."""
    y_true = scored_pdf[label_col].astype(bool)
    positives = y_true.sum()
    negatives = (~y_true).sum()
    u_statistic = (
        scored_pdf.score.rank()[y_true].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * negatives)


def test_triage_meets_auc_threshold_on_test_split(spark, medium_shop):
    scored_pdf = queries.review_triage_model(spark, medium_shop).toPandas()
    expected_ids = (
        run_reference_sql("clean_orders", medium_shop)["order_id"].unique().to_pylist()
    )
    assert sorted(scored_pdf.order_id) == sorted(expected_ids)
    assert scored_pdf.score.between(0, 1).all()
    assert roc_auc(scored_pdf[scored_pdf.split == "test"], "label") >= 0.72


def test_triage_does_not_train_on_held_out_reviews(spark, small_shop, tmp_path):
    feeds = Books.in_folder(spark, small_shop)
    reviews_df = read_table(spark, small_shop, "order_reviews")
    is_held_out = F.col("reviewed_at").cast("date") >= OCTOBER
    flipped_df = reviews_df.where(is_held_out).replace(
        {"confirmed": "cleared", "cleared": "confirmed"}
    )

    def fit_and_score(model_name, labels_df):
        examples_df = classifiers.build_triage_examples(
            feeds, labels_df, OCTOBER
        ).checkpoint()
        classifiers.fit_classifier(examples_df, f"{tmp_path}/{model_name}")
        scored_df = classifiers.apply_classifier(
            examples_df, f"{tmp_path}/{model_name}"
        )
        return dict(scored_df.select("order_id", "score").collect())

    expected = fit_and_score("true", reviews_df)
    assert fit_and_score(
        "swapped", reviews_df.where(~is_held_out).union(flipped_df)
    ) == pytest.approx(expected)


def test_triage_label_uses_latest_conclusive_review(spark):
    before_cutoff = datetime(2025, 9, 30, 23, 59)
    at_cutoff = datetime(2025, 10, 1)
    reviews_df = spark.createDataFrame(
        [
            *((1, 1, "confirmed", before_cutoff), (2, 1, "unsure", at_cutoff)),
            *(
                (3, 2, "confirmed", at_cutoff),
                (4, 2, "cleared", at_cutoff),
                (5, 2, "confirmed", before_cutoff),
            ),
            *((6, 3, None, before_cutoff), (7, 99, "cleared", before_cutoff)),
        ],
        "review_id LONG, order_id LONG, verdict STRING, reviewed_at TIMESTAMP_NTZ",
    )
    feeds = make_feeds(spark, [order(1), order(2), order(2, "5"), order(3, None, None)])
    examples_df = classifiers.build_triage_examples(feeds, reviews_df, OCTOBER).drop(
        "inputs"
    )
    assert sorted(examples_df.collect()) == [
        (1, "train", True),
        (2, "test", False),
        (3, "unreviewed", None),
    ]


@pytest.mark.parametrize(("split", "score"), [("train", 1.0), ("test", 0.5)])
def test_classifier_falls_back_to_base_rate_when_class_is_missing(
    spark, tmp_path, split, score
):
    examples_df = spark.createDataFrame(
        [(split, True, [1.0])], ["split", "label", "inputs"]
    )
    classifiers.fit_classifier(examples_df, str(tmp_path))
    assert (
        classifiers.apply_classifier(examples_df, str(tmp_path)).first().score == score
    )


def test_refund_propensity_meets_auc_threshold_on_test_split(spark, medium_shop):
    scored_pdf = queries.refund_propensity_model(spark, medium_shop).toPandas()
    current_orders = run_reference_sql("upsert_current_orders", medium_shop)
    assert len(scored_pdf) == len(current_orders["order_datetime"].drop_null())
    assert scored_pdf.score.between(0, 1).all()
    assert roc_auc(scored_pdf[scored_pdf.split == "test"], "refunded") >= 0.58


def test_refund_features_are_point_in_time_correct(spark, as_on_a_cluster):
    orders = [
        order(1),
        order(2, time=timestamp_str(days=30)),
        order(3, time=timestamp_str(1, days=30)),
    ]
    orders += [
        order(4, customer=None),
        order(5, time=timestamp_str(days=130), customer=2),
    ]
    orders += [order(6, time=None)]
    refunds = [
        refund(1, 1, time=timestamp_str(days=30)),
        refund(2, 3, time=timestamp_str(2, days=60)),
    ]
    refunds += [
        refund(3, 4, time=timestamp_str(-1)),
        refund(4, 5, time=timestamp_str(days=130)),
    ]

    def build_examples(refund_rows):
        feeds = make_feeds(spark, orders, refunds=refund_rows)
        examples_df = classifiers.build_refund_examples(
            feeds, date(2025, 7, 1), (OCTOBER, date(2025, 12, 1))
        )
        return sorted(examples_df.collect())

    with_refunds = build_examples(refunds)
    without_refunds = build_examples([])
    assert [row[:3] for row in with_refunds] == [
        (1, "train", True),
        (2, "other", False),
        (3, "other", False),
        (4, "train", False),
        (5, "test", True),
    ]
    assert [
        a.order_id
        for a, b in zip(with_refunds, without_refunds)
        if a.inputs != b.inputs
    ] == [3]


def test_outlier_scores_are_squared_mahalanobis_distances(
    spark, awkward_shop, tmp_path
):
    orders_pdf = (
        run_reference_sql("upsert_current_orders", awkward_shop)
        .to_pandas()
        .set_index("order_id")
    )
    view_pdf = (
        run_reference_sql("order_view", awkward_shop)
        .to_pandas()
        .groupby("order_id")
        .first()
    )
    payments_pdf = run_reference_sql("clean_payments", awkward_shop).to_pandas()
    amount = orders_pdf.order_amount.dropna()
    view_pdf = view_pdf.loc[amount.index]
    failed_counts = (
        payments_pdf[payments_pdf.payment_status == "FAILED"].groupby("order_id").size()
    )
    features = [
        amount,
        view_pdf.success_sum - amount,
        view_pdf.refund_sum,
        failed_counts.reindex(amount.index),
    ]
    values = np.nan_to_num(np.column_stack(features).astype(float))
    points = np.sign(values) * np.log1p(np.abs(values))
    centred = points - points.mean(axis=0)
    precision = np.linalg.inv(np.cov(points.T, bias=True) + 1e-6 * np.eye(4))
    expected = (centred @ precision * centred).sum(axis=1)

    scored = queries.multivariate_outlier_scores(
        spark, awkward_shop, f"{tmp_path}/model"
    )
    scored = scored.toPandas().set_index("order_id")
    assert len(scored) == len(amount)
    np.testing.assert_allclose(scored.score[amount.index], expected, rtol=1e-9)
    assert list(scored.unusual[amount.index]) == list(expected > 18.47)

    unseen_df = outliers.build_order_features(make_feeds(spark, [order(1, "-9e13")]))
    assert (
        outliers.score_outliers(unseen_df, spark.read.parquet(f"{tmp_path}/model"))
        .first()
        .unusual
    )


def test_single_order_has_zero_outlier_score_and_one_segment(spark, tmp_path):
    data_dir = write_dataset(tmp_path, [order(1)])
    assert queries.multivariate_outlier_scores(spark, data_dir).collect() == [
        (1, 0, False)
    ]
    assert queries.customer_segments(spark, data_dir).collect() == [(1, 1, 100, 0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_saved_model(spark, tmp_path, scale):
    segments_df = queries.customer_segments(
        spark, sample_folder(scale), f"{tmp_path}/model"
    )
    segments_pdf = segments_df.toPandas()
    features = [
        np.log(segments_pdf.order_count),
        np.log1p(segments_pdf.mean_amount),
        segments_pdf.refunded_share,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = pd.DataFrame(points).groupby(segments_pdf.segment).mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.6 * (points**2).sum()
    )

    saved_model = PipelineModel.load(f"{tmp_path}/model")
    reassigned_df = segments.assign_segments(segments_df.drop("segment"), saved_model)
    assert sorted(reassigned_df.collect()) == sorted(segments_df.collect())


def test_customer_features_use_current_orders_with_positive_amounts(spark):
    updated_at = datetime(2025, 8, 1)
    orders = [
        order(1, "99"),
        order(1, "10", exported=updated_at),
        order(2, "20"),
        order(3, "0"),
    ]
    feeds = make_feeds(
        spark, [*orders, order(4, customer=None)], [], [refund(1, 2), refund(2, 2)]
    )
    assert segments.build_customer_features(feeds).collect() == [(1, 2, 15, 0.5)]


def test_forecast_beats_mean_baseline_without_leakage(spark, medium_shop):
    forecast_pdf = (
        queries.daily_order_forecast(spark, medium_shop).toPandas().set_index("date")
    )
    volume = (
        run_reference_sql("daily_summary", medium_shop)
        .to_pandas()
        .set_index("date")
        .orders_placed
    )
    period = date(2025, 1, 1), date(2025, 12, 1), date(2025, 12, 31)
    train_volume = volume[(volume.index >= period[0]) & (volume.index < period[1])]
    assert list(forecast_pdf.orders_placed) == list(
        volume.reindex(forecast_pdf.index, fill_value=0)
    )
    assert list(forecast_pdf.baseline) == pytest.approx([train_volume.sum() / 334] * 31)
    mae = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.orders_placed, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast <= 0.9 * mae.baseline

    train_df = Books.in_folder(spark, medium_shop).orders.where(
        F.month("order_datetime") < 12
    )
    train_only_forecast_pdf = (
        forecast.forecast_volume(train_df, *period).toPandas().set_index("date")
    )
    assert list(train_only_forecast_pdf.forecast[forecast_pdf.index]) == pytest.approx(
        list(forecast_pdf.forecast)
    )


def test_discovers_rare_combination_of_common_values(spark, tmp_path):
    """Small orders are paid immediately and large ones days later; two reverse the pattern."""
    rng = random.Random(6)
    profiles = {
        order_id: rng.choice([("20", 1), ("120", 3000)]) for order_id in range(600)
    }
    profiles |= {1000: ("20", 3000), 1001: ("120", 1)}
    orders = [order(order_id, amount) for order_id, (amount, _) in profiles.items()]
    payments = [
        payment(n, n, amount, timestamp_str(delay))
        for n, (amount, delay) in profiles.items()
    ]
    # A second row for order 1001 triggers an existing rule, so it is not a novel anomaly.
    data_dir = write_dataset(tmp_path, [*orders, order(1001, "121")], payments)
    (anomaly,) = queries.novel_anomaly_discovery(spark, data_dir).collect()
    assert anomaly.order_id == 1000
    assert (
        anomaly.pattern
        == "1440 <= minutes_to_payment < 10080 with 10 <= order_amount < 25"
    )

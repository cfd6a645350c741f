"""Fit, save and apply each model using the tables in a directory.

``model_dir`` must not already exist; it defaults to a scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.models import classifiers, forecast, novelty, outliers, segments
from tallyhouse.options import REPORT_YEAR
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import checkpoint, new_scratch_path, materialize


def review_triage_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each order's probability of a confirmed problem, training on pre-October reviews."""
    books = Books.in_folder(spark, data_dir)
    reviews = read_table(spark, data_dir, "order_reviews")
    examples = classifiers.build_triage_examples(
        books, reviews, date(REPORT_YEAR, 10, 1)
    )
    return _fit_and_score(examples, model_dir or new_scratch_path(spark, "triage"))


def refund_propensity_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each dated order's probability of a refund within 30 days.

    The model trains on orders before September. October and November are held out; the one-month
    gap lets every training label mature.
    """
    test_period = date(REPORT_YEAR, 10, 1), date(REPORT_YEAR, 12, 1)
    books = Books.in_folder(spark, data_dir)
    examples = classifiers.build_refund_examples(
        books, date(REPORT_YEAR, 9, 1), test_period
    )
    scored = _fit_and_score(
        examples, model_dir or new_scratch_path(spark, "propensity")
    )
    return scored.withColumnRenamed("label", "refunded")


def multivariate_outlier_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each order's outlier score from its amount, payment gap, refunds and failures."""
    features = checkpoint(
        outliers.build_order_features(Books.in_folder(spark, data_dir))
    )
    return outliers.score_outliers(
        features, _save_model(outliers.fit_gaussian(features), model_dir)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute customer features and assign each customer to one of four segments."""
    features = checkpoint(
        segments.build_customer_features(Books.in_folder(spark, data_dir))
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    model = segments.fit_segments(features)
    model.save(model_dir or new_scratch_path(spark, "segments"))
    return segments.assign_segments(features, model)


def daily_order_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast December's daily order volume from the preceding eleven months."""
    orders = Books.in_folder(spark, data_dir).orders
    return forecast.forecast_volume(
        orders, date(year, 1, 1), date(year, 12, 1), date(year, 12, 31)
    )


def novel_anomaly_discovery(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return anomalous orders that no rule flags, each with its rarest feature pattern."""
    features = checkpoint(novelty.bin_order_features(Books.in_folder(spark, data_dir)))
    scores = novelty.score_surprisal(
        features, _save_model(novelty.fit_tree(features), model_dir)
    )
    return novelty.find_unflagged_anomalies(scores)


def _fit_and_score(examples: DataFrame, model_dir: str) -> DataFrame:
    examples = checkpoint(examples)
    classifiers.fit_classifier(examples, model_dir)
    return classifiers.apply_classifier(examples, model_dir)


def _save_model(model: DataFrame, model_dir: str | None) -> DataFrame:
    return materialize(
        model, model_dir or new_scratch_path(model.sparkSession, "model")
    )

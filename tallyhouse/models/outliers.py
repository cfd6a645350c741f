"""Multivariate outlier detection on order amount, payment gap, refunds and failed attempts.

The model is one Gaussian, fitted by a single aggregation, and the score is the squared Mahalanobis
distance from its mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.models.features import build_order_histories, signed_log

FEATURE_COLUMNS = ("amount", "gap", "refunded", "failures")
# Chi-squared 0.999 quantile for four degrees of freedom; 0.1% of Gaussian samples exceed it.
OUTLIER_SCORE_THRESHOLD = 18.47
_RIDGE = 1e-6


def build_order_features(books: Books) -> DataFrame:
    """Compute log-scaled ``FEATURE_COLUMNS`` for each current order with a non-null amount."""
    amount = F.col("order_amount")
    values = (
        amount,
        F.col("success_sum") - amount,
        F.col("refund_sum"),
        F.col("failed_attempts"),
    )
    orders = build_order_histories(books).dropna(subset="order_amount")
    return orders.select(
        "order_id",
        *(signed_log(v).alias(name) for v, name in zip(values, FEATURE_COLUMNS)),
    )


def fit_gaussian(features: DataFrame) -> DataFrame:
    """Return one row with ``mean`` and ``covariance``, adding a ridge term for invertibility."""
    covariance_rows = (
        F.array(*(F.covar_pop(a, b) + _RIDGE * (a == b) for b in FEATURE_COLUMNS))
        for a in FEATURE_COLUMNS
    )
    return features.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
        F.array(*covariance_rows).alias("covariance"),
    )


def score_outliers(features: DataFrame, model: DataFrame) -> DataFrame:
    """Score orders against a fitted Gaussian using native column expressions."""
    mean, covariance = model.first()
    score = F.lit(None).cast("double")
    if None not in mean:
        centred = [
            F.col(name) - feature_mean
            for name, feature_mean in zip(FEATURE_COLUMNS, mean)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
        score = sum(
            sum(value * w for value, w in zip(centred, row)) ** 2 for row in whitening
        )
    scored = features.select("order_id", score.alias("score"))
    return scored.withColumn("unusual", F.col("score") > OUTLIER_SCORE_THRESHOLD)

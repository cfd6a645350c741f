"""Customer segmentation by order frequency, average order value and refund rate."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.feeds import ORDERS, REFUNDS


def build_customer_features(books: Books) -> DataFrame:
    """Compute each customer's order count, mean amount and refund rate.

    Only current orders with a positive amount are included.
    """
    orders = (
        books.current(ORDERS)
        .dropna(subset="customer_id")
        .filter(F.col("order_amount") > 0)
    )
    refunded_orders = (
        books.parsed(REFUNDS)
        .select("order_id", F.lit(True).alias("refunded"))
        .distinct()
    )
    return (
        orders.join(refunded_orders, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            (F.sum("order_amount") / F.count("*")).cast("double").alias("mean_amount"),
            (F.count("refunded") / F.count("*")).alias("refunded_share"),
        )
    )


def fit_segments(
    features: DataFrame, num_segments: int = 4, seed: int = 0
) -> PipelineModel:
    """Standardize the features and cluster them with k-means. ``features`` must not be empty."""
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=200,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(features))


def assign_segments(features: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, "segment"
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    feature_array = F.array(
        F.log("order_count"), F.log1p("mean_amount"), "refunded_share"
    )
    return features.withColumn("point", array_to_vector(feature_array))

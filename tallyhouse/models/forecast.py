"""Daily order volume forecasting. Volume far below the forecast suggests a missing export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.clock import build_date_spine
from tallyhouse.functions.money import ratio
from tallyhouse.operators.summaries import aggregate_by_order_date


def forecast_volume(
    orders: DataFrame, train_start: date, forecast_start: date, forecast_end: date
) -> DataFrame:
    """Forecast daily volume from ``forecast_start`` through ``forecast_end`` using earlier days.

    The forecast is the weekday's mean volume times a linear trend. Sales and outages would distort
    both, so days that differ by more than a factor of two from the expected volume for their week
    and weekday are excluded from training. ``baseline`` is the overall training mean, included as
    a benchmark, and ``orders_placed`` is the actual volume.
    """
    counts = aggregate_by_order_date(orders, F.count("*").alias("orders_placed"))
    daily_counts = build_date_spine(
        orders.sparkSession, train_start, forecast_end
    ).join(counts, "date", "left")

    # From here on there is one row per calendar day, so every window is small.
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("date"))
    week_window = Window.partitionBy(F.floor(F.col("day_no") / 7))
    is_training = F.col("date") < forecast_start
    observed, level, expected, inlier_volume = map(
        F.col, ("seen", "level", "expected", "usual")
    )
    deseasonalized = ratio(inlier_volume, F.col("rhythm"))
    slope = F.regr_slope(deseasonalized, "day_no").over(global_window)
    trend = F.regr_intercept(deseasonalized, "day_no").over(
        global_window
    ) + slope * F.col("day_no")
    fitted = (
        daily_counts.fillna(0, "orders_placed")
        .withColumn("seen", F.when(is_training, F.col("orders_placed")))
        .withColumn("baseline", F.avg(observed).over(global_window))
        .withColumn("level", F.median(observed).over(week_window))
        .withColumn(
            "expected", level * F.median(ratio(observed, level)).over(weekday_window)
        )
        .withColumn(
            "usual",
            F.when(observed.between(expected / 2 - 1, expected * 2 + 1), observed),
        )
        .withColumn("rhythm", F.avg(inlier_volume).over(weekday_window))
        .withColumn("forecast", F.coalesce(F.col("rhythm") * trend, "baseline"))
    )
    forecast = F.greatest("forecast", F.lit(0.0)).alias("forecast")
    return fitted.filter(~is_training).select(
        "date", "orders_placed", "baseline", forecast
    )

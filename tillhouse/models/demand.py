"""Daily order volume forecasting by channel."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.commercial_calendar import is_event_day
from tillhouse.functions.measures import channel_code
from tillhouse.models.training import feature_vector, fit_and_predict
from tillhouse.settings import DateRange, CommercialEvent, Settings
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.facts import sold_orders
from tillhouse.warehouse.star import Star


def forecast_orders(star: Star, first_forecast_day: date) -> DataFrame:
    """Forecast daily orders from `first_forecast_day` to the end of the period, training on earlier days.

    Returns day, channel, actual_orders and forecast_orders.

    The model is a Poisson regression, so effects are multiplicative. Each channel has its own day-of-week,
    trend, holiday and commercial event effects; monthly seasonality is shared across channels.
    """
    settings = star.settings
    order_counts = (
        sold_orders(star, "date_key", "channel_key")
        .groupBy("date_key", "channel_key")
        .count()
    )
    date_channel_grid = star.read("dim_date", "date_key", "calendar_date").select(
        "date_key",
        F.col("calendar_date").alias("day"),
        F.explode(F.lit(list(settings.channels_by_key))).alias("channel_key"),
    )
    daily_orders = date_channel_grid.join(
        order_counts, ["date_key", "channel_key"], "left"
    ).select(
        "day",
        channel_code(settings).alias("channel"),
        F.expr("coalesce(count, 0) AS actual_orders"),
        feature_vector(_feature_columns(settings, first_forecast_day)).alias(
            "features"
        ),
    )
    daily_orders = materialize(daily_orders, "daily-orders")

    is_training_day = f"day < DATE '{first_forecast_day}'"
    train_df = daily_orders.filter(is_training_day).withColumn(
        "label", F.col("actual_orders").cast("double")
    )
    estimator = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-2)
    return fit_and_predict(
        estimator,
        train_df,
        daily_orders.filter(f"NOT {is_training_day}"),
        "forecast_orders",
    ).drop("features")


def _feature_columns(settings: Settings, trend_origin: date) -> list[Column]:
    day = F.col("day")
    holidays = CommercialEvent(
        "holiday", tuple(DateRange(holiday, holiday) for holiday in settings.holidays)
    )
    base_features = [F.expr(f"weekday(day) = {weekday}") for weekday in range(7)]
    base_features += [
        is_event_day(day, [event]) for event in (holidays, *settings.events)
    ]
    base_features.append(F.expr(f"datediff(day, DATE '{trend_origin}') / 365"))
    channel_interactions = [
        F.when(F.col("channel_key") == key, feature.cast("double")).otherwise(0.0)
        for key in settings.channels_by_key
        for feature in base_features
    ]
    return channel_interactions + [
        F.expr(f"month(day) = {month}") for month in range(1, 13)
    ]

"""Model backtests on a source directory: each trains on historical data and returns predictions with actuals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import comments, demand, dormancy, transit
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.star import Star


def _start_of_last_months(settings: Settings, months: int) -> date:
    year, month = divmod(
        12 * settings.last_day.year + settings.last_day.month - months, 12
    )
    return date(year, month + 1, 1)


def sales_forecast_daily(
    spark: SparkSession, source_dir: str, months: int = 1, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily orders per channel for the last `months` months of the period."""
    return demand.forecast_orders(
        Star.derived(spark, source_dir, settings),
        _start_of_last_months(settings, months),
    )


def customer_dormancy_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each buyer's dormancy risk as of the latest time whose outcome is known at the cutoff."""
    horizon = timedelta(days=settings.lapsed_after_days)
    return dormancy.predict_dormancy_risk(
        Extract.open(spark, source_dir, settings), settings.cutoff - horizon, horizon
    )


def delivery_time_model(
    spark: SparkSession, source_dir: str, months: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict transit hours for shipments dispatched in the last `months` months of the period."""
    extract = Extract.open(spark, source_dir, settings)
    return transit.predict_transit_hours(
        extract, _start_of_last_months(settings, months)
    )


def detractor_comment_model(
    spark: SparkSession, source_dir: str, months: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the detractor probability of each comment in the last `months` months of the period."""
    extract = Extract.open(spark, source_dir, settings)
    return comments.predict_detractor_probability(
        extract, _start_of_last_months(settings, months)
    )

"""Job entry points that apply each business rule to a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.rules import delivery, lifecycle, pricing
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract


def commercial_calendar_tags(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each dated order with the commercial events, promotion and carrier delay for its order date."""
    orders = Extract.open(spark, source_dir, settings).distinct(
        "sales_order", F.to_date("order_date").alias("day")
    )
    return pricing.tag_commercial_calendar(
        orders.filter("day IS NOT NULL"), "day", settings
    ).drop("day")


def expected_dispatch_date(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the expected dispatch date, always a business day, for each settled payment."""
    return delivery.dispatch_dates(Extract.open(spark, source_dir, settings))


def expected_delivery_window(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest and latest expected delivery dates for each dispatched shipment."""
    return delivery.delivery_windows(Extract.open(spark, source_dir, settings))


def price_orders(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each order's expected amounts from its line items and the pricing rules."""
    return pricing.price_orders(Extract.open(spark, source_dir, settings))


def chronological_order_numbers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number all orders chronologically, without gaps, starting at `settings.first_order_number`."""
    return lifecycle.order_numbers(Extract.open(spark, source_dir, settings))


def survey_schedule(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the satisfaction survey send time for each completed order."""
    return lifecycle.survey_schedule(Extract.open(spark, source_dir, settings))


def dormant_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers who have stopped ordering or have never ordered."""
    return lifecycle.dormant_customers(Extract.open(spark, source_dir, settings))

"""Analytics job entry points, each reading from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audience, customers, orders, sales
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.star import Star


def order_to_cash_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize line items, payments, outstanding balance and shipments in one row per order."""
    return orders.order_to_cash(Extract.open(spark, source_dir, settings))


def order_backlog_daily(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the end-of-day backlog of orders awaiting dispatch or in transit."""
    return orders.backlog_daily(Extract.open(spark, source_dir, settings))


def carrier_service_levels(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each carrier's monthly performance against the promised delivery window."""
    return orders.carrier_service_levels(Extract.open(spark, source_dir, settings))


def customer_activity_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each customer's orders, web activity and latest NPS score."""
    return customers.activity_profile(Extract.open(spark, source_dir, settings))


def customer_cohort_retention(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Extract.open(spark, source_dir, settings))


def shared_address_clusters(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customers by shared addresses so related accounts can be investigated together."""
    return customers.address_clusters(Extract.open(spark, source_dir, settings))


def campaign_performance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each campaign with a baseline of the same weekdays two weeks earlier."""
    return sales.campaign_performance(Extract.open(spark, source_dir, settings))


def sales_by_traffic_source(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute monthly online sales to the traffic source of the session in which each order was placed."""
    return sales.sales_by_traffic_source(Extract.open(spark, source_dir, settings))


def category_tree_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up product sales through a category hierarchy of any depth."""
    return sales.category_tree_sales(Star.derived(spark, source_dir, settings))


def approx_ticket_percentiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value to complement the average ticket."""
    return sales.ticket_percentiles(Star.derived(spark, source_dir, settings))


def rolling_active_users(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact active user counts for each day over trailing 7-day and 30-day windows."""
    return audience.rolling_active_users(Star.derived(spark, source_dir, settings))


def approx_active_users(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish daily HyperLogLog visitor sketches and merge them to estimate active users for longer periods."""
    sketches_df = audience.daily_visitor_sketches(
        Star.derived(spark, source_dir, settings)
    )
    stored_df = TableStore(spark, output_dir).write("visitor_sketch_daily", sketches_df)
    return audience.estimate_active_users(stored_df, settings.first_day)


def product_basket_affinity(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    min_baskets: int = 2,
) -> DataFrame:
    """Find products that are bought together and compute their lift."""
    return sales.basket_affinity(Star.derived(spark, source_dir, settings), min_baskets)

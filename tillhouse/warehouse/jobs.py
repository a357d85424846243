"""Jobs that each build one warehouse table from a source directory.

A job publishes its table to `output_dir`, replacing any earlier build, and returns the stored table. A fact is
published together with its `rejected_*` table. Without `output_dir`, tables last only until the application exits.

Facts and marts take their keys from the dimensions in `output_dir`, and also build any missing dimensions.
Building a dimension regenerates its surrogate keys. If a key changes, tables that reference the dimension are
unpublished in the same commit, as are the marts downstream of a reloaded fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import DIMENSIONS, FACTS
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.dimensions import calendar_coverage
from tillhouse.warehouse.loading import (
    missing_dimensions,
    publish_tables,
    rejection_summary,
)


def _build_table(
    name: str,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    store = TableStore(spark, output_dir)
    dimensions = missing_dimensions(store.snapshot(), name) if output_dir else ()
    return publish_tables(
        Extract.open(spark, source_dir, settings), store, *dimensions, name
    ).read(name)


def dim_customer(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the customer dimension with gap-free surrogate keys."""
    return _build_table("dim_customer", spark, source_dir, output_dir, settings)


def dim_product(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the product dimension, with each product's category and parent category."""
    return _build_table("dim_product", spark, source_dir, output_dir, settings)


def dim_store(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the store dimension, with each store's city, province and postal code."""
    return _build_table("dim_store", spark, source_dir, output_dir, settings)


def fact_order(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the orders within the period that have a known channel, regardless of status."""
    return _build_table("fact_order", spark, source_dir, output_dir, settings)


def fact_order_item(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the complete line items for known products, enriched with columns from their loaded order."""
    return _build_table("fact_order_item", spark, source_dir, output_dir, settings)


def fact_payment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the payments with a valid method, status and amount, enriched with keys from their loaded order."""
    return _build_table("fact_payment", spark, source_dir, output_dir, settings)


def fact_shipment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the shipments with a valid status, adding shipped and delivered date keys."""
    return _build_table("fact_shipment", spark, source_dir, output_dir, settings)


def fact_web_session(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the sessions that start within the period. Unknown customers are treated as anonymous."""
    return _build_table("fact_web_session", spark, source_dir, output_dir, settings)


def fact_nps_response(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the NPS responses with a known channel, a valid score and a date within the period."""
    return _build_table("fact_nps_response", spark, source_dir, output_dir, settings)


def mart_sales_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart of order counts and three sales measures by day, channel and province."""
    return _build_table("mart_sales_daily", spark, source_dir, output_dir, settings)


def mart_product_sales_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart of units and line item sales by day, product, channel and province."""
    return _build_table(
        "mart_product_sales_daily", spark, source_dir, output_dir, settings
    )


def mart_ticket_periods(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart of average order value by month, channel and province, with all subtotals."""
    return _build_table("mart_ticket_periods", spark, source_dir, output_dir, settings)


def mart_nps_periods(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart of Net Promoter Scores by month and channel, with all subtotals."""
    return _build_table("mart_nps_periods", spark, source_dir, output_dir, settings)


def mart_users_periods(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart of exact active user counts per month and for the whole period."""
    return _build_table("mart_users_periods", spark, source_dir, output_dir, settings)


def mart_sessions_by_source_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart of sessions by day and traffic source."""
    return _build_table(
        "mart_sessions_by_source_daily", spark, source_dir, output_dir, settings
    )


def dim_date_coverage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the date dimension for the configured period, and count the events on each day or outside the period."""
    extract = Extract.open(spark, source_dir, settings)
    calendar = publish_tables(extract, TableStore(spark, output_dir), "dim_date").read(
        "dim_date"
    )
    return calendar_coverage(calendar, extract)


def load_rejections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all dimensions and facts, and count the rejected source rows by fact and reason."""
    store = TableStore(spark, output_dir)
    publish_tables(
        Extract.open(spark, source_dir, settings), store, *DIMENSIONS, *FACTS
    )
    return rejection_summary(store.snapshot())

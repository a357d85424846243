"""Standalone jobs that each run one control, comparing the source with the warehouse in `warehouse_dir`.

Without `warehouse_dir`, a job performs a dry run against the tables that loading the source would produce.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reconciliation import controls
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.star import Star


def _run_control(
    control: Callable[[Extract, Star], DataFrame],
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    settings: Settings,
) -> DataFrame:
    extract = Extract.open(spark, source_dir, settings)
    if warehouse_dir:
        return control(extract, Star.published(spark, warehouse_dir, settings))
    return control(extract, Star.over(extract, number_customers=False))


def recon_missing_province(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the loaded orders with a null province key, per channel."""
    return _run_control(
        controls.missing_province, spark, source_dir, warehouse_dir, settings
    )


def recon_control_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare total order, line and payment amounts between source and warehouse."""
    return _run_control(
        controls.control_totals, spark, source_dir, warehouse_dir, settings
    )


def recon_key_coverage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count, per fact table, the rows whose id exists only in the source or only in the warehouse."""
    return _run_control(
        controls.key_coverage, spark, source_dir, warehouse_dir, settings
    )


def recon_amount_identities(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count loaded totals that do not match their components, and orders that do not match their lines."""
    return _run_control(
        controls.amount_identities, spark, source_dir, warehouse_dir, settings
    )


def recon_lost_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the fact rows where a non-null source id resolved to a null foreign key."""
    return _run_control(controls.lost_keys, spark, source_dir, warehouse_dir, settings)


def recon_kpis(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the sales and activity KPIs for source and warehouse, with their differences."""
    return _run_control(controls.kpis, spark, source_dir, warehouse_dir, settings)


def recon_sales_by_province(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare source and warehouse sales per province, with a verdict for each."""
    return _run_control(
        controls.sales_by_province, spark, source_dir, warehouse_dir, settings
    )


def recon_product_ranking(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the (month, product) pairs whose sales or rank differ between source and warehouse."""
    return _run_control(
        controls.product_ranking, spark, source_dir, warehouse_dir, settings
    )

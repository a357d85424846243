"""Warehouse audit jobs. If `warehouse_dir` is omitted, the audited tables are first built from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reconciliation import stored
from tillhouse.reconciliation.summary import all_controls, summarise
from tillhouse.schema import DIMENSIONS, FACTS, WAREHOUSE
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loading import open_or_build_star

SUMMARY_TABLE = "recon_summary"


def warehouse_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all reconciliation controls and return the discrepancy count and status of each.

    Each control's detailed result is published to `output_dir` with the summary. The warehouse is not modified.
    """
    extract = Extract.open(spark, source_dir, settings)
    star = open_or_build_star(
        spark, source_dir, warehouse_dir, settings, DIMENSIONS | FACTS
    )
    with TableStore(spark, output_dir).commit() as commit:
        results = commit.write_all(all_controls(extract, star))
        return commit.write(SUMMARY_TABLE, summarise(results, settings.labels))


def warehouse_integrity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate all constraints on the stored dimension and fact tables, including foreign keys."""
    return stored.integrity(
        open_or_build_star(
            spark, source_dir, warehouse_dir, settings, DIMENSIONS | FACTS
        )
    )


def mart_freshness(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check whether each stored mart is up to date with the stored fact tables."""
    return stored.mart_freshness(
        open_or_build_star(spark, source_dir, warehouse_dir, settings, WAREHOUSE)
    )

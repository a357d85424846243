"""Jobs that publish the KPI report and refresh the dashboard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reporting import dashboard, kpis
from tillhouse.reporting.dashboard import Dashboard, Selection
from tillhouse.schema import DIMENSIONS, MARTS, WAREHOUSE
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.exports import export_tables, open_exports
from tillhouse.warehouse.loading import open_or_build_star
from tillhouse.warehouse.star import Star


def publish_kpis(star: Star, store: TableStore) -> dict[str, DataFrame]:
    """Publish the headline, daily, province and product KPIs in a single commit."""
    with store.commit() as commit:
        return commit.write_all(
            {name: partial(report, star) for name, report in kpis.REPORTS.items()}
        )


def load_dashboard_exports(
    spark: SparkSession, warehouse_dir: str, settings: Settings = DEFAULTS
) -> Star:
    """Load the dashboard's five marts and three dimensions from warehouse exports, rejecting corrupt or stale ones."""
    tables = [WAREHOUSE[name] for name in dashboard.TABLES]
    return open_exports(
        spark, TableStore(spark, warehouse_dir).snapshot().export_path, tables, settings
    )


def publish_panels(star: Star, selection: Selection, store: TableStore) -> DataFrame:
    """Publish all dashboard metrics for `selection`. On failure, the previous version is left intact."""
    return store.write("dashboard_panels", Dashboard(star, selection).panels())


def kpi_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all KPIs, and return the period's sales, average ticket, active users and NPS in one row.

    If `warehouse_dir` is omitted, the fact columns shared by the KPIs are first staged once from the source.
    """
    if warehouse_dir:
        star = Star.published(spark, warehouse_dir, settings)
    else:
        source_star = Star.over(
            Extract.open(spark, source_dir, settings), number_customers=False
        )
        loaders = {
            fact: partial(source_star.read, fact, *columns)
            for fact, columns in kpis.FACT_COLUMNS.items()
        }
        with TableStore(spark).commit() as staging:
            star = Star.over(source_star.extract, stored=staging.write_all(loaders))
    return publish_kpis(star, TableStore(spark, output_dir))["kpi_headline"]


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    selection: Selection = Selection(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the dashboard from the warehouse's CSV exports, generating them first if `warehouse_dir` is omitted."""
    if warehouse_dir:
        star = load_dashboard_exports(spark, warehouse_dir, settings)
    else:
        # The dashboard only needs the key and name columns of each dimension.
        tables = [
            MARTS.get(name) or DIMENSIONS[name].only(DIMENSIONS[name].id, "name")
            for name in dashboard.TABLES
        ]
        export_dir = create_scratch_folder(spark, "exports").path
        export_tables(
            open_or_build_star(spark, source_dir, None, settings, ["mart_sales_daily"]),
            export_dir,
            tables,
        )
        star = open_exports(
            spark, lambda name: f"{export_dir}/{name}.csv", tables, settings
        )
    return publish_panels(star, selection, TableStore(spark, output_dir))

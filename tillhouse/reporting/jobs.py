"""Jobs that run KPI and dashboard queries for a source directory.

If `warehouse_dir` is set, the `kpi_*` and `report_*` jobs read the tables stored there. Otherwise the KPI jobs
compute directly from the source, and the report jobs first build the marts they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reporting import dashboard, kpis, scorecard
from tillhouse.reporting.dashboard import Dashboard, Selection
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.loading import open_or_build_star
from tillhouse.warehouse.star import Star


def _star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, settings: Settings
) -> Star:
    if warehouse_dir:
        return Star.published(spark, warehouse_dir, settings)
    return Star.derived(spark, source_dir, settings)


def kpi_sales_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily gross sales, omitting days without sales."""
    return kpis.sales_daily(_star(spark, source_dir, warehouse_dir, settings))


def kpi_active_users_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count distinct identified customers plus anonymous sessions, by session start date."""
    return kpis.active_users_daily(_star(spark, source_dir, warehouse_dir, settings))


def kpi_sales_by_province(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return gross sales by shipping province name."""
    return kpis.sales_by_province(_star(spark, source_dir, warehouse_dir, settings))


def kpi_product_rank_monthly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all products by sales within each month."""
    return kpis.product_rank_monthly(_star(spark, source_dir, warehouse_dir, settings))


def kpi_nps_daily_by_channel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the Net Promoter Score per day and channel."""
    return kpis.nps_daily_by_channel(_star(spark, source_dir, warehouse_dir, settings))


def monthly_scorecard(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly sales, average ticket, users, NPS and top product directly from the source."""
    return scorecard.monthly_scorecard(Extract.open(spark, source_dir, settings))


def report_kpi_cards(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the dashboard KPI cards for every combination of period, channel and province."""
    marts = (
        "mart_sales_daily",
        "mart_ticket_periods",
        "mart_users_periods",
        "mart_nps_periods",
    )
    return dashboard.kpi_cards_for_all_selections(
        open_or_build_star(spark, source_dir, warehouse_dir, settings, marts)
    )


def report_monthly_trends(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    selection: Selection = Selection(channel_key=1, province_key=1, amount="net"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return monthly sales, active users and NPS. Defaults to net online sales in the depot's province."""
    marts = ("mart_sales_daily", "mart_users_periods", "mart_nps_periods")
    return Dashboard(
        open_or_build_star(spark, source_dir, warehouse_dir, settings, marts), selection
    ).monthly_trends()


def report_sales_by_province(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    selection: Selection = Selection(period="2025-01", amount="ex_shipping"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank provinces by sales. Defaults to January 2025, excluding shipping fees."""
    star = open_or_build_star(
        spark, source_dir, warehouse_dir, settings, ["mart_sales_daily"]
    )
    return Dashboard(star, selection).sales_by_province()


def report_product_ranking(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    selection: Selection = Selection(channel_key=2),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all products by sales. Defaults to the store channel across all periods."""
    star = open_or_build_star(
        spark, source_dir, warehouse_dir, settings, ["mart_product_sales_daily"]
    )
    return Dashboard(star, selection).product_ranking()


def report_nps_distribution(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the distribution of detractors, passives and promoters for every period and channel."""
    star = open_or_build_star(
        spark, source_dir, warehouse_dir, settings, ["mart_nps_periods"]
    )
    return dashboard.nps_distribution_for_all_selections(star)


def report_filter_options(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the dashboard's month, channel, province and product filter options. No marts need to be built."""
    if warehouse_dir:
        star = Star.published(spark, warehouse_dir, settings)
    else:
        star = Star.derived(spark, source_dir, settings)
    return dashboard.filter_options(star)

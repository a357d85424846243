"""Read-only ad hoc queries across a stored warehouse and its source."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.reconciliation.summary import CONTROLS
from tillhouse.reporting import kpis
from tillhouse.schema import INPUT_TABLES, ORDER_CHANGES, SOURCES, WAREHOUSE
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources import catalog, files
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import NotPublished, TableStore
from tillhouse.warehouse.loading import publish_tables
from tillhouse.warehouse.order_changes import current_orders
from tillhouse.warehouse.star import Star

ORDER_DIFFERENCES_SQL = """
WITH src AS (
    SELECT order_id, to_date(order_date) AS day, customer_id, status, total_amount FROM raw_current_order
), wh AS (
    SELECT order_id, calendar_date AS day, customer_id, o.status, total_amount
    FROM fact_order o LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_customer USING (customer_key)
)
SELECT coalesce(src.order_id, wh.order_id) AS order_id,
       CASE WHEN wh.order_id IS NULL THEN 'missing_in_wh'
            WHEN src.order_id IS NULL THEN 'missing_in_src'
            ELSE 'differs' END AS finding,
       src.day AS src_day, wh.day AS wh_day, src.customer_id AS src_customer_id, wh.customer_id AS wh_customer_id,
       src.status AS src_status, wh.status AS wh_status, src.total_amount AS src_total, wh.total_amount AS wh_total
FROM src FULL JOIN wh ON src.order_id = wh.order_id
WHERE struct(src.*) <> struct(wh.*)
"""


class QueryError(Exception):
    """Raised when a SQL statement is not a query or a report name is unknown."""


def query_warehouse_and_source(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    query: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a SQL query with warehouse tables registered by name and source tables as `raw_<table>`.

    `raw_current_order` holds the deduplicated orders with any change records applied. Statements that could
    write data are rejected.
    """
    if not catalog.register_published(spark, warehouse_dir):
        raise NotPublished(f"nothing is published in {warehouse_dir}")
    extract = Extract.open(spark, source_dir, settings)
    available_tables = {
        name.rpartition(".")[0] for name in files.names(spark, source_dir)
    }
    tables = {
        name: extract.delivered(name)
        for name in INPUT_TABLES
        if name in SOURCES or name in available_tables
    }
    orders_df = tables["sales_order"]
    changes_df = tables.get(ORDER_CHANGES.name)
    tables["current_order"] = (
        orders_df.distinct()
        if changes_df is None
        else current_orders(orders_df, changes_df)
    )
    for name, df in tables.items():
        df.createOrReplaceTempView(catalog.view_name(name))
    try:
        spark.sql(f"DESCRIBE QUERY ({query.rstrip().rstrip(';')}\n)")
    except ParseException as error:
        raise QueryError(f"this is not a query: {error}") from error
    return spark.sql(query)


def run_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    name: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the named KPI report or reconciliation control against the stored warehouse."""
    star = Star.published(spark, warehouse_dir, settings)
    if name in kpis.REPORTS:
        return kpis.REPORTS[name](star)
    if name in CONTROLS:
        return CONTROLS[name].run(Extract.open(spark, source_dir, settings), star)
    raise QueryError(
        f"there is no report {name}; choose from {', '.join([*kpis.REPORTS, *CONTROLS])}"
    )


def warehouse_source_sql(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    query: str = ORDER_DIFFERENCES_SQL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `query`; by default, find orders whose day, customer, status or total differs between source and warehouse.

    If `warehouse_dir` is omitted, a warehouse is first built from the extract, without applying later changes.
    """
    store = TableStore(spark, warehouse_dir)
    if not warehouse_dir:
        publish_tables(Extract.open(spark, source_dir, settings), store, *WAREHOUSE)
    return query_warehouse_and_source(spark, source_dir, store.folder, query, settings)

"""Write warehouse tables in dependency order, materializing each once for downstream tables to read."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.schema import DIMENSIONS, FACTS, WAREHOUSE
from tillhouse.session import run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Commit, Snapshot, TableStore
from tillhouse.warehouse import coherence, facts
from tillhouse.warehouse.star import Star

# Dependency graph: root facts depend only on dimensions; downstream tables can start once their parent is written.
_ROOT_FACTS = ("fact_order", "fact_web_session", "fact_nps_response")
_DOWNSTREAM_TABLES = {
    "fact_order": (
        "fact_order_item",
        "mart_sales_daily",
        "fact_payment",
        "fact_shipment",
    ),
    "fact_order_item": ("mart_product_sales_daily",),
    "mart_sales_daily": ("mart_ticket_periods",),
    "fact_web_session": ("mart_users_periods", "mart_sessions_by_source_daily"),
    "fact_nps_response": ("mart_nps_periods",),
}


def stored_dimensions(
    snapshot: Snapshot, but: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Read the stored dimensions not listed in `but`. New facts and marts must reuse their surrogate keys."""
    return {
        name: snapshot.read(name)
        for name in DIMENSIONS
        if name in snapshot and name not in but
    }


def missing_dimensions(snapshot: Snapshot, table_name: str) -> set[str]:
    """Return the dimensions referenced by a table that are missing from the snapshot."""
    return {
        dimension
        for dimension in WAREHOUSE[table_name].references.values()
        if dimension not in snapshot
    }


def write_tables(
    extract: Extract,
    commit: Commit,
    names: Collection[str],
    on_write: Callable[[str, DataFrame], None] | None = None,
) -> Star:
    """Write the named tables from the extract and return a Star that reads them from the commit.

    Each table waits only for its upstream tables, so web sessions, by far the largest, do not block order tables.
    `on_write` is called with each written table's name and stored DataFrame, concurrently with downstream writes.
    """
    if "dim_channel" in names:
        commit.notes.pop(coherence.CHANNEL_IDS_KEY, None)
    coherence.check_channels(commit, extract.settings)
    stored_tables = stored_dimensions(commit, but=names)
    star = Star.over(extract, stored=stored_tables)

    def write_table(name: str) -> None:
        commit.withdraw(name)
        if name in FACTS:
            facts.load(star, name, commit)
            stored_tables[name] = commit.read(name)
        else:
            stored_tables[name] = commit.write(name, star.read(name))

    def write_with_downstream(
        tables: Collection[str], downstream: Collection[str]
    ) -> None:
        tables_to_write = [name for name in tables if name in names]
        run_concurrently(extract.spark, write_table, tables_to_write)
        tasks = [
            partial(write_with_downstream, [name], _DOWNSTREAM_TABLES.get(name, ()))
            for name in downstream
        ]
        tasks += [
            partial(on_write, name, stored_tables[name])
            for name in tables_to_write
            if on_write
        ]
        run_concurrently(extract.spark, lambda task: task(), tasks)

    write_with_downstream(DIMENSIONS, _ROOT_FACTS)
    return star


def publish_tables(extract: Extract, store: TableStore, *names: str) -> Star:
    """Build and publish the named tables in one commit, replacing prior versions and unpublishing stale tables."""
    previous_snapshot = store.snapshot()
    with store.commit() as commit:
        star = write_tables(extract, commit, names)
        coherence.unpublish_stale_tables(previous_snapshot, commit, names)
    return star


def open_or_build_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    settings: Settings,
    names: Collection[str],
) -> Star:
    """Open the published warehouse or, if none is given, build only the named tables in a temporary store."""
    if warehouse_dir:
        return Star.published(spark, warehouse_dir, settings)
    # These tables are fully scanned and then dropped, so a date-based layout is not worth the cost.
    temp_settings = replace(settings, store_facts_by_month=False)
    return publish_tables(
        Extract.open(spark, source_dir, temp_settings), TableStore(spark), *names
    )


def rejection_summary(snapshot: Snapshot) -> DataFrame:
    """Return the count and minimum ID of the snapshot's rejected source rows by table and reason."""
    reject_dfs = (
        snapshot.read(facts.rejects_table(name)).selectExpr(
            f"'{name}' AS table_name", "reason", f"{table.id} AS id"
        )
        for name, table in FACTS.items()
        if facts.rejects_table(name) in snapshot
    )
    by_reason = union_by_name(reject_dfs).groupBy("table_name", "reason")
    return by_reason.agg(F.count("*").alias("rejected"), F.min("id").alias("first_id"))

"""Run the warehouse's jobs from a shell or a scheduler.

Exit codes: 0 for success, 1 if the data was refused or failed validation, 2 for a wrong command line.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import jobs as analytics_jobs
from tillhouse.models import jobs as model_jobs
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans import audit, explore, ingest, rebuild, refresh, report, validate
from tillhouse.quality import jobs as quality_jobs
from tillhouse.reconciliation import jobs as reconciliation_jobs
from tillhouse.reconciliation import stored
from tillhouse.reconciliation.summary import CONTROLS
from tillhouse.reporting import jobs as reporting_jobs
from tillhouse.reporting import kpis
from tillhouse.reporting.dashboard import AMOUNT_COLUMNS, Selection, SelectionError
from tillhouse.rules import jobs as rule_jobs
from tillhouse.schema import ORDER_CHANGES, WAREHOUSE
from tillhouse.session import create_session
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources import catalog
from tillhouse.sources.csv_files import CsvError
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import NotPublished, TableStore
from tillhouse.streaming import jobs as streaming_jobs
from tillhouse.streaming.runner import Pace, StreamConflict
from tillhouse.warehouse import channels, merges, order_changes
from tillhouse.warehouse import jobs as warehouse_jobs
from tillhouse.warehouse.coherence import KeyConflict
from tillhouse.warehouse.compaction import (
    TARGET_FILE_BYTES,
    CompactionError,
    compact_table,
)
from tillhouse.warehouse.exports import EXPORT_BYTES
from tillhouse.warehouse.star import Star

Arguments = argparse.Namespace
_HANDLED_ERRORS = (
    CompactionError,
    ConstraintError,
    CsvError,
    FileNotFoundError,
    KeyConflict,
    NotPublished,
    explore.QueryError,
    SelectionError,
    StreamConflict,
)


def _discover_jobs(*modules: object) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(job) is module and not name.startswith("_")
    }


QUERIES = _discover_jobs(
    reporting_jobs,
    quality_jobs,
    reconciliation_jobs,
    rule_jobs,
    analytics_jobs,
    model_jobs,
)
LOADS = _discover_jobs(warehouse_jobs)
STREAMS = _discover_jobs(streaming_jobs)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return (
            args.command(
                SparkSession.getActiveSession() or create_session(), args, args.settings
            )
            or 0
        )
    except _HANDLED_ERRORS as refusal:
        print(f"error: {refusal}", file=sys.stderr)
        return 1


def _ingest(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Store a CSV extract as typed tables."""
    _show(
        args,
        "columns",
        ingest.ingest_csv_extract(spark, args.source, args.output),
        whole=True,
    )


def _validate(spark: SparkSession, args: Arguments, settings: Settings) -> int:
    """Check an extract against all data-quality rules."""
    store = TableStore(spark, args.output)
    verdicts = validate.source_validation_report(
        spark, args.source, store.folder, settings
    )
    _show(args, "rules", verdicts, whole=True)
    _show(
        args, validate.SCORECARD_TABLE, store.read(validate.SCORECARD_TABLE), whole=True
    )
    failed = verdicts.filter("NOT passed").count()
    print(f"{failed} rules failed" if failed else "all rules passed")
    return 1 if failed else 0


def _rebuild(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Rebuild, export and publish the whole warehouse."""
    counts = rebuild.warehouse_rebuild(
        spark, args.source, args.warehouse, args.strict, settings
    )
    store = TableStore(spark, args.warehouse)
    _show_stored(args, store, [*kpis.REPORTS, *CONTROLS])
    built = store.snapshot()
    for name, rows in sorted(counts.collect()):
        print(
            f"{name:<32}{rows:>16,} rows{built.notes[EXPORT_BYTES][name]:>20,} bytes  {built.export_path(name)}"
        )
    for name in built.notes[rebuild.FAILED_REPORTS]:
        print(f"warning: the report {name} failed and is missing from this build")


def _refresh(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Apply later order changes and a longer calendar to all tables of a warehouse."""
    folders = args.source, args.warehouse, args.changes
    _show(
        args,
        "tables",
        refresh.warehouse_incremental_refresh(spark, *folders, args.last_day, settings),
    )


def _compact(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Rewrite a stored table into few large files."""
    _show(
        args,
        args.table,
        compact_table(
            TableStore(spark, args.folder), args.table, args.target_mib << 20
        ),
    )


def _channels(spark: SparkSession, args: Arguments, settings: Settings) -> int:
    """Build dim_channel from the source's channel file, and check that its ids and codes are unique."""
    store = TableStore(spark, args.warehouse)
    _show(
        args,
        "dim_channel",
        channels.publish_channels(Extract.open(spark, args.source, settings), store),
    )
    _show_stored(args, store, [channels.CHANNEL_DQ_TABLE])
    return (
        0 if store.read(channels.CHANNEL_DQ_TABLE).filter("NOT passed").isEmpty() else 1
    )


def _paths(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Print the current CSV export of each table, or the folders that nothing published uses any more."""
    store = TableStore(spark, args.folder)
    latest = store.snapshot()
    for path in (
        store.superseded_folders()
        if args.superseded
        else map(latest.export_path, latest.exported)
    ):
        print(path)


def _gate(spark: SparkSession, args: Arguments, settings: Settings) -> int:
    """Publish the facts only if no source row breaks a constraint."""
    breaches = rebuild.warehouse_constraint_gate(
        spark, args.source, args.warehouse, settings
    )
    if breaches.isEmpty():
        print("load published")
        return 0
    _show(args, "load refused", breaches, whole=True)
    return 1


def _audit(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Reconcile a warehouse with its source. Findings don't change the exit code."""
    store = TableStore(spark, args.output)
    audit.warehouse_reconciliation(
        spark, args.source, args.warehouse, store.folder, settings
    )
    _show_stored(args, store, [*CONTROLS, audit.SUMMARY_TABLE])


def _verify(spark: SparkSession, args: Arguments, settings: Settings) -> int:
    """Check that a warehouse meets its constraints and that its marts agree with its facts."""
    star = Star.published(spark, args.warehouse, settings)
    audits = {
        "warehouse_integrity": stored.integrity,
        "mart_freshness": stored.mart_freshness,
    }
    with TableStore(spark, args.output).commit() as commit:
        results = commit.write_all(
            {name: partial(run, star) for name, run in audits.items()}
        )
    for name, rows in results.items():
        _show(args, name, rows, whole=True)
    return int(
        any(
            row.verdict != settings.labels.ok
            for rows in results.values()
            for row in rows.collect()
        )
    )


def _kpis(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Report a warehouse's KPIs."""
    store = TableStore(spark, args.output)
    report.publish_kpis(Star.published(spark, args.warehouse, settings), store)
    _show_stored(args, store, kpis.REPORTS)


def _dashboard(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Work out the dashboard's figures from a warehouse's CSV exports."""
    selection = Selection(
        args.period, args.channel, args.province, args.product, args.amount
    )
    star = report.load_dashboard_exports(spark, args.warehouse, settings)
    _show(
        args,
        "panels",
        report.publish_panels(star, selection, TableStore(spark, args.output)),
    )


def _merge(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Bring one stored table up to date from an extract."""
    extract = Extract.open(spark, args.source, settings)
    store = TableStore(spark, args.warehouse)
    changes = Extract.open(spark, args.changes, settings) if args.changes else extract
    if args.table == "dim_customer":
        merged = merges.merge_customers(store, changes.delivered("customer_account"))
    elif args.table == "fact_order":
        merged = order_changes.merge_order_batches(
            store, extract, changes.delivered(ORDER_CHANGES.name)
        )
    elif args.table == "mart_sales_daily":
        merged = merges.merge_sales_days(
            store, extract, changes.delivered("sales_order")
        )
    else:
        merged = merges.merge_milestones(store, merges.milestone_events(changes))
    print(f"{args.table} now has {merged.count():,} rows")


def _stream(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Start or resume a streaming job."""
    _show(
        args,
        args.job,
        STREAMS[args.job](
            spark, args.source, args.output, Pace(args.interval), settings
        ),
    )


def _run(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Run a single load, KPI, check, rule, analysis or model, and publish its result under its name."""
    store = TableStore(spark, args.output)
    if args.job in LOADS:
        result = LOADS[args.job](spark, args.source, store.folder, settings)
    else:
        result = QUERIES[args.job](spark, args.source, settings=settings)
    _show(
        args,
        args.job,
        result if args.job in WAREHOUSE else store.write(args.job, result),
    )


def _report(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Run one KPI or reconciliation control on a stored warehouse."""
    _show(
        args,
        args.name,
        explore.run_report(spark, args.source, args.warehouse, args.name, settings),
    )


def _sql(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Query a folder's published tables, or its CSV extracts as raw_<table>. Without a query, list them."""
    if args.source and args.query:
        explore.query_warehouse_and_source(
            spark, args.source, args.folder, args.query, settings
        ).show(args.rows, truncate=False)
        return
    tables = catalog.register_published(
        spark, args.folder
    ) or catalog.register_csv_folder(spark, args.folder)
    if args.query:
        spark.sql(args.query).show(args.rows, truncate=False)
    else:
        _show(args, "tables", catalog.describe_tables(tables), whole=True)


def _show(args: Arguments, title: str, rows: DataFrame, whole: bool = False) -> None:
    """Print the first rows in order, or all of a summary whose length doesn't grow with the data."""
    print(title)
    rows.orderBy(rows.columns).show(10_000 if whole else args.rows, truncate=60)


def _show_stored(args: Arguments, store: TableStore, names: Iterable[str]) -> None:
    snapshot = store.snapshot()
    for name in names:
        if name in snapshot:
            _show(args, name, snapshot.read(name))


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *folders: str, may_keep: bool = False, **choices: Iterable[str]
    ):
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(command=run)
        for name, values in choices.items():
            sub.add_argument(
                name, choices=sorted(values), metavar=name, help="one of: %(choices)s"
            )
        for folder in folders:
            sub.add_argument(
                folder, help="a folder on any file system that Spark can reach"
            )
        if may_keep:
            sub.add_argument(
                "--output",
                help="the folder in which to publish the results; by default they aren't kept",
            )
        sub.add_argument(
            "--settings",
            type=_settings_file,
            default=DEFAULTS,
            help="a TOML file of business settings",
        )
        sub.add_argument(
            "--rows", type=int, default=30, help="how many rows of a result to print"
        )
        return sub

    command(_ingest, "source", "output")
    command(_validate, "source", may_keep=True)
    command(_rebuild, "source", "warehouse").add_argument(
        "--strict",
        action="store_true",
        help="refuse the extract instead of setting bad rows aside",
    )
    command(_gate, "source", "warehouse")
    command(_audit, "source", "warehouse", may_keep=True)
    command(_verify, "warehouse", may_keep=True)
    command(_kpis, "warehouse", may_keep=True)
    dashboard = command(_dashboard, "warehouse", may_keep=True)
    dashboard.add_argument("--period", help="a month, yyyy-MM")
    for member in ("channel", "province", "product"):
        dashboard.add_argument(f"--{member}", type=int, help=f"a {member}_key")
    dashboard.add_argument("--amount", choices=AMOUNT_COLUMNS, default="gross")
    mergeable = ("dim_customer", "fact_order", "mart_sales_daily", "order_milestones")
    command(_merge, "source", "warehouse", table=mergeable).add_argument(
        "--changes",
        help="a folder with only the new and altered rows; by default all of the source counts as changed",
    )
    command(_stream, "source", "output", job=STREAMS).add_argument(
        "--interval",
        help='keep running with a batch every so often, such as "5 minutes"',
    )
    command(_run, "source", may_keep=True, job=LOADS | QUERIES)
    command(_report, "source", "warehouse", name=[*kpis.REPORTS, *CONTROLS])
    sql = command(_sql, "folder")
    sql.add_argument("query", nargs="?")
    sql.add_argument(
        "--source",
        help="a source folder whose tables the query may use too, as raw_<table>",
    )
    update = command(_refresh, "source", "warehouse")
    update.add_argument(
        "--changes",
        help="the folder that holds sales_order_change; by default the source",
    )
    update.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="where the calendar is to end, yyyy-MM-dd",
    )
    compact = command(_compact, "folder")
    compact.add_argument("table")
    compact.add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of file to aim at",
    )
    command(_channels, "source", "warehouse")
    command(_paths, "folder").add_argument(
        "--superseded", action="store_true", help="list what may be removed"
    )
    return parser

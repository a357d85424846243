"""Validate a source extract against all data-quality rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.checks import CHECKS, Check, summarise
from tillhouse.quality.orders import find_violating_orders
from tillhouse.reporting.scorecard import monthly_scorecard
from tillhouse.session import once_each
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore

REPORT_TABLE = "validation_report"
SCORECARD_TABLE = "monthly_scorecard"


def source_validation_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each rule's pass/fail status, violation count and up to five examples.

    All violations are published to `output_dir`, in one `dq_*` table per check, along with the report
    and the monthly scorecard. Orders are prefiltered in a single pass shared by all order-level rules.
    """
    extract = Extract.open(spark, source_dir, settings)
    order_rules = [
        build_rules(settings)
        for check in CHECKS.values()
        for build_rules in check.screens
    ]
    get_flagged = once_each(
        lambda source: materialize(
            find_violating_orders(source, order_rules), "suspect-orders"
        )
    )

    def run_check(check: Check) -> DataFrame:
        return (
            check.run(extract, get_flagged(extract))
            if check.screens
            else check.run(extract)
        )

    checks = {name: partial(run_check, check) for name, check in CHECKS.items()}
    with TableStore(spark, output_dir).commit() as commit:
        results = commit.write_all(
            {SCORECARD_TABLE: partial(monthly_scorecard, extract)} | checks
        )
        return commit.write(
            REPORT_TABLE, summarise({name: results[name] for name in checks})
        )

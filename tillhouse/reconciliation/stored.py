"""Warehouse-only audits. Merges and streaming writes update individual tables, which can leave the others stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import sum_or_zero
from tillhouse.operators.compare import compare_rows
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.frames import literal_rows, union_by_name
from tillhouse.reconciliation.controls import verdict
from tillhouse.schema import DIMENSIONS, FACTS, MARTS, Table
from tillhouse.session import run_concurrently
from tillhouse.warehouse import marts
from tillhouse.warehouse.coherence import make_parent_keys_lookup
from tillhouse.warehouse.star import Star

_VIOLATION_COLUMNS = {
    "value": "bad_values",
    "unique": "repeated_keys",
    "foreign_key": "dangling_keys",
}


def integrity(star: Star) -> DataFrame:
    """Count invalid values, duplicate keys and orphaned dimension references per dimension and fact, with a verdict."""
    get_parent_keys = make_parent_keys_lookup(star)

    def check_table(table: Table) -> dict:
        violation_counts = count_violations(
            star.read(table.name), table, get_parent_keys(table.name)
        )
        totals = (
            sum_or_zero(F.expr(f"if(kind = '{kind}', breaches, 0)")).alias(column)
            for kind, column in _VIOLATION_COLUMNS.items()
        )
        return {
            "table_name": table.name,
            **violation_counts.agg(*totals).first().asDict(),
        }

    schema = ", ".join(
        [
            "table_name string",
            *(f"{column} bigint" for column in _VIOLATION_COLUMNS.values()),
        ]
    )
    summary = literal_rows(
        star.spark,
        run_concurrently(star.spark, check_table, (FACTS | DIMENSIONS).values()),
        schema,
    )
    return summary.select(
        "*", verdict(F.greatest(*_VIOLATION_COLUMNS.values()) > 0, star.settings.labels)
    )


def mart_freshness(star: Star) -> DataFrame:
    """Compare each mart with a rebuild from the stored facts, counting missing, surplus and changed rows."""
    star_without_marts = Star(
        star.spark,
        star.settings,
        stored={name: star.read(name) for name in DIMENSIONS | FACTS},
    )
    diff_counts = union_by_name(
        compare_rows(
            build(star_without_marts), star.read(name), MARTS[name].key
        ).select(F.lit(name).alias("table_name"), "*")
        for name, build in marts.BUILDERS.items()
    )
    return diff_counts.select(
        "*", verdict(F.expr("missing + surplus + changed > 0"), star.settings.labels)
    )

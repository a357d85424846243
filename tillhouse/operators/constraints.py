"""Validation of primary key, not-null, allowed-value and foreign key constraints, which Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.common import first_match
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import ID, INT, Table
from tillhouse.session import run_concurrently

_MAX_IN_LIST_KEYS = 10_000


class ConstraintError(Exception):
    """Raised when a load violates constraints. `breaches` holds rows of table_name, column_name and breaches."""

    def __init__(self, breaches: Sequence[Row]) -> None:
        self.breaches = sorted(breaches)
        summary = ", ".join(
            f"{row.table_name}.{row.column_name} ({row.breaches})"
            for row in self.breaches
        )
        super().__init__(f"load refused, constraints breached: {summary}")


class ParentKeys(NamedTuple):
    """A parent table's integer keys and, where possible, a SQL predicate that checks membership without a join."""

    rows: DataFrame
    test: str | None

    @classmethod
    def of(cls, df: DataFrame) -> ParentKeys:
        """Build from a single key column, using BETWEEN for contiguous keys and IN for other small key sets."""
        keys = df.toDF("key").dropna().distinct()
        min_key, max_key, key_count = keys.agg(
            F.min("key"), F.max("key"), F.count("*")
        ).first()
        if not key_count:
            return cls(keys, "IS NULL")
        if max_key - min_key + 1 == key_count:
            return cls(keys, f"BETWEEN {min_key} AND {max_key}")
        if key_count <= _MAX_IN_LIST_KEYS:
            return cls(keys, f"IN ({', '.join(str(key) for (key,) in keys.collect())})")
        return cls(keys, None)


class TableCheckResult(NamedTuple):
    """A table's row count and its violations, in the format returned by `count_violations`."""

    row_count: int
    breaches: list[Row]


def row_conditions(table: Table) -> dict[str, str]:
    """Return the SQL predicate each constrained column must satisfy, in schema order. None evaluates to null."""
    conditions = {}
    for name in table.columns:
        predicates = [table.checks[name]] if name in table.checks else []
        if name in table.allowed:
            predicates.append(
                f"{name} IN ({', '.join(map(repr, table.allowed[name]))})"
            )
        if name in table.required:
            conditions[name] = " AND ".join(
                [f"{name} IS NOT NULL", *(f"({predicate})" for predicate in predicates)]
            )
        elif predicates:
            conditions[name] = (
                f"({name} IS NULL OR {' AND '.join(f'({predicate})' for predicate in predicates)})"
            )
    return conditions


def first_violation(table: Table) -> Column:
    """Return a row's first rejection reason, such as bad_channel or bad_score, or null if the row is valid."""
    conditions = row_conditions(table).items()
    return first_match(
        (F.expr(f"NOT ({predicate})"), f"bad_{name.removesuffix('_key')}")
        for name, predicate in conditions
    )


def count_failures(
    df: DataFrame, table: Table, conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows failing each column's condition in one pass. Returns table_name, column_name and breaches."""
    counts = df.selectExpr(
        *(
            f"count_if(NOT ({predicate})) AS {name}"
            for name, predicate in conditions.items()
        )
    )
    failures = counts.unpivot([], list(conditions), "column_name", "breaches").filter(
        "breaches > 0"
    )
    return failures.select(F.lit(table.name).alias("table_name"), "*")


def count_violations(
    df: DataFrame,
    table: Table,
    parent_keys: Mapping[str, DataFrame | ParentKeys] | None = None,
) -> DataFrame:
    """Return one row per violated constraint: table_name, column_name, breaches, kind.

    `kind` is value (missing or disallowed values), unique (duplicates) or foreign_key (non-null keys with no
    parent row). `parent_keys` maps each parent table's name to its single-column keys; foreign keys to other
    tables are not checked. Passing `ParentKeys` usually avoids the join, so the checks run in a single pass,
    with integer ids packed into 64-bit bitmaps before the shuffle.
    """
    return (
        _count_by_constraint(df, table, parent_keys or {})
        .select("tally.*")
        .filter("breaches > 0")
    )


def check_table(
    df: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame | ParentKeys]
) -> TableCheckResult:
    """Collect the violations that `count_violations` reports, and count the rows in the same pass."""
    results = _count_by_constraint(df, table, parent_keys).collect()
    return TableCheckResult(
        max(row.examined or 0 for row in results),
        [row.tally for row in results if row.tally.breaches],
    )


def raise_on_violations(
    spark: SparkSession, count_fn: Callable[[Any], DataFrame], tables: Iterable[Any]
) -> None:
    """Collect each table's violations (at most one row per constraint) and raise `ConstraintError` if any exist."""
    violations = [
        row
        for rows in run_concurrently(
            spark, lambda table: count_fn(table).collect(), tables
        )
        for row in rows
    ]
    if violations:
        raise ConstraintError(violations)


def _count_by_constraint(
    df: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame | ParentKeys]
) -> DataFrame:
    """Count violations per constraint, including zeros. Checks in the shared pass report the row count as `examined`."""
    row_checks = [
        (name, "value", predicate) for name, predicate in row_conditions(table).items()
    ]
    extra_count_dfs = []
    for name, parent in table.references.items():
        if parent not in (parent_keys or {}):
            continue
        keys, predicate = (
            parent_keys[parent]
            if isinstance(parent_keys[parent], ParentKeys)
            else (parent_keys[parent], None)
        )
        if predicate:
            row_checks.append(
                (name, "foreign_key", f"{name} IS NULL OR {name} {predicate}")
            )
        else:
            key_counts = df.filter(F.col(name).isNotNull()).groupBy(name).count()
            orphan_keys = key_counts.join(keys.toDF(name), name, "anti")
            extra_count_dfs.append(
                _build_count_row(
                    orphan_keys, F.sum("count"), table, name, "foreign_key"
                )
            )
    for name in table.unique:
        extra_count_dfs.append(
            _build_count_row(
                df, F.count(name) - F.count_distinct(name), table, name, "unique"
            )
        )

    group_columns, distinct_count_sql = table.key, "1"
    if len(table.key) == 1 and table.columns[table.id] in (ID, INT):
        group_columns = [F.shiftright(table.id, 6)]
        distinct_count_sql = (
            f"coalesce(bit_count(bit_or(shiftleft(1L, int({table.id} & 63)))), 1)"
        )
    count_specs = [
        (name, kind, f"count_if(NOT ({predicate}))")
        for name, kind, predicate in row_checks
    ]
    count_specs.append(
        (", ".join(table.key), "unique", f"count(*) - {distinct_count_sql}")
    )
    count_exprs = (
        F.expr(f"{sql} AS count{index}")
        for index, (_, _, sql) in enumerate(count_specs)
    )
    group_counts = df.groupBy(*group_columns).agg(
        F.count("*").alias("examined"), *count_exprs
    )
    structs_sql = ", ".join(
        f"struct('{table.name}' AS table_name, '{name}' AS column_name, sum(count{index}) AS breaches, '{kind}' AS kind)"
        for index, (name, kind, _) in enumerate(count_specs)
    )
    totals = group_counts.selectExpr(
        "sum(examined) AS examined", f"array({structs_sql}) AS tallies"
    )
    return union_by_name(
        [totals.selectExpr("examined", "explode(tallies) AS tally"), *extra_count_dfs]
    )


def _build_count_row(
    df: DataFrame, count_expr: Column, table: Table, column_name: str, kind: str
) -> DataFrame:
    fields = {
        "table_name": table.name,
        "column_name": column_name,
        "breaches": count_expr,
        "kind": kind,
    }
    return df.select(
        F.struct(*(F.lit(value).alias(name) for name, value in fields.items())).alias(
            "tally"
        )
    )

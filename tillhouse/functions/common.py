"""Common helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark can parse it even if it contains special characters."""
    return f"`{name.replace('`', '``')}`"


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality, like SQL's IS DISTINCT FROM."""
    return ~to_column(left).eqNullSafe(to_column(right))


def has_text(value: Column | str) -> Column:
    return is_true(to_column(value) != "")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(
    value: Column | str, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up a value in a small mapping using a CASE WHEN expression."""
    return first_match(
        ((to_column(value) == key, result) for key, result in mapping.items()),
        otherwise,
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Encode an array or map of any size as a single literal."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)

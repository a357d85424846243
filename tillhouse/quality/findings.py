"""Evaluate multiple rules on a DataFrame in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import any_of


class Rule:
    """A named data-quality rule with a violation condition and the detail columns to report."""

    def __init__(
        self, name: str, violation_condition: Column | str, **details: Column
    ) -> None:
        self.name = name
        self.broken = (
            F.expr(violation_condition)
            if isinstance(violation_condition, str)
            else violation_condition
        )
        self.details = details


def violations(
    df: DataFrame, rules: Sequence[Rule], *columns: Column | str
) -> DataFrame:
    """Return one row per input row and violated rule: `rule`, the given columns, and the rule's details."""
    violation_structs = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.name).alias("rule"),
                *(v.alias(k) for k, v in rule.details.items()),
            ),
        )
        for rule in rules
    ]
    invalid_df = df.filter(any_of(rule.broken for rule in rules))
    violations_df = invalid_df.select(
        *columns, F.inline(F.array(*violation_structs))
    ).filter("rule IS NOT NULL")
    return violations_df.select(
        "rule", *(name for name in violations_df.columns if name != "rule")
    )

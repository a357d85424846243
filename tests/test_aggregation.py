from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.extracts import create_dataframe
from tillhouse.operators.constraints import (
    ConstraintError,
    count_violations,
    raise_on_violations,
)
from tillhouse.operators.counting import count_distinct_ids
from tillhouse.operators.frames import full_outer_join_all, aggregate_with_subtotals
from tillhouse.operators.levels import sum_spans_by_day
from tillhouse.schema import Table


def test_distinct_count_is_exact_for_dense_sparse_and_negative_ids(spark):
    rng = random.Random(1)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-200, 200),
        *(rng.randrange(2**62) for _ in range(50)),
    ]
    rows = [(rng.choice(ids), rng.choice(["a", "b", None])) for _ in range(3000)]
    counts_df = count_distinct_ids(
        create_dataframe(spark, rows, id="bigint", group="string").repartition(5), "id"
    )
    assert dict(counts_df.collect()) == Counter(group for _, group in set(rows))


def test_distinguishes_null_group_from_subtotal(spark):
    df = create_dataframe(
        spark, [("x", "p", 1), ("x", None, 2)], a="string", b="string", n="bigint"
    )
    aggregated_df = aggregate_with_subtotals(
        df, {"a": "all", "b": "all"}, [F.sum("n").alias("n")]
    )
    expected = [
        (a, b, n) for a in ("x", "all") for b, n in (("p", 1), (None, 2), ("all", 3))
    ]
    assert_same_rows(aggregated_df.collect(), expected)
    assert_same_rows(
        aggregate_with_subtotals(
            df.limit(0), {"a": "all"}, [F.count("n").alias("n")]
        ).collect(),
        [("all", 0)],
    )


def test_full_outer_join_is_null_safe(spark):
    left_df = create_dataframe(spark, [(None, 1), ("a", 2)], key="string", x="int")
    right_df = create_dataframe(spark, [(None, 3), ("b", 4)], key="string", y="int")
    assert_same_rows(
        full_outer_join_all(left_df, right_df, on=["key"]).collect(),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_daily_span_totals_match_brute_force(spark):
    rng = random.Random(2)
    start_date = date(2024, 2, 20)
    days = [start_date + timedelta(days=n) for n in range(20)]
    endpoints = [None, *(start_date + timedelta(days=n) for n in range(-3, 24))]
    spans = [
        (rng.choice(endpoints), rng.choice(endpoints), rng.choice([None, 1, 50]))
        for _ in range(300)
    ]
    daily_totals_df = sum_spans_by_day(
        create_dataframe(spark, spans, since="date", until="date", n="bigint"),
        ["n"],
        days[0],
        days[-1],
    )
    assert dict(daily_totals_df.collect()) == {
        day: sum(
            n or 0
            for since, until, n in spans
            if since and since <= day < (until or date.max)
        )
        for day in days
    }


def test_reports_violation_counts_by_column_and_constraint_type(spark):
    table = Table(
        "things",
        dict(id="bigint", code="string", size="int", colour="string", owner="bigint"),
        required=("id", "size"),
        unique=("code",),
        references=dict(owner="owners"),
        allowed=dict(colour=("red",)),
        checks=dict(size="size > 0"),
    )
    valid_rows = [
        (1, "a", 1, "red", 10),
        (2, None, 2, None, None),
        (3, None, 2, None, None),
    ]
    invalid_rows = [(1, "a", 0, "Red", 11), (None, "b", None, "red", 11)]
    parent_tables = {"owners": create_dataframe(spark, [(10,)], owner_id="bigint")}

    def get_violation_counts(rows):
        return count_violations(
            create_dataframe(spark, rows, **table.columns), table, parent_tables
        )

    raise_on_violations(spark, get_violation_counts, [valid_rows])
    with pytest.raises(ConstraintError, match=r"things\.size \(2\)") as exc_info:
        raise_on_violations(spark, get_violation_counts, [valid_rows + invalid_rows])
    assert {
        (row.column_name, row.kind): row.breaches for row in exc_info.value.breaches
    } == {
        ("id", "value"): 1,
        ("size", "value"): 2,
        ("colour", "value"): 1,
        ("id", "unique"): 1,
        ("code", "unique"): 1,
        ("owner", "foreign_key"): 2,
    }

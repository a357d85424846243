from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.extracts import create_dataframe
from tests.sessions import explain_plan
from tillhouse.operators.numbering import nulls_last, with_row_numbers
from tillhouse.operators.ranges import RangeBounds
from tillhouse.schema import MONEY, TIME


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(3).sample(range(-(10**12), 10**12), 3000),
    ]
    df = create_dataframe(spark, zip(ids), id="bigint").repartition(partitions)
    row_numbers = dict(with_row_numbers(df, ["id"], "number", start=2**40).collect())
    assert row_numbers == {
        row_id: number for number, row_id in enumerate(sorted(ids), start=2**40)
    }


def test_orders_sub_millisecond_timestamps_with_nulls_last(spark):
    rng = random.Random(4)
    start = datetime(2024, 3, 10, 2, 30)
    rows = [
        (i, rng.choice([None, start + timedelta(microseconds=rng.randrange(1500))]))
        for i in range(2000)
    ]
    numbered_df = with_row_numbers(
        create_dataframe(spark, rows, id="bigint", at=TIME),
        [*nulls_last("at"), "id"],
        "number",
    )
    expected = sorted(rows, key=lambda row: (row[1] or datetime.max, row[0]))
    assert [tuple(row) for row in numbered_df.orderBy("number").collect()] == [
        (*r, n + 1) for n, r in enumerate(expected)
    ]


def test_orders_by_descending_amount_then_text_by_code_point(spark):
    rng = random.Random(5)
    rows = [
        (i, rng.choice(["0.10", "-3", "9999999999.99"]), rng.choice('aB"\\ａ😀'))
        for i in range(600)
    ]
    amounts_df = create_dataframe(spark, rows, id="bigint", amount=MONEY, name="string")
    numbered_df = with_row_numbers(
        amounts_df, [-F.col("amount"), "name", "id"], "number"
    ).orderBy("number")
    expected = sorted(rows, key=lambda row: (-float(row[1]), row[2], row[0]))
    assert [row.id for row in numbered_df.collect()] == [row[0] for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert with_row_numbers(spark.range(0), ["id"], "number").collect() == []


def test_skewed_leading_sort_key_is_split_into_balanced_ranges(spark):
    keys_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 5, id) AS day", "id")
    sizes = [
        size
        for _, size in RangeBounds.of(keys_df)
        .assign(keys_df, "range", "day", "id")
        .groupBy("range")
        .count()
        .collect()
    ]
    assert sum(sizes) == 90_000
    assert max(sizes) < 9_000
    assert "SinglePartition" not in explain_plan(
        with_row_numbers(keys_df, ["day", "id"], "number")
    )

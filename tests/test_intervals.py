from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.extracts import create_dataframe
from tests.sessions import configured, explain_plan
from tillhouse.operators.intervals import with_max_covering_rank, find_uncovered_points
from tillhouse.schema import TIME

NAMES = ("key", "at", "opens", "closes")


def generate_case(seed, unit, num_duplicates):
    """Generate points and variable-length intervals on a coarse grid so many endpoints coincide. Key 1 is a hot key."""
    rng = random.Random(seed)

    def random_key():
        return rng.choice(
            [1, 1, 1, 1, None, rng.randrange(2, 30), rng.randrange(2, 30)]
        )

    def random_timestamp():
        return (
            None
            if rng.random() < 0.02
            else datetime(1969, 12, 31, 23, 59, 59) + unit * rng.randrange(4000)
        )

    def random_interval(interval_id):
        start = random_timestamp()
        duration = unit * rng.choice([-1, 0, 0, 1, 1, 2, 3, 5, 9] * 40 + [60, 300, 900])
        is_open_ended = start is None or (
            rng.random() < 0.02 and start > datetime(1970, 1, 1) + unit * 3000
        )
        return (
            interval_id,
            random_key(),
            start,
            None if is_open_ended else start + duration,
            rng.randrange(10**6),
        )

    points = [(point_id, random_key(), random_timestamp()) for point_id in range(700)]
    points += [(-1, 1, datetime.min), (-2, 1, datetime.max)]
    intervals = [random_interval(interval_id) for interval_id in range(900)]
    return (
        points + points[:50] + [points[0]] * num_duplicates,
        intervals + [intervals[0]] * num_duplicates,
    )


def covering_intervals(point, intervals):
    _, key, timestamp = point
    return [
        row
        for row in intervals
        if key is not None
        and row[1] == key
        and row[2] is not None
        and row[2] <= timestamp <= (row[3] or datetime.max)
    ]


@pytest.mark.parametrize(
    "seed, unit, copies",
    [
        (1, timedelta(microseconds=1), 0),
        (2, timedelta(seconds=1), 800),
        (3, timedelta(hours=7), 0),
    ],
)
def test_interval_operators_match_brute_force(spark, seed, unit, copies):
    points, intervals = generate_case(seed, unit, copies)
    points_df = create_dataframe(spark, points, id="bigint", key="bigint", at=TIME)
    intervals_df = create_dataframe(
        spark,
        intervals,
        span="bigint",
        key="bigint",
        opens=TIME,
        closes=TIME,
        weight="bigint",
    )
    expected = {
        p[0]: max((row[4] for row in covering_intervals(p, intervals)), default=None)
        for p in set(points)
        if p[2]
    }
    assert 50 < sum(weight is None for weight in expected.values()) < len(expected) - 50

    uncovered = (
        find_uncovered_points(points_df, intervals_df, *NAMES).select("id").collect()
    )
    assert sorted(row.id for row in uncovered) == sorted(
        point_id for point_id, weight in expected.items() if weight is None
    )

    actual = (
        with_max_covering_rank(points_df, intervals_df, *NAMES, F.col("weight"), "best")
        .select("id", "best")
        .collect()
    )
    assert len(actual) == len(expected)
    assert dict(actual) == expected


def test_single_hot_key_is_spread_across_partitions_without_join(spark):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    points_df = spark.range(20_000).selectExpr(
        "id", "1L AS key", f"{timestamp_expr} AS at"
    )
    intervals_df = points_df.selectExpr(
        "id AS span", "key", "at AS opens", "CAST(NULL AS timestamp_ntz) AS closes"
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        result_df = with_max_covering_rank(
            points_df, intervals_df, *NAMES, F.col("span"), "best"
        )
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count_if(F.expr("best = id")))
            .collect()
        )
        assert "Join" not in explain_plan(result_df)
    assert sum(row[2] for row in partition_stats) == 20_000
    assert max(row[1] for row in partition_stats) < 3_000

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.sessions import configured, explain_plan
from tillhouse.operators.lookup import find_hot_keys, lookup
from tillhouse.operators.sizing import fits_broadcast, sample_for_planning
from tillhouse.session import run_concurrently

ROWS = 60_000
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
SKEWS = {
    "hot key": ("id", "if(id % 3 = 0, 7, id)"),
    "many nulls": ("id", "if(id % 3 = 0, NULL, id)"),
    "mostly nulls": (
        "id",
        "CASE WHEN id % 10 < 7 THEN NULL WHEN id % 10 < 9 THEN 7 ELSE id END",
    ),
    "hot unknown key": ("id", "if(id % 3 = 0, -1, id)"),
    "heap of copies": ("if(id % 3 = 0, 0, id)", "if(id % 3 = 0, 7, id)"),
}


def make_skewed_df(spark, skew, size=ROWS):
    row_id_expr, key_expr = SKEWS[skew]
    return spark.range(size, numPartitions=8).selectExpr(
        f"{row_id_expr} AS row_id", f"{key_expr} AS key"
    )


def make_lookup_df(spark, size=ROWS):
    return spark.range(size // 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("skew", ["hot key", "mostly nulls", "hot unknown key"])
def test_salted_join_matches_plain_join(spark, no_broadcast, skew, how):
    skewed_df = make_skewed_df(spark, skew, 600)
    lookup_df = make_lookup_df(spark, 600)
    expected_df = skewed_df.join(lookup_df, "key", how)
    joined_df = lookup(skewed_df, lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.parametrize("skew", SKEWS)
def test_lookup_avoids_skewed_partitions(spark, no_broadcast, skew):
    with configured(spark, FIXED_PARTITIONS):
        joined_df = lookup(
            make_skewed_df(spark, skew), make_lookup_df(spark), "key", copies=True
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("value"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < ROWS / 8


def test_find_hot_keys_returns_only_skewed_keys(spark):
    assert find_hot_keys(spark.range(ROWS).toDF("key"), "key") == {}
    assert find_hot_keys(spark.range(0).toDF("key"), "key") == {}
    assert find_hot_keys(make_skewed_df(spark, "mostly nulls"), "key") == pytest.approx(
        {None: 0.7, 7: 0.2}, abs=0.03
    )


def test_find_hot_keys_detects_skew_in_sample_of_large_table(spark):
    assert find_hot_keys(
        make_skewed_df(spark, "hot key", 20_000_000), "key"
    ) == pytest.approx({7: 1 / 3}, abs=0.02)


def test_broadcasts_only_tables_known_to_be_small(spark):
    large_df = spark.range(5_000_000).toDF("key")
    assert "BroadcastHashJoin" in explain_plan(
        lookup(large_df, make_lookup_df(spark), "key")
    )
    assert "Broadcast" not in explain_plan(
        lookup(large_df, make_lookup_df(spark, 10**9), "key")
    )
    assert not fits_broadcast(
        spark.sparkContext.parallelize([(1,)], 1).toDF("key bigint")
    )


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark):
    joined_df = lookup(
        spark.range(-1, 2).toDF("key"), make_lookup_df(spark, 8_000_000), "key"
    )
    assert "BroadcastHashJoin LeftSemi" in explain_plan(joined_df)
    assert_same_rows(joined_df.collect(), [(-1, None), (0, 0), (1, -1)])


def test_join_key_is_sampled_once_across_concurrent_joins(spark, no_broadcast):
    skewed_df = make_skewed_df(spark, "hot key")
    with patch(
        "tillhouse.operators.lookup.sample_for_planning", wraps=sample_for_planning
    ) as sample_spy:
        run_concurrently(
            spark,
            lambda how: lookup(skewed_df, make_lookup_df(spark), "key", how),
            ["left", "inner", "semi", "anti"],
        )
    assert sample_spy.call_count == 1


@pytest.mark.parametrize("skew", ["hot key", "heap of copies"])
def test_deduplicates_only_when_skew_comes_from_duplicate_rows(
    spark, no_broadcast, skew
):
    joined_df = lookup(
        make_skewed_df(spark, skew), make_lookup_df(spark), "key", copies=True
    )
    assert ("Aggregate" in explain_plan(joined_df)) == (skew == "heap of copies")


def test_salt_count_scales_with_key_frequency(spark, no_broadcast):
    skewed_df = spark.range(ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 25 = 1 THEN 8 ELSE id END AS key"
    )
    with configured(spark, FIXED_PARTITIONS):
        joined_df = lookup(skewed_df, make_lookup_df(spark), "key").select(
            "key", "value", F.spark_partition_id().alias("task")
        )
        partitions_per_key = dict(
            joined_df.distinct()
            .filter("key IN (7, 8)")
            .groupBy("key")
            .count()
            .collect()
        )
    assert 1 < partitions_per_key[8] <= 4 < 16 < partitions_per_key[7]

"""Helpers for building, combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.common import collection_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(*dfs: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have at most one row per join key `on` and no other columns in common.

    Equivalent to a null-safe full outer join of all inputs, in a single shuffle. Without `on`, it merges
    single-row aggregates into one row.
    """
    unioned_df = union_by_name(dfs)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned_df.columns
        if name not in on
    ]
    return unioned_df.groupBy(*on).agg(*agg_exprs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings values inside the JVM. `schema` is DDL, such as "id int, name string"."""
    return spark.sql("SELECT 1").select(
        F.inline(collection_literal(list(rows), f"array<struct<{schema}>>"))
    )


def aggregate_with_subtotals(
    df: DataFrame, total_labels: Mapping[str, Any], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate `measures` over a cube of the columns in `total_labels`.

    A rolled-up column shows its label from `total_labels`, so nulls in the data remain a separate group. A
    placeholder row guarantees a grand total for empty input, so the measures must ignore an all-null row.
    """
    placeholder_df = df.sparkSession.sql("SELECT false AS _real")
    cube_df = (
        union_by_name([df.withColumn("_real", F.lit(True)), placeholder_df])
        .cube(*total_labels)
        .agg(
            F.max("_real").alias("_real"),
            *(F.grouping(name).alias(f"_all_{name}") for name in total_labels),
            *measures,
        )
    )
    grouping_flags = [f"_all_{name}" for name in total_labels]
    labelled_columns = {
        name: F.when(F.col(f"_all_{name}") == 1, label).otherwise(F.col(name))
        for name, label in total_labels.items()
    }
    is_grand_total = " AND ".join(f"{flag} = 1" for flag in grouping_flags)
    return (
        cube_df.filter(f"_real OR {is_grand_total}")
        .withColumns(labelled_columns)
        .drop("_real", *grouping_flags)
    )

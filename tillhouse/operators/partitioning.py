"""Repartitioning that scales the task count with input size to keep per-task memory bounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import collection_literal
from tillhouse.operators.lookup import find_hot_keys
from tillhouse.operators.sizing import estimate_task_count


def repartition_by_key(
    df: DataFrame, key: str, sources: Sequence[DataFrame]
) -> DataFrame:
    """Repartition `df` ahead of an aggregation by `key` that barely reduces the row count.

    Otherwise, partial aggregation holds a whole input split in a hash table for no benefit. It only helps with
    hot keys, so skewed input is returned unchanged. `sources` are the tables used to estimate size and detect
    skew; DataFrames with the same sources are co-partitioned and can be joined without another shuffle.
    """
    num_tasks = estimate_task_count(*sources)
    if not num_tasks or any(find_hot_keys(source, key) for source in sources):
        return df
    return df.repartition(num_tasks, key)


def repartition_by_position(
    df: DataFrame,
    output_column: str,
    position: Column,
    row_id: str,
    sample_counts: Mapping[int | None, int],
    num_tasks: int,
) -> DataFrame:
    """Range-partition `df` evenly by ascending integer `position`, nulls first, and add each row's partition id.

    `sample_counts` holds each position's frequency in a sample. Positions must be dense, like calendar days.
    A position that spans several partitions is split by a hash of `row_id`, so duplicates land in the same task.
    """
    sampled_positions = [pos for pos in sample_counts if pos is not None] or [0]
    min_pos = min(sampled_positions)
    max_pos = max(sampled_positions)
    bucket_sizes = [
        sample_counts.get(pos, 0) for pos in (None, *range(min_pos, max_pos + 1))
    ]
    bucket_index = F.when(position.isNull(), 0).otherwise(
        F.least(F.greatest(position, F.lit(min_pos)), F.lit(max_pos)) - min_pos + 1
    )
    bucket_offset = collection_literal(
        list(accumulate(bucket_sizes, initial=0)), "array<bigint>"
    )[F.col(output_column)]
    bucket_size = collection_literal(
        [max(count, 1) for count in bucket_sizes], "array<bigint>"
    )[F.col(output_column)]
    partition_id = (
        (bucket_offset + F.pmod(F.xxhash64(row_id), bucket_size))
        * num_tasks
        / (sum(bucket_sizes) + 1)
    )
    return (
        df.withColumn(output_column, bucket_index)
        .withColumn(output_column, partition_id.cast("int"))
        .repartitionById(num_tasks, output_column)
    )

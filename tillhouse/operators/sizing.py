"""Size estimates from plan statistics and session config, available before a job runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# The size Spark reports for an input without statistics.
_UNKNOWN_SIZE = 2**63 - 1
# A deliberately high estimate of a row's size on disk.
_BYTES_PER_ROW = 512
# Target on-disk bytes per task. Rows are roughly 30x larger in hash tables and sort buffers.
BYTES_PER_TASK = 8 << 20
# The driver tracks every task, so cap their count. Past the cap, each task processes more data.
_MAX_TASKS = 1 << 16


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's leaf inputs. An input without statistics counts as `_UNKNOWN_SIZE`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Estimate the task count that gives each task `BYTES_PER_TASK` of input, with at least one task per core.

    Returns None if the inputs fit in one task or their size is unknown; the session's partition count then suffices.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(input_bytes, dfs))
    if total_bytes <= BYTES_PER_TASK or total_bytes >= _UNKNOWN_SIZE:
        return None
    num_partitions = shuffle_partitions(spark)
    min_tasks = min(num_partitions, spark.sparkContext.defaultParallelism)
    max_tasks = max(num_partitions, _MAX_TASKS)
    return max(min_tasks, min(max_tasks, math.ceil(total_bytes / BYTES_PER_TASK)))


def sample_for_planning(rows: DataFrame, min_rows: int) -> DataFrame:
    """Return a uniform sample for partition planning. It never affects query results.

    The fraction is derived from the input size to avoid a count pass. The sample can only have fewer than
    `min_rows` rows when the row count is low relative to the input size.
    """
    total_bytes = input_bytes(rows)
    fraction = (
        1.0
        if total_bytes >= _UNKNOWN_SIZE
        else min_rows * _BYTES_PER_ROW / max(total_bytes, 1)
    )
    return rows if fraction >= 1 else rows.sample(fraction, seed=0)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether all inputs of `rows` together are within `spark.sql.autoBroadcastJoinThreshold`.

    This bounds `rows` itself as long as it only filters, aggregates and looks up its inputs.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold > 0 and input_bytes(rows) <= threshold

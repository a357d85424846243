"""Distinct counts over data that may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the exact number of distinct integer ids as `count`, grouped by all other columns.

    Deduplicating first would shuffle every row. Instead, each task packs up to 64 adjacent ids of a group
    into one bitmap, and only the bitmaps are shuffled. Sparse ids cost no more than shuffling the rows
    themselves.
    """
    group_columns = [name for name in df.columns if name != id_column]
    bucket_counts = df.groupBy(*group_columns, F.shiftright(id_column, 6)).agg(
        F.expr(f"bit_count(bit_or(shiftleft(1L, int({id_column} & 63)))) AS ids")
    )
    return bucket_counts.groupBy(*group_columns).agg(F.sum("ids").alias("count"))

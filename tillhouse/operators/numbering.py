"""Gap-free row numbers over a whole table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column, collection_literal
from tillhouse.operators.ranges import RangeBounds
from tillhouse.operators.sizing import fits_broadcast

_RANGE_COLUMN = "_range"


def nulls_last(column: Column | str) -> list[Column]:
    """Return two ascending sort keys that together order `column` with nulls last."""
    return [to_column(column).isNull(), to_column(column)]


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    start: int = 1,
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers from `start`, in ascending order of `order_by`, which must have no ties.

    Rows are range-partitioned. Each range is numbered by its own task and offset by the row count of the
    preceding ranges, so no task processes the whole table and the result is independent of input partitioning.
    `profile` is a cheaper DataFrame with the same sort key distribution, used to compute the range bounds.
    """
    sort_keys = [
        to_column(key).alias(f"key{position}") for position, key in enumerate(order_by)
    ]
    ranges = RangeBounds.of((df if profile is None else profile).select(*sort_keys))
    with_range_df = ranges.assign(df, _RANGE_COLUMN, *order_by)
    range_counts = dict(with_range_df.groupBy(_RANGE_COLUMN).count().collect())
    offsets = accumulate(
        (range_counts.get(index, 0) for index in range(len(ranges.bounds))),
        initial=start - 1,
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by)
    )
    return with_range_df.withColumn(
        output_column,
        collection_literal(list(offsets), "array<bigint>")[F.col(_RANGE_COLUMN)]
        + local_row_number,
    ).drop(_RANGE_COLUMN)


def with_catalog_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    *,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Like `with_row_numbers`, for a reference table such as products, or a `df` with one row per row of `catalog`.

    A table small enough to broadcast is numbered in a single partition, without range partitioning.
    """
    if fits_broadcast(df if catalog is None else catalog):
        return df.coalesce(1).withColumn(
            output_column, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    return with_row_numbers(df, order_by, output_column)

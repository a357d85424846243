"""Range partitioning with fixed, evenly distributed boundaries.

`repartitionByRange` resamples on every execution. Running totals need identical ranges in two passes, one to
sum each range and one to accumulate within it, so the boundaries are sampled once and embedded as a literal.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.common import collection_literal
from tillhouse.operators.sizing import (
    sample_for_planning,
    shuffle_partitions,
    estimate_task_count,
)

# Ranges are hash-partitioned, so each partition needs several to limit skew from collisions.
_RANGES_PER_PARTITION = 4
# The bounds are serialized with every task, so cap their count. Past the cap, each range holds more rows.
_MAX_RANGES = 1 << 14
_SAMPLE_ROWS_PER_RANGE = 8


@dataclass(frozen=True)
class RangeBounds:
    """Ascending lower bounds of every range except the first. The range count scales with the task count."""

    bounds: list[dict[str, Any]]
    schema: StructType

    @classmethod
    def of(cls, keys: DataFrame) -> RangeBounds:
        """Compute bounds for similarly sized ranges of `keys`, sorted by all columns ascending, nulls first."""
        num_partitions = max(
            shuffle_partitions(keys.sparkSession), estimate_task_count(keys) or 1
        )
        num_ranges = min(_MAX_RANGES, _RANGES_PER_PARTITION * num_partitions)
        sample_size = num_ranges * _SAMPLE_ROWS_PER_RANGE
        sample_df = (
            sample_for_planning(keys, sample_size)
            .orderBy(F.rand(seed=1))
            .limit(sample_size)
        )
        sorted_rows = (
            sample_df.orderBy(*keys.columns).select(F.to_json(F.struct("*"))).collect()
        )
        boundary_rows = sorted_rows[_SAMPLE_ROWS_PER_RANGE::_SAMPLE_ROWS_PER_RANGE]
        return cls(
            [json.loads(text, parse_float=Decimal) for (text,) in boundary_rows],
            keys.schema.toNullable(),
        )

    @property
    def has_ties(self) -> bool:
        """Whether adjacent bounds are equal, meaning that a hot key spans more than one range."""
        return any(lower == upper for lower, upper in pairwise(self.bounds))

    def lower_bound(self, index: Column) -> Column:
        """Return the lower bound of range `index`, or null for the first range or an index past the last."""
        # Re-sort because JSON truncates timestamps to milliseconds, which can reorder close bounds.
        return F.get(
            F.sort_array(collection_literal(self.bounds, ArrayType(self.schema))),
            index - 1,
        )

    def assign(
        self, df: DataFrame, output_col: str, *key_cols: Column | str
    ) -> DataFrame:
        """Add each row's 0-based range index, using a binary search unrolled for Spark code generation."""
        indexed_df = df.withColumns(
            {"_key": F.struct(*key_cols).cast(self.schema), output_col: F.lit(0)}
        )
        for bit in reversed(range(len(self.bounds).bit_length())):
            candidate = F.col(output_col) + (1 << bit)
            meets_bound = self.lower_bound(candidate) <= F.col("_key")
            indexed_df = indexed_df.withColumn(
                output_col, F.when(meets_bound, candidate).otherwise(F.col(output_col))
            )
        # A downstream filter on the index would be pushed through every search step, tripling in size each time.
        # The explode prevents this because a generator blocks predicate pushdown.
        return indexed_df.withColumn(output_col, F.explode(F.array(output_col))).drop(
            "_key"
        )

"""Run NumPy code over a text column in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.expressions import or_empty, with_fields

# Pickle task code by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(tillhouse)

SLICE_BYTES = 1 << 21
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return RaggedArray(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Sum a (label, feature) weight matrix over each row's feature indices, returning a (row, label) matrix."""
        return np.stack(
            [
                RaggedArray(per_label[self.values], self.offsets).sums()
                for per_label in weights
            ],
            axis=1,
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices. A slice may exceed `target_size` by less than the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to `SLICE_BYTES` unless the session already configures it.

    Batches are buffered off-heap in both the JVM and Python, so at Spark's default 64 MB they dominate memory use.
    """
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, SLICE_BYTES)


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def annotate(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[..., Sequence[Any]],
    output_ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `output_ddl`, which `batch_fn` returns in order given a text list and a list per extra column.

    Only those inputs are sent to Python. Texts are never split, so task memory scales with `SLICE_BYTES` or the
    longest text, whichever is larger.
    """
    set_default_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in text_slices(inputs[0]):
                results = batch_fn(
                    *(values[row_slice].to_pylist() for values in inputs)
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    inputs = F.struct(
        *(
            col.alias(f"input{i}")
            for i, col in enumerate([to_valid_utf8(text_col), *extra_cols])
        )
    )
    return with_fields(df, F.arrow_udf(process_batches, schema)(inputs), schema.names)

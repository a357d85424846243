"""String and array column expressions that scale near-linearly with input length."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column

Combine = Callable[[Column, Column], Column]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(to_column(text).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. An array function would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sliding_reduce(values: Column, width: int, combine: Combine) -> Column:
    """Left-fold each sliding window of `width` elements. A shorter array forms a single null-padded window."""

    def reduce_windows(array: Column) -> Column:
        n_windows = F.greatest(F.size(array) - (width - 1), F.lit(1))
        acc = F.slice(array, 1, n_windows)
        for offset in range(1, width):
            acc = F.zip_with(
                acc,
                F.slice(array, offset + 1, n_windows),
                lambda left, right: combine(left, right),
            )
        return acc

    return let(values, reduce_windows)


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Compute an inclusive prefix scan in log2(size) passes. `combine` must be associative."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, apply_step)

    return let(values, scan)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_fields(df: DataFrame, result: Column, names: Iterable[str]) -> DataFrame:
    """Compute the struct `result` once per row and add the named fields as columns.

    Wrapping it in a generator (`explode`) prevents Spark from inlining the expression into downstream filters.
    """
    temp_col = unique_column_name(df, "result")
    computed = df.withColumn(temp_col, F.explode(F.array(result)))
    return computed.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def document_key(doc_id: str, text: str) -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows with the same id and text are one document."""
    return F.struct(
        F.col(doc_id).alias("id"), F.xxhash64(or_empty(text)).alias("digest")
    )

"""Many-to-one joins that tolerate key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary, proxy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import first_match, quoted
from tillhouse.operators.sizing import (
    fits_broadcast,
    sample_for_planning,
    shuffle_partitions,
    estimate_task_count,
)
from tillhouse.session import once_each

_SALT_COLUMN = "_salt"
_SAMPLE_ROWS_PER_PARTITION = 400
_SALTS_PER_PARTITION = 4
# Hot key estimates per DataFrame, cached until the DataFrame is garbage collected.
_HOT_KEY_CACHE: WeakKeyDictionary = WeakKeyDictionary()


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    profile: DataFrame | None = None,
    catalog: DataFrame | None = None,
    copies: bool = False,
    row_id: str | None = None,
    exploded: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which must have one row per join key; `how` is left, inner, semi or anti.

    The lookup table is broadcast if it passes the size check. Otherwise the join shuffles, and hot keys,
    including null, are salted across multiple tasks. For a composite join key, only the first column is
    checked for skew.

    Args:
        profile: A DataFrame with the same key distribution as `rows` that is cheaper to scan, usually the
            source table.
        catalog: Size-checked instead of `lookup_df`, which must have one narrow row per row of `catalog`.
        copies: Whether `rows` may contain exact duplicates that the caller drops afterwards. If so, they are
            deduplicated before the join if and only if they could overload a task.
        row_id: A column that identifies each row. Without it, the salt hashes all columns, which prevents
            column pruning.
        exploded: Whether `rows` may be much larger than its inputs, making their size an unreliable estimate.
        sized: Whether to derive the number of shuffle tasks from the input size. Use it for joins of little
            more than ids, which compress so well that Spark would put millions into one task, or broadcast
            them despite the size check.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df if catalog is None else catalog):
        return rows.join(F.broadcast(lookup_df), on, how)
    if not exploded and fits_broadcast(rows):
        return rows.join(
            lookup_df.join(F.broadcast(rows.select(on).distinct()), on, "semi"), on, how
        )

    key = on[0]
    profile = rows if profile is None else profile
    hot_keys = find_hot_keys(profile, key)
    hash_columns = [row_id] if row_id else rows.columns
    num_tasks = estimate_task_count(rows, lookup_df) if sized else None
    if how in ("inner", "semi"):
        hot_keys.pop(None, None)
    if hot_keys and copies and has_duplicate_skew(profile):
        rows = rows.distinct()
    if hot_keys.get(None, 0) > 0.5:
        # Most join keys are null. A second scan is cheaper than shuffling rows that can never match.
        del hot_keys[None]
        joined_df = _salted_join(
            rows.filter(F.col(key).isNotNull()),
            lookup_df,
            on,
            how,
            hot_keys,
            hash_columns,
            num_tasks,
        )
        return joined_df.unionByName(
            rows.filter(F.col(key).isNull()), allowMissingColumns=True
        )
    return _salted_join(rows, lookup_df, on, how, hot_keys, hash_columns, num_tasks)


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, float]:
    """Return the keys that would each fill over half a shuffle partition, with their estimated share of the rows.

    There are at most twice as many hot keys as partitions, regardless of table size. Results are cached, so
    each column of a DataFrame is sampled only once.
    """
    return dict(
        _HOT_KEY_CACHE.setdefault(
            rows, once_each(partial(_sample_hot_keys, proxy(rows)))
        )(key)
    )


def has_duplicate_skew(rows: DataFrame) -> bool:
    """Return whether duplicates of one row might overload a task, detected as a hot key in the first (id) column."""
    return not fits_broadcast(rows) and bool(find_hot_keys(rows, rows.columns[0]))


def _sample_hot_keys(rows: DataFrame, key: str) -> dict[Any, float]:
    num_partitions = shuffle_partitions(rows.sparkSession)
    sample_df = sample_for_planning(
        rows.select(key), _SAMPLE_ROWS_PER_PARTITION * num_partitions
    )
    key_counts = sample_df.rollup(key).agg(
        F.count("*").alias("rows"), F.grouping(key).alias("is_total")
    )
    top_counts = key_counts.orderBy(F.desc("is_total"), F.desc("rows")).take(
        1 + 2 * num_partitions
    )
    shares = {
        row[key]: row["rows"] / top_counts[0]["rows"]
        for row in top_counts[1:]
        if row["rows"] > 1
    }
    return {
        value: share
        for value, share in shares.items()
        if share > 1 / (2 * num_partitions)
    }


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    hot_keys: dict[Any, float],
    hash_columns: list[str],
    num_tasks: int | None,
) -> DataFrame:
    """Join on (key, salt). The salt is a hash of the row, so partitioning is deterministic across task retries."""
    if not hot_keys:
        return _join(rows, lookup_df, on, how, num_tasks)
    key = F.col(on[0])
    num_partitions = shuffle_partitions(rows.sparkSession)
    # Each key's salt count scales with its share of rows. Rounding to powers of two keeps the expression short.
    keys_by_salt_count: dict[int, list[Any]] = {}
    for value, share in hot_keys.items():
        keys_by_salt_count.setdefault(
            _SALTS_PER_PARTITION << math.ceil(math.log2(share * num_partitions)), []
        ).append(value)
    salt_count = first_match(
        (
            (key.isin(values) | (key.isNull() & (None in values)), count)
            for count, values in keys_by_salt_count.items()
        ),
        1,
    )
    salted_df = rows.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(*map(quoted, hash_columns)), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return _join(salted_df, replicated_df, [*on, _SALT_COLUMN], how, num_tasks).drop(
        _SALT_COLUMN
    )


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    num_tasks: int | None,
) -> DataFrame:
    if num_tasks:
        rows = rows.repartition(num_tasks, *on)
        lookup_df = lookup_df.repartition(num_tasks, *on).hint("merge")
    return rows.join(lookup_df, on, how)

"""Compact a stored table's many small files into a few large ones without changing its rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.common import quoted
from tillhouse.operators.frames import literal_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Commit, Snapshot, TableStore

FileLayout = dict[str, Counter]

TARGET_FILE_BYTES = 128 << 20
_MAX_ATTEMPTS = 3


class CompactionError(Exception):
    """Raised when the compacted files don't match the table's original rows. The files are not published."""


def compact_table(
    store: TableStore, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have a file above twice the target size, or several below a quarter of it.

    The new files are published atomically, and only if their row count and checksum match the old ones. Other
    partitions, the table's export and streaming progress are preserved. Stop any stream writing to the table first.
    Returns the columns state (before, after), files, bytes and rows.
    """
    before = store.snapshot()
    old_layout = new_layout = _get_file_layout(before, name, target_bytes)
    if partitions := _find_partitions_to_compact(old_layout):
        with store.commit() as commit:
            # Rows compress better in large files than in small ones, so the first file count estimate may be off.
            for _ in range(_MAX_ATTEMPTS):
                if _find_partitions_to_compact(new_layout):
                    new_layout = _compact_partitions(
                        commit, name, new_layout, target_bytes
                    )
            old_checksum, new_checksum = run_concurrently(
                store.spark,
                lambda snapshot: _checksum(snapshot.read(name, partitions)),
                (before, commit),
            )
            if old_checksum != new_checksum:
                raise CompactionError(
                    f"the rewritten files of {name} differ from the old ones"
                )

    def get_stats(state: str, snapshot: Snapshot, layout: FileLayout) -> dict:
        total = sum(layout.values(), Counter())
        return {
            "state": state,
            "files": total["files"],
            "bytes": total["bytes"],
            "rows": snapshot.read(name).count(),
        }

    stats = [
        get_stats("before", before, old_layout),
        get_stats("after", store.snapshot(), new_layout),
    ]
    return literal_rows(
        store.spark, stats, "state string, files bigint, bytes bigint, rows bigint"
    )


def _get_file_layout(snapshot: Snapshot, name: str, target_bytes: int) -> FileLayout:
    """Return each partition's size in bytes and its total, small and oversized file counts, without opening files."""
    partition_by_path = {
        path: partition
        for partition, paths in snapshot.parts(name).items()
        for path in paths
    }
    layout = {partition: Counter() for partition in partition_by_path.values()}
    if partition_by_path:
        files = snapshot.spark.read.format("binaryFile").load(
            [f"{snapshot.folder}/{path}" for path in partition_by_path]
        )
        dir_stats = files.groupBy(
            F.regexp_extract("path", ".*/(tables/.+/v[0-9]+-.+)/", 1)
        ).agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.count_if(F.col("length") < target_bytes / 4).alias("small"),
            F.count_if(F.col("length") > 2 * target_bytes).alias("oversized"),
        )
        for path, *counts in dir_stats.collect():
            layout[partition_by_path[path]].update(
                dict(zip(dir_stats.columns[1:], counts))
            )
    return layout


def _find_partitions_to_compact(layout: FileLayout) -> list[str]:
    return [
        partition
        for partition, stats in layout.items()
        if stats["oversized"] or stats["small"] > 1
    ]


def _compact_partitions(
    commit: Commit, name: str, layout: FileLayout, target_bytes: int
) -> FileLayout:
    def rewrite_partition(partition: str) -> None:
        commit.rewrite(
            name,
            partition,
            commit.parts(name)[partition],
            math.ceil(layout[partition]["bytes"] / target_bytes),
        )

    run_concurrently(
        commit.spark, rewrite_partition, _find_partitions_to_compact(layout)
    )
    return _get_file_layout(commit, name, target_bytes)


def _checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. xxhash64 skips nulls, so null indicators are hashed too."""
    columns = [F.col(quoted(name)) for name in df.columns]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()

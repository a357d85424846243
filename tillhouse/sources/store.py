"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place loses the table if a job fails midway. Every write therefore goes to a new
subfolder, and a small versioned manifest, written last, lists the current subfolders. A failed job
leaves the published tables unchanged and can safely be rerun. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
MAX_FOLDERS_PER_PARTITION = 12


class NotPublished(LookupError):
    """Raised when a requested table or export is not published in the store."""


@dataclass
class Snapshot:
    """The tables of one manifest version and the metadata (`notes`) committed with them."""

    spark: SparkSession
    folder: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(
        self, name: str, partitions: Iterable[int | str] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. An unpartitioned table is always read in full."""
        partition_paths = self.parts(name)
        selected = (
            partition_paths
            if partitions is None
            else {_DEFAULT_PARTITION, *map(str, partitions)}
        )
        return self.read_folders(
            name,
            [
                path
                for value in sorted(selected)
                for path in partition_paths.get(value, ())
            ],
        )

    def parts(self, name: str) -> dict[str, list[str]]:
        """Return a table's subfolders, keyed by partition value."""
        if name not in self:
            raise NotPublished(f"no table {name} is published in {self.folder}")
        return self.tables[name]["parts"]

    def read_folders(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given subfolders using a table's schema."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        if not paths:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins on these constant columns.
            return (
                self.spark.range(1)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    @property
    def exported(self) -> list[str]:
        """Names of the tables with an up-to-date CSV export. Any change to a table invalidates its export."""
        return [name for name, table in self.tables.items() if "export" in table]

    def export_path(self, name: str) -> str:
        if name not in self.exported:
            raise NotPublished(
                f"no current export of {name} is published in {self.folder}"
            )
        return f"{self.folder}/{self.tables[name]['export']}"


def stream_progress_key(table: str) -> str:
    """Return the key in `notes` that tracks the progress of the stream writing to `table`."""
    return f"stream into {table}"


class Commit(Snapshot):
    """A pending snapshot with read-your-writes semantics.

    In methods that accept them, `partition_expr` is an integer expression that partitions a table for later
    partial updates, and `sort_by` lists the columns by which the rows of each file are sorted.
    """

    def write(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self._record(name, df, self._save(name, df, partition_expr))
        return self.read(name)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return them as stored."""
        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark,
                    lambda name: self.write(name, builders[name]()),
                    builders,
                ),
            )
        )

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Iterable[int],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions selected by `read(name, partitions)` with `df`, leaving all others untouched."""
        replaced = {_DEFAULT_PARTITION, *map(str, partitions)}
        written = self._save(name, df, partition_expr, sort_by)
        retained = {
            value: paths
            for value, paths in self._parts(name).items()
            if value not in replaced
        }
        if retained.keys() & written.keys():
            raise ValueError(
                f"rows for {name} fall into parts that are not being replaced"
            )
        self._record(name, df, retained | written, sort_by)

    def append(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Append rows to a table. The only rewrite is an occasional compaction of a partition's recent appends."""
        self._extend(name, df, self._save(name, df, partition_expr))

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
        partition_expr: Column | None = None,
        sort_by: Sequence[str] = (),
        append: bool = False,
    ) -> None:
        """Write the tables in `table_columns` in one pass, routing each row to the one named by `target_table`."""
        written = self._save(
            next(iter(table_columns)),
            df,
            F.concat_ws(".", target_table, _label(partition_expr)),
            sort_by,
        )
        for name, columns in table_columns.items():
            partition_paths = {
                key.removeprefix(f"{name}."): paths
                for key, paths in written.items()
                if key.startswith(f"{name}.")
            }
            table_sort_by = [column for column in sort_by if column in columns]
            (self._extend if append else self._record)(
                name, df.select(*columns), partition_paths, table_sort_by
            )

    def withdraw(self, name: str) -> None:
        """Drop a table from the manifest, if present. Its files are retained, and its stream progress is reset."""
        self.tables.pop(name, None)
        self.notes.pop(stream_progress_key(name), None)

    def rewrite(
        self,
        name: str,
        partition: str,
        paths: Sequence[str],
        file_count: int | None = None,
    ) -> None:
        """Compact the given subfolders of a partition into a single new subfolder."""
        df = self.read_folders(name, paths)
        sort_by = self.tables[name].get("order")
        df = df.repartition(file_count) if file_count else df.hint("rebalance")
        (compacted_path,) = self._save(
            name, df.sortWithinPartitions(*sort_by) if sort_by else df, None
        )[_DEFAULT_PARTITION]
        self.parts(name)[partition] = [
            *(path for path in self.parts(name)[partition] if path not in paths),
            compacted_path,
        ]

    def new_export_folder(self, names: Iterable[str]) -> str:
        """Register and return a new export folder, where the caller writes each table's current rows as `<table>.csv`."""
        folder = f"exports/{self._unique_name()}"
        for name in names:
            self.tables[name]["export"] = f"{folder}/{name}.csv"
        return f"{self.folder}/{folder}"

    def _unique_name(self) -> str:
        return f"v{self.version}-{uuid.uuid4().hex[:12]}"

    def _parts(self, name: str) -> dict[str, list[str]]:
        return self.parts(name) if name in self else {}

    def _extend(
        self,
        name: str,
        df: DataFrame,
        added: dict[str, list[str]],
        sort_by: Sequence[str] = (),
    ) -> None:
        existing = self._parts(name)
        self._record(
            name,
            df,
            existing
            | {
                value: existing.get(value, []) + paths for value, paths in added.items()
            },
            sort_by,
        )
        partitions_to_compact = [
            value
            for value in added
            if len(self.parts(name)[value]) > MAX_FOLDERS_PER_PARTITION
        ]
        run_concurrently(
            self.spark,
            lambda value: self._merge_latest(name, value),
            partitions_to_compact,
        )

    def _merge_latest(self, name: str, partition: str) -> None:
        """Compact a partition's most recent subfolders.

        To limit write amplification, stop before a subfolder that is larger than all newer ones combined.
        """
        paths = self.parts(name)[partition]
        sizes = [
            files.total_size(self.spark, f"{self.folder}/{path}") for path in paths
        ]
        start = len(paths) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self.rewrite(name, partition, paths[start:])

    def _record(
        self,
        name: str,
        df: DataFrame,
        partition_paths: dict[str, list[str]],
        sort_by: Sequence[str] = (),
    ) -> None:
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": partition_paths,
            "order": list(sort_by),
        }

    def _save(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None,
        sort_by: Sequence[str] = (),
    ) -> dict[str, list[str]]:
        path = f"tables/{name}/{self._unique_name()}"
        if partition_expr is None:
            df.write.parquet(f"{self.folder}/{path}")
            return {_DEFAULT_PARTITION: [path]}
        sorted_df = df.withColumn(
            _PARTITION_COLUMN, _label(partition_expr)
        ).sortWithinPartitions(_PARTITION_COLUMN, *sort_by)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.folder}/{path}")
        entries = files.list_entries(self.spark, f"{self.folder}/{path}")
        return {
            entry.name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{path}/{entry.name}"]
            for entry in entries
        }


def _label(partition_expr: Column | None) -> Column:
    """Return the partition value as a string.

    Nulls map to the default partition, as in an unpartitioned table. That partition is read and replaced along
    with any other.
    """
    return F.coalesce(F.lit(partition_expr).cast("string"), F.lit(_DEFAULT_PARTITION))


class TableStore:
    """The tables published in a folder. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else create_scratch_folder(spark, "tables").path
        )
        self._version = 0

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, which remains readable after later commits."""
        self._version = version = self._latest_version()
        manifest = (
            files.read_text(self.spark, self._manifest(version)) if version else "{}"
        )
        return Snapshot(self.spark, self.folder, **json.loads(manifest))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def write(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Create or overwrite a table in its own commit, and read it back."""
        with self.commit() as commit:
            return commit.write(name, df, partition_expr)

    @contextmanager
    def commit(self, from_scratch: bool = False) -> Iterator[Commit]:
        """Atomically commit all writes in the block, unless it raises. `from_scratch` starts from an empty snapshot."""
        latest = self.snapshot()
        commit = Commit(self.spark, self.folder, latest.version + 1)
        if not from_scratch:
            commit.tables, commit.notes = latest.tables, latest.notes
        yield commit
        manifest = {
            "version": commit.version,
            "tables": commit.tables,
            "notes": commit.notes,
        }
        files.create_text(
            self.spark, self._manifest(commit.version), json.dumps(manifest)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the latest snapshot, for the operator's retention job to delete."""
        latest = self.snapshot()
        paths = [
            path
            for table in latest.tables.values()
            for folders in table["parts"].values()
            for path in folders
        ]
        referenced = {"/".join(path.split("/")[:3]) for path in paths}
        referenced |= {
            latest.tables[name]["export"].rpartition("/")[0] for name in latest.exported
        }
        parents = [
            "exports",
            *(
                f"tables/{name}"
                for name in files.names(self.spark, f"{self.folder}/tables")
            ),
        ]
        existing = [
            f"{parent}/{name}"
            for parent in parents
            for name in files.names(self.spark, f"{self.folder}/{parent}")
        ]
        return [f"{self.folder}/{path}" for path in existing if path not in referenced]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on versions being contiguous.

        Falls back to listing the manifests only if old ones have been deleted.
        """
        version, stride = self._version, 1
        if not files.exists(self.spark, self._manifest(max(version, 1))):
            manifests = files.names(self.spark, f"{self.folder}/manifests")
            return int(manifests[-1].removesuffix(".json")) if manifests else 0
        while stride:
            if files.exists(self.spark, self._manifest(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:012d}.json"

"""The retailer's source extract: twelve raw tables from the order system."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.operators.counting import count_distinct_ids
from tillhouse.operators.partitioning import repartition_by_key
from tillhouse.schema import INPUT_TABLES
from tillhouse.session import once_each
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources import csv_files, files
from tillhouse.sources.store import TableStore


class Extract:
    """The source tables and the settings used to read them.

    The order system may deliver a row more than once; rows with the same id are exact duplicates. Jobs select
    the columns they need, so that deduplication shuffles only those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.settings = settings
        self._open = once_each(read_table)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> Extract:
        """Create an extract that lazily reads a folder's tables with their declared schemas.

        A table is `<table>.parquet` or `<table>.csv`, each a file or a folder of files, or a table that an
        earlier CSV ingest has published in the folder.
        """

        def read_table(name: str) -> DataFrame:
            if files.exists(spark, f"{folder}/{name}.parquet"):
                return spark.read.schema(INPUT_TABLES[name].ddl).parquet(
                    f"{folder}/{name}.parquet"
                )
            snapshot = TableStore(spark, folder).snapshot()
            if name in snapshot:
                return snapshot.read(name)
            return csv_files.read_source(spark, folder, INPUT_TABLES[name])

        return cls(spark, read_table, settings)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        settings: Settings = DEFAULTS,
    ) -> Extract:
        """Create an extract from existing DataFrames, such as catalog tables, cast to the declared schemas."""
        return cls(
            spark, lambda name: INPUT_TABLES[name].conform(tables[name]), settings
        )

    def with_table(self, name: str, df: DataFrame) -> Extract:
        """Return a copy of this extract with one table replaced by `df`."""
        return Extract(
            self.spark,
            lambda table: df if table == name else self.delivered(table),
            self.settings,
        )

    def delivered(self, name: str) -> DataFrame:
        """Return all rows of a table, including duplicates."""
        return self._open(name)

    def distinct(
        self, name: str, *columns: Column | str, where: Column | str | None = None
    ) -> DataFrame:
        """Return deduplicated rows with the id and the given columns. Later filters are still pushed down."""
        return self._narrowed(name, columns, where).distinct()

    def by_id(
        self,
        name: str,
        *columns: Column | str,
        where: Column | str | None = None,
        paired_with: Extract | None = None,
    ) -> DataFrame:
        """Deduplicate like `distinct`, but partition by id so that a join on the id needs no second shuffle.

        When joining to the same table in the `paired_with` extract, partitions are sized for both sides.
        """
        df = self._narrowed(name, columns, where)
        id_column = INPUT_TABLES[name].id
        if paired_with:
            df = repartition_by_key(
                df, id_column, [self.delivered(name), paired_with.delivered(name)]
            )
        return df.dropDuplicates([id_column])

    def counts(
        self, name: str, *columns: Column | str, where: Column | str | None = None
    ) -> DataFrame:
        """Return the number of distinct rows as `count`, grouped by the given columns."""
        return count_distinct_ids(
            self._narrowed(name, columns, where), INPUT_TABLES[name].id
        )

    def _narrowed(
        self, name: str, columns: tuple[Column | str, ...], where: Column | str | None
    ) -> DataFrame:
        df = self.delivered(name)
        return (df if where is None else df.filter(where)).select(
            INPUT_TABLES[name].id, *columns
        )

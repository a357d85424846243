"""Unified read interface for materialized and derived warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import DIMENSIONS, MARTS, WAREHOUSE
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import NotPublished, Snapshot, TableStore
from tillhouse.warehouse import dimensions, facts, marts


class Star:
    """Reader for the 18 warehouse tables. Tables that are not stored are derived from the extract on demand.

    KPIs, marts and reports are written against this class, so the same code runs on a published warehouse,
    on a partially built one, or directly on the source.

    Assigning customer surrogate keys requires extra passes over the data. A job that only needs to distinguish
    customers can disable `number_customers`, in which case a derived customer_key is the customer ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings = DEFAULTS,
        *,
        extract: Extract | None = None,
        stored: Mapping[str, DataFrame] | Snapshot | None = None,
        number_customers: bool = True,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.stored = {} if stored is None else stored
        self.number_customers = number_customers
        self._extract = extract
        self._members: dict[str, DataFrame] = {}
        self._numbering = {name: Lock() for name in DIMENSIONS}

    @classmethod
    def over(
        cls,
        extract: Extract,
        stored: Mapping[str, DataFrame] | Snapshot | None = None,
        number_customers: bool = True,
    ) -> Star:
        """Create a Star from an extract, reusing any tables in `stored`."""
        return cls(
            extract.spark,
            extract.settings,
            extract=extract,
            stored=stored,
            number_customers=number_customers,
        )

    @classmethod
    def derived(
        cls, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
    ) -> Star:
        """Create a Star from a source directory without materializing any tables."""
        return cls.over(Extract.open(spark, source_dir, settings))

    @classmethod
    def published(
        cls, spark: SparkSession, warehouse_dir: str, settings: Settings = DEFAULTS
    ) -> Star:
        """Open the latest snapshot in a warehouse directory."""
        return cls(spark, settings, stored=TableStore(spark, warehouse_dir).snapshot())

    @property
    def extract(self) -> Extract:
        if self._extract is None:
            raise NotPublished("this needs the source extract as well as the warehouse")
        return self._extract

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table (all by default). Derived tables run only the joins these columns need."""
        columns = columns or tuple(WAREHOUSE[name].columns)
        if name in self.stored:
            return self.stored[name].select(*columns)
        if name in MARTS:
            return marts.BUILDERS[name](self).select(*columns)
        if self._extract is None:
            raise NotPublished(f"the warehouse has no table {name}")
        return (
            dimensions.build_dimension(self, name, columns)
            if name in DIMENSIONS
            else facts.select_valid_rows(self, name, columns)
        )

    def members(self, dimension: str) -> DataFrame:
        """Return a dimension's source rows with surrogate keys, which are assigned once per Star instance."""
        with self._numbering[dimension]:
            if dimension not in self._members:
                self._members[dimension] = dimensions.assign_surrogate_keys(
                    self, dimension
                )
            return self._members[dimension]

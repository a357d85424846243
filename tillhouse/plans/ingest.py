"""Ingest a CSV extract into typed tables so that downstream jobs don't have to parse it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import SOURCES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.catalog import profile_tables
from tillhouse.sources.store import TableStore


def ingest_csv_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all tables of a CSV extract to `output_dir`, which downstream jobs can use as their source.

    If a table is missing or a value doesn't match its type, raises `CsvError` with the table name and
    publishes nothing. Returns exact profiling statistics for every column of the stored tables.
    """
    with TableStore(spark, output_dir).commit() as commit:

        def ingest_table(table: Table) -> DataFrame:
            with csv_files.blamed_on(table):
                return commit.write(
                    table.name, csv_files.read_source(spark, source_dir, table)
                )

        ingested_dfs = run_concurrently(spark, ingest_table, SOURCES.values())
    return profile_tables(dict(zip(SOURCES, ingested_dfs)))

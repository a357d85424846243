"""Register, describe and profile CSV extracts with unknown schemas for exploration in SQL."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.common import collection_literal, quoted
from tillhouse.functions.dates import to_micros
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import TEXT, TIME
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_files, files
from tillhouse.sources.store import TableStore

_WIDER_TYPES = {"bigint": ("int",), "double": ("int", "bigint"), TIME: ("date",)}


def view_name(table: str) -> str:
    return "raw_" + re.sub(r"\W", "_", table.lower(), flags=re.ASCII)


def register_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register each `<table>.csv` file or folder as the temporary view `raw_<table>`.

    Schemas are inferred from all rows. Nothing is written. Returns the views keyed by table name.
    """
    paths = {
        e.name[: -len(".csv")]: e.path
        for e in files.list_entries(spark, folder)
        if e.name.lower().endswith(".csv")
    }
    if not paths:
        raise FileNotFoundError(f"there are no CSV extracts in {folder}")
    duplicate_views = [
        view for view, count in Counter(map(view_name, paths)).items() if count > 1
    ]
    if duplicate_views:
        raise ValueError(
            f"several extracts would share the view name {duplicate_views[0]}"
        )

    # Spark needs this setting to infer TIMESTAMP_NTZ, which is not subject to time zone conversion.
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")

    def register_view(table: str) -> DataFrame:
        groups = csv_files.inspect_files(spark, paths[table], table)
        inferred_dfs = [
            inference_session.read.options(**group.options).csv(
                group.paths, inferSchema=True
            )
            for group in groups
        ]
        schema = (
            inferred_dfs[0].schema
            if len(inferred_dfs) == 1
            else _infer_common_schema(table, inferred_dfs)
        )
        df = union_by_name(
            spark.read.options(**group.options).schema(schema).csv(group.paths)
            for group in groups
        )
        df.createOrReplaceTempView(view_name(table))
        return spark.table(view_name(table))

    return dict(zip(paths, run_concurrently(spark, register_view, paths)))


def _infer_common_schema(table: str, dfs: list[DataFrame]) -> StructType:
    """Infer a schema compatible with all of a table's file groups, ignoring each group's all-null columns."""
    if any(df.columns != dfs[0].columns for df in dfs):
        raise csv_files.CsvError(table, "the files have different headers")
    positional_dfs = [df.toDF(*map(str, range(len(df.columns)))) for df in dfs]
    non_null_counts = [
        df.agg(*map(F.count, df.columns)).first() for df in positional_dfs
    ]
    column_ddls = []
    for position, name in enumerate(dfs[0].columns):
        dtypes = {
            df.dtypes[position][1]
            for df, counts in zip(dfs, non_null_counts)
            if counts[position]
        }
        common_types = (
            wider
            for wider, narrower in _WIDER_TYPES.items()
            if dtypes and dtypes <= {wider, *narrower}
        )
        column_ddls.append(
            f"{quoted(name)} {min(dtypes) if len(dtypes) == 1 else next(common_types, TEXT)}"
        )
    return StructType.fromDDL(", ".join(column_ddls))


def register_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register any tables published in a folder as temporary views of the same name."""
    snapshot = TableStore(spark, folder).snapshot()
    tables = {name: snapshot.read(name) for name in snapshot.tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column: table_name, column_name, position, the table's row_count, and inferred_type."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_metadata = [
            {
                "table_name": name,
                "column_name": column,
                "position": position,
                "inferred_type": dtype,
            }
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        ]
        fields = (
            "table_name string, column_name string, position int, inferred_type string"
        )
        count_df = df.agg(F.count("*").alias("row_count"))
        return count_df.select(
            F.inline(collection_literal(column_metadata, f"array<struct<{fields}>>")),
            "row_count",
        )

    summary_df = union_by_name(describe_table(name, df) for name, df in tables.items())
    return summary_df.select(
        "table_name", "column_name", "position", "row_count", "inferred_type"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact column statistics for reconciling a load against its source.

    Returns table_name, column_name, row_count, null_count, distinct_count and, for strings, text_length in
    code points. Cells are pre-aggregated by value, which collapses frequent values before the shuffle.
    """
    column_metadata = [
        {"table_name": name, "column_name": column, "is_text": dtype == TEXT}
        for name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    column_ids = {
        (entry["table_name"], entry["column_name"]): index
        for index, entry in enumerate(column_metadata)
    }

    def encode_cell(column_id: int, column: str, dtype: str) -> Column:
        # Most values are ids and timestamps, which are much cheaper to compare as numbers than as strings.
        number = (
            to_micros(f"`{column}`")
            if dtype == TIME
            else F.col(f"`{column}`") if dtype.endswith("int") else None
        )
        text = F.col(f"`{column}`") if number is None else None
        return F.struct(F.lit(column_id), F.lit(number), F.lit(text)).cast(
            "struct<slot int, number bigint, text string>"
        )

    cells_df = union_by_name(
        df.select(
            F.inline(
                F.array(
                    *(
                        encode_cell(column_ids[name, column], column, dtype)
                        for column, dtype in df.dtypes
                    )
                )
            )
        )
        for name, df in tables.items()
    )
    value_counts_df = (
        cells_df.groupBy(cells_df.columns)
        .count()
        .withColumn("is_null", F.expr("number IS NULL AND text IS NULL"))
    )
    stats_df = value_counts_df.groupBy("slot").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(is_null, count, 0)) AS null_count"),
        F.expr("count_if(NOT is_null) AS distinct_count"),
        F.expr("sum(length(text) * count) AS text_length"),
    )
    metadata_array = collection_literal(
        column_metadata,
        "array<struct<table_name string, column_name string, is_text boolean>>",
    )
    metadata_df = stats_df.sparkSession.sql("SELECT 1").select(
        F.posexplode(metadata_array).alias("slot", "entry")
    )
    return metadata_df.join(stats_df, "slot", "left").selectExpr(
        "entry.table_name",
        "entry.column_name",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("row_count", "null_count", "distinct_count")
        ),
        "if(entry.is_text, coalesce(text_length, 0), NULL) AS text_length",
    )

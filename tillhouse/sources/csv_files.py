"""Write CSV that round-trips losslessly, and read CSV with strict validation.

The dialect is UTF-8 with a header, doubled quotes inside quoted fields and an empty field for null. By
default, Spark's reader rounds excess decimal places, reads "1,5" as 15 and consumes the rest of a file after
an unclosed quote. Raw lines are therefore checked first, and fields are validated as strings before casting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.common import first_match, sum_or_zero
from tillhouse.operators.frames import literal_rows, union_by_name
from tillhouse.schema import TEXT, TIME, Table
from tillhouse.session import run_concurrently
from tillhouse.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Alternative file names that order systems use for a table.
_TABLE_ALIASES = {"customer_account": ("customer",)}
_CORRUPT_RECORD_COLUMN = "_ragged_record"
_BAD_RECORD_PREFIX = "bad CSV record: "
# Spark error patterns that indicate malformed file content, mapped to the reason to report.
_CONTENT_ERROR_PATTERNS = {
    rf"{_BAD_RECORD_PREFIX}(.*?)(?: SQLSTATE|\n|$)": r"\1",
    "CSV header does not conform|Number of column in CSV header": "the header is not the declared one",
    "Unescaped quote character": "a field has a stray quote",
}


class CsvError(Exception):
    """Raised when a table's CSV files are missing or malformed."""

    def __init__(self, table: str, reason: str) -> None:
        super().__init__(f"{table}: {reason}")
        self.table, self.reason = table, reason


class FileGroup(NamedTuple):
    """Files of one table that share the same reader options."""

    paths: list[str]
    options: dict[str, Any]


def write(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Timestamps use yyyy-MM-dd HH:mm:ss, plus fractional seconds if nonzero."""
    timestamp_casts = {
        name: F.col(name).cast(TEXT) for name, dtype in df.dtypes if dtype == TIME
    }
    df.withColumns(timestamp_casts).write.options(**_CSV_OPTIONS).csv(path)


def read_source(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a large table with its declared schema. It is parsed only once, so a bad value fails the consuming job."""
    candidates = [
        f"{folder}/{name}.csv"
        for name in (table.name, *_TABLE_ALIASES.get(table.name, ()))
    ]
    path = next(
        (path for path in candidates if files.exists(spark, path)), candidates[0]
    )
    error = _record_error(table)
    is_valid = F.assert_true(
        error.isNull(), F.concat(F.lit(f"{table.name}: {_BAD_RECORD_PREFIX}"), error)
    ).isNull()
    return _cast_to_schema(_read_fields(spark, path, table).filter(is_valid), table)


def read_validated(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, eagerly validating every record.

    A byte order mark, CRLF line endings, redundant quotes and blank lines are accepted. An empty file, a header
    mismatch, a wrong field count, an unclosed quote, a missing required value or a non-finite number raises
    `CsvError`.
    """
    raw_df = _read_fields(spark, path, table)
    with blamed_on(table):
        (error,) = raw_df.agg(F.min(_record_error(table))).first()
    if error:
        raise CsvError(table.name, error)
    return _cast_to_schema(raw_df, table)


def validate_deliveries(
    spark: SparkSession, paths: Mapping[str, str], table: Table, measure: str
) -> DataFrame:
    """Run `read_validated` on each named delivery of a table. Return name, accepted, row_count, `measure`, error.

    Accepted deliveries report the row count and sum of `measure` as control totals; rejected ones only the error.
    """

    def validate_delivery(name: str) -> dict:
        try:
            df = read_validated(spark, paths[name], table)
        except CsvError as error:
            return {"name": name, "accepted": False, "error": error.reason}
        row_count, total = df.agg(F.count("*"), sum_or_zero(measure)).first()
        return {"name": name, "accepted": True, "row_count": row_count, measure: total}

    schema = f"name string, accepted boolean, row_count bigint, {measure} {table.columns[measure]}, error string"
    return literal_rows(
        spark, run_concurrently(spark, validate_delivery, paths), schema
    )


def inspect_files(spark: SparkSession, path: str, table_name: str) -> list[FileGroup]:
    """Validate the raw lines of the files at `path` and group the files by the reader options they need.

    An odd quote count in a file indicates an unclosed quote. An odd count in a line indicates a line break
    inside a field. Only files with embedded line breaks need multiline parsing, which cannot be split across
    tasks. Their records are assumed to use the same line ending as the header.
    """
    data_files = [
        entry for entry in files.list_entries(spark, path) if not entry.is_folder
    ]
    if not data_files:
        raise CsvError(table_name, f"there are no files at {path}")
    if any(entry.size == 0 for entry in data_files):
        raise CsvError(table_name, "a file is empty")

    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "value",
        (
            F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
        ).alias("quotes"),
        F.col("value").isin("", "\r").alias("is_blank"),
        F.col("value").endswith("\r").alias("ends_in_crlf"),
        F.when(
            F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
        ).alias("early_line"),
    )
    error_checks = [
        (F.expr("every(is_blank)"), "a file is empty"),
        (F.expr("NOT every(is_valid_utf8(value))"), "a file is not UTF-8"),
        (F.expr("sum(quotes) % 2 = 1"), "a quote is never closed"),
    ]
    is_multiline = F.expr(r"any(quotes % 2 = 1 OR contains(rtrim('\r', value), '\r'))")
    has_crlf_header = F.expr(
        "min_by(ends_in_crlf, early_line) FILTER (WHERE NOT is_blank)"
    )
    file_results = (
        lines_df.groupBy("file_path")
        .agg(first_match(error_checks), is_multiline, is_multiline & has_crlf_header)
        .collect()
    )
    if error := min((row[1] for row in file_results if row[1]), default=None):
        raise CsvError(table_name, error)

    groups: dict[tuple[bool, bool], FileGroup] = {}
    for file_path, _, multi_line, crlf in sorted(file_results):
        # Without an explicit CRLF line separator, the parser also normalizes CRLF inside quoted fields.
        options = {
            **_CSV_OPTIONS,
            "multiLine": multi_line,
            **({"lineSep": "\r\n"} if crlf else {}),
        }
        glob_escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(file_path))
        groups.setdefault((multi_line, crlf), FileGroup([], options)).paths.append(
            glob_escaped_path
        )
    if len(groups) > 1:
        return list(groups.values())
    return [
        FileGroup(
            [path], next((group.options for group in groups.values()), _CSV_OPTIONS)
        )
    ]


@contextmanager
def blamed_on(table: Table) -> Iterator[None]:
    """Re-raise Spark job failures caused by a table's malformed CSV content as `CsvError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        for pattern, reason in _CONTENT_ERROR_PATTERNS.items():
            if match := re.search(pattern, str(error)):
                raise CsvError(table.name, match.expand(reason)) from error
        raise


def _read_fields(spark: SparkSession, path: str, table: Table) -> DataFrame:
    schema = ", ".join(
        f"`{name}` {TEXT}" for name in (*table.columns, _CORRUPT_RECORD_COLUMN)
    )
    strict_options = {
        "enforceSchema": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return union_by_name(
        spark.read.options(**options, **strict_options).schema(schema).csv(paths)
        for paths, options in inspect_files(spark, path, table.name)
    )


def _cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    return raw_df.selectExpr(
        *(
            f"try_cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
    )


def _lossless_cast_condition(column: str, dtype: str) -> str:
    """Build a SQL predicate that checks whether `column` can be cast to `dtype` without loss."""
    cast_expr = f"try_cast(`{column}` AS {dtype})"
    if dtype == "double":
        return f"coalesce(abs({cast_expr}) < double('inf'), false)"
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", dtype):
        pattern = rf"[+-]?\d*(\.\d{{0,{decimal_match[1]}}}0*)?"
    elif dtype == TIME:
        pattern = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6}0*)?)?"
    elif dtype == "date":
        pattern = r"\d{4}-\d\d-\d\d"
    else:
        return f"{cast_expr} IS NOT NULL"
    return f"`{column}` RLIKE r'^{pattern}$' AND {cast_expr} IS NOT NULL"


def _record_error(table: Table) -> Column:
    """Build an expression for a record's first validation error, or null if the record is valid."""
    cases = [
        f"WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'a record does not have {len(table.columns)} fields'"
    ]
    cases += [
        f"WHEN `{name}` IS NULL THEN 'column {name} lacks a value'"
        for name in table.required
    ]
    cases += [
        f"WHEN `{name}` IS NOT NULL AND NOT ({_lossless_cast_condition(name, dtype)})"
        f" THEN concat('column {name} holds ', left(`{name}`, 40), ', which is not a valid {dtype}')"
        for name, dtype in table.columns.items()
        if dtype != TEXT
    ]
    # Reference string columns too to prevent column pruning: the parser checks the field count only if all are read.
    cases += [
        f"WHEN `{name}` = '' THEN 'column {name} was misread'" for name in table.columns
    ]
    return F.expr(f"CASE {' '.join(cases)} END")

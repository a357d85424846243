"""CSV read, write and ingestion tests. All file contents, valid and malformed, are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests import extracts
from tests.comparison import assert_same_rows
from tillhouse.plans.ingest import ingest_csv_extract
from tillhouse.reporting.jobs import kpi_sales_by_province
from tillhouse.schema import MONEY, SOURCES, TIME, Table
from tillhouse.sources import catalog, csv_files
from tillhouse.sources.csv_files import CsvError
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore

NOTES = Table(
    "notes",
    dict(id="bigint", amount=MONEY, at=TIME, share="double", text="string"),
    required=("id",),
)
HEADER = b"id,amount,at,share,text\n"


def read(spark, tmp_path, content, table=NOTES):
    (tmp_path / "notes.csv").write_bytes(content)
    return csv_files.read_validated(spark, str(tmp_path / "notes.csv"), table)


def write_csv_extract(tables, output_dir: Path, line_end="\n") -> str:
    """Write one CSV file per table, simulating an export from a source system."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        with open(
            output_dir / f"{name.removesuffix('_account')}.csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            writer = csv.DictWriter(
                file, list(SOURCES[name].columns), lineterminator=line_end
            )
            writer.writeheader()
            writer.writerows(rows)
    return str(output_dir)


def test_round_trip_preserves_values(spark, tmp_path):
    texts = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "a\\",
        " padded ",
        "\t",
        "\n",
        "\r",
        "a\r\nb",
        "NULL",
        "#1",
        "007",
        "ñ🙂",
    ]
    texts += ["\N{BYTE ORDER MARK}", "\0", "word " * 30_000, None]
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00.00012",
        "0001-01-01 00:00:00",
        None,
    ]
    rows = [
        (i, ["-0.01", "9999999999.99", None][i % 3], timestamps[i % 4], text)
        for i, text in enumerate(texts)
    ]
    expected_df = extracts.create_dataframe(
        spark, rows, id="bigint", amount=MONEY, at=TIME, text="string"
    )
    expected_df = NOTES.conform(expected_df.selectExpr("*", "id / 3e9 AS share"))
    csv_files.write(expected_df, str(tmp_path / "notes.csv"))
    actual_df = csv_files.read_validated(spark, str(tmp_path / "notes.csv"), NOTES)
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )


@pytest.mark.parametrize(
    "text",
    [
        "a\rb",
        "\r",
        "end\r",
        " both ",
        '"quoted" \\',
        "\N{LINE SEPARATOR}\x85\x0b\x0c\0",
    ],
)
def test_round_trip_preserves_value_when_no_other_row_forces_multiline_parsing(
    spark, tmp_path, text
):
    table = Table("notes", dict(id="bigint", text="string"))
    csv_files.write(
        extracts.create_dataframe(spark, [(1, text)], **table.columns),
        str(tmp_path / "notes.csv"),
    )
    assert_same_rows(
        csv_files.read_validated(spark, str(tmp_path / "notes.csv"), table).collect(),
        [(1, text)],
    )


@pytest.mark.parametrize(
    "content",
    [
        b"\xef\xbb\xbf" + HEADER + b'1,2.5,,,"a\r\nb"',
        HEADER.replace(b"\n", b"\r\n") + b'1,2.50,,,"a\r\nb"\r\n\r\n',
        b'"id","amount","at","share","text"\n"1","2.500","","","a\r\nb"\n',
        b"\n" + HEADER + b'\n\n1,+2.5,,,"a\r\nb"\n\n',
    ],
    ids=["byte order mark", "crlf", "all quoted", "blank lines"],
)
def test_accepts_format_variations(spark, tmp_path, content):
    assert_same_rows(
        read(spark, tmp_path, content).collect(), [(1, 2.5, None, None, "a\r\nb")]
    )


@pytest.mark.parametrize(
    "content", [b"\xef\xbb\xbfid,n\r\n1,2\r\n", b'"id","n"\n\n"1","2"']
)
def test_accepts_format_variations_without_string_columns(spark, tmp_path, content):
    assert_same_rows(
        read(
            spark, tmp_path, content, Table("notes", dict(id="bigint", n="int"))
        ).collect(),
        [(1, 2)],
    )


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"", "empty"),
        (b"\n\n", "empty"),
        (b"id,amount,when,share,text\n1,,,,\n", "header"),
        (b"id,amount\n", "header"),
        (HEADER + b"1,,,,a,b\n", "5 fields"),
        (HEADER + b"1,,,\n", "5 fields"),
        (HEADER + b'1,,,,"open\n2,,,,swallowed\n', "quote"),
        (HEADER + b'1,,,,"a"b"c"\n', "quote"),
        (HEADER + b",1,,,a\n", "id lacks a value"),
        (HEADER + b"1.5,,,,a\n", "column id"),
        (HEADER + b'1,"1,5",,,a\n', "column amount"),
        (HEADER + b"1,0.005,,,a\n", "column amount"),
        (HEADER + b"1,10000000000,,,a\n", "column amount"),
        (HEADER + b"1,,2024-02-30 10:00:00,,a\n", "column at"),
        (HEADER + b"1,,2024-02-03 10:00:00+02:00,,a\n", "column at"),
        (HEADER + b"1,,,Infinity,a\n", "column share"),
        (HEADER + b"1,,,NaN,a\n", "column share"),
        (HEADER + b"1,,,,caf\xe9\n", "UTF-8"),
    ],
)
def test_rejects_malformed_files_with_reason(spark, tmp_path, content, reason):
    with pytest.raises(CsvError, match=f"^notes: .*{reason}"):
        read(spark, tmp_path, content)


def test_ingested_tables_and_profile_match_source(spark, tmp_path, awkward_dir):
    source_dir = write_csv_extract(
        extracts.make_edge_case_extract(), tmp_path / "csv", line_end="\r\n"
    )
    original_files = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    profile = ingest_csv_extract(spark, source_dir, str(tmp_path / "typed")).collect()
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_files

    source = Extract.open(spark, awkward_dir)
    ingested = Extract.open(spark, str(tmp_path / "typed"))
    expected_profile = []
    for name, table in SOURCES.items():
        rows = [
            [None if value == "" else value for value in row]
            for row in source.delivered(name).collect()
        ]
        assert ingested.delivered(name).dtypes == list(table.columns.items())
        assert_same_rows(ingested.delivered(name).collect(), rows)
        for (column, dtype), values in zip(table.columns.items(), zip(*rows)):
            total_length = (
                sum(len(value or "") for value in values) if dtype == "string" else None
            )
            expected_profile.append(
                (
                    name,
                    column,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                    total_length,
                )
            )
    assert_same_rows(profile, expected_profile)


def test_failed_ingest_reports_table_name_and_publishes_nothing(spark, tmp_path):
    tables = extracts.make_clean_extract()
    output_dir = str(tmp_path / "typed")
    tables["sales_order_item"][2]["quantity"] = "two"
    with pytest.raises(CsvError, match="^sales_order_item: column quantity holds two"):
        ingest_csv_extract(
            spark, write_csv_extract(tables, tmp_path / "mistyped"), output_dir
        )
    del tables["province"]
    with pytest.raises(CsvError, match="^province: there are no files"):
        ingest_csv_extract(
            spark, write_csv_extract(tables, tmp_path / "incomplete"), output_dir
        )
    assert TableStore(spark, output_dir).snapshot().tables == {}


def test_jobs_read_csv_folder_directly(spark, tmp_path):
    sales_df = kpi_sales_by_province(
        spark, write_csv_extract(extracts.make_clean_extract(), tmp_path)
    )
    assert [tuple(row) for row in sales_df.collect()] == [
        ("North", 1563),
        ("South", 484),
    ]


def test_registers_unknown_csv_files_as_sql_views(spark, tmp_path):
    (tmp_path / "Gift Cards.csv").write_text(
        'n,issued.at,note\n1,2024-01-02 03:04:05,"two\nlines"\n5000000000,,\n'
    )
    (tmp_path / "readme.txt").write_text("not a table")
    metadata = (
        catalog.describe_tables(catalog.register_csv_folder(spark, str(tmp_path)))
        .orderBy("position")
        .collect()
    )
    assert [tuple(row)[:4] for row in metadata] == [
        ("Gift Cards", column, position, 2)
        for position, column in enumerate(["n", "issued.at", "note"], start=1)
    ]
    assert [row.inferred_type.removesuffix("_ntz") for row in metadata] == [
        "bigint",
        "timestamp",
        "string",
    ]
    assert spark.sql("SELECT sum(n) FROM raw_gift_cards").first()[0] == 5_000_000_001
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "Gift Cards.csv",
        "readme.txt",
    ]


@pytest.mark.parametrize("names", [("a", "b c", "c[1]%"), ("c", "b", "a")])
def test_reads_table_with_mixed_line_endings_across_files(spark, tmp_path, names):
    contents = (
        b'id,text,amount\n1,"a\nb",1\n2,"c\r\nd",2\n',
        b'\r\nid,text,amount\r\n3,"e\r\nf",3.5\r\n4,"g\nh",4\r\n',
        b"id,text,amount\r\n5,007,\n",
    )
    table_dir = tmp_path / "mixed.csv"
    table_dir.mkdir()
    for name, content in zip(names, contents):
        (table_dir / f"{name}.csv").write_bytes(content)
    expected = [
        (1, "a\nb", 1.0),
        (2, "c\r\nd", 2.0),
        (3, "e\r\nf", 3.5),
        (4, "g\nh", 4.0),
        (5, "007", None),
    ]
    table = Table("mixed", dict(id="int", text="string", amount="double"))
    assert_same_rows(
        csv_files.read_validated(spark, str(table_dir), table).collect(), expected
    )
    assert_same_rows(
        csv_files.read_source(spark, str(tmp_path), table).collect(), expected
    )
    inferred_df = catalog.register_csv_folder(spark, str(tmp_path))["mixed"]
    assert dict(inferred_df.dtypes) == table.columns
    assert_same_rows(inferred_df.collect(), expected)


def test_schema_inference_preserves_timestamp_in_dst_gap(spark, tmp_path):
    (tmp_path / "visits.csv").write_text("at\n2024-03-10 02:30:00\n")
    visits_df = catalog.register_csv_folder(spark, str(tmp_path))["visits"]
    assert (visits_df.dtypes, str(visits_df.first().at)) == (
        [("at", TIME)],
        "2024-03-10 02:30:00",
    )

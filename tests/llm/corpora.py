"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "a",
    "A b",
    "?!",
    "12 34",
    "x\x00y z",
    "😀 𝒳 é\u0301 İ ǅ ß",
    "漢字のテスト",
    "one\u00a0two\u2028three\u0085four",
    "same row",
    "same row",
]
# Names that collide with the operators' temporary columns.
COLLIDING_COLUMNS = (
    "_result",
    "result",
    "row",
    "_row",
    "document",
    "_document",
    "bitmap",
    "_bitmap",
    "hash",
    "position",
    "line",
    "address",
    "_address",
    "_score",
    "label",
    "input0",
    "root",
    "rank",
    "first",
    "dotted.name",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    fields: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return spark.createDataFrame(table(rows, fields)).coalesce(partitions)


def table(rows: Iterable[Sequence], fields: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(fields))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def edge_case_documents(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """The odd texts, then a repeated row, a repeated id and two rows without an id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[-1],
        (first_id, "another text under a used id"),
        (None, "no id here"),
        (None, None),
    ]


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def colliding_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sample_rows(sample_dir: Path | str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

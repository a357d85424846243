from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tests.faults import losing_shuffle_output
from tests.llm.corpora import (
    ascii_lower,
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    with_clashes,
)
from tillhouse.llm import jobs
from tillhouse.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tillhouse.llm.statements import load_sql


def reference_line_dedup(
    documents: list[tuple], min_documents: int, min_length: int, keep_first: bool
) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    documents_by_line = defaultdict(set)
    occurrences_by_line = defaultdict(list)
    for doc_id, text in documents:
        for position, line in enumerate((text or "").split("\n")):
            documents_by_line[normalize(line)].add((doc_id, text or ""))
            occurrences_by_line[normalize(line)].append(
                (-1 if doc_id is None else doc_id, position)
            )
    first_occurrences = {
        key: min(occurrences) for key, occurrences in occurrences_by_line.items()
    }
    result = Counter()
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if len(normalize(line)) < min_length
            or len(documents_by_line[normalize(line)]) < min_documents
            or (keep_first and first_occurrences[normalize(line)] == (doc_id, position))
        ]
        result[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return result


def documents_with_common_lines() -> list[tuple]:
    """Generate documents with duplicate lines that vary in case and whitespace.

    A third of the lines are the same footer. Others recur in about ten documents.
    """
    rng = random.Random(4)

    def generate_line() -> str:
        text = rng.choice(
            [
                "footer",
                rng.choice(["", "É", "é", "x\u00a0", "x"]),
                f"line {rng.randrange(150)}",
            ]
        )
        return "".join(
            map(
                rng.choice,
                (["", " ", "\t\x0b"], [text, text.upper()], ["", "\r", "\x0c "]),
            )
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.choice([1, 5, 63, 64, 65, 130])))
        for _ in range(80)
    ]
    texts += [
        "\n".join(["only here"] * 30),
        "\n".join(f"own {i}\nfooter" for i in range(3000)),
    ]
    return [
        *enumerate(texts),
        *[(500, "a repeated row")] * 12,
        (3, texts[3]),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("options", [(10, 1, False), (2, 2, True)])
def test_line_dedup_matches_reference(spark, no_broadcast, options):
    documents = documents_with_common_lines()
    rows = drop_common_lines(
        with_clashes(create_dataframe(spark, documents)), *options
    ).collect()
    actual = Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)
    assert actual == reference_line_dedup(documents, *options)
    assert colliding_columns_preserved(rows)


def test_result_is_unchanged_after_shuffle_output_loss(spark, no_broadcast):
    documents = documents_with_common_lines()
    with losing_shuffle_output(spark):
        rows = drop_common_lines(create_dataframe(spark, documents)).collect()
    assert Counter(map(tuple, rows)) == reference_line_dedup(documents, 10, 1, False)


def test_omits_bitmap_words_and_documents_without_dropped_lines(spark):
    long_text = "\n".join("shared" if i in (1, 191) else f"own {i}" for i in range(300))
    bitmaps = build_keep_bitmaps(
        create_dataframe(spark, enumerate([long_text, "Shared", "alone"])),
        min_documents=2,
    ).collect()
    assert {row.document.id: row.keep_bitmap for row in bitmaps} == {
        0: {0: ~0b10, 2: 2**63 - 1},
        1: {0: ~1},
    }


def test_handles_empty_input(spark):
    assert drop_common_lines(create_dataframe(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_dir / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(load_sql("common_lines")).fetchall()
    assert any(row[2] for row in expected)
    assert_same_rows(
        jobs.common_lines(spark, str(data_dir / "sf0.01")).collect(), expected
    )

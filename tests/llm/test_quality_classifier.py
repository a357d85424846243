from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    generate_text,
    sample_rows,
    with_clashes,
)
from tillhouse.llm import jobs
from tillhouse.llm.quality import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def example(seed: int) -> tuple[str, int]:
    """Return synthetic text and its quality label. Three in eight examples are deliberately corrupted."""
    words = generate_text(seed, 20 + seed % 90).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return (corrupted[seed % 8], 0) if seed % 8 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        (doc_id, example(doc_id)[0]) for doc_id in range(400)
    ] + edge_case_documents()
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(400)]
    labels += [(None, 1), (5, None), (6, 7), (7, 0), (7, 1), (9000, 1), (123456, 0)]
    training_dfs = create_dataframe(spark, documents), create_dataframe(
        spark, labels, LABELS_SCHEMA
    )
    return fit_quality_model(*map(with_clashes, training_dfs), updates=3000)


def test_classifies_unseen_clean_and_corrupted_text(spark, model):
    unseen_df = create_dataframe(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in range(1000, 1200)]
    )
    assert all(
        (row.score >= 0.5) == example(row.doc_id)[1]
        for row in score_quality(unseen_df, model).collect()
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    clean_text = generate_text(1, 20_000)
    texts = [
        clean_text,
        clean_text + " " + " | ".join(generate_text(2, 80_000).split()),
        "ka",
        "ka",
        clean_text,
    ]
    scores = [
        row.score
        for row in score_quality(
            create_dataframe(spark, enumerate(texts), partitions=1), model
        ).collect()
    ]
    assert scores[0] > 0.5 > scores[1]
    assert scores[0] == scores[4] and scores[2] == scores[3]


def test_scores_edge_case_rows(spark, model):
    rows = score_quality(
        with_clashes(create_dataframe(spark, edge_case_documents(), partitions=8)),
        model,
    ).collect()
    assert [
        row[:2] for row in rows
    ] == edge_case_documents() and colliding_columns_preserved(rows)
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score


def test_handles_empty_or_single_class_training_data(spark):
    documents_df = create_dataframe(spark, [(1, "some words")])
    untrained_model = fit_quality_model(
        create_dataframe(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(documents_df, untrained_model).first().score == 0.5
    assert score_quality(create_dataframe(spark, []), untrained_model).collect() == []
    single_class_model = fit_quality_model(
        documents_df, create_dataframe(spark, [(1, 0)], LABELS_SCHEMA), updates=200
    )
    assert score_quality(documents_df, single_class_model).first().score < 0.1


def test_job_meets_per_class_recall_on_held_out_documents(spark, data_dir):
    labels = dict(sample_rows(data_dir / "sf0.01", "labels", "doc_id", "quality"))
    rows = jobs.document_quality(spark, str(data_dir / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in ((0, 0.7), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall

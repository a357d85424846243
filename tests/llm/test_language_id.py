from __future__ import annotations

import zlib
from itertools import pairwise, product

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
from tillhouse.llm.crf import forward_backward, potentials
from tillhouse.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)

# Three synthetic languages that all share the word "na".
SYLLABLES = {
    "aa": "ka lo mi na su ta",
    "bb": "sch ung ei na ber cht",
    "cc": "ción qué ño na lla éz",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(lang: str, num_words: int, seed: object = "unseen") -> str:
    return generate_text((seed, lang), num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 80, seed), lang)
        for lang in SYLLABLES
        for seed in range(25)
    ]
    rows += [
        (None, "aa"),
        ("123", "dd"),
        (generate_language_text("aa", 50), None),
        rows[0],
    ]
    return fit_language_model(create_dataframe(spark, rows, LABELLED_SCHEMA), steps=150)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3, 2])
    scores, start, transitions = (
        rng.normal(size=shape) * 2 for shape in ((lengths.sum(), 3), 3, (3, 3))
    )
    expected_labels = np.zeros_like(scores)
    expected_transitions = np.zeros((3, 3))
    for chain in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(chain)))
        weights = np.exp(
            [
                start[path[0]]
                + scores[chain, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            expected_labels[chain, path] += weight
            for transition in pairwise(path):
                expected_transitions[transition] += weight
    actual = forward_backward(potentials(scores), lengths, start, transitions)
    assert actual.labels == pytest.approx(
        expected_labels
    ) and actual.transitions == pytest.approx(expected_transitions)


def test_detects_code_switches_and_resolves_shared_words_from_context(spark, model):
    segments = [
        f"Kalo na na {generate_language_text('aa', 25)} mita",
        "schung na bercht eiber",
        f"ñoqué na {generate_language_text('cc', 5)} ÑOLLA",
    ]
    row = identify_languages(
        create_dataframe(spark, [(1, "😀 " + ", ".join(segments) + ".")]), model
    ).first()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ] == list(zip(SYLLABLES, segments))
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(29 / 41, abs=0.03))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_weights_start_and_end_of_long_text_equally(spark, model):
    row = identify_languages(
        create_dataframe(
            spark,
            [
                (
                    1,
                    f"{generate_language_text('aa', 40_000)} {generate_language_text('bb', 60_000)}",
                )
            ],
        ),
        model,
    ).first()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    documents = [*edge_case_documents(), (1, "\u0301\u0301")]
    rows = identify_languages(
        with_clashes(create_dataframe(spark, documents, partitions=8)), model
    ).collect()
    assert [row[:2] for row in rows] == documents and colliding_columns_preserved(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_filter_keeps_rows_with_allowed_dominant_language(spark, model):
    texts = [
        generate_language_text("aa", 20),
        generate_language_text("bb", 20),
        " ".join(generate_language_text(lang, 20) for lang in SYLLABLES),
        "42",
        None,
    ]
    documents_df = with_clashes(create_dataframe(spark, enumerate(texts)))
    assert (
        filter_by_language(documents_df, model).collect() == documents_df.collect()[:2]
    )
    assert [
        row.doc_id
        for row in filter_by_language(documents_df, model, languages=["bb"]).collect()
    ] == [1]


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("one language", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, examples, expected):
    model = fit_language_model(create_dataframe(spark, examples, LABELLED_SCHEMA))
    assert (
        identify_languages(create_dataframe(spark, [(1, "some words")]), model).first()[
            2:4
        ]
        == expected
    )
    assert identify_languages(create_dataframe(spark, []), model).collect() == []


def test_filter_with_untrained_model_drops_only_texts_without_letters(spark):
    documents_df = create_dataframe(
        spark,
        [(generate_language_text("aa", 20), None), ("42", None), (None, None)],
        LABELLED_SCHEMA,
    )
    untrained_model = fit_language_model(documents_df)
    assert (
        filter_by_language(documents_df, untrained_model).collect()
        == documents_df.collect()[:1]
    )
    assert filter_by_language(documents_df, untrained_model, languages=["aa"]).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(sample_rows(data_dir / "sf0.01", "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, str(data_dir / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )

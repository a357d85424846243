"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    sample_rows,
    sha256,
    with_clashes,
)
from tests.sessions import explain_plan
from tillhouse.llm import jobs
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.pii import default_pii_model, find_pii, fit_pii_model, redact


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def confirmed_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return default_pii_model(spark)


def test_confirmed_spans_match_reference_rules(spark, model):
    rng = random.Random(2)
    fragments = [
        "a@b.co",
        "x",
        "_",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "1",
        "007",
        "255",
        "256",
        "10.0.0.1",
        "😀",
        "\n",
        "4111111111111111",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "4222222222222",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
    ] + ["a@b.c_d@e.f+g@h.i"]
    for row in find_pii(create_dataframe(spark, enumerate(texts)), model).collect():
        assert sorted(span[:3] for span in row.pii_spans if span.confirmed) == sorted(
            confirmed_spans(row.text)
        )


def test_model_redacts_pii_missed_by_rules_without_false_positives(spark, model):
    expected = {
        "Reach me as jane.roe [at] example [dot] org today": "Reach me as [EMAIL] today",
        "Her number is (555) 010-4477.": "Her number is [PHONE].",
        "Phone: 5550104477, evenings": "Phone: [PHONE], evenings",
        "é +1 (555) 010-4081 192.0.2.204 ü": "é [PHONE] [IP] ü",
        "Filed under 000-12-3456 last year": "Filed under [ID] last year",
        "My card number is 4111 1111 1111 1112 I think": "My card number is [CARD] I think",
        'so token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" then': 'so token = "[SECRET]" then',
        "Seen at 2001:db8:85a3:11aa:22bb:8a2e:0370:7334 twice": "Seen at [IP] twice",
        "\ufeffa@b.co\ufeff😀 c@d.co": "\ufeff[EMAIL]\ufeff😀 [EMAIL]",
    }
    non_pii_texts = [
        "Your order 5550104477 has shipped",
        "It ran from 2019-03-14 to 12.05.2021 at 12:30:05.",
        "Fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 now",
        "About 1 250 000 people, 1914-1918",
        "We met at noon. Then at the dot of six.",
        "A run of 4111111111111112 digits",
    ]
    expected |= {text: text for text in non_pii_texts}
    df = create_dataframe(
        spark, [(text, text) for text in expected], "original string, text string"
    )
    assert {row.original: row.text for row in redact(df, model).collect()} == expected


def test_handles_edge_cases_and_long_texts_without_shuffle_or_python_udf(spark, model):
    long_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 20_000,
        "x@" + "a." * 100_000 + "b",
        "é a@b.co " * 20_000,
    ]
    result_df = redact(
        with_clashes(
            create_dataframe(spark, [*edge_case_documents(), *enumerate(long_texts)])
        ),
        model,
    )
    rows = result_df.collect()
    assert [
        row[:2] for row in rows[: -len(long_texts)]
    ] == edge_case_documents() and colliding_columns_preserved(rows)
    assert [row.text for row in rows[-len(long_texts) :]] == [
        *long_texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]
    assert "Exchange" not in explain_plan(result_df) and "Python" not in explain_plan(
        result_df
    )
    assert redact(create_dataframe(spark, []), model).count() == 0


def test_rejects_training_data_without_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        fit_pii_model(
            create_dataframe(
                spark,
                [(None, None)],
                "text string, spans array<struct<kind string, start int, end int>>",
            )
        )


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 8, (600, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 5)
    trees = BoostedTrees.fit(
        features[:400], 1.0 * labels[:400], 1.0 * ~labels[:400], trees=20, depth=3
    )
    assert ((trees.margins(features[400:]) > 0) == labels[400:]).all()
    features_df = create_dataframe(
        spark, [(row,) for row in features.tolist()], "features array<int>"
    )
    spark_margins = [
        row[0] for row in features_df.select(trees.margin(F.col("features"))).collect()
    ]
    assert spark_margins == pytest.approx(trees.margins(features))


def test_job_reports_confirmed_spans_and_ignores_plain_prose(spark, data_dir):
    texts = dict(sample_rows(data_dir / "sf0.01", "documents", "doc_id", "text"))
    rows = jobs.personal_data(spark, str(data_dir / "sf0.01")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = confirmed_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in RULES),
            sha256(",".join(serialized_spans)),
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row.spans or re.search("@|[0-9].*[0-9].*[0-9]", texts[row.doc_id])

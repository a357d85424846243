"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    colliding_columns_preserved,
    create_dataframe,
    generate_text,
    with_clashes,
)
from tests.llm.test_winnowing import to_int64
from tillhouse.llm.jobs import URL_RULES
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    judge_urls,
)

PARSED = {
    "http://a.com/": ("a.com", "/", "com/", ALLOW),
    "http://a.com": ("a.com", "", None, None),
    "http://a.com?x=/en/": ("a.com", "", None, None),
    "HTTP://Blog.EXAMPLE.com/en/1?q=://b.net/es/#f": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "https://m.www.example.com/en/#/x": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "ftp://É.net/fr/a\nb😀": ("É.net", "/fr/a\nb😀", "net/fr/", BLOCK),
    "://net/es/": ("net", "/es/", "net/es/", BLOCK),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def log_likelihood(
    training_urls: list[str], url: str, order: int, min_count: int
) -> float:
    def extract_ngrams(text: str) -> list[tuple[list[str], str]]:
        padded = "#" * order + text + "?"
        return [
            ([padded[i - size : i] for size in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for training_url in training_urls:
        for contexts, character in extract_ngrams(training_url):
            for context in contexts:
                counts_by_context[context][character] += 1
    total = 0.0
    for contexts, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in (counts_by_context[context] for context in contexts):
            if counts.total() >= min_count:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / len(extract_ngrams(url))


def make_synthetic_url(seed: int, is_allowed: bool) -> str:
    syllables = "li bra ry news wi ki" if is_allowed else "xx win ca$h 777 pill z"
    return f"{generate_text(seed, 1, syllables)}.test/{generate_text(-seed, 3, syllables).replace(' ', '-')}"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = apply_rules(
        create_dataframe(spark, [(url,) for url in PARSED], "url string"), URL_RULES
    ).collect()
    assert {row.url: row[1:] for row in rows} == PARSED


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/en")]
    assert (
        apply_rules(
            create_dataframe(spark, [("http://a.org/en",)], "url string"), rules
        )
        .first()
        .verdict
        == BLOCK
    )


def test_scores_match_reference_and_classify_unseen_urls(spark, no_broadcast):
    labelled_urls = {
        (make_synthetic_url(seed, seed % 3 > 0), seed % 3 > 0) for seed in range(300)
    }
    examples = [(f"http://{url}", label) for url, label in sorted(labelled_urls)]
    model = fit_url_model(
        create_dataframe(
            spark, examples + examples[:1] * 150, "url string, good boolean"
        ),
        F.col("good"),
    )
    unseen = [
        (f"https://{make_synthetic_url(seed, seed % 2 > 0)}", seed % 2 > 0)
        for seed in range(1000, 1060)
    ]
    unseen += [("x://😀/é", None), (None, None)]
    scored_df = judge_urls(
        create_dataframe(spark, unseen, "url string, good boolean"), [], model
    )

    training_split = [
        pair
        for pair in labelled_urls
        if to_int64(xxhash.xxh64_intdigest(pair[0].encode(), 42)) % 5
    ]
    for row in scored_df.collect():
        allow_score, block_score = (
            log_likelihood(
                [url for url, label in training_split if label == target_label],
                row.host + row.path,
                4,
                2,
            )
            for target_label in (True, False)
        )
        assert row.log_ratio == pytest.approx(allow_score - block_score, abs=1e-8)
        if row.good is not None:
            assert (
                row.verdict == (ALLOW if row.good else BLOCK)
                and abs(row.p_allow - row.good) < 0.2
            )


def test_edge_case_urls_use_rule_verdict_or_fall_back_to_model(spark):
    urls = [*PARSED, *PARSED, "http://long.org/" + "ab/" * 40_000]
    rows = judge_urls(
        with_clashes(create_dataframe(spark, [(url,) for url in urls], "url string")),
        URL_RULES,
    ).collect()
    assert Counter(row.url for row in rows) == Counter(
        urls
    ) and colliding_columns_preserved(rows)
    for row in rows:
        assert 0 <= row.p_allow <= 1
        assert row.verdict == (
            PARSED[row.url][3] if row.rule else ALLOW if row.p_allow >= 0.5 else BLOCK
        )


@pytest.mark.parametrize("urls", [[], ["http://a.org/", None]])
def test_allows_all_urls_without_training_data(spark, urls):
    rows = judge_urls(
        create_dataframe(spark, [(url,) for url in urls], "url string"), URL_RULES
    ).collect()
    assert [(row.verdict, row.p_allow) for row in rows] == [(ALLOW, 0.5)] * len(urls)

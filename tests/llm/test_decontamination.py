from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    generate_text,
    sample_rows,
    sha256,
    with_clashes,
)
from tillhouse.llm import decontamination, jobs
from tillhouse.llm.decontamination import (
    AUTOMATON_BYTES,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.sources.scratch import materialize

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_matches(
    documents: list[tuple], items: list[tuple], thresholds: MatchThresholds
) -> list[tuple]:
    """Find benchmark overlap by brute-force n-gram search.

    Returns (doc id, word count, matched word count, matched item ids, unmatched words) for each document.
    """
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            n = thresholds.window(len(words))
            for i in range(len(words) - n + 1):
                ngram_index[words[i : i + n]].add(item_id)
    results = []
    for doc_id, text in documents:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for n in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - n + 1):
                if words[i : i + n] in ngram_index:
                    hit_positions.update(range(i, i + n))
                    matched_ids |= ngram_index[words[i : i + n]]
        unmatched_words = tuple(
            word for i, word in enumerate(words) if i not in hit_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(matched_ids - {None})),
                unmatched_words,
            )
        )
    return results


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.binary(max_size=12), max_size=4), st.binary(max_size=80))
def test_automaton_tracks_longest_match(sequences, stream):
    sequences, stream = [bytes(token % 3 for token in seq) for seq in sequences], bytes(
        token % 4 for token in stream
    )
    automaton = SuffixAutomaton(sequences)
    joined_sequences = b"|".join(sequences)
    ends = range(1, len(stream) + 1)
    expected_lengths = [
        max(
            end - start
            for start in range(end + 1)
            if stream[start:end] in joined_sequences
        )
        for end in ends
    ]
    tokens = np.array(list(stream), np.int32)
    states, match_lengths = automaton.stream(tokens)
    assert match_lengths.tolist() == expected_lengths
    assert (
        states.tolist()
        == automaton.walk(
            tokens, np.arange(len(tokens)) + 1 - match_lengths, match_lengths
        ).tolist()
    )
    assert len(automaton.lengths) <= 1 + 2 * sum(map(len, sequences))


def test_automaton_tracks_match_across_blocks():
    automaton = SuffixAutomaton([[0] * 5000, [0, 0, 1], range(2, 9000)])
    _, match_lengths = automaton.stream(np.array([*[0] * 20_000, 1, *range(5, 9000)]))
    assert match_lengths.tolist() == [
        *range(1, 5001),
        *[5000] * 15_000,
        3,
        *range(1, 8996),
    ]


def test_reports_all_item_ids_for_nested_items_and_shared_prefixes(spark):
    prefix = generate_text(1, 10, "xa xe xi xo")
    long_text = generate_text(2, 3000)
    items = [
        (0, f"{long_text} zu zo {long_text}"),
        (1, "zu zo"),
        (2, "zo"),
        *((n, f"{prefix} q{n}") for n in range(3, 500)),
    ]
    rows = find_contamination(
        create_dataframe(spark, enumerate([items[0][1], prefix])),
        create_dataframe(spark, items, ITEMS_SCHEMA),
    ).collect()
    actual = [(row.n_hit, row.longest_match, row.item_ids) for row in rows]
    assert actual == [(6002, 6002, [0, 1, 2]), (10, 10, [*range(3, 500)])]


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [
        (MatchThresholds(), AUTOMATON_BYTES),
        (MatchThresholds(7, 0.6), AUTOMATON_BYTES),
        (MatchThresholds(6), 700),
    ],
)
def test_find_contamination_matches_brute_force_ngram_search(
    spark, limits, automaton_bytes
):
    rng = random.Random(6)

    def make_random_text(n_words: int, vocabulary: str) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, make_random_text(rng.choice([5, 6, 9, 10, 11, 30]), "aAbé"))
        for item_id in range(40)
    ]
    items += [
        items[0],
        (0, "a second text"),
        (41, items[1][1]),
        (42, None),
        (43, "..."),
        (None, "no ID"),
        (44, "Row"),
    ]
    texts = [make_random_text(rng.randrange(70), "aaAbbééÉx") for _ in range(200)] + [
        generate_text(1, 80_000) + " " + items[5][1]
    ]
    documents = [
        *enumerate(texts),
        (300, "a second"),
        (301, "text"),
        *edge_case_documents(),
    ]
    input_dfs = with_clashes(create_dataframe(spark, documents)), create_dataframe(
        spark, items, ITEMS_SCHEMA
    )
    rows = find_contamination(
        *input_dfs, limits, automaton_bytes=automaton_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            split_words(row.clean_text if row.spans else row.text),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(reference_matches(documents, items, limits))
    assert colliding_columns_preserved(rows) and 20 < sum(
        row.n_hit > 0 for row in rows
    ) < len(rows)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    passage = generate_text(1, 14, "xa xe xi xo")
    clean_text = generate_text(2, 30)
    items = create_dataframe(spark, [(1, f"Question: {passage}?")], ITEMS_SCHEMA)
    documents = with_clashes(
        create_dataframe(
            spark,
            enumerate(
                [
                    clean_text,
                    f"😀 {clean_text} ({passage.upper()}) end",
                    f"so {passage}",
                    None,
                ]
            ),
        )
    )
    assert [
        row.longest_match for row in find_contamination(documents, items).collect()
    ] == [0, 14, 14, 0]
    cleaned_df = decontaminate(documents, items)
    assert cleaned_df.columns == documents.columns
    assert [row[:2] for row in cleaned_df.collect()] == [
        (0, clean_text),
        (1, f"😀 {clean_text} () end"),
        (3, None),
    ]
    assert [
        row.doc_id for row in decontaminate(documents, items, max_hit_share=0).collect()
    ] == [0, 3]


def test_sharded_automata_remove_same_spans_without_materializing_text(
    spark, no_broadcast, monkeypatch
):
    passages = [generate_text(seed, 12, "xa xe xi xo") for seed in range(3)]
    items = create_dataframe(spark, enumerate(passages), ITEMS_SCHEMA)
    texts = (
        [f"{generate_text(7, 60)} {' and '.join(passages)} end"] * 20
        + [generate_text(seed, 30) for seed in range(20)]
        + [None]
    )
    documents = with_clashes(create_dataframe(spark, enumerate(texts))).withColumn(
        "tags", F.expr("map('kind', 'made up')")
    )
    materialized_columns = []

    def materialize_spy(df, label):
        materialized_columns.append(df.columns)
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    sharded_df, unsharded_df = (
        decontaminate(documents, items, automaton_bytes=size)
        for size in (100, AUTOMATON_BYTES)
    )
    assert sorted(sharded_df.collect()) == sorted(unsharded_df.collect())
    assert unsharded_df.first().text == f"{generate_text(7, 60)}  and  and  end"
    assert len(materialized_columns) >= len(passages) and not any(
        {"text", "clean_text"} & set(columns) for columns in materialized_columns
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_dataframe(spark, []),
            create_dataframe(spark, [(1, "an item")], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        create_dataframe(spark, [(1, "two words")]),
        create_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert unmatched_df.first()[2:] == (2, 0, 0, [], [], None)


def test_benchmark_overlap_hashes_item_ids_in_lexicographic_order(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    documents = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_matches(
        documents,
        sample_rows(sample_dir, "benchmark", "item_id", "text"),
        MatchThresholds(),
    )
    assert any(n_hit for _, _, n_hit, _, _ in expected)
    assert sorted(
        row[:6] for row in jobs.benchmark_overlap(spark, str(sample_dir)).collect()
    ) == sorted(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids, _ in expected
    )

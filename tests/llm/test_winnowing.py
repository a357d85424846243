from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.sessions import explain_plan
from tillhouse.llm.winnowing import (
    WinnowingConfig,
    as_text,
    jaccard_similarity,
    matched_positions,
    with_fingerprints,
)


def to_int64(value: int) -> int:
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def rolling_hashes(words: list[str], ngram_size: int) -> list[int]:
    """Hash word n-grams with the standard rolling recurrence: remove the oldest word, then add the next."""
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    state, states = 0, []
    for position, word_hash in enumerate(word_hashes):
        if position >= ngram_size:
            state ^= word_hashes[position - ngram_size] << (ngram_size - 1)
        state = (state << 1) ^ word_hash
        states.append(to_int64(state))
    return states[min(ngram_size, len(states)) - 1 :]


def rightmost_minima(values: list[int], window_size: int) -> list[int]:
    windows = (
        range(start, min(start + window_size, len(values)))
        for start in range(max(len(values) - window_size + 1, 1))
    )
    return sorted(
        {min(window, key=lambda i: (values[i], -i)) for window in windows if window}
    )


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(1, 1), WinnowingConfig(3, 7)]
)
def test_fingerprints_match_reference(spark, winnowing):
    texts = [generate_text(size, size) for size in (*range(14), 60_000)] + [
        generate_text(1, 300, "a"),
        "la " * 50,
    ]
    for row in with_fingerprints(
        create_dataframe(spark, enumerate(texts)), winnowing=winnowing
    ).collect():
        hashes = rolling_hashes(row.text.split(), winnowing.gram)
        positions = rightmost_minima(
            [value >> 31 for value in hashes], winnowing.window
        )
        assert row.fingerprint.positions == positions
        assert row.fingerprint.hashes == [hashes[position] for position in positions]


def test_matches_published_example_including_tie_break(spark):
    hashes = [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    fingerprint = (
        spark.range(1)
        .select(WinnowingConfig().select(F.lit([value << 31 for value in hashes])))
        .first()[0]
    )
    assert fingerprint.positions == [3, 6, 8, 11, 15]
    assert [value >> 31 for value in fingerprint.hashes] == [17, 17, 8, 39, 17]


def test_always_locates_shared_passage_at_guarantee_threshold(spark):
    winnowing = WinnowingConfig()
    rng = random.Random(3)
    rows = []
    for seed in range(200):
        passage, offset = generate_text(
            seed, winnowing.guarantee, "xo xu xi"
        ), rng.randrange(30)
        rows.append(
            (
                offset,
                f"{generate_text((seed, 1), offset)} {passage} {generate_text((seed, 2), 9)}",
                f"zz yy, {passage.upper()}! ww",
            )
        )
    pairs_df = create_dataframe(spark, rows, "at int, one string, other string")
    pairs_df = with_fingerprints(
        with_fingerprints(pairs_df, "one", "one"), "other", "other"
    )
    for offset, positions in pairs_df.select(
        "at", matched_positions("one", "other")
    ).collect():
        assert positions and all(
            offset <= position < offset + winnowing.window for position in positions
        )


def test_jaccard_similarity_decreases_as_more_text_changes(spark):
    base_text = generate_text(0, 900)
    variants = [
        base_text,
        " ".join([*base_text.split()[:600], generate_text(1, 300)]),
        generate_text(2, 900),
        None,
    ]
    pairs_df = create_dataframe(
        spark,
        [*((base_text, variant) for variant in variants), (None, "...")],
        "one string, other string",
    )
    fingerprints_df = pairs_df.select(
        *(WinnowingConfig().fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(jaccard_similarity("one", "other")).collect()
    ]
    assert similarities == [1, pytest.approx(0.5, abs=0.05), 0, 0, 1]


def test_handles_edge_cases_and_empty_input_without_shuffle_or_python_udf(spark):
    result_df = with_fingerprints(
        with_clashes(create_dataframe(spark, edge_case_documents()))
    )
    result_df = result_df.withColumn("as_text", as_text("fingerprint"))
    rows = result_df.collect()
    serialized = {row.text: row.as_text for row in rows}
    assert len(rows) == len(edge_case_documents()) and colliding_columns_preserved(rows)
    assert serialized[None] == serialized[""] == serialized["?!"] == ""
    assert (
        serialized["a"] == f"0:{xxhash.xxh64_intdigest(b'a', 42):X}"
        and serialized["漢字のテスト"]
    )
    assert "Exchange" not in explain_plan(result_df) and "Python" not in explain_plan(
        result_df
    )
    assert with_fingerprints(create_dataframe(spark, [])).count() == 0

from __future__ import annotations

import operator
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, create_dataframe, generate_text, table
from tests.sessions import explain_plan
from tillhouse.llm.batches import SLICE_BYTES, RaggedArray, annotate, lengths_to_offsets
from tillhouse.llm.calibration import Calibration, sigmoid, threshold_for_precision
from tillhouse.llm.expressions import prefix_scan
from tillhouse.llm.jobs import read_documents
from tillhouse.llm.sampling import collect_examples
from tillhouse.llm.words import PackedVocabulary, TokenizedTexts


def by_spaces(character: str) -> str | None:
    return None if character.isspace() else character


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(3, 3 + size)) for size in (*range(10), 63, 64, 65, 5000)]
    df = create_dataframe(spark, [(values,) for values in arrays], "numbers array<int>")
    totals = df.select(prefix_scan(F.col("numbers"), operator.add)).collect()
    assert [row[0] for row in totals] == [list(accumulate(values)) for values in arrays]


def test_annotate_passes_complete_decoded_texts_across_slices(spark):
    sizes = [0, SLICE_BYTES - 1, 5, 3 * SLICE_BYTES, 0, 7]
    df = create_dataframe(spark, [(size,) for size in sizes], "size int", 1)
    df = df.withColumn("text", F.expr("repeat('x', size) || string(X'FF')"))
    annotated_df = annotate(
        df, "text", lambda texts: [[len(text) - 1 for text in texts]], "seen long"
    )
    assert [row.seen for row in annotated_df.drop("text").collect()] == sizes


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("ab \n\x00é😀"), max_size=12), max_size=5))
def test_tokenization_matches_str_split(texts):
    tokenized = TokenizedTexts.of(texts, by_spaces)
    vocabulary = [word.decode("utf-32-le") for word in tokenized.vocabulary.to_pylist()]
    for i, text in enumerate(texts):
        span = slice(tokenized.offsets[i], tokenized.offsets[i + 1])
        assert [vocabulary[entry] for entry in tokenized.entries[span]] == text.split()
        assert [
            text[start : start + length]
            for start, length in zip(tokenized.starts[span], tokenized.lengths[span])
        ] == text.split()


def test_word_features_are_independent_of_batch():
    def get_last_word_features(text: str) -> list[int]:
        vocabulary = PackedVocabulary(TokenizedTexts.of([text], by_spaces).vocabulary)
        values, offsets = vocabulary.features(
            vocabulary.hashes(), range(2, 4), 20, affix_letters=3
        )
        return values[offsets[-2] :].tolist()

    assert (
        get_last_word_features("word")
        == get_last_word_features("a longer batch then word")
        != get_last_word_features("drow")
    )
    # The whole word, five character bigrams, four trigrams, and the longest prefix and suffix.
    assert len(set(get_last_word_features("word"))) == 1 + 5 + 4 + 2


def test_ragged_array_supports_empty_rows():
    ragged = RaggedArray(np.array([1, 2, 3]), lengths_to_offsets([0, 2, 0, 1, 0]))
    assert ragged.sums().tolist() == [0, 3, 0, 3, 0]
    assert ragged.take(np.array([3, 4, 1, 1])).values.tolist() == [3, 1, 2, 1, 2]


def test_sampling_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(
    spark,
):
    rows = [(generate_text(seed, 20), "common") for seed in range(900)] + [
        ("copied text", "common")
    ] * 450
    rows += [("rare text", "rare"), ("x" * 9000, "rare"), ("unlabelled", None)]
    sample, multi_partition_sample = (
        collect_examples(
            create_dataframe(spark, rows, "text string, lang string", n_partitions),
            "text",
            "lang",
            100,
            8000,
        )
        for n_partitions in (1, 5)
    )
    assert sample == multi_partition_sample
    assert sample.totals == {"common": 1350, "rare": 2} and sample.texts["rare"] == [
        "rare text"
    ]
    assert 3500 < sum(map(len, sample.texts["common"])) <= 4000
    assert len(set(sample.texts["common"])) == len(sample.texts["common"])


def test_calibration_recovers_sigmoid_parameters():
    scores = np.linspace(-2, 2, 41)
    probs = sigmoid(3 * scores - 1)
    assert Calibration.fit(scores, 1e4 * probs, 1e4 * (1 - probs)) == pytest.approx(
        (3, -1), abs=0.01
    )
    assert Calibration.fit(scores, probs, 0 * probs) == Calibration()
    separable_fit = Calibration.fit(
        np.array([-9.0, 9.0]), np.array([0, 500]), np.array([500, 0])
    )
    assert 0.99 < sigmoid(separable_fit.slope * 9 + separable_fit.intercept) < 1


def test_selects_lowest_threshold_meeting_target_precision():
    held_out = (
        np.array([0.99, 0.8, 0.6, 0.2]),
        np.array([90, 9, 5, 0]),
        np.array([0, 1, 20, 50]),
    )
    assert threshold_for_precision(*held_out, 0.98) == pytest.approx(0.7)
    assert threshold_for_precision(*held_out, 0.5) == 0.5
    assert threshold_for_precision(*(values[2:] for values in held_out), 0.9) == float(
        "inf"
    )


def test_read_documents_repartitions_only_with_too_few_row_groups(spark, tmp_path):
    rows = [(doc_id, f"{doc_id} " * 2000) for doc_id in range(400)]
    pq.write_table(
        table(rows, DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
        compression="none",
    )
    repartitioned_df = read_documents(spark, str(tmp_path))
    assert sorted(repartitioned_df.collect()) == rows
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == min(
        2, spark.sparkContext.defaultParallelism
    )

    repartitioned_df.write.parquet(
        f"{tmp_path}/divided/documents.parquet", compression="none"
    )
    assert "Exchange" not in explain_plan(read_documents(spark, f"{tmp_path}/divided"))

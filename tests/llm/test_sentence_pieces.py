from __future__ import annotations

import os
import random
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.llm.corpora import (
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    generate_text,
    sample_rows,
    sha256,
    with_clashes,
)
from tillhouse.llm import jobs
from tillhouse.llm.sentence_pieces import TABLE_BYTES, build_chunk_table, decode, encode


@pytest.fixture(scope="module")
def model(spark):
    return jobs.load_tokenizer(spark)


@pytest.mark.parametrize("table_bytes", [TABLE_BYTES, 2000, 0])
def test_encode_and_decode_match_full_text_tokenization(spark, model, table_bytes):
    rng = random.Random(1)
    fragments = [" ", " ", "  ", " " * 19, "▁", "the", "ing", "\n", "\r", "\t", ";"]
    fragments += ["é", "😀", "<s>", "<0x41>", "▂", "1", "\ufffd"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    documents = [
        *edge_case_documents(),
        *enumerate([*texts, generate_text(0, 60_000), "ab" * 20_000, " " * 5000]),
    ]
    rows = decode(
        encode(
            with_clashes(create_dataframe(spark, documents)),
            model,
            table_bytes=table_bytes,
        ),
        model,
    ).collect()
    assert [row[:2] for row in rows] == documents and colliding_columns_preserved(rows)
    for row in rows:
        assert row.ids == model.encode(row.text or "")
        assert row.decoded == model.decode(row.ids)


def test_chunk_table_is_deduplicated_and_prefers_frequent_chunks(spark, model):
    documents_df = create_dataframe(
        spark, enumerate(["to be  or", "to be", "to", "to "])
    )
    chunks = build_chunk_table(documents_df, model)["chunk"].to_pylist()
    assert sorted(chunk.decode() for chunk in chunks) == ["▁", "▁be", "▁to", "▁▁or"]
    capped_table = build_chunk_table(documents_df, model, table_bytes=9)
    assert capped_table.to_pylist() == [
        {"chunk": "▁to".encode(), "ids": model.encode("to")}
    ]


def test_handles_empty_input_and_null_ids(spark, model):
    assert decode(encode(create_dataframe(spark, []), model), model).collect() == []
    assert encode(create_dataframe(spark, [(1, None)]), model).first().ids == []
    missing_ids_df = create_dataframe(spark, [(None,), ([],)], "ids array<long>")
    assert [row.decoded for row in decode(missing_ids_df, model).collect()] == ["", ""]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark):
    cross_word_model = Mock(
        **{"vocab_size.return_value": 2, "id_to_piece.return_value": ["▁", "▁of▁the"]}
    )
    with pytest.raises(ValueError, match="crosses"):
        encode(create_dataframe(spark, []), cross_word_model)


def test_job_hashes_token_ids_and_decoded_texts(spark, model, small_dir):
    token_ids_by_doc = {
        doc_id: model.encode(text)
        for doc_id, text in sample_rows(small_dir, "documents", "doc_id", "text")
    }
    rows = jobs.token_round_trip(
        spark, small_dir, Path(os.environ["TOKENIZER_DIR"]).as_uri()
    ).collect()
    assert sorted(rows) == [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(model.decode(token_ids)),
        )
        for doc_id, token_ids in sorted(token_ids_by_doc.items())
    ]

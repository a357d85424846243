from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    colliding_columns_preserved,
    edge_case_documents,
    generate_text,
    table,
    with_clashes,
)
from tillhouse.llm import jobs
from tillhouse.sources.scratch import materialize

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka lo mi su ta", "bb": "sch ung ei ber cht"}
PASSAGE = generate_text("item", 25, SYLLABLES["aa"])


def write_corpus(corpus_dir: Path, documents: list[tuple]) -> str:
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in documents
    ]
    pq.write_table(table(rows, CORPUS_SCHEMA), corpus_dir / "documents.parquet")
    pq.write_table(
        table([(1, PASSAGE), (None, None)], "item_id long, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    languages = {doc_id: "aa" if doc_id % 2 else "bb" for doc_id in range(30)}
    clean_texts = {
        doc_id: generate_text(doc_id, 3000 if doc_id == 1 else 60, SYLLABLES[lang])
        for doc_id, lang in languages.items()
    }
    footer = "\nAll rights reserved"
    documents = [
        (doc_id, text + footer * (doc_id < 12), languages[doc_id])
        for doc_id, text in clean_texts.items()
    ]
    documents += [
        (40, "1234 5678", "aa"),
        (41, clean_texts[2].upper(), "bb"),
        (42, clean_texts[1] + " kalo", None),
        (43, f"{generate_text(43, 80, SYLLABLES['aa'])} {PASSAGE}", "aa"),
        documents[20],
    ]
    corpus_dir = write_corpus(tmp_path, documents)
    docs = with_clashes(jobs.read_table(spark, corpus_dir, "documents"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        rows = docs.collect()
        assert (
            docs.dtypes == input_dtypes
            and colliding_columns_preserved(rows)
            and all(row.n_chars == len(row.text) for row in rows)
        )
        ids_by_stage.append(sorted(row.doc_id for row in rows))

    ids_before_dedup = sorted([*clean_texts, 20, 41, 42, 43])
    assert ids_by_stage == [
        ids_before_dedup,
        ids_before_dedup,
        [*clean_texts, 43],
        [*clean_texts],
    ]
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    tokenizer = jobs.load_tokenizer(spark)
    assert {
        row.doc_id: tokenizer.decode(row.ids) for row in tokens_df.collect()
    } == clean_texts


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(*row, "aa") for row in edge_case_documents()])
    docs = jobs.read_table(spark, corpus_dir, "documents")
    counts = [
        len(stage(spark, docs, corpus_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [11, 19, 12, 19, 19]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.count() == 0
    )

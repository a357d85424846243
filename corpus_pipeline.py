"""Corpus pipeline: language filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the full output of the
previous stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, jobs, language_id, line_dedup, simhash
from tillhouse.sources.scratch import IterationTable


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or in which no language accounts for at least half of the words.

    The model is fitted on documents with a non-null lang. If there are none, only the letter check applies.
    """
    return language_id.filter_by_language(
        docs, language_id.fit_language_model(docs), min_score=0.5
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update n_chars. No documents are dropped."""
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped_df = line_dedup.drop_common_lines(packed_df, min_documents=10, min_length=1)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents transitively by SimHash (Hamming distance <= 2) and keep the lowest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that contain a benchmark passage, since the surrounding text often leaks the answer."""
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(
        docs, benchmark_df, decontamination.MatchThresholds(words=10), max_hit_share=0.0
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 digests of the ids and the decoded text."""
    return jobs.tokenize_documents(docs, jobs.load_tokenizer(spark))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = jobs.read_documents(spark, sf_dir)
    checkpoint = IterationTable("corpus")
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs

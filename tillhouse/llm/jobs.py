"""Corpus processing jobs. Each applies one operator with production settings to a full table in a corpus directory.

The directory contains documents (doc_id, text, lang), labels (doc_id, quality), pages (page_id, url) and benchmark
(item_id, text), each as `<table>.parquet`. Jobs report large outputs as SHA-256 digests, which makes runs cheap to
store and compare; the underlying operators return the full texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import (
    decontamination,
    language_id,
    line_dedup,
    pii,
    quality,
    sentence_pieces,
    simhash,
    url_filter,
)
from tillhouse.llm.expressions import or_empty
from tillhouse.llm.pii_candidates import KINDS
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule
from tillhouse.operators.sizing import input_bytes

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "piece_bpe_32k.model"

_ROW_GROUP_BYTES = 1 << 27
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, partitioned for CPU-bound processing.

    Parquet can't be split within a row group, so a table with few row groups is repartitioned by id to avoid idle
    cores. The shuffle is skipped if there is already a file or a row group's worth of bytes per core.
    """
    documents = read_table(spark, corpus_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = input_bytes(documents)
    n_tasks = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes // _ROW_GROUP_BYTES >= n_tasks
        or len(documents.inputFiles()) >= n_tasks
    ):
        return documents
    return documents.repartition(n_tasks, "doc_id")


def sha256(text: Column | str) -> Column:
    return F.sha2(or_empty(text), 256)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each URL by the longest match in `URL_RULES`, falling back to a model of the rules' verdicts."""
    verdicts = url_filter.judge_urls(
        read_table(spark, corpus_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_allow"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's confirmed PII as counts by kind and a digest, plus all detected spans as a string."""
    annotated = pii.find_pii(
        read_documents(spark, corpus_dir), pii.default_pii_model(spark)
    )
    confirmed = F.filter("pii_spans", lambda span: span["confirmed"])

    def count_confirmed(kind: str) -> Column:
        return (
            F.size(F.filter(confirmed, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return annotated.select(
        "doc_id",
        *map(count_confirmed, ("email", "ip", "card", "phone")),
        sha256(_format_spans(confirmed)).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SentencePieceProcessor:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return sentence_pieces.load_model(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def tokenize_documents(
    documents: DataFrame, model: SentencePieceProcessor
) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return sentence_pieces.encode(documents, model, and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    return tokenize_documents(
        read_documents(spark, corpus_dir), load_tokenizer(spark, tokenizer_dir)
    ).drop("ids")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    documents = read_documents(spark, corpus_dir)
    held_out = _in_fold(2, of=4)
    model = language_id.fit_language_model(documents.filter(~held_out))
    labelled = language_id.identify_languages(documents, model)
    return labelled.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("lang_spans").cast("long").alias("n_spans"),
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding a third of the documents out of training to measure accuracy."""
    documents = read_documents(spark, corpus_dir)
    held_out = _in_fold(1, of=3)
    model = quality.fit_quality_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def common_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report per-document line counts and a digest of the remaining text."""
    deduped = line_dedup.drop_common_lines(
        read_table(spark, corpus_dir, "documents"), min_documents=10, min_length=1
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of 2.
    """
    groups = simhash.near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a complete shorter benchmark item."""
    documents, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        documents, items, decontamination.MatchThresholds(words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether doc_id hashes to `fold` out of `of` folds. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted in `KINDS` order and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "written"
        )
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            formatted,
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_entry))["written"], ","
    )

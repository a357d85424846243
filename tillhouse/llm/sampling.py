"""Deterministic, size-limited stratified sampling of labelled rows for classifier training."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import translate
from tillhouse.llm.batches import to_valid_utf8

MAX_LABELS = 256
_HASH_RANGE = 1 << 52


class Examples(NamedTuple):
    """Sampled texts by label, and each label's row count before sampling."""

    texts: dict[Any, list[str]]
    totals: dict[Any, int]


def sample_by_label(
    df: DataFrame,
    max_rows: int,
    row_size: Column | None = None,
    max_size: int | None = None,
) -> tuple[DataFrame, dict[Any, int]]:
    """Return a stratified sample of distinct rows, and the input row count per label.

    The sample has at most `max_rows` rows, whose `row_size` sums to at most `max_size`. Both limits are split equally
    across the non-null values of the `label` column. Rows are selected by content hash, so partitioning and task
    retries do not affect the sample. Rows are first downsampled using the per-label counts, so no task receives much
    more than one label's quota.
    """
    row_size, max_size = (
        (F.lit(1), max_rows) if row_size is None else (row_size, max_size)
    )
    labelled_df = df.filter(F.col("label").isNotNull())
    stats = (
        labelled_df.groupBy("label")
        .agg(F.count("*"), F.sum(row_size))
        .take(MAX_LABELS + 1)
    )
    if len(stats) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"there are more than {min(MAX_LABELS, max_rows)} different labels"
        )
    row_quota, size_quota = (
        limit // max(len(stats), 1) for limit in (max_rows, max_size)
    )

    # Oversample by 2x to allow for rows removed by deduplication.
    fractions = {
        label: 2 * min(row_quota / count, size_quota / max(total_size, 1))
        for label, count, total_size in stats
    }
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sample_df = labelled_df.filter(
        (row_size <= size_quota) & (sample_key < translate("label", fractions, 0.0))
    ).distinct()
    running_window = (
        Window.partitionBy("label")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_quota = (F.count("*").over(running_window) <= row_quota) & (
        F.sum(row_size).over(running_window) <= size_quota
    )
    return sample_df.withColumn("fits", within_quota).filter("fits").drop("fits"), {
        label: count for label, count, _ in stats
    }


def collect_examples(
    documents: DataFrame,
    text_col: str,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> Examples:
    """Collect untruncated texts per label within both limits, skipping texts larger than their label's byte quota."""
    texts_df = documents.select(
        to_valid_utf8(text_col).alias("text"), F.col(label_col).alias("label")
    )
    sample_df, label_counts = sample_by_label(
        texts_df, max_documents, F.octet_length("text"), max_bytes
    )
    texts_by_label: dict[Any, list[str]] = {}
    for label, text in sorted(sample_df.select("label", "text").collect()):
        texts_by_label.setdefault(label, []).append(text)
    return Examples(texts_by_label, label_counts)

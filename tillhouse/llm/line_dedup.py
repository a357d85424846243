"""Remove boilerplate lines that repeat across documents, such as menus, footers and licence notices.

Duplicates are detected using line hashes only. The hashes are range-partitioned and sorted by document and position,
so a single pass finds each line's first occurrence in every document. The result is a compressed keep bitmap per
document, which is then applied to the text. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    ascii_lower,
    document_key,
    let,
    or_empty,
    unique_column_name,
    with_fields,
)
from tillhouse.operators.lookup import find_hot_keys
from tillhouse.sources.scratch import materialize, staged

_WHITESPACE = " \t\n\x0b\x0c\r"
_KEY = ["hash", "check"]
_WORD_BITS = 6
_ALL_KEPT = -1


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build and materialize a keep bitmap for each document that has lines to drop.

    The output columns are `document` (the id and a digest of the text) and `keep_bitmap`.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys are compared by a 128-bit hash. A line is dropped if its key has at least `min_length` code points
    and appears in at least `min_documents` documents. With `keep_first`, the first occurrence by id (nulls first) and
    position is retained. Rows with the same id and text count as one document.

    The bitmap is a map<int, long>. Line n (zero-based) is kept if bit n % 64 of word n // 64 is set. Words with no
    dropped lines are omitted.
    """
    is_exempt = F.lit(keep_first) & (F.struct("document", "position") == F.col("first"))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _bit_number(F.col("position"))
    )
    bitmap = F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "kept"))))
    with staged(
        _hash_lines(documents, min_length, id_col, text_col), "line-hashes"
    ) as lines_df:
        dropped_df = _with_document_frequency(lines_df).filter(
            (F.col("documents") >= min_documents) & ~is_exempt
        )
        bitmap_words_df = dropped_df.groupBy(
            "document", F.shiftright("position", _WORD_BITS).alias("word")
        ).agg(F.bitwise_not(F.bit_or(bit_mask)).alias("kept"))
        return materialize(
            bitmap_words_df.groupBy("document").agg(bitmap.alias("keep_bitmap")),
            "keep-bitmaps",
        )


def apply_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter each text's lines by its keep bitmap, and add `n_lines` (the original count) and `n_dropped`.

    A null or empty text counts as one empty line. Texts with no dropped lines are unchanged, including nulls. If every
    line is dropped, the text becomes an empty string.
    """
    key_col = unique_column_name(documents, "document")
    bitmap_col = unique_column_name(documents, "bitmap")
    joined_df = documents.withColumn(key_col, document_key(id_col, text_col)).join(
        bitmaps.toDF(key_col, bitmap_col), key_col, "left"
    )
    n_lines = F.regexp_count(or_empty(text_col), F.lit("\n")).cast("long") + 1
    n_dropped = F.aggregate(
        F.map_values(bitmap_col),
        F.lit(0),
        lambda acc, word: acc + F.bit_count(F.bitwise_not(word)),
    )
    filtered_text = let(
        F.split(or_empty(text_col), "\n"),
        lambda lines: _kept_lines(lines, F.col(bitmap_col)),
    )
    result = F.struct(
        F.when(F.col(bitmap_col).isNull(), F.col(text_col))
        .otherwise(filtered_text)
        .alias(text_col),
        n_lines.alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )
    return with_fields(joined_df, result, (text_col, "n_lines", "n_dropped")).drop(
        key_col, bitmap_col
    )


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines by running `build_keep_bitmaps` followed by `apply_bitmaps`.

    The bitmaps are materialized between the steps so Spark knows their size. The texts are not shuffled if the bitmaps
    are small enough to broadcast, and are shuffled once otherwise.
    """
    bitmaps = build_keep_bitmaps(
        documents, min_documents, min_length, keep_first, id_col, text_col
    )
    return apply_bitmaps(documents, bitmaps, id_col, text_col)


def _hash_lines(
    documents: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    keyed_df = documents.select(
        document_key(id_col, text_col).alias("document"),
        or_empty(text_col).alias("text"),
    )
    lines_df = keyed_df.select(
        "document",
        F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias(
            "position", "line"
        ),
    )
    dedup_key = F.btrim("line", F.lit(_WHITESPACE))
    return lines_df.filter(
        F.length(F.left(dedup_key, F.lit(min_length))) >= min_length
    ).select(
        F.xxhash64(dedup_key).alias("hash"),
        F.xxhash64(F.lit(1), dedup_key).alias("check"),
        "document",
        "position",
    )


def _with_document_frequency(lines_df: DataFrame) -> DataFrame:
    """Add the document frequency and first occurrence of each line's key.

    Hot keys that would skew a range partition are salted by document. Their totals are computed separately with a
    partial aggregation and broadcast, which is safe because `find_hot_keys` returns at most two keys per shuffle
    partition.
    """
    hot_keys = list(find_hot_keys(lines_df, "hash"))
    is_hot_key = F.col("hash").isin(hot_keys)
    occurrence = F.struct("document", "position")
    partition_cols = [*_KEY, "slice"]
    sorted_df = (
        lines_df.withColumn(
            "slice", F.when(is_hot_key, F.hash("document")).otherwise(0)
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, "document", "position")
    )
    window = Window.partitionBy(*partition_cols).orderBy("document", "position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_df = sorted_df.withColumn(
        "enters", ~F.lag("document").over(window).eqNullSafe(F.col("document"))
    ).withColumns(
        {
            "documents": F.count_if("enters").over(full_window),
            "first": F.first(occurrence).over(full_window),
        }
    )
    if not hot_keys:
        return frequency_df

    hot_key_totals_df = (
        lines_df.filter(is_hot_key)
        .groupBy(*_KEY)
        .agg(
            F.count_distinct("document").alias("all_documents"),
            F.min(occurrence).alias("first_of_all"),
        )
    )
    return frequency_df.join(F.broadcast(hot_key_totals_df), _KEY, "left").withColumns(
        {
            "documents": F.coalesce("all_documents", "documents"),
            "first": F.coalesce("first_of_all", "first"),
        }
    )


def _bit_number(position: Column) -> Column:
    return position.bitwiseAND((1 << _WORD_BITS) - 1)


def _kept_lines(lines: Column, bitmap: Column) -> Column:
    def filter_lines(words: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: F.getbit(words[F.shiftright(i, _WORD_BITS)], _bit_number(i))
            == 1,
        )

    word_indices = F.sequence(F.lit(0), F.shiftright(F.size(lines), _WORD_BITS))
    dense_bitmap = F.transform(
        word_indices,
        lambda i: F.coalesce(F.try_element_at(bitmap, i), F.lit(_ALL_KEPT)),
    )
    return F.array_join(let(dense_bitmap, filter_lines), "\n")

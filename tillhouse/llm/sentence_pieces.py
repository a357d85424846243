"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

A chunk is a run of whitespace markers plus the text up to the next marker. If no piece in the model has a marker after
a non-marker character, pieces cannot cross chunk boundaries, and a text's token ids are the concatenation of its
chunks' ids. Spark therefore counts the distinct chunks in the corpus, tokenizes each one once, and joins the ids back
to the chunk positions.

This uses a broadcast join, because shuffling one row per word would move several times the size of the corpus. The
table is therefore size-limited and prioritises the most frequent chunks. Chunks missing from the table are tokenized
once per batch that contains them, with the same result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    RaggedArray,
    annotate,
    lengths_to_offsets,
    set_default_arrow_batch_size,
    to_valid_utf8,
    text_slices,
)
from tillhouse.llm.words import binary_array
from tillhouse.sources.scratch import staged

TABLE_BYTES = 1 << 23

# Longer chunks, such as whole texts without spaces, rarely repeat and aren't worth counting.
_MAX_COUNTED_LENGTH = 256
_MARKER = "▁"
_MARKER_BYTES = _MARKER.encode()
_IDS = pa.list_(pa.int32())


def load_model(spark: SparkSession, path: str) -> SentencePieceProcessor:
    """Load a SentencePiece model from a local path or a URI on any file system Spark supports."""
    if os.path.isfile(path):
        return SentencePieceProcessor(model_file=path)
    return SentencePieceProcessor(
        model_proto=bytes(spark.read.format("binaryFile").load(path).first()["content"])
    )


def build_chunk_table(
    documents: DataFrame,
    model: SentencePieceProcessor,
    text_col: str = "text",
    table_bytes: int = TABLE_BYTES,
) -> pa.Table:
    """Build a lookup table of distinct chunks and their ids, limited to the most frequent that fit in `table_bytes`."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for batch_slice in text_slices(texts):
                chunks, occurrences = (
                    _split_into_chunks(model, texts[batch_slice].to_pylist())[0]
                    .value_counts()
                    .flatten()
                )
                counts = pa.record_batch(
                    {"chunk": chunks.cast(pa.binary()), "occurrences": occurrences}
                )
                yield counts.filter(
                    pc.less_equal(pc.binary_length(chunks), _MAX_COUNTED_LENGTH)
                )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"chunk": batch["chunk"], "ids": _segment(model, batch["chunk"])}
            )

    set_default_arrow_batch_size(documents.sparkSession)
    partial_counts_df = documents.select(
        to_valid_utf8(text_col).alias("text")
    ).mapInArrow(count_chunks, "chunk binary, occurrences long")
    with staged(
        partial_counts_df.groupBy("chunk").agg(
            F.sum("occurrences").alias("occurrences")
        ),
        "chunks",
    ) as counts_df:
        # Bin frequencies on a log scale so at most a few hundred rows are collected to the driver.
        frequency_bin = F.floor(8 * F.log2("occurrences"))
        bin_sizes = sorted(
            counts_df.groupBy(frequency_bin).agg(F.sum(F.length("chunk"))).collect(),
            reverse=True,
        )
        overflow_indices = np.flatnonzero(
            np.cumsum([size for _, size in bin_sizes]) > table_bytes
        )
        selected_df = (
            counts_df.filter(frequency_bin > bin_sizes[overflow_indices[0]][0])
            if len(overflow_indices)
            else counts_df
        )
        return (
            selected_df.select("chunk")
            .mapInArrow(encode_chunks, "chunk binary, ids array<int>")
            .toArrow()
        )


def encode(
    documents: DataFrame,
    model: SentencePieceProcessor,
    text_col: str = "text",
    table_bytes: int = TABLE_BYTES,
    and_decode: bool = False,
) -> DataFrame:
    """Add `ids`, identical to encoding each full text without BOS/EOS tokens or sampling. Null texts get no ids.

    `and_decode` also adds the `decoded` column, as `decode` would, but avoids a second Python worker per core.
    Raises ValueError if the model's pieces can cross chunk boundaries or it does not prefix the first word with a marker.
    """
    _check_splits_at_markers(model)
    table = build_chunk_table(documents, model, text_col, table_bytes)
    lookup = table["chunk"].combine_chunks().cast(pa.large_binary()), table[
        "ids"
    ].combine_chunks().cast(_IDS)
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(lookup)

    def encode_batch(texts: list[str]) -> list[pa.Array]:
        lookup_chunks, lookup_ids = broadcast_lookup.value
        chunks, offsets = _split_into_chunks(model, texts)
        dict_array = chunks.dictionary_encode()
        matches = pc.index_in(lookup_chunks, dict_array.dictionary)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(dict_array.dictionary)), hit_indices, assume_unique=True
        )

        id_arrays = [
            lookup_ids.filter(matches.is_valid()),
            _segment(model, dict_array.dictionary.take(miss_indices)),
        ]
        entry_to_row = np.argsort(np.concatenate([hit_indices, miss_indices]))
        ids_per_chunk = RaggedArray.from_arrow(pa.concat_arrays(id_arrays)).take(
            entry_to_row[dict_array.indices.to_numpy()]
        )
        ids = pa.ListArray.from_arrays(
            ids_per_chunk.offsets[offsets], ids_per_chunk.values
        )
        return [ids, _decode_ids(model, ids)] if and_decode else [ids]

    return annotate(
        documents,
        text_col,
        encode_batch,
        "ids array<int>, decoded string" if and_decode else "ids array<int>",
    )


def decode(
    df: DataFrame, model: SentencePieceProcessor, ids_col: str = "ids"
) -> DataFrame:
    """Add `decoded`, the text for each list of token ids. Null lists decode to an empty string; unknown ids raise."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(model, id_lists)

    set_default_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        "decoded",
        F.arrow_udf(decode_batch, "string")(F.col(ids_col).cast("array<int>")),
    )


def _check_splits_at_markers(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    if invalid_piece := next(
        filter(re.compile(f"[^{_MARKER}]{_MARKER}").search, pieces), None
    ):
        raise ValueError(f"the piece {invalid_piece!r} crosses a white-space marker")
    if _MARKER not in pieces or model.normalize("a b") != f"{_MARKER}a{_MARKER}b":
        raise ValueError(
            "the model does not begin every word with a white-space marker"
        )


def _split_into_chunks(
    model: SentencePieceProcessor, texts: Sequence[str]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Normalise and split the texts, returning the chunks in order and the index of each text's first chunk."""
    normalised = [model.normalize(text.encode()) if text else b"" for text in texts]
    text_offsets = lengths_to_offsets([len(text) for text in normalised])
    buffer = np.frombuffer(b"".join(normalised), np.uint8)
    markers = np.flatnonzero(buffer == _MARKER_BYTES[0])
    markers = markers[
        (buffer[markers + 1] == _MARKER_BYTES[1])
        & (buffer[markers + 2] == _MARKER_BYTES[2])
    ]
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + len(_MARKER_BYTES)] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(buffer, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _segment(model: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    """Encode each chunk as token ids.

    The leading marker is stripped because the model adds it back. It does not do so for empty input, so a chunk that
    is a single marker is mapped directly to the marker's id.
    """
    encoded = model.encode(
        [chunk[len(_MARKER_BYTES) :] for chunk in chunks.to_pylist()], num_threads=1
    )
    marker_ids = [model.piece_to_id(_MARKER)]
    return pa.array([ids or marker_ids for ids in encoded], _IDS)


def _decode_ids(model: SentencePieceProcessor, id_lists: pa.ListArray) -> pa.Array:
    values, offsets = RaggedArray.from_arrow(id_lists)
    return pa.array(
        [model.decode(values[start:stop]) for start, stop in pairwise(offsets)],
        pa.string(),
    )

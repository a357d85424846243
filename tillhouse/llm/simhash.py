"""Near-duplicate detection with SimHash (Charikar, 2002) and exact range search in vantage-point trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. A tree built from a sample partitions
them into shards. Each fingerprint is assigned to one shard and replicated, as a query, to the higher-numbered shards
that its search radius overlaps, so every close pair is found exactly once. Each task builds a local tree for one shard
and streams the queries through it. The sample only affects load balancing, not which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import annotate
from tillhouse.llm.expressions import document_key, unique_column_name
from tillhouse.llm.vantage_tree import HammingIndex, VantageTree
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizing import shuffle_partitions
from tillhouse.sources.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]

# Target (min, max) fingerprints per shard. Within these bounds, the shard count follows the shuffle partition count.
SHARD_SIZES = (4096, 1 << 20)
_SAMPLE_PER_SHARD = 64
_VANTAGE_TRIALS = 16
_LINKS_PER_BATCH = 1 << 19
_HASHES_PER_BATCH = 1 << 15
_SEED = 42


def with_simhash(
    documents: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit `fingerprint` column, the bitwise majority vote of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle is counted. A text with
    fewer than `shingle_words` words forms a single shingle, and a text with no words has the fingerprint 0.
    """

    def simhash(text: str) -> bytes:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        ).reshape(-1, 8)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bit_counts += (
                np.unpackbits(hashes[start : start + _HASHES_PER_BATCH])
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def compute_fingerprints(texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(map(simhash, texts)), ">i8").astype(np.int64)]

    return annotate(documents, text_col, compute_fingerprints, "fingerprint long")


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    spanning: bool = False,
    shard_sizes: tuple[int, int] = SHARD_SIZES,
) -> DataFrame:
    """Return each pair (`one`, `other`) of fingerprints within Hamming distance `max_distance`, exactly once.

    The input must be a materialized table of distinct `fingerprint` values. With `spanning`, each shard returns only
    enough edges to preserve connectivity, so a dense cluster yields about one edge per member.
    """
    points = fingerprints.select("fingerprint")
    tree = _build_shard_tree(points, max_distance, shard_sizes)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            primary_shards = tree.homes(values.view(np.uint64))
            for indices, shard_ids in tree.visits(values.view(np.uint64), max_distance):
                columns = {
                    "shard": shard_ids.astype(np.int32),
                    "guest": shard_ids > primary_shards[indices],
                    "point": values[indices],
                }
                yield pa.record_batch(columns).filter(
                    shard_ids >= primary_shards[indices]
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _search_shard(batches, max_distance)
        for left, right in _spanning_links(pairs) if spanning else pairs:
            yield pa.record_batch(
                {"one": left.view(np.int64), "other": right.view(np.int64)}
            )

    routed = points.mapInArrow(route_to_shards, "shard int, guest boolean, point long")
    partitioned = routed.repartitionById(tree.leaves, "shard").sortWithinPartitions(
        "guest", "point"
    )
    return partitioned.mapInArrow(search_partition, "one long, other long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, fingerprint and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null ids are ignored, so `component_id` is
    null only if every id in the component is null. Other columns are omitted to avoid shuffling the text.
    """
    fingerprinted, clusters = _cluster_fingerprints(
        documents, shingle_words, max_distance, id_col, text_col
    )
    components = clusters.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    membership = lookup(clusters, components, "root").select(
        "fingerprint", "component_id"
    )
    members = lookup(
        fingerprinted.select("document.id", "fingerprint"), membership, "fingerprint"
    )
    return members.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties between different texts with one id are broken by text hash.

    The keys to drop are materialized first so that Spark knows their size. The text is not shuffled if those keys are
    small enough to broadcast and there are no duplicate rows. Otherwise it is shuffled once.
    """
    duplicates = _find_duplicates_to_drop(
        *_cluster_fingerprints(documents, shingle_words, max_distance, id_col, text_col)
    )
    join_key = unique_column_name(documents, "document")
    keys_to_drop = duplicates.filter("NOT stays").select(
        F.col("document").alias(join_key)
    )
    # Cast to the exact type of the materialized keys so the join can reuse the dropDuplicates shuffle.
    keyed = documents.withColumn(
        join_key,
        document_key(id_col, text_col).cast(keys_to_drop.schema[join_key].dataType),
    )
    if not duplicates.filter("copies > 1").isEmpty():
        keyed = keyed.dropDuplicates([join_key])
    return keyed.join(keys_to_drop, join_key, "anti").drop(join_key)


def _find_duplicates_to_drop(
    fingerprinted: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Materialize each `document` key with rows to drop, its row count (`copies`) and whether one is kept (`stays`)."""
    sort_key = F.struct(F.col("document.id").isNull(), "document")
    candidates = (
        fingerprinted.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("rank"))
        .join(clusters, "fingerprint")
    )
    representatives = candidates.groupBy("root").agg(
        F.min("rank")["document"].alias("document")
    )
    document_counts = (
        union_by_name([fingerprinted, representatives])
        .groupBy("document")
        .agg(
            F.count("fingerprint").alias("copies"), (F.count("root") > 0).alias("stays")
        )
    )
    return materialize(
        document_counts.filter("copies > 1 OR NOT stays"), "simhash-surplus"
    )


def _cluster_fingerprints(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return two tables: document key and fingerprint per row, and lowest id and component root per fingerprint."""
    keyed = documents.select(
        document_key(id_col, text_col).alias("document"), F.col(text_col).alias("text")
    )
    fingerprinted = materialize(
        with_simhash(keyed, shingle_words).drop("text"), "simhashes"
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document.id").alias("lowest_id")
        ),
        "simhash-values",
    )
    roots = connected_components(
        find_close_pairs(distinct, max_distance, spanning=True)
    ).toDF("fingerprint", "root")
    clusters = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return fingerprinted, materialize(clusters, "simhash-classes")


def _build_shard_tree(
    points: DataFrame, max_distance: int, shard_sizes: tuple[int, int]
) -> VantageTree:
    """Build a tree with one leaf per shard, sampling at most `_SAMPLE_PER_SHARD` fingerprints per shard."""
    count, (min_size, max_size) = points.count(), shard_sizes
    num_shards = max(
        1,
        math.ceil(count / max_size),
        min(shuffle_partitions(points.sparkSession), count // min_size),
    )
    depth = (num_shards - 1).bit_length()
    sample_size = _SAMPLE_PER_SHARD << depth
    candidates = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(max(count, 1))) < sample_size
    )
    sample = (
        candidates.orderBy(F.hash("fingerprint"), "fingerprint")
        .limit(sample_size if depth else 0)
        .toArrow()
    )
    return VantageTree.build(
        sample["fingerprint"].to_numpy().view(np.uint64),
        depth,
        max_distance,
        _VANTAGE_TRIALS,
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Pairs]:
    """Yield close pairs among a shard's local points, and between those and the queries from other shards.

    Local points must precede the queries (`guest` rows) in the input.
    """
    stream = (
        (batch["point"].to_numpy().view(np.uint64), batch["guest"].false_count)
        for batch in batches
    )
    local_chunks = [np.empty(0, np.uint64)]
    pending_queries = []
    for points, num_local in stream:
        local_chunks.append(points[:num_local])
        if num_local < len(points):
            pending_queries.append(points[num_local:])
            break
    local_points = np.concatenate(local_chunks)
    index = HammingIndex(local_points, max_distance)
    for left, right in index.neighbours(local_points):
        yield left[left < right], right[left < right]
    for queries in chain(pending_queries, (points for points, _ in stream)):
        yield from index.neighbours(queries)


def _spanning_links(batches: Iterable[Pairs]) -> Iterator[Pairs]:
    """Reduce pairs to a smaller edge set with the same connected components, using a bounded buffer."""
    buffer = np.empty((2, 0), np.uint64)
    for pairs in batches:
        buffer = np.concatenate([buffer, pairs], axis=1)
        if buffer.shape[1] > _LINKS_PER_BATCH:
            buffer = _to_star_edges(buffer)
            if buffer.shape[1] > _LINKS_PER_BATCH // 2:
                yield buffer[0], buffer[1]
                buffer = buffer[:, :0]
    yield tuple(_to_star_edges(buffer))


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root fingerprint to its root, the smallest in its connected component."""
    nodes, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (is_unmerged := edges[0] != edges[1]).any():
        edges = edges[:, is_unmerged]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])

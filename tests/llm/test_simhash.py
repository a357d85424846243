from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.faults import losing_shuffle_output
from tests.llm.corpora import (
    ascii_lower,
    colliding_columns_preserved,
    create_dataframe,
    edge_case_documents,
    generate_text,
    sample_rows,
    with_clashes,
)
from tests.sessions import explain_plan
from tillhouse.llm import jobs
from tillhouse.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillhouse.llm.vantage_tree import HammingIndex, VantageTree


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    left_idx, right_idx = np.nonzero(
        (np.bitwise_count(points[:, None] ^ points) <= max_distance)
        & (points[:, None] < points)
    )
    return set(zip(points[left_idx].tolist(), points[right_idx].tolist()))


def component_roots(nodes: list[int], edges: set[tuple[int, int]]) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def reference_groups(documents: list[tuple]) -> list[tuple]:
    """Return (ID, fingerprint, minimum ID in its connected component, root fingerprint) for each document."""
    fingerprints = [simhash(text) for _, text in documents]
    roots = component_roots(
        fingerprints, brute_force_close_pairs(np.array(fingerprints, np.uint64), 2)
    )
    min_id_by_root = {}
    for doc_id, value in sorted(
        (doc[0], value)
        for doc, value in zip(documents, fingerprints)
        if doc[0] is not None
    ):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots[value]), roots[value])
        for (doc_id, _), value in zip(documents, fingerprints)
    ]


def clustered_points() -> np.ndarray:
    """Generate fingerprints in many small clusters, plus one dense cluster with a third of the points."""
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 64, 700, np.uint64)
    points = np.concatenate([centres.repeat(3), centres[:1].repeat(1400)])
    for _ in range(3):
        points ^= (rng.random(len(points)) < 0.7).astype(np.uint64) << rng.integers(
            0, 64, len(points), np.uint64
        )
    return np.unique(points)


def near_duplicate_documents() -> list[tuple]:
    words = generate_text(0, 1500).split()
    truncated_texts = [" ".join(words[offset:]) for offset in range(0, 90, 3)]
    texts = [*truncated_texts, *(generate_text(seed, 40) for seed in range(1, 30))]
    texts += ["Many  COPIES\tof it"] * 40 + ["many copies of\nit"]
    documents = [(1000 - i, text) for i, text in enumerate(texts)]
    return [
        *documents,
        (None, texts[0]),
        (5, generate_text(9, 30_000)),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_hamming_index_matches_brute_force(reach):
    points = clustered_points()
    batches = HammingIndex(points, reach).neighbours(points)
    actual = [
        pair for batch in batches for pair in zip(*(side.tolist() for side in batch))
    ]
    assert sorted(pair for pair in actual if pair[0] < pair[1]) == sorted(
        brute_force_close_pairs(points, reach)
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(2).integers(0, 1 << 64, 20_000, np.uint64)
    tree = VantageTree.build(points, 10, 2)
    assert (
        sum(len(leaves) for _, leaves in tree.visits(points, 2)) / len(points)
        < 0.04 * tree.leaves
    )


def test_sharding_finds_all_pairs_and_spanning_edges_preserve_components(spark):
    points = clustered_points()
    fingerprints_df = create_dataframe(
        spark,
        [(value,) for value in points.view(np.int64).tolist()],
        "fingerprint long",
    )
    results = (
        find_close_pairs(fingerprints_df, 2, spanning, shard_sizes=(1, 400)).collect()
        for spanning in (False, True)
    )
    pairs, spanning_edges = (
        sorted(tuple(sorted(value % (1 << 64) for value in row)) for row in rows)
        for rows in results
    )
    assert pairs == sorted(brute_force_close_pairs(points, 2))
    assert len(spanning_edges) < len(pairs) / 2
    assert component_roots(points.tolist(), set(spanning_edges)) == component_roots(
        points.tolist(), set(pairs)
    )


def test_groups_match_brute_force_after_shuffle_output_loss(spark, no_broadcast):
    documents = near_duplicate_documents()
    expected = reference_groups(documents)
    assert len({row[3] for row in expected}) < len({row[1] for row in expected})
    with losing_shuffle_output(spark):
        rows = near_duplicate_groups(
            with_clashes(create_dataframe(spark, documents))
        ).collect()
    actual = Counter(
        (doc_id, fingerprint % (1 << 64), group_id)
        for doc_id, fingerprint, group_id in rows
    )
    assert actual == Counter(row[:3] for row in expected)


def test_dedup_keeps_one_row_per_group(spark):
    documents = near_duplicate_documents()
    rows = drop_near_duplicates(
        with_clashes(create_dataframe(spark, documents))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {row[3]: row[2] for row in reference_groups(documents)}.values()
    )
    assert {row[:2] for row in rows} <= set(documents) and colliding_columns_preserved(
        rows
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    documents = [(doc_id, generate_text(doc_id % 20, 40)) for doc_id in range(25)]
    deduplicated_df = drop_near_duplicates(create_dataframe(spark, documents))
    assert sorted(deduplicated_df.collect()) == documents[:20]
    assert "hashpartitioning" not in explain_plan(deduplicated_df)


def test_removes_duplicate_rows_of_both_retained_and_dropped_documents(
    spark, no_broadcast
):
    original = (1, generate_text(1, 40))
    duplicate = (2, generate_text(1, 40))
    null_id_doc = (None, generate_text(2, 40))
    deduplicated_df = drop_near_duplicates(
        create_dataframe(
            spark, [original, duplicate, null_id_doc] * 3 + [(None, original[1])]
        )
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [original, null_id_doc]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_dataframe(spark, [])).collect() == []
    assert drop_near_duplicates(create_dataframe(spark, [])).collect() == []


def test_job_formats_fingerprints_as_hex(spark, small_dir):
    expected = reference_groups(sample_rows(small_dir, "documents", "doc_id", "text"))
    assert sorted(jobs.near_duplicates(spark, small_dir).collect()) == sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id, _ in expected
    )

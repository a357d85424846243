from __future__ import annotations

import random

import pytest

from tests.comparison import assert_same_rows
from tests.extracts import create_dataframe
from tillhouse.operators.graphs import find_ancestors, connected_components
from tillhouse.sources.scratch import IterationTable


@pytest.fixture
def saved_steps(monkeypatch):
    checkpoints = []
    original_save = IterationTable.save
    monkeypatch.setattr(
        IterationTable,
        "save",
        lambda table, df: checkpoints.append(df) or original_save(table, df),
    )
    return checkpoints


def reference_components(edges):
    components = {}
    for a, b in edges:
        if a is not None and b is not None:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_connected_components_converges_quickly_on_long_chains(spark, saved_steps):
    chain = random.Random(1).sample(range(-200, 200), 400)
    edges = list(zip(chain, chain[1:])) + [(n, n + 1) for n in range(1000, 1200)]
    actual = connected_components(
        create_dataframe(spark, edges, a="bigint", b="bigint")
    ).collect()
    assert_same_rows(actual, reference_components(edges))
    assert len(saved_steps) < 25


def test_connected_components_handles_hubs_cycles_and_nulls(spark, no_broadcast):
    rng = random.Random(2)
    edges = [(500, rng.randrange(400, 600)) for _ in range(150)] + [
        (7, 7),
        (None, 3),
        (2**62, 1),
        (1, 2**62),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(60)]
    actual = connected_components(
        create_dataframe(spark, edges, a="bigint", b="bigint")
    ).collect()
    assert_same_rows(actual, reference_components(edges))


def test_find_ancestors_handles_deep_trees_cycles_and_missing_parents(
    spark, saved_steps
):
    parents = {n: n - 1 for n in range(1, 130)} | {
        0: None,
        200: 404,
        201: 201,
        202: 201,
    }
    parents |= {300 + n: 300 + (n + 1) % 8 for n in range(8)} | {310: 303, 311: 310}
    expected = []
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]

    ancestors_df = find_ancestors(
        create_dataframe(spark, parents.items(), id="bigint", up="bigint"), "id", "up"
    )
    assert_same_rows(ancestors_df.collect(), expected)
    assert len(saved_steps) < 10

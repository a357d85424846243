"""Hierarchy ancestors and connected components, both computed in a logarithmic number of iterations.

Each iteration is checkpointed to the shared directory, which keeps query plans short and limits recomputation
after an executor failure to part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import IterationTable


def find_ancestors(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return the hierarchy's transitive closure, with each node as its own ancestor: node, ancestor, steps.

    Parents missing from `nodes` are ignored. In a cycle, each ancestor appears once, at its shortest distance.
    Each iteration doubles the path length covered.
    """
    node_ids = nodes.select(F.col(node_column).alias("ancestor"))
    edges = nodes.select(
        F.col(node_column).alias("node"), F.col(parent_column).alias("ancestor")
    ).filter("node <> ancestor")
    parent_paths = lookup(edges, node_ids, "ancestor", "semi").withColumn(
        "steps", F.lit(1)
    )
    checkpoint = IterationTable("ancestors")
    paths = checkpoint.save(
        node_ids.selectExpr("ancestor AS node", "ancestor", "0 AS steps").unionByName(
            parent_paths
        )
    )

    depth = 1
    while not (frontier := paths.filter(F.col("steps") == depth)).isEmpty():
        extensions = paths.selectExpr(
            "node AS via", "ancestor", f"steps + {depth} AS steps"
        )
        extended_paths = (
            frontier.selectExpr("node", "ancestor AS via")
            .join(extensions, "via")
            .drop("via")
        )
        paths = checkpoint.save(
            paths.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column DataFrame of undirected edges.

    Returns node and component, the smallest node connected to it. That smallest node has no row of its own.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a node's neighbours are only aggregated or
    looked up, so high-degree nodes don't overload a task.
    """
    checkpoint = IterationTable("components")
    canonical_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = checkpoint.save(canonical_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint.save(
            _small_star(_large_star(current_edges), profile=current_edges)
        )
    return current_edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined_df = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup(edges, _min_neighbours(edges), "high", "inner", profile=profile)
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), F.count("*").alias("degree")
    )
    return degrees.filter("down = 1 AND degree > 1").isEmpty()

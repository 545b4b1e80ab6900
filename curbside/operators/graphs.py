"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each step is materialized to shared scratch storage, so executor loss recomputes at most one step.
Edges are only aggregated or joined, never collected per node, so high-degree nodes are safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from curbside.operators.joins import join_aggregate
from curbside.session import interim, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component`` (minimum node ID), omitting the minimum itself.

    ``edges`` has two columns of node IDs. The large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with interim(edges.sparkSession) as store:
        current_edges = store(oriented_edges.filter("high != low").distinct())
        while not _is_star_forest(current_edges):
            current_edges = store(_small_star(store(_large_star(current_edges))))
        return materialize(current_edges.toDF("node", "component"), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = join_aggregate(edges, min_neighbours, "low", how="left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = join_aggregate(edges, min_neighbours, "high")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degree_checks = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return degree_checks.filter("unsettled").isEmpty()


def find_root_paths(nodes: DataFrame) -> DataFrame:
    """Find each node's path to its root, given the columns (node, parent, weight).

    Returns ``node``; ``top``, the last node on its path that is in ``nodes``; ``depth``, the number
    of hops to ``top``; ``weight``, summed over the path; and ``beyond``, the parent of ``top``,
    which is null or missing from ``nodes``. Nodes whose path reaches a cycle are excluded.

    Uses pointer jumping: each iteration joins every unfinished path to its continuation, doubling
    its length. If an iteration finishes no path, all remaining paths lead to cycles.
    """
    paths = nodes.toDF("node", "beyond", "weight").selectExpr(
        "node",
        "node AS top",
        "0 AS depth",
        "weight",
        "beyond",
        "beyond IS NULL AS done",
    )
    weight_type = paths.schema["weight"].dataType.simpleString()
    finished = [paths.filter("done")]
    while True:
        unfinished = paths.filter("NOT done")
        all_paths = reduce(DataFrame.union, finished, unfinished)
        extended = (
            unfinished.alias("a")
            .join(all_paths.alias("b"), F.expr("a.beyond = b.node"), "left")
            .selectExpr(
                "a.node",
                "coalesce(b.top, a.top) AS top",
                "a.depth + coalesce(b.depth + 1, 0) AS depth",
                f"CAST(a.weight + zeroifnull(b.weight) AS {weight_type}) AS weight",
                "nvl2(b.node, b.beyond, a.beyond) AS beyond",
                "coalesce(b.done, true) AS done",
            )
        )
        progress = Observation()
        should_continue = F.expr("any(done) AND any(NOT done) AS go_on")
        paths = materialize(extended.observe(progress, should_continue), "paths")
        finished.append(paths.filter("done"))
        if not progress.get["go_on"]:
            return reduce(DataFrame.union, finished).drop("done")

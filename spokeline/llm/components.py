"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.llm.staging import stage_lookup, stage


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected, two-column ``edge_list`` to the smallest id in its component.

    That id, the ``root``, has no row of its own. The number of iterations is logarithmic in component size.
    Each iteration is a partially aggregated minimum and a join, so no task collects a node's adjacency list.
    """
    edges = edge_list.toDF("one", "other").filter("one != other")
    edges = stage(
        edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    is_large_star = False
    while True:
        adjacency = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        min_neighbours = stage_lookup(
            adjacency.groupBy("node").agg(
                *exprs(
                    "least(node, min(neighbour)) AS least", "count(*) AS n_neighbours"
                )
            )
        )
        if min_neighbours.filter("least < node AND n_neighbours > 1").isEmpty():
            return edges
        if is_large_star:
            new_edges = (
                adjacency.filter("neighbour > node")
                .join(min_neighbours, "node")
                .select("neighbour", "least")
            )
        else:
            new_edges = edges.join(min_neighbours, "node").selectExpr(
                "IF(root = least, node, root)", "least"
            )
        edges = stage(new_edges.toDF("node", "root").distinct())
        is_large_star = not is_large_star

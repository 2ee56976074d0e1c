"""Triangle enumeration that avoids generating all neighbour pairs of high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import explode_rows, named_columns


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the ``degree`` of each ``node`` from distinct undirected edges ``a``, ``b``."""
    endpoints = edges.selectExpr(explode_rows("node", "a", "b"))
    return endpoints.groupBy("node").agg(*named_columns(degree="count(*)"))


def find_triangles(edges: DataFrame, node_degrees: DataFrame) -> DataFrame:
    """Return each triangle once, as ``a`` < ``b`` < ``c``. Both inputs should be materialized.

    Each edge is stored only in the adjacency list of its lower-degree endpoint (Suri and
    Vassilvitskii, "Counting triangles and the curse of the last reducer", WWW 2011). With m edges,
    no list exceeds sqrt(2m) entries, and the highest-degree node has none.
    """
    edges_with_degrees = edges.join(
        node_degrees.selectExpr("node AS a", "degree AS a_degree"), "a"
    ).join(node_degrees.selectExpr("node AS b", "degree AS b_degree"), "b")
    a_is_lower = "a_degree < b_degree OR a_degree = b_degree AND a < b"
    adjacency = materialize(
        edges_with_degrees.groupBy(*named_columns(node=f"if({a_is_lower}, a, b)")).agg(
            *named_columns(higher=f"collect_list(if({a_is_lower}, b, a))")
        )
    )
    return (
        adjacency.filter("size(higher) > 1")
        .selectExpr(
            "node AS first", "higher AS first_higher", "explode(higher) AS node"
        )
        .join(adjacency, "node")
        .selectExpr(
            "first", "node", "explode(array_intersect(first_higher, higher)) AS third"
        )
        .selectExpr("sort_array(array(first, node, third)) AS corners")
        .selectExpr("corners[0] AS a", "corners[1] AS b", "corners[2] AS c")
    )

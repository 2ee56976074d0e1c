"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). It needs only a minimum per node, which is partially aggregated before the
shuffle, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from guildbook.distributed.tasks import integer_rows, shipped
from guildbook.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    get_max_task_rows,
)
from guildbook.functions.expressions import explode_rows, named_columns, with_columns


def with_component(df: DataFrame, node_expr: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of ``node_expr``.

    The component ID is an arbitrary member node, shared by all nodes in the component.
    ``edges`` holds undirected edges in the non-null columns ``a`` and ``b``.
    """
    return _relabel_nodes(
        with_columns(df, component=node_expr),
        "component",
        find_connected_components(edges),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges``, with its component representative as ``leader``."""
    max_task_rows = get_max_task_rows(edges.sparkSession)
    contractions = []
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed))
        contractions.append(leaders)
        edges, metrics = materialize_with_metrics(
            _contract(edges, leaders), n_edges="count(*)"
        )
        if metrics["n_edges"] <= max_task_rows:
            break
    labels = edges.coalesce(1).mapInArrow(_union_find, "node bigint, leader bigint")
    for leaders in reversed(contractions):
        labels = _relabel_nodes(leaders, "leader", labels)
    return labels


def split_by_component_size(
    df: DataFrame, a_col: str, b_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose component fits in one task and those in larger components.

    Each row is an edge between ``a_col`` and ``b_col``, one of which may be null. Only the first
    returned DataFrame includes the ``component`` column.
    """
    edges = df.selectExpr(f"{a_col} AS a", f"{b_col} AS b").filter("a <> b")
    labelled_df = materialize(with_component(df, f"coalesce({a_col}, {b_col})", edges))
    component_sizes = labelled_df.groupBy("component").count()
    large_components = materialize(
        component_sizes.filter(f"count > {get_max_task_rows(df.sparkSession)}")
    )
    return (
        labelled_df.join(large_components, "component", "left_anti"),
        labelled_df.join(large_components, "component", "left_semi").drop("component"),
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader by lowest seeded hash among the node and its neighbours."""
    min_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            explode_rows("node, choice", f"a, {min_endpoint}", f"b, {min_endpoint}")
        )
        .groupBy("node")
        .agg(*named_columns(leader=f"min_by(choice, xxhash64({seed}, choice))"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_edges = _relabel_nodes(
        _relabel_nodes(edges, "a", leaders), "b", leaders
    ).filter("a <> b")
    return leader_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leader_lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    other_columns = (name for name in df.columns if name != column)
    return df.join(leader_lookup, column, "left").selectExpr(
        *other_columns, f"coalesce(_leader, {column}) AS {column}"
    )


@shipped
def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in integer_rows(batch):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    nodes = list(parent)
    leaders = [find_root(node) for node in nodes]
    yield pa.record_batch(
        {"node": pa.array(nodes, pa.int64()), "leader": pa.array(leaders, pa.int64())}
    )

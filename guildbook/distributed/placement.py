"""Balanced partitioning of a weighted graph into shards with a low edge cut.

Each node is linked to its highest-weight neighbour. Nodes are then sorted by the resulting connected
components and split into equal ranges. Size-constrained label propagation refines this placement,
moving whole groups first and then single nodes. An iteration that does not reduce the cut is
discarded, so the result is never worse than the initial placement. Only one value per shard is ever
collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame

from guildbook.distributed.components import with_component
from guildbook.distributed.ordered import number_rows, running
from guildbook.distributed.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import map_lookup, named_columns, with_columns

# Only a sample of nodes may move per iteration; otherwise two neighbours could swap shards forever.
MOVABLE_NODE_PERCENT = 75


@dataclass(frozen=True)
class _PlacementConstraints:
    n_shards: int
    capacity: int
    least_gain: float


def partition_graph(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    slack_percent: int,
    least_gain: float,
) -> DataFrame:
    """Assign each ``node`` to a zero-based ``shard``.

    ``edges`` holds each edge in both directions, as ``node``, ``other`` and an integer ``weight``,
    and is scanned repeatedly. No shard exceeds the mean size by more than ``slack_percent``, rounded
    up. Refinement stops once an iteration reduces the cut weight by at most the fraction
    ``least_gain``.
    """
    if n_shards < 1 or slack_percent < 0 or least_gain < 0:
        raise ValueError(
            "n_shards must be positive, and slack_percent and least_gain not negative"
        )
    mean_size = Fraction(max(nodes.count(), 1), n_shards)
    constraints = _PlacementConstraints(
        n_shards, math.ceil(mean_size * (100 + slack_percent) / 100), least_gain
    )

    initial_placement = materialize(
        _build_initial_placement(nodes, edges, math.ceil(mean_size))
    )
    coarse_nodes = initial_placement.groupBy(*named_columns(node="piece"), "shard").agg(
        *named_columns(size="count(*)")
    )
    coarse_edges = (
        edges.join(initial_placement.select("node", "piece"), "node")
        .join(
            initial_placement.selectExpr("node AS other", "piece AS other_piece"),
            "other",
        )
        .filter("piece <> other_piece")
        .groupBy(*named_columns(node="piece", other="other_piece"))
        .agg(*named_columns(weight="sum(weight)"))
    )
    coarse_graph = run_concurrently(
        nodes.sparkSession, (materialize, coarse_nodes), (materialize, coarse_edges)
    )
    coarse_placement = _refine_placement(*coarse_graph, constraints).selectExpr(
        "node AS piece", "shard"
    )
    node_placement = (
        initial_placement.drop("shard")
        .join(coarse_placement, "piece")
        .selectExpr("node", "shard", "1L AS size")
    )
    return _refine_placement(materialize(node_placement), edges, constraints).select(
        "node", "shard"
    )


def _build_initial_placement(
    nodes: DataFrame, edges: DataFrame, shard_size: int
) -> DataFrame:
    """Assign each node a ``shard`` and a ``piece``, the part of its component within that shard."""
    # The bitwise complement reverses the id order, so ties are broken by the smaller id.
    heaviest_edges = edges.groupBy(*named_columns(a="node")).agg(
        *named_columns(b="max_by(other, struct(weight, ~other))")
    )
    components = materialize(with_component(nodes, "node", materialize(heaviest_edges)))
    min_node_ids = materialize(
        components.groupBy("component").agg(*named_columns(smallest="min(node)"))
    )
    numbered = number_rows(
        components.join(min_node_ids, "component"), "0", ["smallest", "node"]
    )
    placement = numbered.selectExpr(
        "node", "smallest", f"int(number DIV {shard_size}) AS shard"
    )
    piece_ids = materialize(
        placement.groupBy("smallest", "shard").agg(*named_columns(piece="min(node)"))
    )
    return placement.join(piece_ids, ["smallest", "shard"]).drop("smallest")


def _refine_placement(
    placement: DataFrame, edges: DataFrame, constraints: _PlacementConstraints
) -> DataFrame:
    """Reassign nodes, each with a ``size`` and a ``shard``, until the cut weight converges."""
    moves, cut_weight = _propose_moves(placement, edges)
    for iteration in count():
        if not cut_weight:
            break
        proposed = _apply_moves(placement, moves, iteration, constraints)
        moves, new_cut_weight = _propose_moves(proposed, edges)
        placement = proposed if new_cut_weight < cut_weight else placement
        if cut_weight - new_cut_weight <= constraints.least_gain * cut_weight:
            break
        cut_weight = new_cut_weight
    return placement


def _propose_moves(placement: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's best target shard and gain, along with the total cut weight."""
    shard_weights = (
        edges.join(placement.selectExpr("node AS other", "shard AS target"), "other")
        .groupBy("node", "target")
        .agg(*named_columns(weight="sum(weight)"))
        .join(placement, "node")
    )
    external_weight = "if(target = shard, 0, weight)"
    moves = shard_weights.groupBy("node", "size").agg(
        *named_columns(
            best=f"max_by(target, struct({external_weight}, xxhash64(node, target)))",
            gain=f"max({external_weight}) - sum(weight - {external_weight})",
            crossing=f"sum({external_weight})",
        )
    )
    moves, metrics = materialize_with_metrics(moves, crossing="nvl(sum(crossing), 0)")
    return moves, metrics["crossing"]


def _apply_moves(
    placement: DataFrame,
    moves: DataFrame,
    iteration: int,
    constraints: _PlacementConstraints,
) -> DataFrame:
    """Apply the moves with the highest gain per unit of size, up to each shard's capacity."""
    loads = dict(placement.groupBy("shard").sum("size").collect())
    free_capacity = {
        shard: constraints.capacity - loads.get(shard, 0)
        for shard in range(constraints.n_shards)
    }
    is_sampled = f"pmod(xxhash64({iteration}, node), 100) < {MOVABLE_NODE_PERCENT}"
    candidates = with_columns(
        moves, room=map_lookup("best", free_capacity), place="-(1024 * gain DIV size)"
    )
    candidates = candidates.filter(f"gain > 0 AND size <= room AND {is_sampled}")
    running_totals = running(
        candidates, ["best"], ["place", "node"], taken=("sum", "size")
    )
    with_moves = placement.join(
        running_totals.filter("taken <= room").select("node", "best"), "node", "left"
    )
    return materialize(
        with_moves.selectExpr("node", "nvl(best, shard) AS shard", "size")
    )

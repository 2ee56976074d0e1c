"""Earliest arrival over paths of any length: breadth-first search and time-respecting paths.

Each pass expands one hop from the frontier, the nodes improved by the previous pass. This covers
most of a social network in a few passes. Links that can no longer improve any arrival are pruned
periodically, and once the remainder fits in one task, that task finishes the search.

A search that is still running after many passes is following long paths. The remaining links are
then partitioned into blocks that keep paths together, so each pass can traverse an entire block.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.distributed.components import split_by_component_size
from guildbook.distributed.ordered import number_rows
from guildbook.distributed.tasks import integer_rows, shipped
from guildbook.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    disable_broadcast_if_large,
    get_max_task_rows,
)
from guildbook.functions.expressions import named_columns, union_all, with_columns

PASSES_PER_PRUNING = 4
PASSES_BEFORE_BLOCKS = 16


def earliest_arrivals(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the earliest arrival ``time`` and the predecessor (``via``) of each reached ``node``.

    ``start_nodes`` has the columns ``node`` and ``time``. ``links`` has ``source``, ``target`` and
    ``departs``. A timed link can be traversed only if its source is reached before ``departs``. If
    ``departs`` is null, the link is always available and takes one time unit. Either all links are
    timed or none are. Ties are broken by the smallest predecessor ID. ``links`` is scanned in
    every pass.
    """
    max_task_rows = get_max_task_rows(links.sparkSession)
    frontier = start_nodes.selectExpr(
        "node", "bigint(time) AS time", "bigint(NULL) AS via"
    )
    visited = frontier
    n_visited = n_frontier = frontier.count()
    for n_passes in count(1):
        candidates = _keep_earliest_per_node(
            _expand_frontier(links, disable_broadcast_if_large(frontier, n_frontier))
        )
        candidates = _filter_improved_arrivals(
            candidates,
            "node",
            "time, via",
            disable_broadcast_if_large(visited, n_visited),
        )
        frontier, frontier_metrics = materialize_with_metrics(
            candidates, earliest="min(time)", n="count(*)"
        )
        if frontier_metrics["earliest"] is None:
            return _keep_earliest_per_node(visited)
        visited = visited.unionByName(frontier)
        n_visited = n_visited + frontier_metrics["n"]
        n_frontier = frontier_metrics["n"]
        if n_passes % PASSES_PER_PRUNING:
            continue

        visited = materialize(_keep_earliest_per_node(visited))
        min_arrival_expr = f"coalesce(departs, {frontier_metrics['earliest']}L + 1)"
        traversable_links = links.filter(
            f"{min_arrival_expr} > {frontier_metrics['earliest']}"
        )
        known_arrivals = disable_broadcast_if_large(visited, n_visited)
        links, link_metrics = materialize_with_metrics(
            _filter_improved_arrivals(
                traversable_links,
                "target",
                f"{min_arrival_expr}, source",
                known_arrivals,
            ),
            n="count(*)",
            timed="count(departs) > 0",
        )
        if link_metrics["n"] <= max_task_rows:
            remaining_arrivals = _search_within_blocks(
                with_columns(links, block="0L"),
                disable_broadcast_if_large(frontier, n_frontier),
            )
            return _keep_earliest_per_node(visited.unionByName(remaining_arrivals))
        if n_passes == PASSES_BEFORE_BLOCKS:
            links = materialize(
                _with_blocks(links, link_metrics["timed"], max_task_rows)
            )


def _expand_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return candidate arrivals one hop from the frontier and within any blocks that it enters."""
    traversed_links = links.join(
        frontier.selectExpr("node AS source", "time AS since"), "source"
    ).filter("departs IS NULL OR departs > since")
    candidates = traversed_links.selectExpr(
        "target AS node", "coalesce(departs, since + 1) AS time", "source AS via"
    )
    if "block" not in links.columns:
        return candidates
    active_block_links = links.join(
        traversed_links.select("block").distinct(), "block", "left_semi"
    )
    return candidates.unionByName(_search_within_blocks(active_block_links, frontier))


def _filter_improved_arrivals(
    df: DataFrame, node: str, arrival_expr: str, visited: DataFrame
) -> DataFrame:
    """Keep rows whose (time, predecessor) pair improves on every known arrival at their node."""
    known_arrivals = visited.selectExpr(
        "node AS known_node", "array(time, via) AS known"
    )
    return df.join(
        known_arrivals,
        F.expr(f"{node} = known_node AND known <= array({arrival_expr})"),
        "anti",
    )


def _keep_earliest_per_node(arrivals: DataFrame) -> DataFrame:
    earliest_df = arrivals.groupBy("node").agg(
        *named_columns(best="min(struct(time, via))")
    )
    return earliest_df.selectExpr("node", "best.*")


def _with_blocks(links: DataFrame, timed: bool, max_block_size: int) -> DataFrame:
    """Add a ``block`` ID shared by at most ``max_block_size`` links, or null if unassigned.

    Timed links are range-partitioned by departure time. Untimed links are grouped by connected
    component, after excluding a small random sample to break up paths too long for one block.
    """
    if timed:
        numbered_links = number_rows(
            links, series="0", order=["departs", "source", "target"]
        )
        return numbered_links.selectExpr(
            *links.columns, f"number DIV {max_block_size} AS block"
        )
    endpoints_expr = "least(source, target), greatest(source, target)"
    is_excluded = f"pmod(xxhash64({endpoints_expr}), {max_block_size // 16 + 2}) = 0"
    small_components, large_components = split_by_component_size(
        links.filter(f"NOT {is_excluded}"), "source", "target"
    )
    return union_all(
        [
            small_components.withColumnRenamed("component", "block"),
            large_components,
            links.filter(is_excluded),
        ]
    )


def _search_within_blocks(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm from the frontier within each block and return the arrivals."""
    return (
        links.join(frontier.selectExpr("node AS source", "time"), "source", "left")
        .select("block", "source", "target", "departs", "time")
        .groupBy("block")
        .applyInArrow(_dijkstra, "node bigint, time bigint, via bigint")
    )


@shipped
def _dijkstra(links: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    queue = []
    arrivals = {}

    def enqueue_arrival(
        source: int, source_time: int, target: int, departure_time: int | None
    ) -> None:
        arrival_time = source_time + 1 if departure_time is None else departure_time
        if arrival_time > source_time:
            heapq.heappush(queue, (arrival_time, source, target))

    for _, source, target, departure_time, source_time in integer_rows(links):
        adjacency[source].append((target, departure_time))
        if source_time is not None:
            enqueue_arrival(source, source_time, target, departure_time)
    while queue:
        arrival_time, predecessor, node = heapq.heappop(queue)
        if node not in arrivals:
            arrivals[node] = {"node": node, "time": arrival_time, "via": predecessor}
            for target, departure_time in adjacency[node]:
                enqueue_arrival(node, arrival_time, target, departure_time)
    schema = pa.schema((name, pa.int64()) for name in ("node", "time", "via"))
    return pa.Table.from_pylist(list(arrivals.values()), schema)

"""Structural analysis of the friendship graph.

Two users in the users table are friends if an edge connects them in either direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.components import with_component
from guildbook.distributed.overlap import find_top_matches
from guildbook.distributed.paths import earliest_arrivals
from guildbook.distributed.triangles import compute_degrees, find_triangles
from guildbook.distributed.workspace import (
    keeps_only_result,
    materialize,
    disable_broadcast_if_large,
)
from guildbook.functions.expressions import explode_rows, named_columns
from guildbook.sources.snapshot import Snapshot, Source

# 2^11 HyperLogLog registers give a standard error of about 2.3%.
REACH_SKETCH_BITS = 11


def get_friendship_edges(snapshot: Snapshot) -> DataFrame:
    """Return the deduplicated, materialized friendship edges, with ``a`` < ``b``."""
    users = disable_broadcast_if_large(snapshot["users"])
    return materialize(
        snapshot["friends"]
        .selectExpr(
            "least(user_1_id, user_2_id) AS a", "greatest(user_1_id, user_2_id) AS b"
        )
        .filter("a < b")
        .distinct()
        .join(users.selectExpr("id AS b"), "b")
        .join(users.selectExpr("id AS a"), "a")
    )


def to_directed_edges(edges: DataFrame, columns: str, *extra_exprs: str) -> DataFrame:
    """Expand each undirected edge into one row per direction, using the two given column names."""
    return edges.selectExpr(explode_rows(columns, "a, b", "b, a"), *extra_exprs)


def join_to_all_users(snapshot: Snapshot, node_attributes: DataFrame) -> DataFrame:
    """Left join all users, as ``user_id``, to attributes keyed by ``node``; null where unmatched."""
    users = disable_broadcast_if_large(snapshot["users"]).selectExpr("id AS user_id")
    return users.join(
        node_attributes.withColumnRenamed("node", "user_id"), "user_id", "left"
    )


@keeps_only_result
def friend_suggestions(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return each user's top k non-friends, ranked by number of mutual friends."""
    adjacency = to_directed_edges(
        get_friendship_edges(Snapshot.open(spark, source)), "item, group_id"
    )
    matches = find_top_matches(
        adjacency, k, excluded=adjacency.withColumnRenamed("group_id", "other")
    )
    return matches.selectExpr(
        "item AS user_id", "rank", "other AS candidate_id", "n_shared AS n_mutual"
    )


@keeps_only_result
def friend_triangles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    snapshot = Snapshot.open(spark, source)
    edges = get_friendship_edges(snapshot)
    degrees = materialize(compute_degrees(edges))
    triangle_nodes = find_triangles(edges, degrees).selectExpr(
        explode_rows("node", "a", "b", "c")
    )
    counts = degrees.join(triangle_nodes.groupBy("node").count(), "node", "left")
    return join_to_all_users(snapshot, counts).selectExpr(
        "user_id",
        "coalesce(degree, 0) AS n_friends",
        "coalesce(count, 0) AS n_triangles",
        "try_divide(coalesce(count, 0), double(degree) * (degree - 1) / 2) AS clustering",
    )


@keeps_only_result
def friend_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's connected component, identified by its smallest user id, and its size."""
    snapshot = Snapshot.open(spark, source)
    users = snapshot["users"].selectExpr("id AS user_id")
    labelled = with_component(users, "user_id", get_friendship_edges(snapshot))
    return with_group_aggregates(
        labelled, "component", component_id="min(user_id)", component_size="count(*)"
    )


def with_group_aggregates(
    df: DataFrame, group_key: str, **aggregates: str
) -> DataFrame:
    """Replace ``group_key`` with per-group aggregates on each row. Groups may be heavily skewed."""
    df = materialize(df)
    return df.join(
        materialize(df.groupBy(group_key).agg(*named_columns(**aggregates))), group_key
    ).drop(group_key)


@keeps_only_result
def friend_distance(
    spark: SparkSession, source: Source, origin: int | None = None
) -> DataFrame:
    """Compute each user's shortest-path distance from ``origin`` (default: the highest-degree user).

    ``via_id`` is the predecessor on that path. Both columns are null for unreachable users.
    """
    snapshot = Snapshot.open(spark, source)
    edges = get_friendship_edges(snapshot)
    if origin is None:
        user_degrees = join_to_all_users(snapshot, compute_degrees(edges))
        origin_df = user_degrees.orderBy(
            ["degree", "user_id"], ascending=[False, True]
        ).limit(1)
    else:
        origin_df = (
            snapshot["users"].filter(f"id = {int(origin)}").selectExpr("id AS user_id")
        )
    arrivals = earliest_arrivals(
        materialize(origin_df.selectExpr("user_id AS node", "0 AS time")),
        to_directed_edges(edges, "source, target", "bigint(NULL) AS departs"),
    )
    distances = arrivals.selectExpr("node", "int(time) AS hops", "via AS via_id")
    return join_to_all_users(snapshot, distances)


@keeps_only_result
def approx_friend_reach(
    spark: SparkSession, source: Source, steps: int = 3
) -> DataFrame:
    """Estimate how many other users each user can reach within ``steps`` hops.

    Each user's neighbourhood is a fixed-size HyperLogLog sketch, and each hop merges their friends'
    sketches (Boldi, Rosa and Vigna, "HyperANF", WWW 2011). Cost scales with edges rather than paths.
    """
    snapshot = Snapshot.open(spark, source)
    edges = to_directed_edges(get_friendship_edges(snapshot), "node, friend")
    sketches = edges.groupBy("node").agg(
        *named_columns(
            n_friends="count(*)",
            circle=f"""hll_union(hll_sketch_agg(friend, {REACH_SKETCH_BITS}),
                                 hll_sketch_agg(node, {REACH_SKETCH_BITS}))""",
        )
    )
    for _ in range(steps - 1):
        sketches = (
            edges.join(
                materialize(sketches.selectExpr("node AS friend", "circle")), "friend"
            )
            .groupBy("node")
            .agg(*named_columns(n_friends="count(*)", circle="hll_union_agg(circle)"))
        )
    reach = "greatest(hll_sketch_estimate(circle) - 1, n_friends) AS reach"
    return join_to_all_users(
        snapshot, sketches.selectExpr("node", "n_friends", reach)
    ).fillna(0)

"""Community detection on the friendship graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.triangles import compute_degrees, find_triangles
from guildbook.distributed.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import explode_rows, named_columns, union_all
from guildbook.graph.friendships import (
    to_directed_edges,
    with_group_aggregates,
    join_to_all_users,
    get_friendship_edges,
)
from guildbook.sources.snapshot import Snapshot, Source

# Only a sample of users is updated per iteration; otherwise two friends could swap labels forever.
VOTING_PERCENT = 85
# Merge a community into a larger one if at least this fraction of its edges lead there, over and
# above the number expected by chance.
MERGE_SHARE = 0.08


@keeps_only_result
def friend_communities(
    spark: SparkSession, source: Source, least_gain: float = 1e-3
) -> DataFrame:
    """Return each user's community, identified by its smallest user id, and the community's size.

    Uses weighted label propagation. Edge weights increase with the number of mutual friends and
    decrease with the endpoints' degrees, so a high-degree user does not collapse all communities
    into one. Propagation alone leaves communities fragmented, so between iterations a fragment is
    merged into the larger community with the highest modularity gain. This stops once an iteration
    improves modularity by no more than ``least_gain``. Users without friends remain singletons.
    """
    snapshot = Snapshot.open(spark, source)
    edges, metrics = materialize_with_metrics(
        _build_weighted_edges(get_friendship_edges(snapshot)), n="greatest(count(*), 1)"
    )
    closest_friend = "max_by(friend, struct(weight, xxhash64(friend)))"
    initial_label = "if(xxhash64(node) > xxhash64(closest), node, closest)"
    labels = materialize(
        edges.groupBy("node")
        .agg(*named_columns(degree="count(*)", closest=closest_friend))
        .selectExpr("node", "degree", f"{initial_label} AS label")
    )
    labels = _propagate_labels(labels, edges, turn=0)
    community_edges, volumes, modularity = _aggregate_communities(
        labels, edges, metrics["n"]
    )
    for turn in count(1):
        proposed = _propagate_labels(
            _merge_communities(labels, community_edges, volumes, metrics["n"]),
            edges,
            turn,
        )
        community_edges, volumes, new_modularity = _aggregate_communities(
            proposed, edges, metrics["n"]
        )
        labels = proposed if new_modularity > modularity else labels
        if new_modularity <= modularity + max(least_gain, 0):
            break
        modularity = new_modularity
    members = join_to_all_users(snapshot, labels).selectExpr(
        "user_id", "nvl(label, user_id) AS label"
    )
    return with_group_aggregates(
        members, "label", community_id="min(user_id)", community_size="count(*)"
    )


def _build_weighted_edges(edges: DataFrame) -> DataFrame:
    """Return each friendship as a weighted edge in both directions."""
    degrees = materialize(compute_degrees(edges))
    triangle_edges = find_triangles(edges, degrees).selectExpr(
        explode_rows("a, b", "a, b", "b, c", "a, c")
    )
    edge_stats = (
        union_all([edges, triangle_edges])
        .groupBy("a", "b")
        .count()
        .join(degrees.selectExpr("node AS a", "degree AS a_degree"), "a")
        .join(degrees.selectExpr("node AS b", "degree AS b_degree"), "b")
    )
    return to_directed_edges(
        edge_stats,
        "node, friend",
        "count / sqrt(double(a_degree) * b_degree) AS weight",
    )


def _propagate_labels(labels: DataFrame, edges: DataFrame, turn: int) -> DataFrame:
    # Round so that floating-point summation order cannot affect tie-breaking.
    votes = (
        edges.join(labels.selectExpr("node AS friend", "label"), "friend")
        .groupBy("node", "label")
        .agg(*named_columns(support="round(sum(weight), 9)"))
    )
    best_label = "max_by(label, struct(support, xxhash64(label)))"
    current_label = "max(if(support IS NULL, label, NULL))"
    is_sampled = f"pmod(xxhash64({turn}, node), 100) < {VOTING_PERCENT}"
    return materialize(
        union_all([votes, labels])
        .groupBy("node")
        .agg(
            *named_columns(
                degree="max(degree)",
                label=f"if({is_sampled}, {best_label}, {current_label})",
            )
        )
    )


def _aggregate_communities(
    labels: DataFrame, edges: DataFrame, n_edges: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return edge counts per community pair, volume (total degree) per community, and modularity."""
    community_edges, observed = materialize_with_metrics(
        edges.join(labels.select("node", "label"), "node")
        .join(labels.selectExpr("node AS friend", "label AS other"), "friend")
        .groupBy("label", "other")
        .count(),
        inside=f"nvl(sum(if(label = other, count, 0)), 0) / {n_edges}",
    )
    volumes, expected = materialize_with_metrics(
        labels.groupBy("label").agg(*named_columns(volume="sum(degree)")),
        inside=f"nvl(sum(pow(volume / {n_edges}, 2)), 0)",
    )
    return community_edges, volumes, round(observed["inside"] - expected["inside"], 9)


def _merge_communities(
    labels: DataFrame, community_edges: DataFrame, volumes: DataFrame, n_edges: int
) -> DataFrame:
    merge_targets = materialize(
        community_edges.filter("label <> other")
        .join(volumes, "label")
        .join(volumes.selectExpr("label AS other", "volume AS other_volume"), "other")
        .filter("array(other_volume, other) > array(volume, label)")
        .selectExpr("*", f"count - double(volume) * other_volume / {n_edges} AS gain")
        .filter(f"gain >= {MERGE_SHARE} * volume")
        .groupBy("label")
        .agg(*named_columns(joins="max_by(other, struct(gain, other))"))
    )
    with_targets = labels.join(merge_targets, "label", "left")
    return with_targets.selectExpr("node", "degree", "nvl(joins, label) AS label")

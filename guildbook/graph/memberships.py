"""Overlap analysis of friendships and server memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import ADMIN
from guildbook.distributed.overlap import find_top_matches
from guildbook.distributed.workspace import keeps_only_result, materialize
from guildbook.functions.expressions import named_columns
from guildbook.sources.snapshot import Snapshot, Source


@keeps_only_result
def similar_servers(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return each server's k most similar servers, by Jaccard similarity of their members."""
    memberships = Snapshot.open(spark, source)["users_in_servers"]
    server_members = memberships.selectExpr("server_id AS item", "user_id AS group_id")
    return find_top_matches(server_members, k, jaccard=True).selectExpr(
        "item AS server_id",
        "rank",
        "other AS other_server_id",
        "n_shared",
        "score AS similarity",
    )


def friends_in_servers(spark: SparkSession, source: Source) -> DataFrame:
    """For each membership, count the user's friends in that server and how many are Admins.

    Each edge is joined first to the memberships of the endpoint with fewer servers, then matched
    against the other endpoint. This avoids a join explosion for users with both many friends and
    many servers.
    """
    snapshot = Snapshot.open(spark, source)
    memberships = snapshot["users_in_servers"]
    server_counts = materialize(memberships.groupBy("user_id").count())
    edges = (
        snapshot["friends"]
        .filter("user_1_id <> user_2_id")
        .join(
            server_counts.selectExpr("user_id AS user_1_id", "count AS n_own"),
            "user_1_id",
        )
        .join(
            server_counts.selectExpr("user_id AS user_2_id", "count AS n_friend"),
            "user_2_id",
        )
        .selectExpr(
            "user_1_id AS user_id",
            "if(n_own <= n_friend, user_1_id, user_2_id) AS fewer",
            "if(n_own <= n_friend, user_2_id, user_1_id) AS more",
        )
    )

    def alias_memberships(endpoint: str) -> DataFrame:
        return memberships.selectExpr(
            f"user_id AS {endpoint}", "server_id", f"role_id AS {endpoint}_role"
        )

    friend_is_admin = f"if(fewer = user_id, more_role, fewer_role) = {ADMIN}"
    friend_counts = (
        edges.join(alias_memberships("fewer"), "fewer")
        .join(alias_memberships("more"), ["more", "server_id"])
        .groupBy("user_id", "server_id")
        .agg(
            *named_columns(
                n_friends_here="count(*)",
                n_admin_friends=f"count_if({friend_is_admin})",
            )
        )
    )
    return (
        memberships.drop("role_id")
        .join(friend_counts, ["user_id", "server_id"], "left")
        .fillna(0)
    )

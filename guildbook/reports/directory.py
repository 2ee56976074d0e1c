"""Directory reports: friends, memberships, server members and lookups by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildbook.functions.expressions import literal
from guildbook.reports.selection import Keys, only, filter_by_servers, with_username
from guildbook.sources.snapshot import Snapshot, Source


def user_friends(
    spark: SparkSession, source: Source, user_ids: Keys = None
) -> DataFrame:
    """Return the usernames of each user's friends, treating edges as directed."""
    snapshot = Snapshot.open(spark, source)
    edges = only(snapshot["friends"], "user_1_id", user_ids)
    return with_username(snapshot, edges, "user_2_id", "friends_name").selectExpr(
        "user_1_id AS user_id", "friends_name"
    )


def user_servers(
    spark: SparkSession,
    source: Source,
    user_ids: Keys = None,
    separator: str | None = ",",
) -> DataFrame:
    """Return each user's servers by display name, with the user's role and permissions.

    Permissions are concatenated with ``separator``, or left as an array if it is empty or None.
    """
    permissions_expr = (
        f"array_join(permissions, {literal(separator)})" if separator else "permissions"
    )
    snapshot = Snapshot.open(spark, source)
    servers = snapshot["servers"].selectExpr(
        "id AS server_id", "display_name AS servers_name"
    )
    return (
        _enrich_memberships(
            snapshot, only(snapshot["users_in_servers"], "user_id", user_ids)
        )
        .join(servers, "server_id")
        .selectExpr(
            "user_id",
            "server_id",
            "servers_name",
            "role AS role_in_server",
            f"{permissions_expr} AS permissions",
        )
    )


def server_members(
    spark: SparkSession, source: Source, server_ids: Keys = None, names: Keys = None
) -> DataFrame:
    """Return each server's members with usernames and roles, including Muted users.

    Servers can be filtered by ``server_ids`` or ``names``.
    """
    snapshot = Snapshot.open(spark, source)
    memberships = filter_by_servers(
        snapshot, snapshot["users_in_servers"], server_ids, names
    )
    members = _enrich_memberships(snapshot, memberships)
    return members.selectExpr("server_id", "user_id", "username", "role AS has_role")


def lookup_users(spark: SparkSession, source: Source, names: Keys = None) -> DataFrame:
    """Look up ID and verification status by username. Defaults to users in join requests."""
    users = _lookup(Snapshot.open(spark, source), "users", "username", names)
    return users.select("id", "username", "verified")


def lookup_servers(
    spark: SparkSession, source: Source, names: Keys = None
) -> DataFrame:
    """Look up ID and security level by server name. Defaults to servers in join requests."""
    servers = _lookup(Snapshot.open(spark, source), "servers", "server_name", names)
    return servers.select("id", "server_name", "security_level")


def _enrich_memberships(snapshot: Snapshot, memberships: DataFrame) -> DataFrame:
    roles = snapshot["roles"].selectExpr("id AS role_id", "name AS role", "permissions")
    with_role = memberships.join(F.broadcast(roles), "role_id")
    return with_username(snapshot, with_role, "user_id", "username")


def _lookup(snapshot: Snapshot, table: str, column: str, names: Keys) -> DataFrame:
    if names is None:
        names = snapshot["row_writes"].filter("kind = 'join'").select(column)
    return only(snapshot[table], column, names)

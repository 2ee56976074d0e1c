"""Audits for unauthorized posts, deletions and server memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.functions.expressions import named_columns
from guildbook.functions.rules import fails_verification, has_permission
from guildbook.sources.snapshot import Snapshot, Source


def audit_posting_rights(spark: SparkSession, source: Source) -> DataFrame:
    """Find messages whose author is not a member (not_member) or lacks write access (no_write)."""
    snapshot = Snapshot.open(spark, source)
    posts = snapshot.lookup(
        snapshot["messages_in_servers"],
        "users_in_servers",
        {"user_id": "user_id", "server_id": "server_id"},
        member="user_id",
        role_id="role_id",
    )
    return posts.filter(f"{has_permission('Write')} IS NOT TRUE").selectExpr(
        "id AS message_id",
        "user_id",
        "server_id",
        "if(member IS NULL, 'not_member', 'no_write') AS reason",
    )


def audit_deletions(spark: SparkSession, source: Source) -> DataFrame:
    """Find logged deletions that are duplicates, name the wrong server or come from a non-member."""
    snapshot = Snapshot.open(spark, source)
    audits = snapshot["audit_logs"]
    # Join back on the audit id so that a repeatedly deleted message does not become a hot key.
    first_deletions = audits.groupBy("message_id").agg(*named_columns(id="min(id)"))
    deletions = audits.join(
        first_deletions.selectExpr("id", "true AS is_first"), "id", "left"
    )
    deletions = snapshot.lookup(
        deletions, "messages_in_servers", {"message_id": "id"}, home="server_id"
    )
    membership_keys = {"deleted_by_id": "user_id", "server_id": "server_id"}
    deletions = snapshot.lookup(
        deletions, "users_in_servers", membership_keys, member="user_id"
    )
    return deletions.selectExpr(
        "id AS audit_id",
        "message_id IS NOT NULL AND is_first IS NULL AS repeated",
        "(home <> server_id) IS TRUE AS cross_server",
        "member IS NULL AS non_member",
    ).filter("repeated OR cross_server OR non_member")


def audit_deleted_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Find messages whose ``is_deleted`` flag does not match the audit log one-to-one."""
    snapshot = Snapshot.open(spark, source)
    audit_counts = (
        snapshot["audit_logs"].groupBy("message_id").agg(*named_columns(n="count(*)"))
    )
    problem_expr = """CASE WHEN NOT is_deleted THEN if(n > 0, 'still_visible', NULL)
                      WHEN n IS NULL THEN 'unaudited'
                      WHEN n > 1 THEN 'audited_repeatedly' END AS problem"""
    return (
        snapshot["messages_in_servers"]
        .withColumnRenamed("id", "message_id")
        .join(audit_counts, "message_id", "left")
        .selectExpr(
            "message_id", "server_id", "coalesce(n, 0) AS n_audit_rows", problem_expr
        )
        .filter("problem IS NOT NULL")
    )


def audit_membership_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Find members who would now fail a server's verification check, with their activity there."""
    snapshot = Snapshot.open(spark, source)
    membership_keys = ["server_id", "user_id"]
    ineligible_members = (
        snapshot["users_in_servers"]
        .join(
            snapshot["servers"].selectExpr("id AS server_id", "security_level"),
            "server_id",
        )
        .join(
            snapshot["users"].selectExpr("id AS user_id", "username", "verified"),
            "user_id",
        )
        .filter(fails_verification())
        .select(*membership_keys, "username", "role_id")
    )
    message_stats = (
        snapshot["messages_in_servers"]
        .groupBy(*membership_keys)
        .agg(*named_columns(n_messages="count(*)", last_sent_at="max(sent_at)"))
    )
    return ineligible_members.join(message_stats, membership_keys, "left").fillna(
        0, ["n_messages"]
    )

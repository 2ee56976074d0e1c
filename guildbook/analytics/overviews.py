"""Summary metrics per server, per user and per moderator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import ADMIN, MUTED
from guildbook.functions.expressions import explode_rows, named_columns, union_all
from guildbook.sources.snapshot import Snapshot, Source


def server_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize members by role, messages, deletions, silent members and last activity by server."""
    snapshot = Snapshot.open(spark, source)
    memberships = snapshot["users_in_servers"].selectExpr("*", "true AS is_member")
    messages = snapshot["messages_in_servers"].select(
        "user_id", "server_id", "sent_at", "is_deleted"
    )
    per_user = (
        union_all([memberships, messages])
        .groupBy("server_id", "user_id")
        .agg(
            *named_columns(
                is_member="max(is_member)",
                role_id="max(role_id)",
                posted="count(is_deleted)",
                deleted="count_if(is_deleted)",
                sent_at="max(sent_at)",
            )
        )
    )
    count_aggs = {
        "n_members": "count_if(is_member)",
        "n_admins": f"count_if(role_id = {ADMIN})",
        "n_muted": f"count_if(role_id = {MUTED})",
        "n_messages": "sum(posted)",
        "n_deleted": "sum(deleted)",
        "n_posters": "count_if(posted > 0 AND user_id IS NOT NULL)",
        "n_silent_members": "count_if(is_member AND posted = 0)",
    }
    per_server = per_user.groupBy("server_id").agg(
        *named_columns(**count_aggs, last_sent_at="max(sent_at)")
    )
    servers = snapshot["servers"].selectExpr(
        "id AS server_id", "server_name", "security_level"
    )
    return servers.join(per_server, "server_id", "left").fillna(0, list(count_aggs))


def user_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each user's friends, servers, messages, points and gifts in one aggregation."""
    snapshot = Snapshot.open(spark, source)
    exprs_by_table = {
        "friends": ["user_1_id AS user_id", "1 AS n_friends"],
        "users_in_servers": ["user_id", "1 AS n_servers"],
        "messages_in_servers": [
            "user_id",
            "int(NOT is_deleted) AS n_messages",
            "int(is_deleted) AS n_deleted",
        ],
        "messages_in_dms": ["author_id AS user_id", "1 AS n_dms_sent"],
        "points_transactions": [
            explode_rows(
                "user_id, points_sent, points_received",
                "sender_id, amount_sent, NULL",
                "receiver_id, NULL, amount_sent",
            )
        ],
        "gifts_transactions": [
            explode_rows(
                "user_id, gifts_sent, gifts_received",
                "sender_id, 1, 0",
                "receiver_id, 0, 1",
            )
        ],
        "points_balance": ["user_id", "balance"],
    }
    totals = sum_per_user(snapshot, exprs_by_table)
    return totals.fillna(
        0, [column for column in totals.columns if column != "balance"]
    )


def sum_per_user(snapshot: Snapshot, exprs_by_table: dict[str, list[str]]) -> DataFrame:
    """Return every user with their username and metrics summed across several tables.

    ``exprs_by_table`` maps each table to expressions for ``user_id`` and the metrics to sum. The
    tables are unioned and aggregated once to avoid a join per table. A sum over no rows is null.
    """
    metrics = union_all(
        snapshot[table].selectExpr(*exprs) for table, exprs in exprs_by_table.items()
    )
    sum_aggs = {
        column: f"sum({column})" for column in metrics.columns if column != "user_id"
    }
    users = snapshot["users"].selectExpr("id AS user_id", "username")
    return users.join(
        metrics.groupBy("user_id").agg(*named_columns(**sum_aggs)), "user_id", "left"
    )


def moderator_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return deletion counts and the most targeted author for each server and deleting user."""
    snapshot = Snapshot.open(spark, source)
    moderator_keys = ["server_id", "deleted_by_id"]
    audits = snapshot["audit_logs"].dropna(subset=moderator_keys)
    is_target = "deleted_of_id <> deleted_by_id"
    deletion_stats = (
        audits.groupBy(*moderator_keys, "deleted_of_id")
        .agg(*named_columns(n="count(*)"))
        .groupBy(*moderator_keys)
        .agg(
            *named_columns(
                n_deletions="sum(n)",
                n_own="sum(if(deleted_of_id = deleted_by_id, n, 0))",
                n_targets=f"count_if({is_target})",
                top=f"min(if({is_target}, struct(-n AS order, deleted_of_id), NULL))",
            )
        )
    )
    message_counts = audits.groupBy(*moderator_keys).agg(
        *named_columns(n_messages="count(DISTINCT message_id)")
    )
    membership_keys = {"server_id": "server_id", "deleted_by_id": "user_id"}
    moderator_stats = deletion_stats.join(message_counts, moderator_keys)
    return snapshot.lookup(
        moderator_stats, "users_in_servers", membership_keys, role_id="role_id"
    ).selectExpr(
        *moderator_keys,
        *("role_id", "n_deletions", "n_messages", "n_own", "n_targets"),
        "top.deleted_of_id AS top_target_id",
    )

"""Message feed and deletion audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.sieve import prefilter_by_bitmap
from guildbook.reports.selection import Keys, filter_by_servers, with_username
from guildbook.sources.snapshot import Snapshot, Source


def get_visible_messages(snapshot: Snapshot) -> DataFrame:
    """Return non-deleted messages whose author and server exist, with both names added."""
    servers = snapshot["servers"].selectExpr("id AS server_id", "server_name")
    messages = snapshot["messages_in_servers"].filter("NOT is_deleted")
    return with_username(snapshot, messages, "user_id", "username").join(
        servers, "server_id"
    )


def message_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return all visible server messages with their author and server names."""
    return get_visible_messages(Snapshot.open(spark, source)).select(
        "user_id", "username", "server_name", "message", "attachment", "sent_at"
    )


def audit_report(
    spark: SparkSession, source: Source, server_ids: Keys = None, names: Keys = None
) -> DataFrame:
    """Return each server's deletions with the author, deleter and message text.

    A deletion is attributed to the message's server, even if the deleter specified another one.
    Servers can be filtered by ``server_ids`` or ``names``.
    """
    snapshot = Snapshot.open(spark, source)
    messages = (
        filter_by_servers(snapshot, snapshot["messages_in_servers"], server_ids, names)
        .filter("server_id IS NOT NULL")
        .selectExpr("id AS message_id", "server_id", "message AS message_deleted")
    )
    audits = snapshot["audit_logs"].drop("server_id")
    audits = audits.join(
        prefilter_by_bitmap(messages, audits, "message_id"), "message_id"
    )
    audits = with_username(snapshot, audits, "deleted_of_id", "victim")
    audits = with_username(snapshot, audits, "deleted_by_id", "deleter")
    return audits.select("server_id", "victim", "deleter", "message_deleted")

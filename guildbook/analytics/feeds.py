"""Precomputed views for the service's UI: leaderboards, home feeds and inboxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.ordered import top_k
from guildbook.distributed.workspace import materialize, get_max_task_rows
from guildbook.functions.expressions import explode_rows, named_columns
from guildbook.functions.rules import has_permission
from guildbook.reports.selection import with_username
from guildbook.sources.snapshot import Snapshot, Source


def top_posters(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return each server's k most active authors, with their share of its visible messages."""
    snapshot = Snapshot.open(spark, source)
    message_counts = (
        snapshot["messages_in_servers"]
        .filter("NOT is_deleted")
        .groupBy("server_id", "user_id")
        .agg(*named_columns(n_messages="count(*)"))
    )
    authors = with_username(snapshot, message_counts, "user_id", "username")
    server_totals = (
        authors.groupBy("server_id")
        .agg(*named_columns(n_all="sum(n_messages)"))
        .join(snapshot["servers"].selectExpr("id AS server_id"), "server_id")
    )
    return (
        top_k(authors, ["server_id"], "n_messages DESC, user_id", k)
        .join(server_totals, "server_id")
        .selectExpr(
            "server_id",
            "rank",
            "user_id",
            "username",
            "n_messages",
            "n_messages / n_all AS share",
        )
    )


def home_feed(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return each user's k latest visible messages across all servers they can read.

    Only a server's k latest messages can qualify, so the rest are pruned before the membership
    join. Each reader is then limited to their k most recently active servers, and messages older
    than the k-th latest in any one of those servers are filtered out.

    The join is salted to avoid skew, with more shards for servers that have more readers. The
    joined rows are sorted only after being repartitioned by reader.
    """
    snapshot = Snapshot.open(spark, source)
    newest_first = "sent_at DESC, message_id DESC"
    messages = (
        snapshot["messages_in_servers"]
        .filter("NOT is_deleted AND sent_at IS NOT NULL AND server_id IS NOT NULL")
        .selectExpr("id AS message_id", "server_id", "user_id AS author_id", "sent_at")
        .join(snapshot["users"].selectExpr("id AS author_id"), "author_id", "left_semi")
    )
    readers = snapshot["users_in_servers"].filter(has_permission("Read"))
    shard_counts = (
        readers.groupBy("server_id")
        .agg(
            *named_columns(
                shards=f"int(count(*) * {int(k)} DIV {get_max_task_rows(spark)}) + 1"
            )
        )
        .join(snapshot["servers"].selectExpr("id AS server_id"), "server_id")
    )
    kth_newest = (
        f"max(if(rank = {int(k)}, sent_at, NULL)) OVER (PARTITION BY server_id) AS kth"
    )
    # Join servers after the top-k filter so that it can run before the shuffle on server_id.
    recent_messages = top_k(messages, ["server_id"], newest_first, k).selectExpr(
        "*", kth_newest
    )
    recent_messages = recent_messages.join(shard_counts, "server_id")
    recent_messages = materialize(
        with_username(snapshot, recent_messages, "author_id", "author")
    )
    readable_servers = readers.join(recent_messages.filter("rank = 1"), "server_id")
    candidate_servers = (
        top_k(readable_servers, ["user_id"], newest_first, k, rank="server_rank")
        .selectExpr("*", "max(kth) OVER (PARTITION BY user_id) AS cutoff")
        .filter("cutoff IS NULL OR sent_at >= cutoff")
        .selectExpr(
            "user_id", "server_id", "pmod(xxhash64(user_id), shards) AS shard", "cutoff"
        )
    )
    salted_messages = recent_messages.selectExpr(
        "*", "explode(sequence(0L, shards - 1)) AS shard"
    )
    candidate_messages = (
        candidate_servers.join(salted_messages.hint("merge"), ["server_id", "shard"])
        .filter("cutoff IS NULL OR sent_at >= cutoff")
        .repartition("user_id")
    )
    return top_k(
        candidate_messages, ["user_id"], newest_first, k, rank="position"
    ).select("user_id", "position", "message_id", "server_id", "author", "sent_at")


def direct_message_inbox(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per user and direct-message partner, with counts and the latest message."""
    snapshot = Snapshot.open(spark, source)
    pair_keys = named_columns(
        low="least(author_id, receiver_id)", high="greatest(author_id, receiver_id)"
    )
    conversations = (
        snapshot["messages_in_dms"]
        .filter("author_id <> receiver_id")
        .groupBy(*pair_keys)
        .agg(
            *named_columns(
                upwards="count_if(author_id < receiver_id)",
                downwards="count_if(author_id > receiver_id)",
                latest="max_by(struct(id, author_id, message), id)",
            )
        )
    )
    entries_expr = explode_rows(
        "user_id, partner_id, n_sent, n_received",
        "low, high, upwards, downwards",
        "high, low, downwards, upwards",
    )
    inbox_entries = conversations.selectExpr(entries_expr, "latest")
    friend_keys = {"user_id": "user_1_id", "partner_id": "user_2_id"}
    return snapshot.lookup(
        inbox_entries, "friends", friend_keys, edge_id="id"
    ).selectExpr(
        *("user_id", "partner_id", "n_sent", "n_received"),
        "latest.id AS last_id",
        "latest.message AS last_message",
        "latest.author_id = partner_id AS awaiting_reply",
        "edge_id IS NOT NULL AS is_friend",
    )

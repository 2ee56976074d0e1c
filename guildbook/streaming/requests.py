"""Streaming jobs for server joins, posts, friendships, edits and deletions arriving in any order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.catalog import TABLES
from guildbook.functions.rules import fails_verification, listed
from guildbook.operators.change import Change
from guildbook.operators.inserts import apply_defaults
from guildbook.operators.social import build_friendship_edges, resolve_keys
from guildbook.operators.validation import apply_rejection_rules
from guildbook.plans import steps
from guildbook.plans.results import count_outcomes
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.streaming.backfill import Feed, backfill
from guildbook.streaming.batches import checkpoint_folder, stream_commands

_MESSAGES = "messages_in_servers"


def label_joins(row_writes: DataFrame, source: Source, output: str) -> DataStreamWriter:
    """Append each server join request to ``<output>/admissions`` with its verification status.

    The job is stateless, so a redelivered request is labelled again.
    """
    snapshot = Snapshot.open(row_writes.sparkSession, source)
    requests = resolve_keys(snapshot, steps.JOINS.select(row_writes))
    status_expr = f"""CASE WHEN user_id IS NULL OR server_id IS NULL THEN 'unresolved'
                    WHEN {fails_verification()} THEN 'skipped' ELSE 'passed' END AS gate"""
    return (
        apply_defaults(requests, "users_in_servers")
        .selectExpr("seq", "user_id", "server_id", "role_id", status_expr)
        .writeStream.format("parquet")
        .option("path", f"{output}/admissions")
        .option("checkpointLocation", checkpoint_folder(output, "admissions"))
    )


def stream_admissions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``label_joins`` and return one row per delivered join request."""
    output = backfill(spark, source, output, label_joins, Feed.of(steps.JOINS))
    return spark.read.parquet(f"{output}/admissions")


def ingest_posts(
    row_writes: DataFrame, source: Source, output: str
) -> DataStreamWriter:
    """Store each valid post exactly once. IDs are assigned in batch order."""
    return stream_commands(row_writes, source, output, steps.POSTS)


def stream_post_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``ingest_posts`` and return one row per stored post."""
    output = backfill(spark, source, output, ingest_posts, Feed.of(steps.POSTS))
    posts = Snapshot.open(spark, output)[steps.POSTS.outcomes].filter("reason IS NULL")
    return posts.select(
        "seq", "id", "user_id", "server_id", "message", "attachment", "sent_at"
    )


def grow_friendships(calls: DataFrame, source: Source, output: str) -> DataStreamWriter:
    """Insert both directed edges of each new friendship exactly once."""
    return stream_commands(calls, source, output, steps.FRIENDSHIPS)


def stream_make_friends(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``grow_friendships`` and return the inserted edges."""
    output = backfill(
        spark, source, output, grow_friendships, Feed.of(steps.FRIENDSHIPS)
    )
    edges = build_friendship_edges(
        Snapshot.open(spark, output)[steps.FRIENDSHIPS.outcomes]
    )
    return edges.select("user_1_id", "user_2_id", "id")


def moderate(calls: DataFrame, source: Source, output: str) -> DataStreamWriter:
    """Authorize each deletion, soft-delete the message and write the audit log, exactly once."""
    return stream_commands(calls, source, output, steps.DELETIONS)


def stream_delete_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``moderate`` and return one row per stored message referenced by a delete call."""
    output = backfill(spark, source, output, moderate, Feed.of(steps.DELETIONS))
    snapshot = Snapshot.open(spark, output)
    first_deleter = "min_by(deleted_by_id, if(reason IS NULL, seq, NULL))"
    return (
        count_outcomes(
            snapshot[steps.DELETIONS.outcomes],
            "message_id",
            first_deleter_id=first_deleter,
        )
        .join(
            snapshot[_MESSAGES].selectExpr("id AS message_id", "is_deleted"),
            "message_id",
        )
        .select(
            "message_id", "n_accepted", "n_rejected", "is_deleted", "first_deleter_id"
        )
    )


def merge_message_edits(
    row_writes: DataFrame, source: Source, output: str
) -> DataStreamWriter:
    """Merge edits into the messages. A late edit never overwrites a column set by a newer one."""
    has_updates = " OR ".join(map(listed, TABLES[_MESSAGES].editable))

    def apply_edits(snapshot: Snapshot, edits: DataFrame) -> Change:
        edits = apply_rejection_rules(
            edits, ("nothing_to_set", f"({has_updates}) IS NOT TRUE")
        )
        return steps.MESSAGE_EDITS.apply(snapshot, edits)

    return stream_commands(
        row_writes, source, output, replace(steps.MESSAGE_EDITS, apply=apply_edits)
    )


def stream_message_edits(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``merge_message_edits`` and return the current state of each edited message."""
    output = backfill(
        spark, source, output, merge_message_edits, Feed.of(steps.MESSAGE_EDITS)
    )
    snapshot = Snapshot.open(spark, output)
    applied = snapshot[steps.MESSAGE_EDITS.outcomes].filter("reason IS NULL")
    edited = snapshot[_MESSAGES].join(
        count_outcomes(applied, "id", last_seq="max(seq)"), "id"
    )
    return edited.select("id", "message", "attachment", "last_seq")

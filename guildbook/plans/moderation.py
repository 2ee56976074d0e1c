"""Jobs that process pending deletion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import materialize
from guildbook.operators.moderation import check_roles, validate_deletions
from guildbook.operators.validation import with_outcome
from guildbook.plans.results import mask_unless_accepted
from guildbook.plans.steps import DELETIONS
from guildbook.reports.messages import get_visible_messages
from guildbook.sources.output import publish_table
from guildbook.sources.snapshot import Snapshot, Source


def authorize_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run role checks on pending deletions. Returns each outcome and, if allowed, the author."""
    snapshot = Snapshot.open(spark, source)
    return with_outcome(check_roles(snapshot, DELETIONS.pending(snapshot))).selectExpr(
        "seq", "role_id", "outcome", "reason", *mask_unless_accepted("deleted_of_id")
    )


def delete_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Atomically soft-delete messages and append to the audit log. Returns one row per request."""
    outcomes = DELETIONS.outcomes_of_run(spark, source, output)
    return outcomes.selectExpr(
        "seq",
        "message_id",
        "outcome",
        "reason",
        "id AS audit_id",
        *mask_unless_accepted("deleted_of_id"),
    )


def feed_after_moderation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the message feed that users will see once the pending deletions are applied."""
    snapshot = Snapshot.open(spark, source)
    accepted = validate_deletions(snapshot, DELETIONS.pending(snapshot)).filter(
        "reason IS NULL"
    )
    deleted_ids = materialize(accepted.selectExpr("message_id AS id").distinct())
    # Filter using only keys and names, so message content goes through one join instead of three.
    visible_messages = get_visible_messages(snapshot).select(
        "id", "username", "server_name"
    )
    message_content = snapshot["messages_in_servers"].select(
        "id", "message", "attachment", "sent_at"
    )
    feed = visible_messages.join(deleted_ids, "id", "left_anti").join(
        message_content, "id"
    )
    return publish_table(feed, "message_feed", output)

"""Jobs that insert and update users, servers, memberships, friendships and messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import TABLES
from guildbook.plans import steps
from guildbook.plans.results import mask_unless_accepted, count_outcomes
from guildbook.sources.snapshot import Snapshot, Source


def register_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process pending signups. Returns one row per request, with the stored user if accepted."""
    columns = ("id", "username", "display_name", "badge", "pfp", "status", "verified")
    return _select_insert_results(
        steps.SIGNUPS.outcomes_of_run(spark, source, output), columns
    )


def create_servers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create pending servers. Returns one row per request, with the stored server if accepted."""
    columns = TABLES["servers"].columns
    return _select_insert_results(
        steps.NEW_SERVERS.outcomes_of_run(spark, source, output), columns
    )


def post_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate pending server messages and append with new ids. Returns one row per request."""
    columns = ("id", "user_id", "server_id", "message", "attachment", "sent_at")
    return _select_insert_results(
        steps.POSTS.outcomes_of_run(spark, source, output), columns
    )


def send_direct_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate pending direct messages and append with new ids. Returns one row per request."""
    columns = ("id", "author_id", "receiver_id", "message", "attachment")
    return _select_insert_results(
        steps.DIRECT_MESSAGES.outcomes_of_run(spark, source, output), columns
    )


def admit_members(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Resolve membership requests by name and insert those that pass the verification check.

    Returns one row per request, with the resolved user, server and role ids.
    """
    outcomes = steps.JOINS.outcomes_of_run(spark, source, output)
    return outcomes.select(
        "seq", "user_id", "server_id", "role_id", "outcome", "reason"
    )


def make_friends(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert pending friendships in both directions. Returns one row per request, with edge ids."""
    outcomes = steps.FRIENDSHIPS.outcomes_of_run(spark, source, output)
    return outcomes.selectExpr(
        "seq",
        "user_1_id AS user_id",
        "user_2_id AS other_id",
        "outcome",
        "reason",
        *mask_unless_accepted(forward_id="id", reverse_id="id + 1"),
    )


def update_profiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge profile and verification edits. Returns one row per user, with edit counts."""
    updated_snapshot = steps.USER_EDITS.run(spark, source, output)
    return _with_edit_counts(updated_snapshot, steps.USER_EDITS, "users", "left").drop(
        "password_hash"
    )


def update_servers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge edits to server details. Returns one row per server, with edit counts.

    Raising the security level does not remove existing members. Use ``audit_membership_gate`` to
    find those who no longer qualify.
    """
    updated_snapshot = steps.SERVER_EDITS.run(spark, source, output)
    return _with_edit_counts(updated_snapshot, steps.SERVER_EDITS, "servers", "left")


def edit_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge text and attachment edits. Returns one row per message targeted by an edit."""
    updated_snapshot = steps.MESSAGE_EDITS.run(spark, source, output)
    edited_messages = _with_edit_counts(
        updated_snapshot, steps.MESSAGE_EDITS, "messages_in_servers", "inner"
    )
    return edited_messages.drop("user_id", "server_id")


def _select_insert_results(outcomes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return outcomes.selectExpr(
        "seq", "outcome", "reason", *mask_unless_accepted(*columns)
    )


def _with_edit_counts(
    snapshot: Snapshot, step: steps.Step, table: str, how: str
) -> DataFrame:
    rows = snapshot[table].join(
        count_outcomes(snapshot[step.outcomes], "id"), "id", how
    )
    return rows.fillna(0, ["n_accepted", "n_rejected"])

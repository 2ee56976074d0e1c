"""Role-based message deletion with audit logging."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from guildbook.catalog import TABLES
from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import with_columns
from guildbook.functions.rules import deletion_denial_reason
from guildbook.operators.change import Change
from guildbook.operators.inserts import insert_rows
from guildbook.operators.validation import check_references, apply_rejection_rules
from guildbook.sources.snapshot import Snapshot

_AUDIT_REFERENCES = TABLES["audit_logs"].references


def check_roles(snapshot: Snapshot, calls: DataFrame) -> DataFrame:
    """Authorize deletions based on the caller's role in the server specified by the request.

    That server may differ from the message's server. Adds ``role_id``, ``reason``,
    ``message_exists`` and ``deleted_of_id`` (the author), and renames ``user_id`` to
    ``deleted_by_id``.
    """
    membership_keys = {"deleted_by_id": "user_id", "server_id": "server_id"}
    rows = calls.withColumnRenamed("user_id", "deleted_by_id")
    rows = snapshot.lookup(rows, "users_in_servers", membership_keys, role_id="role_id")
    rows = snapshot.lookup(
        rows,
        "messages_in_servers",
        {"message_id": "id"},
        deleted_of_id="user_id",
        message_exists="id",
    )
    return with_columns(
        rows,
        reason=deletion_denial_reason("role_id", "deleted_by_id", "deleted_of_id"),
        message_exists="message_exists IS NOT NULL",
    )


def validate_deletions(snapshot: Snapshot, calls: DataFrame) -> DataFrame:
    """Check role permissions, then validate the foreign keys of the resulting audit rows."""
    message_not_found = "message_id IS NOT NULL AND NOT message_exists"
    rows = apply_rejection_rules(
        check_roles(snapshot, calls), ("foreign_key", message_not_found)
    )
    other_foreign_keys = (
        field for field in _AUDIT_REFERENCES if field.name != "message_id"
    )
    return check_references(snapshot, rows, other_foreign_keys)


def soft_delete(snapshot: Snapshot, calls: DataFrame) -> Change:
    """Flag messages as deleted, keeping their text, and insert one audit row per accepted request.

    A message that is already deleted can be deleted again, which adds another audit row.
    """
    validated_columns = [field.name for field in _AUDIT_REFERENCES]
    change = insert_rows(
        snapshot, validate_deletions(snapshot, calls), "audit_logs", validated_columns
    )
    message_ids = change.inserted["audit_logs"].selectExpr("message_id AS id")
    messages = snapshot.sieved("messages_in_servers", message_ids)
    messages_to_delete = messages.filter("NOT is_deleted").join(
        message_ids.distinct(), "id", "semi"
    )
    deleted_messages = materialize(with_columns(messages_to_delete, is_deleted="true"))
    return replace(change, updated={"messages_in_servers": deleted_messages})

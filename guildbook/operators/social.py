"""Operators that create server memberships and friendships."""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildbook.catalog import TABLES
from guildbook.functions.expressions import explode_rows, with_columns
from guildbook.functions.rules import fails_verification
from guildbook.operators.change import Change
from guildbook.operators.inserts import assign_ids, insert_rows
from guildbook.operators.validation import (
    check_not_null,
    check_references,
    check_unique_keys,
    apply_rejection_rules,
    with_outcome,
)
from guildbook.sources.snapshot import Snapshot

_UNORDERED_PAIR = {
    "low": "least(user_1_id, user_2_id)",
    "high": "greatest(user_1_id, user_2_id)",
}


def resolve_keys(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Look up ``user_id``, ``server_id`` and the columns needed for the verification check.

    Requests may provide ``username`` and ``server_name`` instead of ids. Names must match exactly;
    an unknown name resolves to a null id.
    """
    for table, name_column, id_column, attribute in (
        ("users", "username", "user_id", "verified"),
        ("servers", "server_name", "server_id", "security_level"),
    ):
        if name_column in requests.columns:
            lookup_columns = {id_column: "id", attribute: attribute}
            requests = snapshot.lookup(
                requests.drop(id_column),
                table,
                {name_column: name_column},
                **lookup_columns,
            )
        else:
            requests = snapshot.lookup(
                requests, table, {id_column: "id"}, **{attribute: attribute}
            )
    return requests


def join_servers(snapshot: Snapshot, requests: DataFrame) -> Change:
    """Insert memberships, silently skipping unverified users' requests to join Level 2 servers."""
    name_columns = {"user_id": "username", "server_id": "server_name"}
    resolved_keys = [
        key for key, name in name_columns.items() if name in requests.columns
    ]
    rows = apply_rejection_rules(
        resolve_keys(snapshot, requests), ("unverified", fails_verification())
    )
    rows = rows.drop("verified", "security_level")
    return insert_rows(
        snapshot, rows, "users_in_servers", resolved_keys, skipped=["unverified"]
    )


def befriend(snapshot: Snapshot, calls: DataFrame) -> Change:
    """Insert both directed edges between ``user_id`` and ``other_id``, or neither.

    A request is rejected if an edge already exists in either direction. The outcome's ``id``
    identifies the forward edge (from the caller); the reverse edge uses ``id + 1``.
    """
    rows = calls.withColumnsRenamed({"user_id": "user_1_id", "other_id": "user_2_id"})
    rows = apply_rejection_rules(
        rows, ("self_friend", "user_1_id = user_2_id"), **_UNORDERED_PAIR
    )
    rows = check_references(
        snapshot, check_not_null(rows, "friends"), TABLES["friends"].references
    )
    existing_edges = with_columns(snapshot["friends"], **_UNORDERED_PAIR)
    rows = check_unique_keys(rows, list(_UNORDERED_PAIR), existing_edges).drop(
        *_UNORDERED_PAIR
    )
    rows = assign_ids(snapshot, with_outcome(rows), {"friends": "true"}, ids_per_row=2)
    return Change(rows, inserted={"friends": build_friendship_edges(rows)})


def build_friendship_edges(outcomes: DataFrame) -> DataFrame:
    """Return the forward and reverse edges for each accepted friend request."""
    both_edges = explode_rows(
        "id, user_1_id, user_2_id",
        "id, user_1_id, user_2_id",
        "id + 1, user_2_id, user_1_id",
    )
    return outcomes.filter("reason IS NULL").selectExpr("seq", both_edges)

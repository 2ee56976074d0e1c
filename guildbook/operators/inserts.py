"""Bulk inserts: defaults, constraints and consecutive ids."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from guildbook.catalog import SECRET_COLUMNS, TABLES
from guildbook.distributed.ordered import number_rows
from guildbook.distributed.workspace import run_concurrently, materialize
from guildbook.functions.expressions import with_columns
from guildbook.functions.rules import listed
from guildbook.operators.change import Change
from guildbook.operators.validation import (
    check_columns,
    check_references,
    check_unique_keys,
    with_outcome,
)
from guildbook.sources.snapshot import Snapshot


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Fill omitted columns with their default values, preserving explicit nulls.

    A column is omitted if it is missing from ``df`` or, when ``column_list`` is present, not listed
    there. Message timestamps default to ``received_at``, or the current time without that column.
    """
    if "received_at" not in df.columns:
        df = with_columns(df, received_at="current_timestamp()")
    input_columns = set(df.columns)
    column_exprs = {}
    for field in TABLES[table].fields:
        default = f"CAST({field.default or 'NULL'} AS {field.type})"
        if field.name not in input_columns and field.name != "id":
            column_exprs[field.name] = default
        elif field.default and "column_list" in input_columns:
            column_exprs[field.name] = (
                f"if({listed(field.name)}, {field.name}, {default})"
            )
    return with_columns(df, **column_exprs)


def assign_ids(
    snapshot: Snapshot,
    df: DataFrame,
    table_conditions: Mapping[str, str],
    ids_per_row: int = 1,
) -> DataFrame:
    """Assign consecutive ids to accepted rows in seq order, starting after each table's maximum.

    ``table_conditions`` maps each table to the SQL predicate for rows that use its id sequence.
    The result is materialized so that ids are stable across retries.
    """

    def build_case_expr(values: Iterable[int]) -> str:
        cases = zip(table_conditions.values(), values)
        return f"CASE {' '.join(f'WHEN reason IS NULL AND {c} THEN {v}L' for c, v in cases)} END"

    numbered_df, *last_ids = run_concurrently(
        snapshot.spark,
        (number_rows, df, build_case_expr(range(len(table_conditions))), ["seq"]),
        *((snapshot.last_id, table) for table in table_conditions),
    )
    id_expr = f"{build_case_expr(last_ids)} + 1 + {ids_per_row} * number"
    return numbered_df.selectExpr(*df.columns, f"{id_expr} AS id")


def insert_rows(
    snapshot: Snapshot,
    df: DataFrame,
    table: str,
    validated_references: Sequence[str] = (),
    skipped: Sequence[str] = (),
) -> Change:
    """Insert rows into any stored table, enforcing all of its constraints.

    Invalid rows are rejected individually. ``validated_references`` lists foreign keys the caller
    has already looked up, which are not rechecked. ``skipped`` lists reasons that are not errors.
    """
    spec = TABLES[table]
    df = check_columns(apply_defaults(df, table), table)
    df = check_references(
        snapshot, df, (f for f in spec.references if f.name not in validated_references)
    )
    if spec.unique:
        df = check_unique_keys(df, spec.unique, snapshot[table])
    df = with_outcome(df, skipped)
    df = assign_ids(snapshot, df, {table: "true"}) if spec.serial else materialize(df)
    return Change(
        df.drop(*SECRET_COLUMNS), inserted={table: df.filter("reason IS NULL")}
    )


def insert_users(snapshot: Snapshot, requests: DataFrame) -> Change:
    """Register users, accepting only the earliest valid request for each username."""
    return insert_rows(snapshot, requests, "users")


def insert_servers(snapshot: Snapshot, requests: DataFrame) -> Change:
    """Create servers, accepting only the earliest valid request for each server name."""
    return insert_rows(snapshot, requests, "servers")


def insert_posts(snapshot: Snapshot, requests: DataFrame) -> Change:
    """Insert server messages. As in the service, the author does not have to be a member."""
    return insert_rows(snapshot, requests, "messages_in_servers")


def insert_direct_messages(snapshot: Snapshot, requests: DataFrame) -> Change:
    """Insert direct messages from ``user_id`` to ``receiver_id``."""
    df = requests.withColumnRenamed("user_id", "author_id")
    return insert_rows(snapshot, df, "messages_in_dms")

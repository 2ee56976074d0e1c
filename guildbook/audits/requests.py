"""Validation of pending requests before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import TABLES, Field
from guildbook.functions.expressions import (
    literal,
    named_columns,
    is_in,
    union_all,
    with_columns,
)
from guildbook.functions.points import gift_price, to_storable_amount
from guildbook.functions.rules import (
    trim_excess_spaces,
    listed,
    too_long,
    is_invalid_enum,
)
from guildbook.operators.validation import apply_rejection_rules
from guildbook.sources.output import publish_table
from guildbook.sources.snapshot import Snapshot, Source

_INSERT_TABLES = {
    "signup": "users",
    "new_server": "servers",
    "post": "messages_in_servers",
    "dm": "messages_in_dms",
}
_UPDATE_TABLES = {
    "edit_user": "users",
    "edit_server": "servers",
    "edit_message": "messages_in_servers",
}
_CALL_KINDS = ("open", "transfer", "gift", "friend", "delete")
_JOIN_NAMES = ("username", "server_name")


def check_column_rules(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List all not-null, length and enum violations in pending inserts and updates.

    Reports every invalid column in a request, whereas the jobs that apply it report only the first.
    """
    constrained_fields = {
        field.name: field
        for table in _INSERT_TABLES.values()
        for field in TABLES[table].fields
        if field.name in TABLES["row_writes"].columns
        and (field.required or field.max_length or field.labels)
    }
    reasons_expr = f"array({', '.join(map(_violation_reason, constrained_fields.values()))}) AS reasons"
    unpivot_expr = f"inline(arrays_zip({literal(tuple(constrained_fields))}, reasons)) AS (column_name, reason)"
    violations = (
        Snapshot.open(spark, source)["row_writes"]
        .selectExpr("seq", "kind", reasons_expr)
        .filter("array_max(reasons) IS NOT NULL")
        .selectExpr("seq", "kind", unpivot_expr)
        .filter("reason IS NOT NULL")
        .select("seq", "column_name", "kind", "reason")
        .distinct()
    )
    return publish_table(violations, "column_violations", output)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find requested usernames and server names that are taken or requested more than once."""
    snapshot = Snapshot.open(spark, source)
    return union_all(
        _find_name_conflicts(snapshot, kind) for kind in ("signup", "new_server")
    )


def check_call_arguments(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending calls whose arguments are invalid in any table state, suggesting a client bug.

    ``problem`` is a rejection reason, ``unknown_kind`` for a call that no job handles, or
    ``rounded`` for an amount with sub-cent precision.
    """
    requires_amount = "kind IN ('open', 'transfer')"
    calls = Snapshot.open(spark, source)["procedure_calls"]
    checked_calls = apply_rejection_rules(
        with_columns(calls, points=to_storable_amount("amount")),
        ("unknown_kind", f"NOT {is_in('kind', _CALL_KINDS)}"),
        ("not_null", f"{requires_amount} AND amount IS NULL"),
        ("numeric_overflow", f"{requires_amount} AND points IS NULL"),
        ("non_positive_amount", "kind = 'transfer' AND points <= 0"),
        ("rounded", f"{requires_amount} AND points <> amount"),
        ("no_such_gift", "kind = 'gift' AND gift_type IS NULL"),
        ("invalid_enum", f"kind = 'gift' AND {gift_price()} IS NULL"),
        ("self_friend", "kind = 'friend' AND user_id = other_id"),
        ("not_null", "kind = 'friend' AND (user_id IS NULL OR other_id IS NULL)"),
    )
    return (
        checked_calls.filter("reason IS NOT NULL")
        .selectExpr("seq", "kind", "reason problem")
        .distinct()
    )


def _violation_reason(field: Field) -> str:
    """Build a SQL expression that returns the field's violation reason, or null if it is valid."""

    def is_required_in(table: str) -> bool:
        return (
            field.name in TABLES[table].columns and TABLES[table][field.name].required
        )

    insert_kinds = [
        kind for kind, table in _INSERT_TABLES.items() if is_required_in(table)
    ]
    insert_kinds += ["join"] if field.name in _JOIN_NAMES else []
    update_kinds = [
        k
        for k, t in _UPDATE_TABLES.items()
        if is_required_in(t) and field.name in TABLES[t].editable
    ]
    required_expr = f"{is_in('kind', insert_kinds)} OR {is_in('kind', update_kinds)} AND {listed(field.name)}"
    return f"""CASE WHEN {field.name} IS NULL AND ({required_expr}) THEN 'not_null'
                    WHEN {too_long(field) if field.max_length else "false"} THEN 'too_long'
                    WHEN {is_invalid_enum(field) if field.labels else "false"} THEN 'invalid_enum'
               END"""


def _find_name_conflicts(snapshot: Snapshot, kind: str) -> DataFrame:
    table = TABLES[_INSERT_TABLES[kind]]
    field = table[table.unique[0]]
    return (
        snapshot["row_writes"]
        .filter(f"kind = '{kind}' AND {field.name} IS NOT NULL")
        .groupBy(*named_columns(name=trim_excess_spaces(field)))
        .agg(*named_columns(n_requests="count(DISTINCT seq)", first_seq="min(seq)"))
        .join(
            snapshot[table.name].selectExpr(f"{field.name} AS name", "id"),
            "name",
            "left",
        )
        .filter("id IS NOT NULL OR n_requests > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "name",
            "id AS stored_id",
            "n_requests",
            "first_seq",
        )
    )

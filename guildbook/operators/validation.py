"""Table constraint checks that flag invalid rows instead of failing the job.

Each check sets the ``reason`` column where it is still null, so earlier checks take precedence.
Columns missing from the input are not checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from guildbook.catalog import LOOKUP_KEYS, TABLES, Field
from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import named_columns, is_in, with_columns
from guildbook.functions.rules import (
    trim_excess_spaces,
    listed,
    too_long,
    is_invalid_enum,
)
from guildbook.functions.times import nearest_second
from guildbook.sources.snapshot import Snapshot


def apply_rejection_rules(
    rows: DataFrame, *rules: tuple[str, str], **columns: str
) -> DataFrame:
    """Fill null ``reason`` values from the first matching ``(reason, condition)`` rule.

    ``columns`` are added or replaced in the same projection; conditions use their original values.
    """
    existing_reason = "reason" if "reason" in rows.columns else "string(NULL)"
    reasons = [
        existing_reason,
        *(f"if({condition}, '{reason}', NULL)" for reason, condition in rules),
    ]
    if reasons != ["reason"]:
        columns["reason"] = f"coalesce({', '.join(reasons)})"
    return with_columns(rows, **columns)


def with_outcome(rows: DataFrame, skip_reasons: Sequence[str] = ()) -> DataFrame:
    """Add ``outcome``: accepted if ``reason`` is null, skipped for a skip reason, else rejected."""
    is_skipped = is_in("reason", skip_reasons) if skip_reasons else "false"
    outcome_expr = (
        f"CASE WHEN reason IS NULL THEN 'accepted' WHEN {is_skipped} THEN 'skipped'"
    )
    return with_columns(rows, outcome=f"{outcome_expr} ELSE 'rejected' END")


def check_enums(rows: DataFrame, table: str) -> DataFrame:
    """Reject invalid enum values. Nulls are allowed."""
    fields = [field for field in _get_present_fields(rows, table) if field.labels]
    return apply_rejection_rules(
        rows, *(("invalid_enum", is_invalid_enum(field)) for field in fields)
    )


def check_lengths(rows: DataFrame, table: str) -> DataFrame:
    """Reject strings over the maximum length, or truncate them if the excess is only spaces."""
    fields = [field for field in _get_present_fields(rows, table) if field.max_length]
    rules = (("too_long", too_long(field)) for field in fields)
    return apply_rejection_rules(
        rows, *rules, **{field.name: trim_excess_spaces(field) for field in fields}
    )


def coerce_decimals(rows: DataFrame, table: str) -> DataFrame:
    """Round decimals to two places (half away from zero) and reject values that overflow."""
    fields = [
        field
        for field in _get_present_fields(rows, table)
        if field.type.startswith("decimal")
    ]
    cast_exprs = {
        field.name: f"try_cast({field.name} AS {field.type})" for field in fields
    }
    overflow_checks = (
        f"{column} IS NOT NULL AND {expr} IS NULL"
        for column, expr in cast_exprs.items()
    )
    return apply_rejection_rules(
        rows,
        *(("numeric_overflow", condition) for condition in overflow_checks),
        **cast_exprs,
    )


def normalize_timestamps(rows: DataFrame, table: str) -> DataFrame:
    """Round timestamps to the nearest second to match the stored precision."""
    timestamp_columns = [
        field.name
        for field in _get_present_fields(rows, table)
        if field.type == "timestamp"
    ]
    return with_columns(
        rows, **{column: nearest_second(column) for column in timestamp_columns}
    )


def check_not_null(rows: DataFrame, table: str, only_listed: bool = False) -> DataFrame:
    """Reject nulls in required columns. With ``only_listed``, check only those an edit sets."""
    null_checks = (
        f"{field.name} IS NULL AND {listed(field.name) if only_listed else 'true'}"
        for field in _get_present_fields(rows, table)
        if field.required
    )
    return apply_rejection_rules(
        rows, *(("not_null", condition) for condition in null_checks)
    )


def check_predicates(rows: DataFrame, table: str) -> DataFrame:
    """Reject rows that violate the table's CHECK constraint. A null result passes."""
    condition = TABLES[table].check
    return (
        apply_rejection_rules(rows, ("check_violation", f"NOT ({condition})"))
        if condition
        else apply_rejection_rules(rows)
    )


def check_columns(rows: DataFrame, table: str) -> DataFrame:
    """Apply all row-level checks and normalizations."""
    for check in (
        check_enums,
        check_lengths,
        coerce_decimals,
        normalize_timestamps,
        check_not_null,
        check_predicates,
    ):
        rows = check(rows, table)
    return rows


def check_references(
    snapshot: Snapshot, rows: DataFrame, fields: Iterable[Field]
) -> DataFrame:
    """Reject rows that violate a foreign key constraint. Null foreign keys are allowed."""
    for field in fields:
        if field.references in LOOKUP_KEYS:
            is_orphan = f"NOT {is_in(field.name, LOOKUP_KEYS[field.references])}"
            rows = apply_rejection_rules(rows, ("foreign_key", is_orphan))
        else:
            rows = snapshot.lookup(
                rows, field.references, {field.name: "id"}, _parent="id"
            )
            is_orphan = f"{field.name} IS NOT NULL AND _parent IS NULL"
            rows = apply_rejection_rules(rows, ("foreign_key", is_orphan)).drop(
                "_parent"
            )
    return rows


def check_unique_keys(
    rows: DataFrame, key_columns: Sequence[str], existing_rows: DataFrame
) -> DataFrame:
    """Reject rows whose key already exists in the table or in an earlier valid row.

    Run this check last, since only rows that pass all other checks can reserve a key. To match the
    service, a duplicate key takes precedence over a foreign key violation.
    """
    key_columns = list(key_columns)
    rows = materialize(apply_rejection_rules(rows))
    existing_keys = existing_rows.select(*key_columns).join(
        rows.select(*key_columns).distinct(), key_columns, "left_semi"
    )
    key_usage = materialize(
        rows.filter("reason IS NULL")
        .select(*key_columns, "seq")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(*named_columns(_held="bool_or(seq IS NULL)", _won_at="min(seq)"))
    )
    is_duplicate = (
        "coalesce(reason, 'foreign_key') = 'foreign_key' AND (_held OR _won_at < seq)"
    )
    validated_rows = with_columns(
        rows.join(key_usage, key_columns, "left"),
        reason=f"if({is_duplicate}, 'duplicate_key', reason)",
    )
    return validated_rows.selectExpr(*rows.columns)


def _get_present_fields(rows: DataFrame, table: str) -> list[Field]:
    input_columns = set(rows.columns)
    return [field for field in TABLES[table].fields if field.name in input_columns]

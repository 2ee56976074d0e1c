"""Partial updates of existing rows, where the last valid write to each column wins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildbook.catalog import SECRET_COLUMNS, TABLES
from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import named_columns, with_columns
from guildbook.functions.rules import listed
from guildbook.operators.change import Change
from guildbook.operators.validation import (
    check_enums,
    check_lengths,
    check_not_null,
    apply_rejection_rules,
    with_outcome,
)
from guildbook.sources.snapshot import Snapshot

SKIPPED_REASONS = ("no_such_row", "nothing_to_set")


def apply_updates(
    snapshot: Snapshot, edits: DataFrame, table: str, earlier: DataFrame | None = None
) -> Change:
    """Update the editable columns listed in ``column_list`` on the row matching ``id``.

    An edit with any invalid value is rejected entirely. Keys and unique names cannot be edited.
    ``earlier`` holds the outcomes of edits already applied to the table; when provided, a
    late-arriving edit cannot overwrite a column written at a higher seq. Outcomes omit the values
    of accepted edits because the service retains no history.
    """
    editable_columns = TABLES[table].editable
    input_columns = set(edits.columns)
    df = with_columns(
        edits,
        **{
            c: f"if({listed(c)}, {c if c in input_columns else 'NULL'}, {TABLES[table][c].type}(NULL))"
            for c in editable_columns
        },
    )
    df = snapshot.lookup(df, table, {"id": "id"}, _stored="id")
    df = apply_rejection_rules(df, ("no_such_row", "_stored IS NULL")).drop("_stored")
    df = check_not_null(
        check_lengths(check_enums(df, table), table), table, only_listed=True
    )
    df = materialize(with_outcome(df, SKIPPED_REASONS))
    accepted_edits = df.filter("reason IS NULL")
    outcomes = with_columns(
        df, **{c: f"if(reason IS NULL, NULL, {c})" for c in editable_columns}
    )
    target_df = snapshot.sieved(table, accepted_edits)
    return Change(
        outcomes.drop(*SECRET_COLUMNS),
        updated={
            table: materialize(
                _merge_edits(target_df, accepted_edits, earlier, editable_columns)
            )
        },
        edits={table: accepted_edits},
    )


def _merge_edits(
    target_df: DataFrame,
    edits: DataFrame,
    earlier: DataFrame | None,
    editable_columns: tuple[str, ...],
) -> DataFrame:
    """Return the final state of each edited row, aggregating edits by id before the join."""
    seq_aggs = {
        f"{c}_seq": f"max(if({listed(c)}, seq, NULL))" for c in editable_columns
    }
    value_aggs = {
        f"{c}_new": f"max_by({c}, if({listed(c)}, seq, NULL))" for c in editable_columns
    }
    latest_edits = edits.groupBy("id").agg(*named_columns(**seq_aggs, **value_aggs))
    update_conditions = {c: f"{c}_seq IS NOT NULL" for c in editable_columns}
    if earlier is not None:
        previous_seqs = (
            earlier.filter("reason IS NULL")
            .join(edits.select("id").distinct(), "id", "left_semi")
            .groupBy("id")
            .agg(
                *named_columns(
                    **{f"{name}_before": expr for name, expr in seq_aggs.items()}
                )
            )
        )
        latest_edits = latest_edits.join(previous_seqs, "id", "left")
        update_conditions = {
            c: f"{c}_seq = greatest({c}_seq, {c}_seq_before)" for c in editable_columns
        }
    return target_df.join(latest_edits, "id").selectExpr(
        *(
            (
                f"if({update_conditions[c]}, {c}_new, {c}) AS {c}"
                if c in update_conditions
                else c
            )
            for c in target_df.columns
        )
    )

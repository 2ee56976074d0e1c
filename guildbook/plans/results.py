"""Helpers for building job reports from step outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildbook.functions.expressions import named_columns


def mask_unless_accepted(*columns: str, **aliased_exprs: str) -> list[str]:
    """Build SQL expressions that return the stored values for accepted requests, else null."""
    exprs = {column: column for column in columns} | aliased_exprs
    return [
        f"if(reason IS NULL, {expr}, NULL) AS {name}" for name, expr in exprs.items()
    ]


def count_outcomes(outcomes: DataFrame, key: str, **extra_aggs: str) -> DataFrame:
    """Group by ``key`` and compute ``n_accepted``, ``n_rejected`` and any extra aggregates."""
    return outcomes.groupBy(key).agg(
        *named_columns(
            n_accepted="count_if(outcome = 'accepted')",
            n_rejected="count_if(outcome = 'rejected')",
            **extra_aggs,
        )
    )

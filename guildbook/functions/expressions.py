"""Small helpers for composing DataFrames from SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str | int | tuple) -> str:
    """Format a string, an integer or a tuple of them as a SQL literal."""
    if isinstance(value, tuple):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate. It is false if there are no choices, and otherwise null for a null value."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def map_lookup(value: str, mapping: Mapping) -> str:
    """Build a CASE expression that looks up the value in the mapping; null for a missing key."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} END"


def floor_div(value: str, divisor: int) -> str:
    """Build an integer division that rounds towards negative infinity."""
    return f"(({value} - pmod({value}, {divisor})) DIV {divisor})"


def explode_rows(columns: str, *rows: str) -> str:
    """Build a ``stack`` expression that expands each input row into the given rows in a single scan.

    ``explode_rows("a, b", "x, y", "y, x")`` yields both directions of the pair (x, y).
    """
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased Column per keyword argument, for use in ``agg`` or ``select``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

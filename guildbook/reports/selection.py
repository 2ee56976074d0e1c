"""Helpers for filtering reports by key and resolving user IDs to usernames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.sources.snapshot import Snapshot

# A single key, a small collection, a single-column DataFrame of any size, or None for all keys.
Keys = int | str | Collection | DataFrame | None


def only(df: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Filter to rows where ``column`` is in ``keys``. Literal keys are pushed down to the scan."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.toDF(column).distinct(), column, "left_semi")
    return df.filter(
        F.col(column).isin([keys] if isinstance(keys, int | str) else list(keys))
    )


def filter_by_servers(
    snapshot: Snapshot, df: DataFrame, server_ids: Keys, names: Keys
) -> DataFrame:
    """Filter rows by server ID and server name. If both are given, a row must match both."""
    if names is not None:
        df = only(
            df,
            "server_id",
            only(snapshot["servers"], "server_name", names).select("id"),
        )
    return only(df, "server_id", server_ids)


def with_username(
    snapshot: Snapshot, df: DataFrame, id_col: str, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join to the users table on ``id_col`` and add the username as ``output_col``."""
    usernames = snapshot["users"].selectExpr(
        f"id AS {id_col}", f"username AS {output_col}"
    )
    return df.join(usernames, id_col, how)

"""Schema-validated Parquet reads, the two lookup tables, and clustering in place of indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import GIFT_PRICES, ROLES, TABLES
from guildbook.functions.expressions import literal, union_all
from guildbook.sources.schema_check import verify_schema


def load_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Validate a table's files against its declared schema, then read them with that schema."""
    verify_schema(spark, path, table_name)
    return spark.read.schema(TABLES[table_name].ddl).parquet(path)


def seed_roles(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the three roles and their ordered permissions."""
    values_sql = ", ".join(
        f"({role_id}, {literal(name)}, {literal(permissions)})"
        for role_id, (name, permissions) in ROLES.items()
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS roles(id, name, permissions)"
    )


def seed_gifts(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the six gifts and their prices."""
    values_sql = ", ".join(
        f"({literal(gift)}, {price})" for gift, price in GIFT_PRICES.items()
    )
    return spark.sql(
        f"SELECT type, CAST(price AS decimal(7,2)) FROM VALUES {values_sql} AS gifts(type, price)"
    )


def cluster_table(
    df: DataFrame, table_name: str, first: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort a table so that each file covers a narrow range of lookup keys.

    Parquet statistics then let a lookup skip most files. The primary key comes last in the sort
    order, which limits skew by spreading a hot server's or sender's rows across multiple files.
    """
    cluster_cols = _get_cluster_columns(table_name, first)
    return df.repartitionByRange(*cluster_cols).sortWithinPartitions(*cluster_cols)


def merge_and_cluster(layers: Sequence[DataFrame], table_name: str) -> DataFrame:
    """Merge and cluster a table's layers, keeping the row from the latest layer for each key.

    Updates never change a lookup key, so the clustering shuffle co-locates all versions of a row
    and no join is needed.
    """
    if len(layers) == 1:
        return cluster_table(layers[0], table_name)
    cluster_cols = _get_cluster_columns(table_name)
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(cluster_cols)} ORDER BY _layer DESC) AS _age"
    return (
        union_all(df.selectExpr("*", f"{i} AS _layer") for i, df in enumerate(layers))
        .repartitionByRange(*cluster_cols)
        .selectExpr("*", rank_expr)
        .filter("_age = 1")
        .select(*layers[0].columns)
        .sortWithinPartitions(*cluster_cols)
    )


def _get_cluster_columns(table_name: str, first: Sequence[str] = ()) -> list[str]:
    return list(
        dict.fromkeys([*first, *TABLES[table_name].cluster_by, *TABLES[table_name].key])
    )


def write_table(df: DataFrame, path: str, table_name: str) -> None:
    """Write a table to a new directory, clustered by its lookup keys."""
    cluster_table(df.select(*TABLES[table_name].columns), table_name).write.parquet(
        path
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows that match on ``key``."""
    return target_df.join(updates_df.select(*key), list(key), "left_anti").unionByName(
        updates_df
    )

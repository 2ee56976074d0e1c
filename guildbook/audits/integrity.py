"""Integrity and consistency checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import STORED_TABLES
from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import explode_rows, named_columns, union_all
from guildbook.functions.points import to_total_type, gift_price, total
from guildbook.operators.references import (
    REFERENCING_TABLES,
    count_references,
    flag_broken_references,
    find_missing_parent_ids,
    orphans,
)
from guildbook.operators.validation import check_columns
from guildbook.sources.output import publish_table
from guildbook.sources.snapshot import Snapshot, Source

_VIOLATION_TYPES = ("invalid_enum", "too_long", "not_null", "check_violation")


def check_foreign_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate all nineteen foreign keys and publish the violating rows as ``orphans``.

    Returns one row per foreign key, with counts of rows, nulls, orphans and distinct missing keys.
    """
    snapshot = Snapshot.open(spark, source)
    reference_counts = materialize(count_references(snapshot))
    missing_ids = find_missing_parent_ids(
        snapshot, "users", "servers", "messages_in_servers", counted=reference_counts
    )
    orphan_rows = union_all(
        orphans(flag_broken_references(snapshot, t, missing_ids), t)
        for t in REFERENCING_TABLES
    )
    orphan_counts = (
        publish_table(orphan_rows, "orphans", output)
        .selectExpr("table_name", "explode(broken) AS (column_name, missing_key)")
        .groupBy("table_name", "column_name")
        .agg(
            *named_columns(
                n_orphans="count(*)", n_missing_keys="count(DISTINCT missing_key)"
            )
        )
    )
    join_keys = ["table_name", "column_name"]
    row_counts = reference_counts.groupBy(join_keys).agg(
        *named_columns(n_rows="sum(count)", n_null="sum(nvl2(id, 0, count))")
    )
    # List foreign keys from the catalog so that empty tables are also reported.
    fk_literals = (
        f"'{t}', '{f.name}'"
        for t in REFERENCING_TABLES
        for f in STORED_TABLES[t].references
    )
    foreign_keys = spark.range(1, numPartitions=1).selectExpr(
        explode_rows(", ".join(join_keys), *fk_literals)
    )
    return (
        foreign_keys.join(row_counts, join_keys, "left")
        .join(orphan_counts, join_keys, "left")
        .fillna(0)
    )


def check_stored_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each stored table that violate a constraint other than a foreign key.

    Parquet enforces no constraints, so use this to validate an export or another program's output.
    Each row is counted under its first violation. ``n_duplicate_key`` counts extra rows per key.
    """
    snapshot = Snapshot.open(spark, source)
    counts = union_all(_count_violations(snapshot, table) for table in STORED_TABLES)
    sum_aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in counts.columns
        if name != "table_name"
    }
    return counts.groupBy("table_name").agg(*named_columns(**sum_aggs))


def audit_one_way_friends(spark: SparkSession, source: Source) -> DataFrame:
    """Find friendships stored in only one direction, flagged as repairable if both users exist."""
    snapshot = Snapshot.open(spark, source)
    pair_keys = named_columns(
        low="least(user_1_id, user_2_id)", high="greatest(user_1_id, user_2_id)"
    )
    edge_aggs = named_columns(
        user_1_id="min(user_1_id)", user_2_id="min(user_2_id)", edge_id="min(id)"
    )
    one_way_edges = (
        snapshot["friends"]
        .filter("user_1_id <> user_2_id")
        .groupBy(*pair_keys)
        .agg(*edge_aggs, *named_columns(n_directions="count(*)"))
        .filter("n_directions = 1")
    )
    one_way_edges = snapshot.lookup(
        one_way_edges, "users", {"low": "id"}, low_user="id"
    )
    one_way_edges = snapshot.lookup(
        one_way_edges, "users", {"high": "id"}, high_user="id"
    )
    repairable_expr = "low_user IS NOT NULL AND high_user IS NOT NULL AS repairable"
    return one_way_edges.selectExpr(
        "user_1_id", "user_2_id", "edge_id", repairable_expr
    )


def audit_duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find users with more than one balance row, which prevents them from sending points."""
    return (
        Snapshot.open(spark, source)["points_balance"]
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named_columns(
                n_rows="count(*)", total_balance=total("balance"), first_id="min(id)"
            )
        )
        .filter("n_rows > 1")
    )


def reconcile_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each user's balance against their opening balances, transfers and gifts.

    A negative difference indicates lost points, such as those sent to a user with no balance row.
    """
    snapshot = Snapshot.open(spark, source)
    transfer_legs = explode_rows(
        "user_id, due", "sender_id, -amount_sent", "receiver_id, amount_sent"
    )
    gift_leg = f"-{gift_price()} AS due"
    ledger_entries = [
        snapshot["points_balance"].selectExpr(
            "user_id", "opened_with AS due", "balance AS held"
        ),
        snapshot["points_transactions"].selectExpr(transfer_legs),
        snapshot["gifts_transactions"].selectExpr("sender_id AS user_id", gift_leg),
    ]
    return (
        union_all(ledger_entries)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*named_columns(expected=total("due"), actual=total("held")))
        .selectExpr("*", f"{to_total_type('actual - expected')} AS difference")
    )


def audit_lost_points(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the points each user sent to a null receiver or to users without a balance row.

    The service debits and logs these transfers but credits no one, so senders are owed a refund.
    """
    snapshot = Snapshot.open(spark, source)
    holders = snapshot["points_balance"].selectExpr("user_id AS receiver_id").distinct()
    return (
        snapshot["points_transactions"]
        .filter("sender_id IS NOT NULL")
        .join(materialize(holders), "receiver_id", "left_anti")
        .groupBy(*named_columns(user_id="sender_id"))
        .agg(
            *named_columns(
                n_transfers="count(*)",
                points_lost=total("amount_sent"),
                last_id="max(id)",
            )
        )
    )


def _count_violations(snapshot: Snapshot, table: str) -> DataFrame:
    """Return one row of column violation counts, plus a duplicate count row per key constraint."""
    spec = STORED_TABLES[table]
    violation_aggs = {
        f"n_{reason}": f"count_if(reason = '{reason}')" for reason in _VIOLATION_TYPES
    }
    counts = [
        check_columns(snapshot[table], table).agg(
            *named_columns(n_rows="count(*)", **violation_aggs)
        )
    ]
    for key in dict.fromkeys([spec.key, spec.unique or spec.key]):
        key_counts = snapshot[table].groupBy(*key).count()
        counts.append(key_counts.selectExpr("sum(count - 1) AS n_duplicate_key"))
    return union_all(counts).selectExpr(f"'{table}' AS table_name", "*")

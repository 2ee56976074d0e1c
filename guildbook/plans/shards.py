"""Shard the ledger across databases so that most transfers stay within a single shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.placement import partition_graph
from guildbook.distributed.workspace import materialize, temporary_steps
from guildbook.functions.expressions import explode_rows, named_columns
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source

# Sharded tables and the user ID columns that determine each row's shards.
_OWNER_COLUMNS = {
    "points_balance": ("user_id",),
    "points_transactions": ("sender_id", "receiver_id"),
}


def shard_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_shards: int = 8,
    slack_percent: int = 10,
    least_gain: float = 0.02,
) -> DataFrame:
    """Assign users to balanced shards with few cross-shard transfers, then shard the ledger.

    Each shard is capped at the mean user count plus ``slack_percent``, rounded up. Refinement stops
    when an iteration reduces cross-shard transfers by at most the fraction ``least_gain``.

    Writes the ``user_shards`` mapping, plus ``sharded_points_balance`` and
    ``sharded_points_transactions`` partitioned by shard. A transfer is written once to each shard
    containing its sender or receiver. Rows referencing no existing user go to ``unplaced_<table>``.

    Returns each user's shard and their total and cross-shard transfers with other existing users.
    """
    snapshot = Snapshot.open(spark, source)
    target = Output(spark, None, output)
    users = snapshot["users"].selectExpr("id AS node")
    with temporary_steps(spark):
        edges = materialize(
            _count_transfers_by_pair(snapshot["points_transactions"], users)
        )
        assignments = partition_graph(users, edges, n_shards, slack_percent, least_gain)
        target.replace("user_shards", _with_cross_shard_counts(assignments, edges))
        for table, owner_cols in _OWNER_COLUMNS.items():
            routed = materialize(
                _route_to_shards(snapshot[table], owner_cols, assignments)
            )
            sharded = routed.selectExpr(
                *snapshot[table].columns, "explode(shards) AS shard"
            )
            target.replace(f"sharded_{table}", sharded, split_by="shard")
            target.replace(
                f"unplaced_{table}", routed.filter("size(shards) = 0").drop("shards")
            )
        return target.publish()["user_shards"]


def _count_transfers_by_pair(transfers: DataFrame, users: DataFrame) -> DataFrame:
    """Count transfers per pair of distinct existing users, emitting an edge in each direction."""
    pairs = materialize(
        transfers.filter("sender_id <> receiver_id")
        .groupBy(
            *named_columns(
                a="least(sender_id, receiver_id)", b="greatest(sender_id, receiver_id)"
            )
        )
        .agg(*named_columns(weight="count(*)"))
    )
    valid_pairs = pairs.join(users.toDF("a"), "a", "left_semi").join(
        users.toDF("b"), "b", "left_semi"
    )
    return valid_pairs.selectExpr(explode_rows("node, other", "a, b", "b, a"), "weight")


def _with_cross_shard_counts(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    shard_weights = (
        edges.join(
            assignments.selectExpr("node AS other", "shard AS other_shard"), "other"
        )
        .groupBy("node", "other_shard")
        .agg(*named_columns(weight="sum(weight)"))
    )
    count_exprs = named_columns(
        n_transfers="sum(nvl(weight, 0))",
        n_crossing="sum(if(other_shard <> shard, weight, 0))",
    )
    joined = assignments.join(shard_weights, "node", "left")
    return joined.groupBy(*named_columns(user_id="node"), "shard").agg(*count_exprs)


def _route_to_shards(
    df: DataFrame, owner_cols: tuple[str, ...], assignments: DataFrame
) -> DataFrame:
    """Add a ``shards`` array with the distinct shards of the existing users each row references."""
    routed = df
    for owner_col in owner_cols:
        routed = routed.join(
            assignments.toDF(owner_col, f"{owner_col}_shard"), owner_col, "left"
        )
    shards_expr = f"array_distinct(array_compact(array({', '.join(f'{c}_shard' for c in owner_cols)})))"
    return routed.select(*df.columns, *named_columns(shards=shards_expr))

"""Graph analysis of point transfers between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.analytics.economy import aggregate_transfers_by_pair
from guildbook.distributed.components import with_component
from guildbook.distributed.pagerank import pagerank
from guildbook.distributed.paths import earliest_arrivals
from guildbook.distributed.triangles import compute_degrees, find_triangles
from guildbook.distributed.workspace import keeps_only_result, materialize
from guildbook.functions.expressions import (
    explode_rows,
    named_columns,
    is_in,
    union_all,
)
from guildbook.functions.points import total
from guildbook.graph.friendships import with_group_aggregates
from guildbook.operators.ledger.calls import TABLE_BY_KIND
from guildbook.sources.snapshot import Snapshot, Source

_MIN_TIME = f"bigint({-(2**63)})"


@keeps_only_result
def transfer_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find transfer cycles among three users, which can indicate fake activity.

    ``circulated`` is an upper bound on the amount that completed the cycle: the minimum of the
    three edge totals.
    """
    flows = materialize(aggregate_transfers_by_pair(Snapshot.open(spark, source)))
    triangles = find_triangles(flows, materialize(compute_degrees(flows)))
    for low, high in ("ab", "bc", "ac"):
        edge_flows = flows.selectExpr(
            f"a AS {low}",
            f"b AS {high}",
            f"if(n_a_to_b > 0, struct(n_a_to_b AS n, a_to_b AS points), NULL) AS {low}{high}",
            f"if(n_b_to_a > 0, struct(n_b_to_a AS n, b_to_a AS points), NULL) AS {high}{low}",
        )
        triangles = triangles.join(edge_flows, [low, high])
    cycles_expr = explode_rows(
        "user_a, user_b, user_c, n_transfers, circulated",
        "a, b, c, ab.n + bc.n + ca.n, least(ab.points, bc.points, ca.points)",
        "a, c, b, ac.n + cb.n + ba.n, least(ac.points, cb.points, ba.points)",
    )
    return triangles.selectExpr(cycles_expr).filter("n_transfers IS NOT NULL")


@keeps_only_result
def transfer_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group account holders into components connected by pending transfers, with pending call counts.

    Each component can be settled independently. An account holder is a user who has a balance row
    or has requested to open one.
    """
    snapshot = Snapshot.open(spark, source)
    calls = snapshot["procedure_calls"].filter(is_in("kind", TABLE_BY_KIND))
    existing_accounts = snapshot["points_balance"].selectExpr(
        "user_id", "'open' AS kind"
    )
    holders = materialize(
        union_all(
            [calls.select("user_id", "kind", "seq").distinct(), existing_accounts]
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*named_columns(holds="bool_or(kind = 'open')", own_calls="count(seq)"))
        .filter("holds")
    )
    edges = (
        calls.filter("kind = 'transfer' AND user_id <> other_id")
        .join(holders.select("user_id"), "user_id")
        .join(holders.selectExpr("user_id AS other_id"), "other_id")
        .selectExpr("user_id AS a", "other_id AS b")
    )
    return with_group_aggregates(
        with_component(holders, "user_id", edges),
        "component",
        component_id="min(user_id)",
        n_holders="count(*)",
        n_calls="sum(own_calls)",
    ).drop("holds", "own_calls")


@keeps_only_result
def points_influence(
    spark: SparkSession, source: Source, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Rank users by PageRank on the transfer graph, weighted by the amounts sent."""
    flows = (
        Snapshot.open(spark, source)["points_transactions"]
        .filter("amount_sent > 0 AND sender_id <> receiver_id")
        .groupBy(*named_columns(source="sender_id", target="receiver_id"))
        .agg(*named_columns(weight="double(sum(amount_sent))"))
    )
    return pagerank(flows, damping, tolerance).withColumnRenamed("node", "user_id")


@keeps_only_result
def trace_unverified_funds(spark: SparkSession, source: Source) -> DataFrame:
    """Find users who may have received points originating from unverified users, and the amounts.

    A transfer is tainted if its sender is unverified or previously received a tainted transfer.
    """
    snapshot = Snapshot.open(spark, source)
    transfers = snapshot["points_transactions"].filter("sender_id <> receiver_id")
    unverified = snapshot["users"].filter("NOT verified")
    arrivals = earliest_arrivals(
        unverified.selectExpr("id AS node", f"{_MIN_TIME} AS time"),
        transfers.selectExpr(
            "sender_id AS source", "receiver_id AS target", "id AS departs"
        ),
    )
    tainted_since = materialize(arrivals.selectExpr("node AS sender_id", "time"))
    return (
        transfers.join(tainted_since, "sender_id")
        .filter("id > time")
        .groupBy(*named_columns(user_id="receiver_id"))
        .agg(
            *named_columns(
                first_transaction_id="min(id)",
                from_id="min_by(sender_id, id)",
                n_tainted="count(*)",
                tainted_points=total("amount_sent"),
            )
        )
    )

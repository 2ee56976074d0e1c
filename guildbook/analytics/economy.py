"""Points economy analytics: balances, transfers and gift revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.ordered import running
from guildbook.distributed.workspace import materialize_with_metrics
from guildbook.functions.expressions import explode_rows, named_columns
from guildbook.functions.points import to_total_type, gift_price, to_cents, total
from guildbook.reports.selection import with_username
from guildbook.sources.snapshot import Snapshot, Source


def account_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's incoming and outgoing transfers with a running net total from zero."""
    entries_expr = explode_rows(
        "direction, user_id, counterparty_id, amount",
        "'out', sender_id, receiver_id, -amount_sent",
        "'in', receiver_id, sender_id, amount_sent",
    )
    entries = (
        Snapshot.open(spark, source)["points_transactions"]
        .selectExpr("id AS transaction_id", entries_expr)
        .filter("user_id IS NOT NULL")
    )
    sort_keys = ["transaction_id", "int(direction = 'in')"]
    statements = running(entries, ["user_id"], sort_keys, net=("sum", "amount"))
    return statements.selectExpr(
        *entries.columns, f"{to_total_type('net')} AS running_net"
    )


def gift_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum points spent on gifts by gift type and sender badge, with subtotals and a grand total."""
    snapshot = Snapshot.open(spark, source)
    per_sender = (
        snapshot["gifts_transactions"]
        .filter(f"{gift_price()} IS NOT NULL")
        .groupBy("sender_id", "gift_type")
        .agg(*named_columns(n="count(*)", spent=f"count(*) * {gift_price()}"))
    )
    return (
        snapshot.lookup(per_sender, "users", {"sender_id": "id"}, badge="badge")
        .cube("gift_type", "badge")
        .agg(
            *named_columns(
                level="elt(int(grouping_id()) + 1, 'type_badge', 'type', 'badge', 'total')",
                n_gifts="sum(n)",
                n_senders="count(DISTINCT sender_id)",
                points_spent=total("spent"),
            )
        )
        .select("level", "gift_type", "badge", "n_gifts", "n_senders", "points_spent")
    )


def balance_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank account holders by balance, with the cumulative share of holders and total points.

    Ranks are computed over range-partitioned distinct balances to avoid a single-task global sort.
    """
    snapshot = Snapshot.open(spark, source)
    balances = (
        snapshot["points_balance"]
        .groupBy("user_id")
        .agg(*named_columns(balance=total("balance")))
    )
    holders, metrics = materialize_with_metrics(
        with_username(snapshot, balances, "user_id", "username"), n="count(*)"
    )
    running_totals = running(
        holders.groupBy("balance").agg(
            *named_columns(n_tied="count(*)", points="sum(balance)")
        ),
        by=[],
        order=[f"-{to_cents('balance')}"],
        n_so_far=("sum", "n_tied"),
        points_so_far=("sum", to_total_type("points")),
    )
    return holders.join(running_totals, "balance").selectExpr(
        "user_id",
        "username",
        "balance",
        "n_so_far - n_tied + 1 AS rank",
        f"n_so_far / {max(metrics['n'], 1)} AS top_share",
        f"{to_total_type('points_so_far')} AS points_at_or_above",
    )


def aggregate_transfers_by_pair(snapshot: Snapshot) -> DataFrame:
    """Count and sum transfers in each direction for every user pair (a, b) with a < b."""
    is_a_to_b = "sender_id < receiver_id"
    is_b_to_a = "sender_id > receiver_id"
    return (
        snapshot["points_transactions"]
        .filter("sender_id <> receiver_id")
        .groupBy(
            *named_columns(
                a="least(sender_id, receiver_id)", b="greatest(sender_id, receiver_id)"
            )
        )
        .agg(
            *named_columns(
                n_a_to_b=f"count_if({is_a_to_b})",
                n_b_to_a=f"count_if({is_b_to_a})",
                a_to_b=total(f"if({is_a_to_b}, amount_sent, NULL)"),
                b_to_a=total(f"if({is_b_to_a}, amount_sent, NULL)"),
            )
        )
    )


def net_point_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net transfers for each pair of users and flag whether they are friends."""
    snapshot = Snapshot.open(spark, source)
    friendships = (
        snapshot["friends"]
        .selectExpr(
            "least(user_1_id, user_2_id) AS a", "greatest(user_1_id, user_2_id) AS b"
        )
        .distinct()
        .selectExpr("*", "true AS are_friends")
    )
    return (
        aggregate_transfers_by_pair(snapshot)
        .join(friendships, ["a", "b"], "left")
        .selectExpr(
            "a AS user_a",
            "b AS user_b",
            "n_a_to_b + n_b_to_a AS n_transfers",
            "a_to_b",
            "b_to_a",
            f"{to_total_type('a_to_b - b_to_a')} AS net",
            "are_friends IS TRUE AS are_friends",
        )
    )

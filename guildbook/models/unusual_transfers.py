"""Per-sender anomaly detection on transfers, for fraud review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import explode_rows, named_columns, with_columns
from guildbook.sources.snapshot import Snapshot, Source

# Number of transfers at which a sender's history has the same weight as the global prior.
PRIOR_TRANSFERS = 5
# Variance floor, so a sender who always pays the same amount is not flagged for one extra cent.
MIN_VARIANCE = 0.01


@keeps_only_result
def flag_unusual_transfers(
    spark: SparkSession, source: Source, threshold: float = 6.0
) -> DataFrame:
    """Compute an anomaly score for each historical transfer against its sender's baseline.

    The score is the sum of four components, each approximately a negative log probability:

    - ``large_amount``: the amount is far above the sender's typical amount, ``usual_amount``;
    - ``stranger``: a first transfer to a non-friend, from a sender who rarely makes one;
    - ``doubtful_receiver``: the receiver is null, is unverified or has no account;
    - ``drains_account``: the amount is large relative to the sender's current balance.

    Baselines are leave-one-out, so an outlier does not skew its own baseline, and are shrunk
    towards the global prior for senders with little history. ``flagged`` marks scores at or above
    the threshold, and ``main_reason`` names a flagged transfer's largest score component.
    """
    transfers = materialize(_build_transfer_features(Snapshot.open(spark, source)))
    sender_stats, global_stats = materialize_with_metrics(
        transfers.groupBy("sender_id").agg(
            *named_columns(
                n="count(*)",
                sizes="sum(size)",
                squares="sum(size * size)",
                strangers="sum(stranger)",
                doubtfuls="sum(doubtful)",
            )
        ),
        mean="try_divide(sum(sizes), sum(n))",
        mean_square="try_divide(sum(squares), sum(n))",
        within="try_divide(sum(squares - sizes * sizes / n), sum(n - 1))",
        stranger="(sum(strangers) + 1) / (sum(n) + 1)",
        doubtful="(sum(doubtfuls) + 1) / (sum(n) + 1)",
    )
    global_stats = {
        name: 1.0 if value is None else value for name, value in global_stats.items()
    }
    df = _compare_with_sender_baseline(
        transfers.join(sender_stats, "sender_id", "left"), global_stats
    )

    def build_rarity_expr(feature: str) -> str:
        smoothed_count = f"{feature}s + {PRIOR_TRANSFERS * global_stats[feature]!r}D"
        return f"{feature} * ln((n + {PRIOR_TRANSFERS}) / ({smoothed_count}))"

    score_components = {
        "large_amount": "pow(greatest(amount_z, 0), 2) / 2",
        "stranger": build_rarity_expr("stranger"),
        "doubtful_receiver": build_rarity_expr("doubtful"),
        "drains_account": "nvl(log1p(abs(amount_sent) / (held + usual_amount + 1)), 0)",
    }
    component_structs = ", ".join(
        f"struct({expr} AS size, '{name}' AS name)"
        for name, expr in score_components.items()
    )
    return with_columns(
        df, score=f"round({' + '.join(score_components.values())}, 6)"
    ).selectExpr(
        *("id AS transaction_id", "sender_id", "receiver_id", "amount_sent"),
        "round(usual_amount, 2) AS usual_amount",
        "round(amount_z, 6) AS amount_z",
        "score",
        f"score >= {float(threshold)!r}D AS flagged",
        f"if(score >= {float(threshold)!r}D, greatest({component_structs}).name, NULL) AS main_reason",
    )


def _build_transfer_features(snapshot: Snapshot) -> DataFrame:
    """Return transfers with the log amount, the sender's balance and two binary features."""
    transfers = snapshot["points_transactions"]
    join_keys = ["sender_id", "receiver_id"]
    friends = snapshot["friends"].selectExpr(
        explode_rows(
            ", ".join(join_keys), "user_1_id, user_2_id", "user_2_id, user_1_id"
        )
    )
    first_non_friend_transfers = (
        transfers.filter("sender_id <> receiver_id")
        .groupBy(*join_keys)
        .agg(*named_columns(id="min(id)"))
        .join(friends, join_keys, "left_anti")
    )
    balance_aggs = named_columns(held="double(greatest(sum(balance), 0))")
    accounts = snapshot["points_balance"].groupBy("user_id").agg(*balance_aggs)
    accounts = materialize(
        snapshot.lookup(accounts, "users", {"user_id": "id"}, verified="verified")
    )
    return (
        transfers.join(
            first_non_friend_transfers.selectExpr("id", "1 AS stranger"), "id", "left"
        )
        .join(accounts.selectExpr("user_id AS sender_id", "held"), "sender_id", "left")
        .join(
            accounts.selectExpr("user_id AS receiver_id", "verified"),
            "receiver_id",
            "left",
        )
        .selectExpr(
            *transfers.columns,
            "log1p(abs(amount_sent)) AS size",
            "held",
            "nvl(stranger, 0) AS stranger",
            "int(verified IS NOT TRUE) AS doubtful",
        )
    )


def _compare_with_sender_baseline(
    df: DataFrame, global_stats: dict[str, float]
) -> DataFrame:
    """Compute leave-one-out sender statistics and the z-score of each transfer's log amount."""
    within_variance = max(global_stats["within"], MIN_VARIANCE)
    between_variance = max(
        global_stats["mean_square"] - global_stats["mean"] ** 2 - within_variance,
        MIN_VARIANCE,
    )
    prior_weight = within_variance / between_variance
    leave_one_out_df = with_columns(
        df,
        n="nvl(n - 1, 0)",
        sizes="nvl(sizes - size, 0)",
        squares="nvl(squares - size * size, 0)",
        strangers="nvl(strangers - stranger, 0)",
        doubtfuls="nvl(doubtfuls - doubtful, 0)",
    )
    mean = (
        f"(sizes + {prior_weight * global_stats['mean']!r}D) / (n + {prior_weight!r}D)"
    )
    sender_sum_squares = "greatest(squares - sizes * sizes / greatest(n, 1), 0)"
    smoothed_sum_squares = (
        f"{sender_sum_squares} + {PRIOR_TRANSFERS * within_variance!r}D"
    )
    variance = f"({smoothed_sum_squares}) / (greatest(n - 1, 0) + {PRIOR_TRANSFERS}) * (1 + 1 / (n + {prior_weight!r}D))"
    return with_columns(
        leave_one_out_df,
        usual_amount=f"expm1({mean})",
        amount_z=f"(size - {mean}) / sqrt({variance})",
    )

"""Server recommendations for each user.

The model is MinHash clustering (Das, Datar, Garg and Rajaram, WWW 2007). It never builds server or
user pairs, so its size is linear in the number of memberships and no pruning is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.ordered import running, top_k
from guildbook.distributed.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import named_columns
from guildbook.functions.rules import fails_verification
from guildbook.sources.snapshot import Snapshot, Source

# Pseudocount added to each cluster's size, since small clusters are weak evidence.
PRIOR_MEMBERS = 10
# Subtracted from a cluster's member count in each server to discount chance co-occurrence.
CHANCE_MEMBERS = 0.7


@keeps_only_result
def recommend_servers(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    hidden: str = "pmod(user_id, 5) = pmod(server_id, 5)",
    clusterings: int = 8,
) -> DataFrame:
    """Recommend the top k servers that each user is eligible for and has not already joined.

    Each of the ``clusterings`` ranks all servers randomly and assigns users with the same
    top-ranked server to one cluster (the ``circle`` column). An additional cluster contains all
    users. A server's score is its highest membership rate across the user's clusters, plus a small
    popularity bonus. Memberships matching the SQL predicate ``hidden`` are held out for evaluation;
    pass ``"false"`` to train on all of them.
    """
    snapshot = Snapshot.open(spark, source)
    memberships, metrics = materialize_with_metrics(
        snapshot["users_in_servers"]
        .filter(f"NOT ({hidden})")
        .join(snapshot["users"].selectExpr("id AS user_id", "verified"), "user_id")
        .join(
            snapshot["servers"].selectExpr("id AS server_id", "security_level"),
            "server_id",
        ),
        n="greatest(count(*), 1)",
    )
    server_sizes = materialize(
        memberships.groupBy("server_id").agg(*named_columns(n_members="count(*)"))
    )
    memberships = memberships.join(server_sizes, "server_id")
    user_clusters = materialize(_assign_user_circles(memberships, clusterings))
    # Any server in a user's overall top k is also in their top k for at least one cluster.
    candidates = (
        user_clusters.selectExpr(
            "*", f"explode(sequence(1, n_servers + {int(k)})) AS place"
        )
        .join(
            _rank_servers_by_circle(memberships, user_clusters, metrics["n"]),
            ["circle", "verified", "place"],
        )
        .groupBy("user_id", "server_id")
        .agg(*named_columns(score="max(points) / 1e12"))
        .join(memberships, ["user_id", "server_id"], "left_anti")
    )
    ranked = top_k(candidates, ["user_id"], "score DESC, server_id", k)
    return ranked.select("user_id", "rank", "server_id", "score")


def _assign_user_circles(memberships: DataFrame, clusterings: int) -> DataFrame:
    """Return one row per user and cluster. Ranking favors small servers as more informative."""
    uniform_template = (
        "(shiftrightunsigned(xxhash64({}, server_id), 1) + 1D) / pow(2, 63)"
    )
    minhash_exprs = (
        f"xxhash64(min_by(server_id, -ln({uniform_template.format(seed)}) * sqrt(n_members)))"
        for seed in range(clusterings)
    )
    return (
        memberships.groupBy("user_id", "verified")
        .agg(
            *named_columns(
                n_servers="count(*)",
                circles=f"array({', '.join(['0L', *minhash_exprs])})",
            )
        )
        .selectExpr("* EXCEPT (circles)", "explode(array_distinct(circles)) AS circle")
    )


def _rank_servers_by_circle(
    memberships: DataFrame, user_clusters: DataFrame, n_memberships: int
) -> DataFrame:
    """Rank each cluster's servers as ``place``, separately for verified and unverified users."""
    cluster_sizes = materialize(
        user_clusters.groupBy("circle").agg(*named_columns(size="count(*)"))
    )
    score = f"(count - {CHANCE_MEMBERS}D) / (size + {PRIOR_MEMBERS}) + n_members / {n_memberships}"
    server_scores = materialize(
        memberships.join(user_clusters.select("user_id", "circle"), "user_id")
        .groupBy("circle", "server_id", "security_level", "n_members")
        .count()
        .join(cluster_sizes, "circle")
        .selectExpr("*", "explode(array(true, false)) AS verified")
        .filter(f"{fails_verification()} IS NOT TRUE")
        .selectExpr(
            "circle", "verified", "server_id", f"bigint(1e12 * ({score})) AS points"
        )
    )
    sort_keys = ["-points", "server_id"]
    return materialize(
        running(server_scores, ["circle", "verified"], sort_keys, place=("sum", "1"))
    )

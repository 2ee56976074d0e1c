"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.analytics.activity import get_timestamped_messages
from guildbook.functions.expressions import explode_rows, literal, named_columns
from guildbook.functions.times import utc_day
from guildbook.sources.output import publish_table
from guildbook.sources.snapshot import Snapshot, Source

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
POSTER_SKETCH_BITS = 13
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# This many counters per expected heavy hitter keeps the count error below 5% of the threshold.
COUNTERS_PER_HEAVY_HITTER = 60
HEAVY_HITTER_MARGIN = 0.9
# Per-partition sketches are merged in two stages. This sets the parallelism of the first stage.
SKETCH_MERGE_GROUPS = 512


def approx_active_posters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct posters per server and month, per server, per month and overall.

    Publishes one sketch per server and day as ``daily_posters`` and derives all estimates from it.
    """
    daily_sketches = (
        get_timestamped_messages(Snapshot.open(spark, source), "user_id", "server_id")
        .groupBy("server_id", *named_columns(day=utc_day("sent_at")))
        .agg(
            *named_columns(
                n_messages="count(*)",
                sketch=f"hll_sketch_agg(user_id, {POSTER_SKETCH_BITS})",
            )
        )
    )
    return merge_daily_posters(publish_table(daily_sketches, "daily_posters", output))


def merge_daily_posters(daily_sketches: DataFrame) -> DataFrame:
    """Roll up any subset of daily sketches to server-month, server, month and total levels."""
    merge_aggs = named_columns(
        n_messages="sum(n_messages)", sketch="hll_union_agg(sketch)"
    )
    level_expr = (
        "elt(int(grouping_id()) + 1, 'server_month', 'server', 'month', 'total')"
    )
    return (
        daily_sketches.groupBy("server_id", *named_columns(month="trunc(day, 'month')"))
        .agg(*merge_aggs)
        .cube("server_id", "month")
        .agg(*named_columns(level=level_expr), *merge_aggs)
        .selectExpr(
            "level",
            "server_id",
            "month",
            "n_messages",
            "hll_sketch_estimate(sketch) AS posters",
        )
    )


def approx_transfer_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate transfer amount percentiles by sender badge, without interpolating values."""
    snapshot = Snapshot.open(spark, source)
    transfers = snapshot["points_transactions"]
    probabilities = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    percentiles_expr = (
        f"approx_percentile(amount_sent, array({probabilities}), {PERCENTILE_ACCURACY})"
    )
    return (
        snapshot.lookup(transfers, "users", {"sender_id": "id"}, badge="badge")
        .groupBy("badge")
        .agg(*named_columns(n_transfers="count(*)", amounts=percentiles_expr))
        .selectExpr(
            "*", f"inline(arrays_zip({literal(PERCENTILES)}, amounts)) AS (pct, amount)"
        )
        .select("badge", "pct", "n_transfers", "amount")
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find servers and authors with at least ``min_share`` of all messages, in a single pass.

    There are no false negatives, but entities just below the threshold may be included.
    """
    k = int(1 / (HEAVY_HITTER_MARGIN * min_share)) + 2
    n_counters = int(COUNTERS_PER_HEAVY_HITTER / min_share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {k})"
    return (
        Snapshot.open(spark, source)["messages_in_servers"]
        .selectExpr(
            explode_rows("entity, entity_id", "'server', server_id", "'user', user_id")
        )
        .filter("entity_id IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS merger")
        .groupBy("entity", "merger")
        .agg(
            *named_columns(
                n="count(*)", sketch=f"approx_top_k_accumulate(entity_id, {n_counters})"
            )
        )
        .groupBy("entity")
        .agg(*named_columns(n_all="sum(n)", top=top_k_expr))
        .selectExpr("entity", "n_all", "inline(top) AS (entity_id, n_messages)")
        .filter(f"n_messages >= {HEAVY_HITTER_MARGIN * min_share}D * n_all")
        .drop("n_all")
    )

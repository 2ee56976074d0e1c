"""Posting activity over time: active users, retention, conversations and flood detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import floor_div, named_columns
from guildbook.functions.times import (
    MICROS_PER_SECOND,
    period_number,
    utc_day,
    utc_week,
)
from guildbook.sources.snapshot import Snapshot, Source

ACTIVE_WINDOW_DAYS = (1, 7, 28)
FLOOD_WINDOWS_PER_BLOCK = 60


def get_timestamped_messages(snapshot: Snapshot, *required_cols: str) -> DataFrame:
    """Return messages, including deleted ones, with non-null ``sent_at`` and ``required_cols``."""
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in ("sent_at", *required_cols)
    )
    return snapshot["messages_in_servers"].filter(not_null_filter)


def active_users_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active users and new users for each day with messages.

    Each user-day covers the days until that user's next post, so a user is counted once per window.
    User-days are pre-aggregated before being exploded across the days they cover (at most 28).
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    user_window = "OVER (PARTITION BY user_id ORDER BY posted_on)"
    spans = (
        get_timestamped_messages(Snapshot.open(spark, source), "user_id")
        .groupBy("user_id", *named_columns(posted_on=utc_day("sent_at")))
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            "*",
            f"least(datediff(lead(posted_on) {user_window}, posted_on), {max_window_days}) AS days_covered",
            f"lag(posted_on) {user_window} IS NULL AS is_new",
        )
        .groupBy("posted_on", "days_covered")
        .agg(
            *named_columns(
                messages="sum(n)", users="count(*)", new_users="count_if(is_new)"
            )
        )
    )
    active_user_aggs = {
        f"active_{n}d": f"sum(if(age < {n}, users, 0))" for n in ACTIVE_WINDOW_DAYS
    }
    return (
        spans.selectExpr("*", "explode(sequence(0, days_covered - 1)) AS age")
        .groupBy(*named_columns(day="date_add(posted_on, age)"))
        .agg(
            *named_columns(
                n_messages="sum(if(age = 0, messages, 0))",
                **active_user_aggs,
                n_new="sum(if(age = 0, new_users, 0))",
            )
        )
        .filter("n_messages > 0")
    )


def retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first post."""
    return (
        get_timestamped_messages(Snapshot.open(spark, source), "user_id")
        .selectExpr("user_id", f"{utc_week('sent_at')} AS week")
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY user_id) AS cohort_week")
        .groupBy(
            "cohort_week",
            *named_columns(weeks_since="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(*named_columns(n_active="count(*)"))
        .selectExpr("*", "max(n_active) OVER (PARTITION BY cohort_week) AS cohort_size")
        .selectExpr("*", "n_active / cohort_size AS retention")
    )


def server_conversations(
    spark: SparkSession, source: Source, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each server's messages, splitting on inactivity longer than ``gap_seconds``.

    Such a gap cannot occur within a time bucket of ``gap_seconds``, so messages are pre-aggregated
    to one span per server and bucket. With the default gap, the window function processes at most
    48 rows per server per day, regardless of message volume.
    """
    per_poster = materialize(
        get_timestamped_messages(Snapshot.open(spark, source), "server_id")
        .groupBy(
            "server_id",
            *named_columns(period=period_number("sent_at", gap_seconds)),
            "user_id",
        )
        .agg(
            *named_columns(
                started_at="min(sent_at)",
                ended_at="max(sent_at)",
                n_messages="count(*)",
                n_deleted="count_if(is_deleted)",
            )
        )
    )
    time_range_aggs = named_columns(
        started_at="min(started_at)", ended_at="max(ended_at)"
    )
    spans = per_poster.groupBy("server_id", "period").agg(*time_range_aggs)
    session_ids = assign_session_ids(spans, "server_id", gap_seconds).drop(
        "started_at", "ended_at"
    )
    return (
        per_poster.join(session_ids, ["server_id", "period"])
        .groupBy("server_id", "session")
        .agg(
            *time_range_aggs,
            *named_columns(
                n_messages="sum(n_messages)",
                n_posters="count(DISTINCT user_id)",
                n_deleted="sum(n_deleted)",
            ),
        )
        .drop("session")
    )


def assign_session_ids(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add a per-key ``session`` id that increments after each gap longer than ``gap_seconds``.

    Spans run from ``started_at`` to ``ended_at`` and may overlap.
    """
    window_prefix = f"PARTITION BY {key} ORDER BY started_at, ended_at ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_expr = f"unix_micros(started_at) - unix_micros(max(ended_at) OVER ({window_prefix} AND 1 PRECEDING))"
    return (
        spans.selectExpr(
            "*", f"{gap_expr} > {gap_seconds * MICROS_PER_SECOND} AS _resumes"
        )
        .selectExpr(
            "*", f"count_if(_resumes) OVER ({window_prefix} AND CURRENT ROW) AS session"
        )
        .drop("_resumes")
    )


def message_floods(
    spark: SparkSession, source: Source, window_seconds: int = 10, min_load: int = 5
) -> DataFrame:
    """Find users who flood a server, as candidates for the Muted role.

    A message's load is its author's message count in that server over the trailing window. Messages
    are partitioned into time blocks to avoid skew from high-volume posters. Rows at the end of each
    block are replicated into the next so that windows crossing a block boundary are complete.
    """
    snapshot = Snapshot.open(spark, source)
    poster_keys = ["server_id", "user_id"]
    window_micros = window_seconds * MICROS_PER_SECOND
    block_micros = FLOOD_WINDOWS_PER_BLOCK * max(window_micros, MICROS_PER_SECOND)
    event_block = floor_div("t", block_micros)
    last_block = floor_div(f"(t + {window_micros})", block_micros)
    load_expr = f"""sum(n) OVER (PARTITION BY server_id, user_id, block ORDER BY t
                            RANGE BETWEEN {window_micros} PRECEDING AND CURRENT ROW) AS load"""
    floods = (
        get_timestamped_messages(snapshot, *poster_keys)
        .groupBy(*poster_keys, *named_columns(t="unix_micros(sent_at)"))
        .agg(*named_columns(n="count(*)"))
        .selectExpr("*", f"explode(sequence({event_block}, {last_block})) AS block")
        .selectExpr("*", load_expr)
        .filter(f"block = {event_block} AND load >= {int(min_load)}")
        .groupBy(*poster_keys)
        .agg(
            *named_columns(
                peak_load="max(load)",
                n_flood_messages="sum(n)",
                first_flood_at="timestamp_micros(min(t))",
            )
        )
    )
    return floods.join(snapshot["users_in_servers"], poster_keys, "left")

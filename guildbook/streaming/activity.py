"""Streaming message aggregations that stay exact with arbitrarily late data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.analytics.activity import assign_session_ids
from guildbook.distributed.workspace import materialize, materialize_with_metrics
from guildbook.functions.expressions import named_columns, union_all, with_columns
from guildbook.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    period_number,
    utc_hour,
)
from guildbook.plans.steps import DELETIONS
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.streaming.backfill import Feed, backfill
from guildbook.streaming.batches import Batch, between, publish_each_batch

SESSION_GAP_SECONDS = 1800
MAX_DELAY_SECONDS = 72 * SECONDS_PER_HOUR

_POSTS = Feed("messages_in_servers", "id", ("user_id", "server_id", "sent_at"))


def count_server_hours(
    messages: DataFrame, source: Source | None, output: str
) -> DataStreamWriter:
    """Maintain ``server_hours``: message, poster and attachment counts per server and hour.

    New hours are appended and only existing hours are upserted as patches, so readers merge only
    the hours changed by later messages rather than the whole table.
    """
    hour_key = ["server_id", "hour_start"]
    poster_key = [*hour_key, "user_id"]
    count_cols = ("n_messages", "n_posters", "n_attachments")
    sum_exprs = {column: f"sum({column})" for column in count_cols}

    def count_by_poster(df: DataFrame, known_posters: DataFrame | None) -> DataFrame:
        """Aggregate by server, hour and user. ``n_posters`` is 1 for a user new to that hour."""
        totals = df.groupBy(*poster_key).agg(
            *named_columns(
                n_messages="sum(n_messages)", n_attachments="sum(n_attachments)"
            )
        )
        is_new = "user_id IS NOT NULL"
        if known_posters is not None:
            totals = totals.join(
                with_columns(known_posters, known="true"), poster_key, "left"
            )
            is_new += " AND known IS NULL"
        return materialize(
            with_columns(totals, n_posters=f"int({is_new})").drop("known")
        )

    def process_batch(target: Output, batch: Batch) -> None:
        if "server_hours" in target.snapshot:
            in_range = between("hour_start", batch.first, batch.last)
            known_posters = target.snapshot["server_hour_posters"].filter(in_range)
            stored_hours = with_columns(
                target.snapshot["server_hours"].filter(in_range), stored="true"
            )
            posters = count_by_poster(batch.rows, known_posters)
            aggs = named_columns(
                **sum_exprs,
                is_new="count(stored) = 0",
                in_batch="count(stored) < count(*)",
            )
            hours = materialize(
                union_all([posters, stored_hours])
                .groupBy(*hour_key)
                .agg(*aggs)
                .filter("in_batch")
            )
            target.upsert(
                "server_hours",
                hours.filter("NOT is_new").select(*hour_key, *count_cols),
                hour_key,
            )
            new_hours = hours.filter("is_new").select(*hour_key, *count_cols)
        else:
            posters = count_by_poster(batch.rows, None)
            new_hours = posters.groupBy(*hour_key).agg(*named_columns(**sum_exprs))
        target.append("server_hours", new_hours)
        target.append(
            "server_hour_posters", posters.filter("n_posters = 1").select(*poster_key)
        )

    events = messages.filter(
        "server_id IS NOT NULL AND sent_at IS NOT NULL"
    ).selectExpr(
        "server_id",
        f"{utc_hour('sent_at')} AS hour_start",
        "user_id",
        "1 AS n_messages",
        "int(attachment IS NOT NULL) AS n_attachments",
    )
    position_expr = "unix_seconds(hour_start)"
    return publish_each_batch(
        events, source, output, "server_hours", position_expr, process_batch
    )


def stream_server_activity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``count_server_hours`` and return one row per server and hour with messages."""
    feed = replace(_POSTS, columns=(*_POSTS.columns, "attachment"))
    output = backfill(spark, source, output, count_server_hours, feed)
    return Snapshot.open(spark, output)["server_hours"]


def track_sessions(
    messages: DataFrame, source: Source | None, output: str
) -> DataStreamWriter:
    """Maintain ``user_sessions`` by sessionizing each user's messages on an inactivity gap.

    A late message can move a session's start or merge two sessions. Superseded rows are
    soft-deleted: they stay in the table with ``absorbed`` set to true.
    """
    session_key = ["user_id", "started_at"]
    session_aggs = named_columns(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_messages="sum(n_messages)",
    )

    def process_batch(target: Output, batch: Batch) -> None:
        intervals = batch.rows.groupBy("user_id", "period").agg(*session_aggs)
        visits = batch.rows.select("user_id", "period", "server_id").distinct()
        target.append("user_visits", visits)
        stored_sessions = target.snapshot.get("user_sessions")
        if stored_sessions is not None:
            candidates = _find_candidate_sessions(stored_sessions, batch)
            intervals = union_all([intervals, candidates])
        sessionized = assign_session_ids(intervals, "user_id", SESSION_GAP_SECONDS)
        sessions, metrics = materialize_with_metrics(
            sessionized.groupBy("user_id", "session")
            .agg(*session_aggs)
            .drop("session"),
            first=f"nvl(min({_session_bucket('started_at')}), 0)",
        )
        tombstones = []
        if stored_sessions is not None:
            stored_visits = target.snapshot["user_visits"].filter(
                f"period >= {metrics['first']}"
            )
            visits = visits.unionByName(stored_visits)
            tombstones.append(
                with_columns(
                    candidates.join(sessions, session_key, "left_anti"), absorbed="true"
                )
            )
        updates = union_all([_count_servers(sessions, visits), *tombstones])
        target.upsert("user_sessions", updates, session_key)

    events = messages.filter("user_id IS NOT NULL AND sent_at IS NOT NULL").selectExpr(
        "user_id",
        "server_id",
        f"{_session_bucket('sent_at')} AS period",
        *("sent_at AS started_at", "sent_at AS ended_at", "1 AS n_messages"),
    )
    return publish_each_batch(
        events, source, output, "sessions", "unix_seconds(started_at)", process_batch
    )


def stream_user_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``track_sessions`` and return one row per session, including open sessions."""
    output = backfill(spark, source, output, track_sessions, _POSTS)
    return (
        Snapshot.open(spark, output)["user_sessions"]
        .filter("NOT absorbed")
        .drop("absorbed")
    )


def match_deletions(
    messages: DataFrame, calls: DataFrame, source: Source | None, output: str
) -> DataStreamWriter:
    """Append deletions requested within 72 hours of their message to ``deletion_delays``.

    Either side of the join may arrive first, so each batch is joined with the other side's rows
    from up to 72 hours before or after it.
    """

    def process_batch(target: Output, batch: Batch) -> None:
        posts = batch.rows.filter("seq IS NULL").drop("seq")
        requests = batch.rows.filter("seq IS NOT NULL").drop("server_id").distinct()
        if "seen_posts" in target.snapshot:
            margin_seconds = MAX_DELAY_SECONDS + 1
            in_range = between(
                "at", batch.first - margin_seconds, batch.last + margin_seconds
            )
            seen_posts = target.snapshot["seen_posts"].filter(in_range)
            seen_requests = target.snapshot["seen_deletions"].filter(in_range)
            requests = requests.join(seen_requests, "seq", "left_anti")
            pairs = [(requests, posts.unionByName(seen_posts)), (seen_requests, posts)]
        else:
            pairs = [(requests, posts)]
        target.append(
            "deletion_delays",
            union_all(_compute_deletion_delays(*pair) for pair in pairs),
        )
        target.append("seen_posts", posts).append("seen_deletions", requests)

    post_events = messages.filter("sent_at IS NOT NULL").selectExpr(
        "id AS message_id", "user_id", "server_id", "sent_at AS at"
    )
    delete_events = calls.filter(
        "kind = 'delete' AND message_id IS NOT NULL"
    ).selectExpr("message_id", "user_id", "seq", "received_at AS at")
    events = union_all([post_events, delete_events])
    return publish_each_batch(
        events, source, output, "deletion_delays", "unix_seconds(at)", process_batch
    )


def stream_deletion_delays(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``match_deletions`` and return each matched request with its delay in seconds."""
    output = backfill(
        spark, source, output, match_deletions, _POSTS, Feed.of(DELETIONS)
    )
    return Snapshot.open(spark, output)["deletion_delays"]


def _session_bucket(timestamp_col: str) -> str:
    return period_number(timestamp_col, SESSION_GAP_SECONDS)


def _find_candidate_sessions(sessions: DataFrame, batch: Batch) -> DataFrame:
    """Return the stored sessions that the batch could extend."""
    margin_seconds = SESSION_GAP_SECONDS + 1
    return sessions.filter(
        f"""NOT absorbed AND ended_at >= timestamp_seconds({batch.first - margin_seconds})
            AND started_at <= timestamp_seconds({batch.last + margin_seconds})"""
    ).join(batch.rows.select("user_id").distinct(), "user_id", "left_semi")


def _count_servers(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Count the distinct servers visited in each session.

    A period is no longer than the session gap, so all of a user's visits in it share one session.
    """
    period_expr = f"explode(sequence({_session_bucket('started_at')}, {_session_bucket('ended_at')})) AS period"
    return (
        sessions.selectExpr("*", period_expr)
        .join(visits, ["user_id", "period"])
        .groupBy(*sessions.columns)
        .agg(*named_columns(n_servers="count(DISTINCT server_id)", absorbed="false"))
    )


def _compute_deletion_delays(requests: DataFrame, posts: DataFrame) -> DataFrame:
    posts = posts.withColumnsRenamed({"user_id": "author_id", "at": "sent_at"})
    delay_micros = "(unix_micros(at) - unix_micros(sent_at))"
    return (
        requests.join(posts, "message_id")
        .filter(f"{delay_micros} BETWEEN 0 AND {MAX_DELAY_SECONDS * MICROS_PER_SECOND}")
        .selectExpr(
            *("seq", "message_id", "server_id"),
            f"{delay_micros} DIV {MICROS_PER_SECOND} AS delay_seconds",
            "(user_id = author_id) IS TRUE AS by_author",
        )
    )

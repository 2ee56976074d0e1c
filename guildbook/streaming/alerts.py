"""Real-time alerts for moderators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import named_columns, union_all
from guildbook.functions.times import period_number
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.streaming.backfill import Feed, backfill
from guildbook.streaming.batches import Batch, between, publish_each_batch


def alert_on_floods(
    messages: DataFrame, source: Source | None, output: str, per_minute: int = 8
) -> DataStreamWriter:
    """Maintain ``flood_alerts``: one-minute tumbling windows in which a user floods a server.

    An alert is emitted in the batch where the count reaches ``per_minute`` and is updated as the
    count grows. Late messages are always counted: each batch appends its counts to
    ``minute_counts`` and reads back only the minutes it spans.
    """
    minute_key = ["server_id", "user_id", "minute_start"]

    def process_batch(target: Output, batch: Batch) -> None:
        batch_counts = materialize(
            batch.rows.groupBy(*minute_key).agg(*named_columns(n_messages="count(*)"))
        )
        count_dfs = [batch_counts]
        if "minute_counts" in target.snapshot:
            in_range = between("minute_start", batch.first, batch.last)
            stored_counts = target.snapshot["minute_counts"].filter(in_range)
            count_dfs.append(stored_counts.join(batch_counts, minute_key, "left_semi"))
        totals = (
            union_all(count_dfs)
            .groupBy(*minute_key)
            .agg(*named_columns(n_messages="sum(n_messages)"))
        )
        target.upsert(
            "flood_alerts",
            totals.filter(f"n_messages >= {int(per_minute)}"),
            minute_key,
        )
        target.append("minute_counts", batch_counts)

    minute_start_expr = (
        f"timestamp_seconds(60 * {period_number('sent_at', 60)}) AS minute_start"
    )
    events = messages.selectExpr("server_id", "user_id", minute_start_expr).dropna()
    position_expr = "unix_seconds(minute_start)"
    return publish_each_batch(
        events, source, output, "flood_alerts", position_expr, process_batch
    )


def stream_flood_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``alert_on_floods`` in insertion order and return one row per alert."""
    feed = Feed("messages_in_servers", "id", ("server_id", "user_id", "sent_at"))
    output = backfill(spark, source, output, alert_on_floods, feed)
    return Snapshot.open(spark, output)["flood_alerts"]

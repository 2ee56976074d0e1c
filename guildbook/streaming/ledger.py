"""Streaming ledger settlement for procedure calls whose micro-batches arrive in seq order.

A transfer updates two accounts, so it cannot be settled with per-key state. Instead, each
micro-batch is settled as a whole against the balances published by the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.distributed.ordered import SkewPartitioner
from guildbook.distributed.workspace import (
    collect_aggregates,
    materialize,
    disable_broadcast_if_large,
)
from guildbook.functions.expressions import named_columns, union_all
from guildbook.functions.points import total
from guildbook.operators.validation import apply_rejection_rules
from guildbook.plans.results import count_outcomes
from guildbook.plans.steps import GIFTS, LEDGER, Step
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.streaming.backfill import ARRIVAL_ORDER, Feed, backfill
from guildbook.streaming.batches import Batch, publish_each_batch


def settle_in_batches(
    calls: DataFrame, source: Source, output: str, step: Step = LEDGER
) -> DataStreamWriter:
    """Settle each micro-batch and publish balances, logs and outcomes together.

    A new call with a seq below the last applied seq can no longer be applied in order, and is
    rejected as ``late_command``. Each batch's debits and credits per balance row are appended to
    ``balance_activity``.
    """

    def process_batch(target: Output, batch: Batch) -> None:
        snapshot = target.snapshot
        new_calls = step.unseen(snapshot, batch.rows, since=batch.first)
        if step.outcomes in snapshot:
            recent_outcomes = snapshot[step.outcomes].filter(f"seq >= {batch.first}")
            applied = collect_aggregates(
                recent_outcomes, last=f"nvl(max(seq), {batch.first})"
            )
            new_calls = apply_rejection_rules(
                new_calls, ("late_command", f"seq < {applied['last']}")
            )
        change = step.apply(snapshot, new_calls)
        step.record(target, change, rewrite=False).append(
            "balance_activity", change.activity
        )

    selected = step.select(calls)
    return publish_each_batch(
        selected, source, output, step.outcomes, "seq", process_batch, distinct=True
    )


def stream_settle_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``settle_in_batches`` and return each balance row with debit and credit counts."""
    output = backfill(spark, source, output, settle_in_batches, Feed.of(LEDGER, "seq"))
    snapshot = Snapshot.open(spark, output)
    count_exprs = {"n_debits": "sum(n_debits)", "n_credits": "sum(n_credits)"}
    activity = (
        snapshot["balance_activity"].groupBy("id").agg(*named_columns(**count_exprs))
    )
    activity = disable_broadcast_if_large(
        activity, snapshot["balance_activity"].count()
    )
    balances = snapshot["points_balance"].select("id", "user_id", "balance")
    return balances.join(activity, "id", "left").fillna(0, list(count_exprs))


def spend_on_gifts(calls: DataFrame, source: Source, output: str) -> DataStreamWriter:
    """Settle only gift purchases, keeping each sender's balance up to date."""
    return settle_in_batches(calls, source, output, GIFTS)


def stream_gift_spending(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``spend_on_gifts`` and return the points spent and remaining balance per sender.

    The balance is null unless the sender has exactly one balance row.
    """
    output = backfill(spark, source, output, spend_on_gifts, Feed.of(GIFTS, "seq"))
    snapshot = Snapshot.open(spark, output)
    gifts = snapshot[GIFTS.outcomes].filter("kind = 'gift' AND user_id IS NOT NULL")
    spending = count_outcomes(
        gifts, "user_id", points_spent=total("if(reason IS NULL, points, NULL)")
    )
    balance_agg = named_columns(balance="if(count(*) = 1, max(balance), NULL)")
    balances = snapshot["points_balance"].groupBy("user_id").agg(*balance_agg)
    return spending.join(balances, "user_id", "left")


def watch_late_calls(
    calls: DataFrame, source: Source | None, output: str
) -> DataStreamWriter:
    """Quarantine late-arriving calls in ``late_calls``.

    A call is late if it was received strictly after one with a higher seq. Batches must arrive in
    ``received_at`` order, except for redeliveries. The only state is the seq high-water mark at
    each of the last two timestamps, because calls with the same timestamp may span batches.
    """

    def process_batch(target: Output, batch: Batch) -> None:
        high_water_marks, quarantined = map(
            target.snapshot.get, ("arrival_marks", "late_calls")
        )
        arrivals = (
            batch.rows
            if high_water_marks is None
            else union_all([batch.rows, high_water_marks])
        )
        max_seq_by_time = arrivals.groupBy("received_at").agg(
            *named_columns(top="max(seq)")
        )
        partitioner = SkewPartitioner.of(
            arrivals, by=[], order=["unix_micros(received_at)"]
        )
        running_max = partitioner.running(
            max_seq_by_time, include_current=False, high_seq=("max", "top")
        )
        running_max = materialize(running_max)
        late_calls = batch.rows.join(running_max, "received_at").filter(
            "seq < high_seq"
        )
        late_calls = late_calls.select(
            "seq", "kind", "received_at", "high_seq"
        ).distinct()
        if quarantined is not None:
            late_calls = late_calls.join(
                quarantined.filter(f"seq >= {batch.first}"), "seq", "left_anti"
            )
        high_water_marks = running_max.selectExpr(
            "received_at", "greatest(top, high_seq) AS seq"
        )
        target.append("late_calls", late_calls)
        target.replace(
            "arrival_marks",
            high_water_marks.orderBy("received_at", ascending=False).limit(2),
        )

    call_metadata = calls.select("seq", "kind", "received_at")
    return publish_each_batch(
        call_metadata, source, output, "late_calls", "seq", process_batch
    )


def stream_late_calls(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``watch_late_calls`` and return each late call with the highest seq before it."""
    feed = Feed("procedure_calls", ARRIVAL_ORDER, ("kind", "received_at"))
    output = backfill(spark, source, output, watch_late_calls, feed)
    return Snapshot.open(spark, output)["late_calls"]

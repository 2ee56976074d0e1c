"""Exactly-once commits of micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from guildbook.distributed.workspace import (
    collect_aggregates,
    materialize,
    temporary_steps,
)
from guildbook.plans.steps import Step
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Source


@dataclass
class Batch:
    """A micro-batch's rows and their minimum and maximum ``position`` (0 if the batch is empty)."""

    rows: DataFrame
    position: str

    @property
    def first(self) -> int:
        return self._extent["first"] or 0

    @property
    def last(self) -> int:
        return self._extent["last"] or 0

    @cached_property
    def _extent(self) -> dict[str, int | None]:
        return collect_aggregates(
            self.rows, first=f"min({self.position})", last=f"max({self.position})"
        )


def between(timestamp_col: str, start: int, end: int) -> str:
    """Build an inclusive range predicate from epoch seconds that can be pushed down to Parquet."""
    return f"{timestamp_col} >= timestamp_seconds({start}) AND {timestamp_col} <= timestamp_seconds({end})"


def checkpoint_folder(output: str, stream_name: str) -> str:
    """Return a stream's checkpoint location, stored with its tables so the two move together."""
    return f"{output}/_checkpoints/{stream_name}"


def publish_each_batch(
    stream_df: DataFrame,
    source: Source | None,
    output: str,
    stream_name: str,
    position_expr: str,
    process_batch: Callable[[Output, Batch], object],
    distinct: bool = False,
) -> DataStreamWriter:
    """Run ``process_batch`` on each batch and commit its queued writes together with the batch ID.

    After a restart, Spark replays the last batch. It is skipped if already committed; otherwise the
    earlier attempt left no visible output. ``position_expr`` is an integer expression, such as
    ``seq``, whose range tells ``process_batch`` which part of its tables the batch can affect.
    """
    spark = stream_df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = Output(spark, source, output)
        last_committed_id = target.batches.get(stream_name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {stream_name} is behind the tables in {output}"
            )
        if batch_id == last_committed_id:
            # A stateful query commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(spark):
            # Materialize: handlers read the batch repeatedly, outside the stream's restricted session.
            batch_df = materialize(batch_df.distinct() if distinct else batch_df, spark)
            process_batch(target, Batch(batch_df, position_expr))
            target.batches[stream_name] = batch_id
            target.publish()

    writer = stream_df.writeStream.foreachBatch(publish_batch)
    return writer.option("checkpointLocation", checkpoint_folder(output, stream_name))


def stream_commands(
    log_df: DataFrame, source: Source, output: str, step: Step
) -> DataStreamWriter:
    """Apply a step to a stream of its request log, persisting table state between batches.

    Requests are deduplicated by ``seq``, however often or late they are delivered. Each batch
    writes only the rows it inserts or updates.
    """

    def process_batch(target: Output, batch: Batch) -> None:
        new_requests = step.unseen(target.snapshot, batch.rows, since=batch.first)
        step.record(target, step.apply(target.snapshot, new_requests), rewrite=False)

    requests = step.select(log_df)
    return publish_each_batch(
        requests, source, output, step.outcomes, "seq", process_batch, distinct=True
    )

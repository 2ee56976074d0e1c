"""Reading a folder as a stream, and bringing a streaming job up to date from stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.catalog import REQUEST_LOGS, TABLES
from guildbook.distributed.workspace import (
    collect_aggregates,
    run_concurrently,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from guildbook.functions.expressions import (
    named_columns,
    is_in,
    union_all,
    with_columns,
)
from guildbook.plans.steps import Step
from guildbook.sources.folders import Folder
from guildbook.sources.snapshot import Snapshot, Source

BATCHES_SETTING = "spark.guildbook.backfillBatches"
DEFAULT_BATCHES = 3
ARRIVAL_ORDER = "unix_micros(received_at)"


@dataclass(frozen=True)
class Feed:
    """The rows and columns that a job needs of a table, and the integer that orders its batches.

    The stream shows the other columns as null, so they are never copied.
    """

    table: str
    order: str
    columns: Sequence[str]
    where: str = "true"

    @classmethod
    def of(cls, step: Step, order: str = ARRIVAL_ORDER) -> Feed:
        used = (column.split()[0] for column in step.columns)
        return cls(
            step.log, order, ("kind", "received_at", *used), is_in("kind", step.kinds)
        )

    @property
    def key(self) -> str:
        """Rows with the same key are deliveries of one row."""
        return "seq" if self.table in REQUEST_LOGS else "id"

    def rows(self, source: Snapshot) -> DataFrame:
        columns = dict.fromkeys([self.key, *self.columns])
        return source[self.table].filter(self.where).select(*columns)


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Follow the Parquet files that arrive anywhere below a folder, with the declared schema."""
    reader = spark.readStream.schema(TABLES[table].ddl).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def backfill(
    spark: SparkSession,
    source: Source,
    output: str | None,
    job: Callable[..., DataStreamWriter],
    *feeds: Feed,
) -> str:
    """Feed stored tables through ``job(*streams, source, output)``, and return its output folder.

    The rows are cut into consecutive batches of similar size. A batch is handed over only when the
    one before it is done, since a file stream promises no order of its own. Called again with the
    same output, it finishes what was begun and then takes in the rows that have been added since.
    """
    source = Snapshot.open(spark, source)
    folder = Folder(spark, output or new_scratch_path(spark, "stream"))
    waiting, delivered = (
        f"_backfill/{job.__name__}/{name}" for name in ("waiting", "delivered")
    )

    def catch_up() -> None:
        streams = (
            read_stream(spark, folder / f"{delivered}/{f.table}", f.table)
            for f in feeds
        )
        job(*streams, source, folder.path).trigger(
            availableNow=True
        ).start().awaitTermination()

    def deliver(load: str) -> None:
        left = {
            feed.table: folder.list(f"{waiting}/{load}/{feed.table}") for feed in feeds
        }
        for batch in sorted(set().union(*left.values())):
            for table in (table for table in left if batch in left[table]):
                name = f"{load}-{batch.removeprefix('batch=')}"
                folder.move(
                    f"{waiting}/{load}/{table}/{batch}", f"{delivered}/{table}/{name}"
                )
            catch_up()

    def stage(feed: Feed, draft: str) -> None:
        rows = feed.rows(source)
        if loads:
            rows = _find_unstaged_rows(
                folder / f"{delivered}/{feed.table}", rows, feed.key
            )
        _write_range_batches(rows, feed.order, folder / f"{draft}/{feed.table}")
        # Even a job without input runs once, so that its tables exist.
        first = f"{draft}/{feed.table}/batch=000000"
        if not loads and not folder.exists(first):
            rows.limit(0).write.parquet(folder / first)

    if loads := folder.list(waiting):
        if len(folder.list(delivered)) == len(feeds):
            catch_up()
        deliver(loads[-1])
    load = f"{len(loads):06d}"
    draft = f"{waiting}/_draft-{uuid.uuid4().hex}"
    with temporary_steps(spark):
        run_concurrently(spark, *((stage, feed, draft) for feed in feeds))
    folder.move(draft, f"{waiting}/{load}")
    deliver(load)
    return folder.path


def _find_unstaged_rows(folder: str, rows: DataFrame, key: str) -> DataFrame:
    """The deliveries beyond those that the folder holds. Only the keys are compared."""
    reader = rows.sparkSession.read.schema(rows.schema).option(
        "recursiveFileLookup", True
    )
    signed = [
        rows.selectExpr(key, "1 AS n"),
        reader.parquet(folder).selectExpr(key, "-1 AS n"),
    ]
    new = materialize(
        union_all(signed).groupBy(key).agg(*named_columns(n="sum(n)")).filter("n > 0")
    )
    once = rows.join(new, key).dropDuplicates([key])
    return materialize(
        once.selectExpr("*", "explode(sequence(1, n))").select(*rows.columns)
    )


def _write_range_batches(rows: DataFrame, order: str, folder: str) -> None:
    """Write rows as consecutive ranges of an order. Rows without one go into the first."""
    n_batches = int(rows.sparkSession.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES)))
    shares = ", ".join(f"{(n + 1) / n_batches}D" for n in range(n_batches))
    ends = collect_aggregates(
        rows, ends=f"approx_percentile({order}, array({shares}), 1000)"
    )["ends"]
    number = " + ".join(
        ["0", *(f"if({order} > {end}, 1, 0)" for end in (ends or [])[:-1])]
    )
    batches = with_columns(rows, batch=f"lpad(string({number}), 6, '0')")
    batches.write.partitionBy("batch").parquet(folder)

"""Fault-tolerant materialization of intermediate results, and the per-task row limit."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.guildbook.taskRows"
DEFAULT_TASK_ROWS = 250_000
BROADCAST_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8
TARGET_FILE_BYTES = 16 << 20

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows an iterative job may finish in memory in a single task."""
    max_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if max_rows < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1, not {max_rows}")
    return max_rows


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="guildbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Write everything materialized in the block to a temporary directory that is deleted on exit.

    Use this when all results are published before the block ends, as in a streaming micro-batch.
    """
    temp_dir = new_scratch_path(spark, "steps")
    token = _steps_folder.set(temp_dir)
    try:
        yield
    finally:
        _steps_folder.reset(token)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, using ``spark`` if given.

    This truncates lineage and survives executor loss. It also helps a downstream join: Spark sees
    the actual size, so it broadcasts only small inputs, and it can split skewed partitions, which
    it cannot do while the other side of the join is an unmaterialized aggregation.
    """
    spark = spark or frame.sparkSession
    return _write_step(frame, spark, _new_step_path(spark))


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate outputs.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        all_args = (*args, *kwargs.values())
        session_or_df = next(
            arg for arg in all_args if isinstance(arg, (SparkSession, DataFrame))
        )
        spark = (
            session_or_df
            if isinstance(session_or_df, SparkSession)
            else session_or_df.sparkSession
        )
        path = _new_step_path(spark)
        with temporary_steps(spark):
            return _write_step(job(*args, **kwargs), spark, path)

    return wrapper


def _new_step_path(spark: SparkSession) -> str:
    steps_dir = _steps_folder.get()
    return (
        f"{steps_dir}/{uuid.uuid4().hex}"
        if steps_dir
        else new_scratch_path(spark, "step")
    )


def _write_step(frame: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    writer = _coalesce_small_output(frame).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(frame.schema).parquet(path)


def _coalesce_small_output(frame: DataFrame) -> DataFrame:
    """Repartition a small output to avoid writing one tiny file per shuffle partition.

    AQE handles this unless partition coalescing is disabled. In that case the computation keeps its
    full parallelism, and only the result is repartitioned, to a file count based on the input size.
    """
    spark = frame.sparkSession
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        return frame
    plan_leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    n_files = n_bytes // TARGET_FILE_BYTES + 1
    should_repartition = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 2 * n_files
    )
    return frame.repartition(n_files) if should_repartition else frame


def materialize_with_metrics(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the values of the given aggregates."""
    frame = materialize(frame)
    return frame, collect_aggregates(frame, **aggregates)


def collect_aggregates(frame: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Evaluate SQL aggregates over a whole DataFrame and return their values by name."""
    columns = (f"{sql} AS `{name}`" for name, sql in aggregates.items())
    return frame.selectExpr(*columns).collect()[0].asDict()


def disable_broadcast_if_large(
    frame: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Hint a sort-merge join if ``n_rows`` (default: the DataFrame's count) is too large to broadcast.

    Spark estimates from file size, but a few megabytes of compressed ids can expand into a hash
    table of over 100 MB. A row count bounds the size of that table.
    """
    n_rows = frame.count() if n_rows is None else n_rows
    return frame.hint("merge") if n_rows > BROADCAST_ROWS else frame


def run_concurrently(spark: SparkSession, *calls: tuple) -> list:
    """Run independent ``(func, *args)`` calls concurrently, so their jobs share the cluster."""
    if len(calls) < 2:
        return [func(*args) for func, *args in calls]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )
            for func, *args in calls
        ]
        return [future.result() for future in futures]

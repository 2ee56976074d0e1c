"""Sharding that preserves the source distribution, using proportional stratified interleaving.

Each source's rows are randomly ordered and spaced evenly by rank over the interval from 0 to 1.
Any subinterval then contains every source in proportion, so the rows are sorted by position and
split into equal ranges. Both sorts are range-partitioned sorts of small keys, so a large source
spans many tasks. The full rows are shuffled only once, to join them to their shard assignments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from guildbook.distributed.ordered import number_rows
from guildbook.distributed.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    get_max_task_rows,
)
from guildbook.functions.expressions import named_columns
from guildbook.llm.frames import fingerprint, pack_row, uniform, unpack_row


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a ``shard`` and a contiguous ``slot`` within that shard to every row, both zero-based.

    Shard row counts differ by at most one. Every shard, and every contiguous range of its slots,
    contains each ``source`` in roughly its overall proportion. The result depends on the rows and
    the seed, not on input order or partitioning.

    A null source is treated as a separate source. Other nulls and text length do not matter.
    Duplicate rows are all kept and assigned independently. With fewer rows than shards, some
    shards are empty. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    rows = pack_row(docs, content=_content_hash(docs), source="string(source)")
    assignments = _assign_shard_slots(
        rows.groupBy("source", "content").count(), n_shards, seed
    )
    return unpack_row(_attach_rows(assignments, rows), shard="shard", slot="slot")


def sort_by_shard(sharded: DataFrame, rows_per_chunk: int = 1_000) -> DataFrame:
    """Repartition rows for reading into sorted chunks of ``rows_per_chunk`` consecutive slots."""
    chunks = sharded.repartition("shard", F.expr(f"slot DIV {int(rows_per_chunk)}"))
    return chunks.sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet folder partitioned by shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _content_hash(docs: DataFrame) -> str:
    """Build a fingerprint expression that is equal only for identical rows.

    Spark's hashes skip nulls and reject maps, so add null flags and encode nested types as JSON.
    """
    hash_inputs = []
    for field in docs.schema:
        column = "`" + field.name.replace("`", "``") + "`"
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [
            f"{column} IS NULL",
            f"to_json({column})" if is_nested else column,
        ]
    return fingerprint(*hash_inputs)


def _attach_rows(assignments: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each shard assignment to its ``row`` on the content hash."""
    # Struct fields become nullable when read back from Parquet. Joining on the struct would cast
    # the other side's key and reshuffle the rows; joining on its fields preserves partitioning.
    join_keys = rows.schema["content"].dataType.names
    max_task_rows = get_max_task_rows(rows.sparkSession)
    grouped = rows.select("content.*", "row").groupBy(join_keys)
    distinct = grouped.agg(*named_columns(row="any_value(row)", count="count(*)"))
    assignments = assignments.select("content.*", "copy", "shard", "slot")
    joined = assignments.filter(f"copy <= {max_task_rows}").join(distinct, join_keys)
    overflow = assignments.filter(f"copy > {max_task_rows}")
    if overflow.isEmpty():
        return joined
    # Joining to a materialized table lets Spark split skewed keys (heavily duplicated rows)
    # across many tasks.
    return joined.union(
        overflow.join(
            materialize(distinct.filter(f"count > {max_task_rows}")), join_keys
        )
    )


def _explode_copies(contents: DataFrame) -> DataFrame:
    """Explode each content hash into a row per ``copy`` (1 to ``count``), in task-sized chunks."""
    max_task_rows = get_max_task_rows(contents.sparkSession)
    chunks = contents.selectExpr(
        "*", f"explode(sequence(1, count, {max_task_rows})) AS start"
    )
    copy_expr = (
        f"explode(sequence(start, least(start + {max_task_rows - 1}, count))) AS copy"
    )
    return chunks.repartition("content", "start").selectExpr(
        "source", "content", copy_expr
    )


@keeps_only_result
def _assign_shard_slots(contents: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each ``copy`` of each ``content`` hash."""
    copies = _explode_copies(contents).selectExpr(
        "*", f"xxhash64({seed}, content, copy) AS draw"
    )
    ranked = number_rows(copies, "0", ["source", "draw", "content", "copy"])
    ranked = ranked.selectExpr(
        "struct(source) AS source", "content", "copy", "number AS rank"
    )
    source_stats, metrics = materialize_with_metrics(
        ranked.groupBy("source").agg(
            *named_columns(first="min(rank)", size="count(*)")
        ),
        total="sum(size)",
    )
    # Give each source its own random offset, or small sources would all cluster at the midpoint.
    fraction = f"(rank - first + {uniform(seed, 'source')}) / size"
    positions = ranked.join(source_stats, "source").selectExpr(
        "content", "copy", "rank", f"{fraction} AS fraction"
    )
    total_rows = metrics["total"] or 1
    return (
        number_rows(positions, "0", ["fraction", "rank"])
        .selectExpr(
            "content",
            "copy",
            "number",
            f"number * {n_shards} DIV {total_rows} AS shard",
        )
        .selectExpr(
            "content",
            "copy",
            "int(shard) AS shard",
            f"number - (shard * {total_rows} + {n_shards - 1}) DIV {n_shards} AS slot",
        )
    )

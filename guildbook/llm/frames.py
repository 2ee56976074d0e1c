"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.distributed.components import find_connected_components
from guildbook.distributed.workspace import keeps_only_result, materialize
from guildbook.functions.expressions import named_columns
from guildbook.llm.arrays import list_array_to_matrix, matrix_to_list_array, run_starts

# Tasks process this much text at a time, so that their arrays stay small and fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BLOCK_SLOTS = 2_048

Columns = Mapping[str, np.ndarray | pa.Array]


def pack_row(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``expressions``."""
    return df.select(F.struct("*").alias("row"), *named_columns(**expressions))


def unpack_row(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Flatten the ``row`` struct into columns. An expression replaces any field of the same name."""
    extra_columns = dict(zip(expressions, named_columns(**expressions)))
    fields = df.schema["row"].dataType.names
    columns = [
        extra_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in fields
    ]
    return df.select(*columns, *extra_columns.values())


def uniform(*values: str | int) -> str:
    """Return SQL that hashes the values to a deterministic pseudorandom number in (0, 1)."""
    hash_expr = f"shiftrightunsigned(xxhash64({', '.join(map(str, values))}), 12)"
    return f"(({hash_expr} + 0.5D) / {2**52})"


def fingerprint(*values: str) -> str:
    """Return SQL for a 128-bit hash. Collisions are negligible even across trillions of values."""
    args_sql = ", ".join(values)
    return f"struct(xxhash64(1, {args_sql}) AS high, xxhash64(2, {args_sql}) AS low)"


def bottom_k_sample(df: DataFrame, n_rows: float, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``draw``, given ``n_rows`` uniform draws.

    Rows very unlikely to qualify are filtered first, or every partition would send ``limit`` rows.
    """
    cutoff = (limit + 8 * math.sqrt(limit) + 8) / max(n_rows, 1)
    return df.filter(F.col("draw") <= cutoff).orderBy("draw", *df.columns).limit(limit)


def scan_texts(
    docs: DataFrame,
    scan_fn: Callable[[pa.Array], Columns],
    schema: str,
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``scan_fn`` to the full texts and return its columns alongside the packed ``row``.

    The text is returned from the Python worker, inside ``row``, only if ``keep_text`` is set.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field("text") if keep_text else batch["text"]
            for row_slice in text_slices(texts):
                yield pa.record_batch(
                    {"row": batch["row"][row_slice], **scan_fn(texts[row_slice])}
                )

    packed_df = pack_row(docs)
    if not keep_text:
        packed_df = packed_df.select(
            F.col("row").dropFields("text").alias("row"), "row.text"
        )
    output_schema = packed_df.select(
        "row", F.inline(F.lit(None).cast(f"array<struct<{schema}>>"))
    ).schema
    return packed_df.mapInArrow(scan_partition, output_schema)


def count_slots(
    docs: DataFrame, slot_fn: Callable[[pa.RecordBatch], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count how often ``slot_fn`` returns each of the ``n_slots`` indices, across all rows.

    Each task computes partial counts. These are shuffled in dense blocks and summed by a streaming
    aggregation, so only the totals are collected to the driver.
    """
    n_blocks = math.ceil(n_slots / _BLOCK_SLOTS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_blocks, _BLOCK_SLOTS), np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                np.add.at(counts.ravel(), slot_fn(batch[row_slice]), 1)
        nonzero_blocks = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "block": nonzero_blocks,
                "counts": matrix_to_list_array(counts[nonzero_blocks]),
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, _BLOCK_SLOTS), np.int64)
        for batch in batches:
            total += (
                batch["counts"]
                .flatten()
                .to_numpy()
                .reshape(-1, _BLOCK_SLOTS)
                .sum(axis=0)
            )
        yield pa.record_batch(
            {"block": batch["block"][:1], "counts": matrix_to_list_array(total)}
        )

    schema = "block bigint, counts array<bigint>"
    totals = (
        docs.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    counts = np.zeros((n_blocks, _BLOCK_SLOTS), np.int64)
    if len(totals):
        counts[totals["block"].to_numpy()] = list_array_to_matrix(totals["counts"])
    return counts.ravel()[:n_slots]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices with about ``SLICE_BYTES`` of text each. A text is never split."""
    sizes = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy()
    # Account for per-row overhead, so that a slice of very short texts does not hold too many rows.
    starts = np.flatnonzero(run_starts(np.cumsum(sizes + 64) // SLICE_BYTES))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


@keeps_only_result
def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the edges (a, b) to ``component_id``, the smallest id in its component."""
    components_df = materialize(find_connected_components(links))
    min_ids_df = materialize(
        components_df.groupBy("leader").agg(*named_columns(component_id="min(node)"))
    )
    return components_df.join(min_ids_df, "leader").selectExpr(
        "node AS id", "component_id"
    )

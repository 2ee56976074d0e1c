"""Skew-resistant row numbers, running totals and top-k: no task has to hold an entire group."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import named_columns, is_in, with_columns

MAX_SLICES = 4096
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
SMALLEST_GROUP_TO_SPLIT = 10_000
# monotonically_increasing_id() uses this many low bits for the row index; the partition ID is above.
_POSITION_BITS = 33

_PREFIX_MERGE_EXPRS = {
    "sum": "coalesce({inside}, 0) + coalesce({carried}, 0)",
    "max": "greatest({inside}, {carried})",
}


def top_k(
    frame: DataFrame, by: Sequence[str], order: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1.

    For k up to 1000, Spark applies the limit both before and after the shuffle, so a skewed group
    shuffles only k rows from each input partition.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order}) AS {rank}"
    )
    return frame.selectExpr("*", rank_expr).filter(f"{rank} <= {int(k)}")


def number_rows(frame: DataFrame, series: str, order: Sequence[str]) -> DataFrame:
    """Add ``number``, a zero-based row number per series, ordered by the unique key ``order``.

    ``series`` is a low-cardinality integer expression; rows where it is null are not numbered.
    Range partitions are sorted in parallel and materialized; only their sizes and first IDs are
    collected to the driver.
    """
    partitioned_df = with_columns(frame, _series=series).repartitionByRange(*order)
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions("_series", *order).selectExpr(
            "*", "monotonically_increasing_id() AS _place"
        )
    )
    partition_expr = f"int(shiftright(_place, {_POSITION_BITS}))"
    grouped = indexed_df.filter("_series IS NOT NULL").groupBy(
        "_series", *named_columns(partition=partition_expr)
    )
    partition_stats = grouped.agg(
        *named_columns(first="min(_place)", size="count(*)")
    ).collect()
    offsets, row_counts = defaultdict(list), Counter()
    for key, partition_id, first_id, size in sorted(partition_stats):
        offsets[key] += [None] * (partition_id - len(offsets[key])) + [
            row_counts[key] - first_id
        ]
        row_counts[key] += size
    offset_exprs = (
        f"if(_series = {key}, get({_array_literal(values, 'bigint')}, {partition_expr}), NULL)"
        for key, values in offsets.items()
    )
    row_number_expr = f"_place + coalesce({', '.join([*offset_exprs, 'NULL'])})"
    return indexed_df.selectExpr(*frame.columns, f"{row_number_expr} AS number")


@dataclass(frozen=True)
class SkewPartitioner:
    """Range partitioner that splits skewed groups into contiguous slices of similar size.

    A window function processes each group in a single task. Here a skewed group gets one task per
    slice, and each slice is then combined with the totals of the preceding slices. The boundaries
    (``cuts``) are sampled and affect only load balancing, so a partitioner is valid for any
    DataFrame with the same columns.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]

    @classmethod
    def of(
        cls, frame: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> SkewPartitioner:
        """Build a partitioner, detecting skewed groups from a bounded sample in one pass.

        ``by`` names non-null columns and may be empty. ``order`` holds non-null integer
        expressions that together uniquely identify a row within its group.
        """
        n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
        sort_key = [_group_hash(by), *order]
        sample_exprs = ", ".join(f"min_by(bigint({expr}), _draw)" for expr in sort_key)
        sample = (
            frame.selectExpr("*", f"xxhash64({', '.join(sort_key)}) AS _draw")
            .groupBy(F.expr(f"pmod(_draw, {n_slices * SAMPLES_PER_SLICE})"))
            .agg(*named_columns(position=f"array({sample_exprs})", n_rows="count(*)"))
            .collect()
        )
        group_sizes = Counter()
        for row in sample:
            group_sizes[row.position[0]] += row.n_rows
        skew_threshold = (
            max(group_sizes.total() / n_slices, SMALLEST_GROUP_TO_SPLIT) if by else 0
        )
        skewed_samples = sorted(
            tuple(row.position)
            for row in sample
            if group_sizes[row.position[0]] > skew_threshold
        )
        # Use each skewed group's first sample as a boundary too, so every such group has one.
        first_samples = {position[0]: position for position in reversed(skewed_samples)}
        boundaries = {*skewed_samples[::SAMPLES_PER_SLICE], *first_samples.values()}
        return cls(tuple(by), tuple(order), tuple(sorted(boundaries)))

    def running(
        self, frame: DataFrame, *, include_current: bool = True, **aggs: tuple[str, str]
    ) -> DataFrame:
        """Add running aggregates, each specified as ``name=("sum" or "max", expression)``.

        Over an empty window, a sum is 0 and a maximum is null.
        """
        use_slices = bool(self.cuts) or not self.by
        partition_keys = [*self.by, "_slice"] if use_slices else list(self.by)
        input_df = (
            with_columns(frame, _slice=self.slice_number()) if use_slices else frame
        )
        window = _window_clause(partition_keys, self.order, include_current)
        result_df = input_df.selectExpr(
            "*",
            *(
                f"{func}({expr}) {window} AS {name}"
                for name, (func, expr) in aggs.items()
            ),
        )
        if use_slices:
            # Safe to broadcast: at most two rows per boundary, regardless of input size.
            result_df = result_df.join(
                F.broadcast(self._carried(input_df, aggs)), partition_keys, "left"
            )
        return result_df.selectExpr(
            *frame.columns,
            *(
                _PREFIX_MERGE_EXPRS[func].format(
                    inside=name, carried=f"_{name}" if use_slices else "NULL"
                )
                + f" AS {name}"
                for name, (func, _) in aggs.items()
            ),
        )

    def slice_number(self) -> str:
        """Return SQL that finds a row's slice by binary search, or -1 for non-skewed groups."""
        group_hash = _group_hash(self.by)
        sort_key = f"array({group_hash}, {', '.join(f'bigint({expr})' for expr in self.order)})"
        boundaries = _array_literal(self.cuts, "array<bigint>")
        steps = ", ".join(
            str(1 << bit) for bit in range(len(self.cuts).bit_length(), -1, -1)
        )
        search_expr = f"""aggregate(array({steps}), 0, (passed, step) ->
            if(get({boundaries}, passed + step - 1) <= {sort_key}, passed + step, passed))"""
        if not self.by:
            return search_expr
        return f"if({is_in(group_hash, sorted({boundary[0] for boundary in self.cuts}))}, {search_expr}, -1)"

    def _carried(self, df: DataFrame, aggs: dict[str, tuple[str, str]]) -> DataFrame:
        """For each slice of a skewed group, aggregate the group's preceding slices."""
        preceding_window = _window_clause(
            ["_hot", *self.by], ["_slice"], include_current=False
        )
        return (
            df.selectExpr("*", "_slice >= 0 AS _hot")
            .filter("_hot")
            .groupBy("_hot", *self.by, "_slice")
            .agg(
                *named_columns(
                    **{name: f"{func}({expr})" for name, (func, expr) in aggs.items()}
                )
            )
            .selectExpr(
                *self.by,
                "_slice",
                *(
                    f"{func}({name}) {preceding_window} AS _{name}"
                    for name, (func, _) in aggs.items()
                ),
            )
        )


def running(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], **aggs
) -> DataFrame:
    """Add skew-aware running aggregates.

    ``frame`` is scanned up to three times, so it should be cheap to recompute.
    """
    return SkewPartitioner.of(frame, by, order).running(frame, **aggs)


def _array_literal(values: Sequence, element_type: str) -> str:
    """Return SQL for a constant integer array, using JSON so even a long one is one plan node."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"


def _group_hash(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(by)})" if by else "0L"


def _window_clause(
    by: Sequence[str], order: Sequence[str], include_current: bool
) -> str:
    frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
    return (
        f"OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)}"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )

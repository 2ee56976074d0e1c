"""Exact search for near-duplicate embeddings using dual-tree traversal of cover trees.

1. Deduplicate identical vectors, keeping a count of each.
2. Partition the vectors into *cells* around well-separated centres. Split each cell into blocks of
   bounded size, and build one cover tree per block.
3. Prune cell pairs by their covering radii. Each remaining tree pair is traversed in one task,
   which returns a neighbour count and one edge per vector rather than all matching pairs.

Pruning works best on clustered vectors. For vectors spread uniformly over many dimensions, distance
bounds cannot prune anything, and the cost is quadratic in the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.distributed.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import named_columns, with_columns
from guildbook.llm.arrays import list_array_to_matrix, union_components
from guildbook.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    covering_radii,
    cosine_to_euclidean,
    find_similar_runs,
    l2_normalize,
)
from guildbook.llm.frames import (
    fingerprint,
    bottom_k_sample,
    smallest_reachable,
    uniform,
)

MAX_CELLS = 1_024
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> abs(x) < double('inf'))"""


@keeps_only_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    block_rows: int = 4_096,
    sample_rows: int = 4_096,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``. For each input row, the result has ``vec_id``,
    ``n_links`` to other rows, ``component_id`` (the smallest id in its connected component), and
    ``kept`` (whether the row has that id). Cell centres are selected from at most ``sample_rows``
    vectors, and a tree holds up to about ``block_rows``. Both affect only performance.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links. A
    row with a null id also has no links; it gets a null component and is kept. Vectors of different
    dimensions never link. Duplicate rows link to each other. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must be a cosine, not {threshold}")
    key_expr = f"if({_IS_VALID_VECTOR}, {fingerprint('embedding')}, NULL)"
    keyed_df = vectors.select(
        "embedding", *named_columns(id="bigint(vec_id)", key=key_expr)
    )
    valid_df = keyed_df.filter("key IS NOT NULL")
    grouped = valid_df.groupBy("key", "embedding")
    distinct_df, metrics = materialize_with_metrics(
        grouped.agg(*named_columns(id="min(id)", copies="count(*)")), n="count(*)"
    )
    # Cell sizes are skewed, so target only three quarters of a block per cell.
    n_cells = min(math.ceil(metrics["n"] / (0.75 * block_rows)), MAX_CELLS)
    centres = _select_farthest_first_centres(
        distinct_df, metrics["n"], n_cells, sample_rows
    )
    assigned_df = materialize(_assign_cells(distinct_df, centres))
    trees_df = materialize(_build_cover_trees(assigned_df, threshold, block_rows))
    matches_df = materialize(
        _traverse_tree_pairs(
            trees_df,
            _find_candidate_cell_pairs(assigned_df, centres, threshold),
            threshold,
        )
    )

    edges_df = matches_df.filter("id <> leader").selectExpr("leader AS a", "id AS b")
    link_counts_df = matches_df.groupBy("key", "id").agg(
        *named_columns(n_links="sum(n_near) - 1")
    )
    components_df = link_counts_df.join(
        smallest_reachable(edges_df), "id", "left"
    ).selectExpr("key", "n_links", "coalesce(component_id, id) AS component_id")
    invalid_df = keyed_df.filter("key IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return (
        valid_df.join(materialize(components_df), "key")
        .select(*invalid_df.columns)
        .union(invalid_df)
        .selectExpr(
            "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
        )
    )


def _points(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """L2-normalize, then pad or truncate to ``n_dims``. Resizing never increases a distance."""
    lengths = embeddings.value_lengths().to_numpy()
    points = np.zeros((len(embeddings), n_dims))
    for length in np.unique(lengths):
        row_idx = np.flatnonzero(lengths == length)
        vectors = embeddings.take(row_idx).flatten().to_numpy().reshape(-1, length)
        points[row_idx, :length] = l2_normalize(vectors)[:, :n_dims]
    return points


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )


def _select_farthest_first_centres(
    vectors: DataFrame, n_rows: int, n_cells: int, sample_rows: int
) -> np.ndarray:
    """Select centres from a sample by repeatedly taking the vector farthest from those selected."""
    draws_df = vectors.select("embedding", *named_columns(draw=uniform("key")))
    sample = (
        bottom_k_sample(draws_df, n_rows, sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.zeros((1, 1))
    points = _points(sample, int(np.median(sample.value_lengths())))
    centre_idx = []
    min_sq_distances = np.full(len(points), np.inf)
    for _ in range(min(n_cells, len(points))):
        centre_idx.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(points, points[centre_idx[-1:]])[:, 0]
        )
    return points[centre_idx]


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's nearest centre as ``cell`` and its distance to that centre as ``offset``."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(max_chunksize=1_024):
                sq_distances = _squared_distances(
                    _points(batch["embedding"], centres.shape[1]), centres
                )
                batch = batch.append_column(
                    "cell", pa.array(sq_distances.argmin(axis=1))
                )
                yield batch.append_column(
                    "offset", pa.array(np.sqrt(sq_distances.min(axis=1)))
                )

    return vectors.mapInArrow(
        assign_partition, with_columns(vectors, cell="0L", offset="0D").schema
    )


def _build_cover_trees(
    assigned_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Add each vector's ``tree``, depth-first position (``place``) and first ``level``."""
    radii = covering_radii(threshold)
    block_counts_df = assigned_df.groupBy("cell").agg(
        *named_columns(n_blocks=f"ceil(count(*) / {block_rows})")
    )
    blocks_df = assigned_df.join(materialize(block_counts_df), "cell").selectExpr(
        "* EXCEPT (offset, n_blocks)",
        "size(embedding) AS length",
        f"pmod(xxhash64(key), n_blocks) * {MAX_CELLS} + cell AS tree",
    )

    def build_block_tree(block: pa.Table) -> pa.Table:
        order, levels = build_tree(list_array_to_matrix(block["embedding"]), radii)
        block = block.take(order).append_column(
            "place", pa.array(range(len(order)), pa.int32())
        )
        return block.append_column("level", pa.array(levels))

    schema = with_columns(blocks_df, place="int(NULL)", level="int(NULL)").schema
    return blocks_df.groupBy("length", "tree").applyInArrow(build_block_tree, schema)


def _find_candidate_cell_pairs(
    assigned_df: DataFrame, centres: np.ndarray, threshold: float
) -> DataFrame:
    """Return the (cell, other_cell) pairs that cannot be pruned by their covering radii."""
    radii = np.zeros(len(centres))
    for cell, radius in assigned_df.groupBy("cell").agg(F.max("offset")).collect():
        radii[cell] = radius
    lower_bounds = (
        np.sqrt(_squared_distances(centres, centres)) - radii[:, None] - radii
    )
    cells, other_cells = np.nonzero(
        lower_bounds <= cosine_to_euclidean(threshold) + TOLERANCE
    )
    return assigned_df.sparkSession.createDataFrame(
        pa.table({"cell": cells, "other_cell": other_cells})
    )


def _traverse_tree_pairs(
    trees_df: DataFrame, cell_pairs_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each matched vector's neighbour count ``n_near`` and root ``leader`` per tree pair.

    Each tree is also paired with itself, where every vector counts its own row as a neighbour.
    """
    depth = len(covering_radii(threshold))
    roots_df = materialize(
        trees_df.filter("level = 0").select("length", "cell", "tree")
    )
    tree_pairs_df = materialize(
        roots_df.join(cell_pairs_df, "cell")
        .join(roots_df.toDF("length", "other_cell", "other"), ["length", "other_cell"])
        .selectExpr(
            "length",
            "tree",
            "least(tree, other) AS low",
            "greatest(tree, other) AS high",
        )
    )

    def traverse_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("tree", "ascending"), ("place", "ascending")])
        vectors = list_array_to_matrix(rows["embedding"])
        levels = rows["level"].to_numpy()
        right_offset = np.flatnonzero(levels == 0)[-1]
        right = CoverTree(vectors[right_offset:], levels[right_offset:], depth)
        left = (
            CoverTree(vectors[:right_offset], levels[:right_offset], depth)
            if right_offset
            else right
        )
        accumulator = _NeighbourAccumulator(rows["copies"].to_numpy())
        for left_runs, (starts, ends) in find_similar_runs(left, right, threshold):
            right_runs = starts + right_offset, ends + right_offset
            accumulator.link(left_runs, right_runs)
            if right_offset:
                accumulator.link(right_runs, left_runs)
        n_neighbours, root_idx = accumulator.result()
        root_ids = rows["id"].take(root_idx)
        result = pa.table(
            {
                "key": rows["key"],
                "id": rows["id"],
                "leader": root_ids,
                "n_near": n_neighbours,
            }
        )
        return result.filter(n_neighbours > 0)

    schema = trees_df.selectExpr("key", "id", "id AS leader", "copies AS n_near").schema
    paired_df = trees_df.drop("cell").join(tree_pairs_df, ["length", "tree"])
    return paired_df.groupBy("length", "low", "high").applyInArrow(
        traverse_pair, schema
    )


class _NeighbourAccumulator:
    """Tracks neighbour counts and connected components over runs, without enumerating pairs."""

    def __init__(self, copies: np.ndarray):
        self.rows_before = np.append(0, np.cumsum(copies))
        self.count_steps = np.zeros(len(copies) + 1, np.int64)
        self.run_ends = np.zeros(len(copies), np.int64)
        self.leaders = np.arange(len(copies))

    def link(
        self, source_runs: tuple[np.ndarray, ...], target_runs: tuple[np.ndarray, ...]
    ) -> None:
        """Link each vector in a source run to every vector in the corresponding target run."""
        (starts, ends), (target_starts, target_ends) = source_runs, target_runs
        n_rows = self.rows_before[target_ends] - self.rows_before[target_starts]
        np.add.at(self.count_steps, starts, n_rows)
        np.subtract.at(self.count_steps, ends, n_rows)
        np.maximum.at(self.run_ends, starts, ends)
        union_components(self.leaders, starts, target_starts)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's count of neighbouring rows and the first index in its component."""
        indices = np.arange(1, len(self.leaders))
        continuation_idx = indices[np.maximum.accumulate(self.run_ends)[:-1] > indices]
        union_components(self.leaders, continuation_idx - 1, continuation_idx)
        return np.cumsum(self.count_steps[:-1]), self.leaders

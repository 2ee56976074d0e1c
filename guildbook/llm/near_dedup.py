"""Near-duplicate detection with b-bit MinHash, without enumerating all pairs in an LSH bucket.

1. Texts with identical shingle sets are deduplicated first, so exact copies add no further cost.
2. Texts that share a band are candidates. Buckets with the same minimum id are merged into a
   *pool*, so a group of duplicates is compared once rather than once per band.
3. Each task processes one *tile*: a small pool, or blocks of a large one. It estimates similarities
   from the packed sketches and verifies candidate pairs on their full shingle sets. Pairs that are
   already connected are skipped, so a tile emits fewer edges than it has members.
4. A large pool is first randomly partitioned into blocks twice, which connects a group of near
   duplicates in linear time. A member is then compared with all other blocks only if it is outside
   the pool's largest component and has few enough exclusive shingles to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from guildbook.distributed.ordered import top_k
from guildbook.distributed.workspace import keeps_only_result, materialize
from guildbook.functions.expressions import named_columns, with_columns
from guildbook.llm.arrays import list_array_to_matrix
from guildbook.llm.frames import (
    pack_row,
    scan_texts,
    smallest_reachable,
    text_slices,
    unpack_row,
)
from guildbook.llm.minhash import SIGNATURE_SCHEMA, MinHasher

BLOCK_SHINGLES = 500_000


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    bits: int = 2,
    miss_rate: float = 1e-6,
    block_rows: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row. Text is tokenized
    on ASCII whitespace, with A-Z lowercased. Two texts are connected if the Jaccard similarity of
    their shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the
    component, and that document is marked ``kept``. ``bits`` and ``miss_rate`` are passed to
    ``MinHasher``; ``block_rows`` only controls the tile size.

    Null or blank texts never match, and long texts are not truncated. Rows with a null id never
    match either; they have a null component and are kept. Duplicate rows get the same result. Each
    id should identify one text; if different texts share an id, their components may be merged.
    Other columns are ignored.
    """
    hasher = MinHasher(shingle_words, threshold, bits, miss_rate, seed)
    docs = docs.selectExpr("bigint(doc_id) AS id", "string(text) AS text")
    signatures = materialize(
        scan_texts(docs, hasher.sign, SIGNATURE_SCHEMA)
        .select("row.id", "*")
        .drop("row")
    )
    signature_aggs = {
        name: f"any_value({name})" for name in ("n_shingles", "bands", "sketch")
    }
    distinct_sets = materialize(
        signatures.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("shingle_set")
        .agg(*named_columns(id="min(id)", **signature_aggs))
    )
    components = distinct_sets.join(
        _find_duplicate_components(docs, distinct_sets, hasher, block_rows),
        "id",
        "left",
    ).selectExpr("shingle_set", "coalesce(component_id, id) AS component_id")
    return (
        signatures.join(components, "shingle_set", "left")
        .selectExpr(
            "id AS doc_id",
            "n_shingles",
            "if(id IS NULL, NULL, coalesce(component_id, id)) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, with all their columns.

    If rows share an id, only the one whose text sorts first is kept. All null-id rows are kept.
    """
    retained_ids = (
        near_duplicate_groups(docs, **options).filter("kept").selectExpr("doc_id AS id")
    )
    retained_rows = pack_row(docs, id="bigint(doc_id)").join(
        retained_ids, "id", "left_semi"
    )
    deduped = top_k(retained_rows, ["id"], "row.text NULLS LAST", 1)
    return unpack_row(deduped).union(docs.filter("doc_id IS NULL"))


def _find_duplicate_components(
    docs: DataFrame, distinct_sets: DataFrame, hasher: MinHasher, block_rows: int
) -> DataFrame:
    """Return ``id`` and ``component_id`` for each distinct shingle set with a near duplicate."""
    members = materialize(_build_candidate_pools(distinct_sets))
    candidates = distinct_sets.select("id", "sketch").join(members, "id", "left_semi")
    texts = materialize(docs.join(candidates, "id").distinct())
    block_counts = members.groupBy("pool").agg(
        *named_columns(n_blocks=_block_count_expr("true", block_rows))
    )
    large_pools = materialize(block_counts.filter("n_blocks > 1"))

    edges = _link(_build_initial_tiles(members, large_pools), texts, hasher)
    components = smallest_reachable(edges)
    if large_pools.isEmpty():
        return components
    unresolved = _find_unresolved_members(
        members.join(large_pools, "pool", "left_semi"), components, texts, hasher
    )
    new_edges = _link(_build_cross_tiles(unresolved, block_rows), texts, hasher)
    return (
        components
        if new_edges.isEmpty()
        else smallest_reachable(edges.union(new_edges))
    )


def _build_candidate_pools(distinct_sets: DataFrame) -> DataFrame:
    """Assign shingle sets to pools so that any two sets sharing a band also share a pool."""
    entries = distinct_sets.selectExpr("explode(bands) AS bucket", "id", "n_shingles")
    buckets = entries.groupBy("bucket").agg(
        *named_columns(pool="min(id)", size="count(*)")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    return entries.join(shared_buckets, "bucket").drop("bucket").distinct()


def _block_count_expr(condition: str, block_rows: int) -> str:
    """Return a SQL aggregate counting the blocks needed for members that match ``condition``."""
    return f"""bigint(ceil(greatest(
        count_if({condition}) / {block_rows},
        sum(if({condition}, n_shingles, 0)) / {BLOCK_SHINGLES})))"""


def _build_initial_tiles(members: DataFrame, large_pools: DataFrame) -> DataFrame:
    """Build one tile per small pool, and one per block of a large pool's two hash partitionings."""
    blocks_expr = """if(n_blocks IS NULL, array(0L), array(
        pmod(xxhash64(1, pool, id), n_blocks), n_blocks + pmod(xxhash64(2, pool, id), n_blocks)))"""
    return (
        members.join(large_pools, "pool", "left")
        .selectExpr(
            "pool", "id", "id AS component_id", f"explode({blocks_expr}) AS block"
        )
        .selectExpr("*", "block AS low", "block AS high")
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return members that may have more matches, flagging those ``outside`` the largest component.

    A shingle exclusive to one member cannot be in any intersection. This prunes the many texts
    that are in a pool only because they share a passage.
    """
    exclusive_counts = _count_exclusive_shingles(
        texts.join(members, "id", "left_semi"), hasher
    )
    threshold = hasher.threshold
    candidates = materialize(
        members.join(exclusive_counts, "id", "left")
        .filter(
            f"(n_shingles - coalesce(n_own, 0)) * {threshold.denominator}"
            f" >= n_shingles * {threshold.numerator}"
        )
        .join(components, "id", "left")
        .selectExpr(
            "pool", "id", "n_shingles", "coalesce(component_id, id) AS component_id"
        )
    )
    component_sizes = candidates.groupBy("pool", "component_id").count()
    agg_exprs = named_columns(main="max_by(component_id, struct(count, component_id))")
    largest_components = materialize(component_sizes.groupBy("pool").agg(*agg_exprs))
    return materialize(
        with_columns(
            candidates.join(largest_components, "pool"), outside="component_id <> main"
        )
    )


def _count_exclusive_shingles(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``id`` and ``n_own``, the number of its shingles that occur in no other text."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                shingles, bounds = hasher.shingle_sets(batch["text"][chunk])
                ids = np.repeat(batch["id"][chunk].to_numpy(), np.diff(bounds))
                distinct, first_indices, counts = np.unique(
                    shingles, return_index=True, return_counts=True
                )
                columns = {
                    "shingle": distinct.view(np.int64),
                    "id": ids[first_indices],
                    "n": counts,
                }
                yield pa.record_batch(columns)

    return (
        texts.select("id", "text")
        .mapInArrow(count_shingles, "shingle bigint, id bigint, n bigint")
        .groupBy("shingle")
        .agg(*named_columns(id="min(id)", n="sum(n)"))
        .filter("n = 1")
        .groupBy("id")
        .agg(*named_columns(n_own="count(*)"))
    )


def _build_cross_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles pairing each block of ``outside`` members with every block in the same pool."""
    agg_exprs = named_columns(
        n_outer=_block_count_expr("outside", block_rows),
        n_inner=_block_count_expr("NOT outside", block_rows),
    )
    block_counts = materialize(
        members.groupBy("pool").agg(*agg_exprs).filter("n_outer > 0")
    )
    block_expr = "if(outside, pmod(xxhash64(id), n_outer), n_outer + pmod(xxhash64(id), n_inner))"
    other_blocks = "sequence(0L, n_outer + if(outside, n_inner, 0) - 1)"
    return (
        members.join(block_counts, "pool")
        .select(
            "pool",
            "id",
            "component_id",
            *named_columns(block=block_expr, other=f"explode({other_blocks})"),
        )
        .select(
            "*",
            *named_columns(low="least(block, other)", high="greatest(block, other)"),
        )
        .drop("other")
    )


def _link(tiles: DataFrame, texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return edges (a, b) between components found to be connected within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["component_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        estimates = hasher.estimates(list_array_to_matrix(tile["sketch"]))
        is_candidate = np.triu(estimates >= hasher.least_estimate) & (
            component_ids[:, None] != component_ids
        )
        if tile["low"][0] != tile["high"][0]:
            is_candidate &= blocks[:, None] != blocks
        merged_ids = component_ids.copy()
        if is_candidate.any():
            shingles, bounds = hasher.shingle_sets(tile["text"])
            shingle_sets = np.split(shingles, bounds[1:-1])
            for i in np.flatnonzero(is_candidate.any(axis=1)):
                candidates = np.flatnonzero(
                    is_candidate[i] & (merged_ids != merged_ids[i])
                )
                for j in candidates[np.argsort(-estimates[i, candidates])]:
                    if merged_ids[j] != merged_ids[i] and hasher.similar(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        low, high = sorted((merged_ids[i], merged_ids[j]))
                        merged_ids[merged_ids == high] = low
        is_relabeled = merged_ids != component_ids
        return pa.table(
            {"a": merged_ids[is_relabeled], "b": component_ids[is_relabeled]}
        )

    grouped = tiles.join(texts, "id").groupBy("pool", "low", "high")
    return materialize(grouped.applyInArrow(find_tile_edges, "a bigint, b bigint"))

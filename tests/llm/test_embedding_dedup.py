from collections import Counter

import numpy as np
import pytest

from guildbook.llm.cover_tree import (
    CoverTree,
    build_tree,
    covering_radii,
    find_similar_runs,
)
from guildbook.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.corpus import brute_force_components, table, with_clashing_columns


def make_clustered_vectors(n_rows, n_dims, seed):
    """Generate clusters with a wide range of variances, so many pairs lie near any threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(12, size=n_rows)
    noise = (
        rng.normal(size=(n_rows, n_dims))
        * np.geomspace(0.001, 1.5, 12)[cluster_ids, None]
    )
    return rng.normal(size=(12, n_dims))[cluster_ids] + noise


def cosine_similarities(a, b):
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def build_cover_tree(vectors, threshold):
    radii = covering_radii(threshold)
    order, levels = build_tree(vectors, radii)
    return CoverTree(vectors[order], levels, len(radii))


def embeddings(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>")


def test_levels_are_nested_and_bounded_by_halving_radii():
    tree = build_cover_tree(make_clustered_vectors(500, 6, 0), 0.9)
    radii = covering_radii(0.9)
    assert radii[0] >= 2 and np.allclose(np.diff(np.log2(radii)), -1)
    for parent, child, radius in zip(tree.levels, tree.levels[1:], radii):
        assert (
            set(parent.first) <= set(child.first)
            and parent.radius.max() <= radius + 1e-9
        )
    assert len(tree.levels[0].first) == 1 and len(tree.levels[-1].first) == 500


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.999])
@pytest.mark.parametrize("width", [2, 8, 64])
def test_traversal_returns_each_similar_pair_once(threshold, width):
    left, right = (
        build_cover_tree(half, threshold)
        for half in np.split(make_clustered_vectors(800, width, 1), 2)
    )
    pair_counts = np.zeros((400, 400), int)
    for left_ranges, right_ranges in find_similar_runs(left, right, threshold):
        for left_start, left_end, right_start, right_end in zip(
            *left_ranges, *right_ranges
        ):
            pair_counts[left_start:left_end, right_start:right_end] += 1
    assert np.array_equal(
        pair_counts, cosine_similarities(left.vectors, right.vectors) >= threshold
    )


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_groups_match_brute_force(spark, block_rows):
    vectors = make_clustered_vectors(400, 8, 2)
    vectors = np.vstack(
        [
            vectors,
            vectors[:30],
            vectors[[7] * 200] + make_clustered_vectors(200, 8, 3) / 100,
        ]
    )
    is_similar = cosine_similarities(vectors, vectors) >= 0.9
    components = brute_force_components(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result = near_duplicate_vectors(df, block_rows=block_rows, sample_rows=100)
    assert sorted(map(tuple, result.collect())) == [
        (n, is_similar[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0],
        [3, None, 0],
        [np.nan, 1, 0],
        [np.inf, 1, 0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    # The cosine similarity of vectors 20 and 21 is exactly 0.9.
    rows += [(20, [3, 1, 0]), (21, [3, 0, 1]), (22, [3, 1]), (None, [3, 1, 0])]
    rows += [(23, [0.0, 1e300, 0.0]), *[(24, [0.0, 1e-300, 0.0])] * 2]
    result = near_duplicate_vectors(
        with_clashing_columns(embeddings(spark, rows))
    ).collect()
    assert Counter(row[:3] for row in result) == Counter(
        [(n, 0, n) for n in (*range(12), 22, None)]
        + [(20, 1, 20), (21, 1, 20), (23, 2, 23), (24, 2, 23), (24, 2, 23)]
    )
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []

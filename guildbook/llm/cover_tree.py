"""Cover trees over unit vectors, and dual-tree traversal for similarity search.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", ICML 2006. For unit
vectors, a cosine similarity of at least t is equivalent to a Euclidean distance of at most
sqrt(2 - 2t), the *search radius*.

Levels are nested: a centre on one level is also a centre on all deeper levels, and the covering
radius halves at each level. With the vectors in depth-first order, every node is a contiguous
index range (a *run*) that starts with its centre. A tree is therefore stored as that order plus
one number per vector: the first level on which it is a centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from guildbook.llm.arrays import expand_ranges, run_starts

# Distance bounds this close to the search radius are inconclusive. Far exceeds their rounding error.
TOLERANCE = 1e-6
_NODE_BATCH_SIZE = 256

Runs = tuple[np.ndarray, np.ndarray]


def cosine_to_euclidean(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale to near unit length by a power of two, preserving cosines exactly."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def covering_radii(threshold: float) -> list[float]:
    """Return the radius of each non-leaf level, from the whole sphere to 1/8 of the search radius."""
    search_radius = max(cosine_to_euclidean(threshold), 1e-3)
    return [
        search_radius * 2.0**power
        for power in range(math.ceil(math.log2(2 / search_radius)), -4, -1)
    ]


def build_tree(
    vectors: np.ndarray, radii: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices in depth-first order and, in that order, each vector's first level."""
    points, order = l2_normalize(vectors), []
    levels = np.full(len(points), len(radii), np.int32)

    def add_node(members: np.ndarray, level: int) -> None:
        levels[members[0]] = min(levels[members[0]], level)
        if len(members) == 1 or level + 1 == len(radii):
            order.extend(members)
            return
        member_points = points[members]
        unassigned = np.ones(len(members), bool)
        min_cosine = 1 - radii[level + 1] ** 2 / 2
        for centre in range(len(members)):
            if unassigned[centre]:
                within_radius = (
                    member_points[centre:] @ member_points[centre] >= min_cosine
                )
                child = centre + np.flatnonzero(within_radius & unassigned[centre:])
                unassigned[child] = False
                add_node(members[child], level + 1)

    add_node(np.arange(len(points)), 0)
    return np.array(order), levels[order]


class _Level(NamedTuple):
    """The nodes of one level: each node's index range and maximum distance from its centre."""

    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray


class CoverTree:
    """A cover tree loaded from its stored form. ``depth`` is the number of covering radii."""

    def __init__(self, vectors: np.ndarray, first_levels: np.ndarray, depth: int):
        self.vectors = vectors
        self.points = l2_normalize(vectors)
        self.levels = []
        self.rough = self.points.astype(np.float32)
        self.rough_error = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        for level in range(depth + 1):
            starts = np.flatnonzero(first_levels <= level)
            covered = np.flatnonzero(first_levels > level)
            nodes = np.searchsorted(starts, covered) - 1
            offsets = self.points[covered] - self.points[starts[nodes]]
            radius = np.zeros(len(starts))
            np.maximum.at(radius, nodes, np.linalg.norm(offsets, axis=1))
            self.levels.append(
                _Level(starts, np.append(starts[1:], len(vectors)), radius)
            )

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        parent = self.levels[level]
        child = self.levels[level + 1]
        return expand_ranges(
            *np.searchsorted(child.first, [parent.first[nodes], parent.end[nodes]])
        )[1]


def find_similar_runs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Runs, Runs]]:
    """Yield exactly the pairs with cosine similarity >= ``threshold``, once each, as pairs of runs.

    A node pair is pruned if its lower distance bound exceeds the search radius, and emitted in full
    if its upper bound is within that radius. Otherwise the traversal descends into its children.
    """
    search_radius = cosine_to_euclidean(threshold)
    root = np.zeros(1, int)
    stack = [(0, root, root)]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        left_level = left.levels[level]
        right_level = right.levels[level]
        if len(left_nodes) > _NODE_BATCH_SIZE:
            # The prefilter below uses the largest right-side radius, so handle large nodes separately.
            is_large = (
                2 * right_level.radius[right_nodes]
                >= right_level.radius[right_nodes].max()
            )
            if is_large.all():
                stack += [
                    (level, half, right_nodes) for half in np.array_split(left_nodes, 2)
                ]
            else:
                stack += [
                    (level, left_nodes, right_nodes[is_large]),
                    (level, left_nodes, right_nodes[~is_large]),
                ]
            continue
        max_distance = (
            search_radius
            + left_level.radius[left_nodes]
            + right_level.radius[right_nodes].max()
            + TOLERANCE
        )
        min_cosine = 1 - max_distance**2 / 2
        # Single precision is enough to prune left nodes that are far from every right node.
        approx_cosines = (
            left.rough[left_level.first[left_nodes]]
            @ right.rough[right_level.first[right_nodes]].T
        )
        is_candidate = approx_cosines.max(axis=1) >= min_cosine - left.rough_error
        if not is_candidate.any():
            continue
        left_nodes = left_nodes[is_candidate]
        cosines = (
            left.points[left_level.first[left_nodes]]
            @ right.points[right_level.first[right_nodes]].T
        )
        pair_idx = np.flatnonzero(cosines >= min_cosine[is_candidate, None])
        a = left_nodes[pair_idx // len(right_nodes)]
        b = right_nodes[pair_idx % len(right_nodes)]
        distance = cosine_to_euclidean(cosines.take(pair_idx))
        margin = left_level.radius[a] + right_level.radius[b] + TOLERANCE
        is_match = distance + margin <= search_radius
        undecided = np.flatnonzero(~is_match & (distance - margin <= search_radius))
        if level + 1 == len(left.levels):
            exact_cosines = _rowwise_cosines(
                left.vectors[a[undecided]], right.vectors[b[undecided]]
            )
            is_match[undecided] = exact_cosines >= threshold
        else:
            for left_group, right_group in _group_pairs_by_node(
                a[undecided], b[undecided]
            ):
                children = left.children(level, left_group), right.children(
                    level, right_group
                )
                stack.append((level + 1, *children))
        if is_match.any():
            a, b = a[is_match], b[is_match]
            yield (left_level.first[a], left_level.end[a]), (
                right_level.first[b],
                right_level.end[b],
            )


def _group_pairs_by_node(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group pairs by their node on whichever side has fewer distinct nodes."""
    group_keys = min(a, b, key=lambda nodes: len(np.unique(nodes)))
    order = np.argsort(group_keys)
    for group in np.split(order, np.flatnonzero(run_starts(group_keys[order])))[1:]:
        yield np.unique(a[group]), np.unique(b[group])


def _rowwise_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity with minimal rounding, for pairs right at the threshold."""
    a, b = rescale_vectors(a), rescale_vectors(b)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))

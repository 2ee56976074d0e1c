"""Test graph jobs against brute-force results, including on graphs with hubs and long chains."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from guildbook.distributed import overlap, paths, workspace
from guildbook.graph.communities import friend_communities
from guildbook.graph.friendships import (
    approx_friend_reach,
    friend_components,
    friend_distance,
    friend_suggestions,
    friend_triangles,
)
from guildbook.graph.memberships import similar_servers
from guildbook.graph.transfers import (
    points_influence,
    trace_unverified_funds,
    transfer_components,
)
from guildbook.plain_sql import plain_sql
from tests.support.tables import (
    query_duckdb,
    to_multiset,
    column_by_key,
    edges,
    member,
    read_export,
    to_records,
    make_transfers,
    user,
)


def build_adjacency(nodes, pairs):
    neighbours = {node: set() for node in nodes}
    for a, b in pairs:
        if a != b and a in neighbours and b in neighbours:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def load_friend_graph(source):
    tables = read_export(source)
    pairs = to_multiset(tables["friends"], "user_1_id", "user_2_id")
    return build_adjacency([row["id"] for row in tables["users"]], pairs)


def compute_hop_distances(start, neighbours):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node].difference(hops):
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture
def hub_with_chains(export, limit_task_rows, monkeypatch):
    """Export a graph too large for one task, with chains of up to 57 edges to traverse in under 30 passes."""
    monkeypatch.setattr(paths, "count", lambda start: range(start, 30))
    limit_task_rows(100)
    monkeypatch.setattr(paths, "PASSES_BEFORE_BLOCKS", paths.PASSES_PER_PRUNING)
    chains = [[0, *range(100 * n, 100 * n + 45)] for n in range(1, 7)]
    chains += [[0, *range(800, 857)], list(range(900, 930)), [110, 50, 112]]
    pairs = [pair for chain in chains for pair in pairwise(chain)]
    return export(
        users=[user(n, verified=n > 0) for n in {999, *sum(chains, [])}],
        friends=edges(pairs),
        points_transactions=make_transfers((a, b, 1) for a, b in [(120, 999), *pairs]),
    )


@pytest.mark.parametrize("data", ["odd_export", "hub_with_chains"])
def test_friend_components(spark, request, data):
    source = request.getfixturevalue(data)
    friends = load_friend_graph(source)
    components = {node: compute_hop_distances(node, friends) for node in friends}
    expected = Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )
    assert to_multiset(friend_components(spark, source)) == expected


@pytest.mark.parametrize("data", ["odd_export", "hub_with_chains"])
def test_friend_distance(spark, request, data):
    source = request.getfixturevalue(data)
    friends = load_friend_graph(source)
    hops = compute_hop_distances(
        min(friends, key=lambda node: (-len(friends[node]), node)), friends
    )
    predecessors = {
        n: min((f for f in friends[n] if hops[f] < hops[n]), default=None) for n in hops
    }
    expected = Counter(
        (node, hops.get(node), predecessors.get(node)) for node in friends
    )
    assert to_multiset(friend_distance(spark, source)) == expected


def test_distance_does_not_broadcast_large_tables(
    spark, export, monkeypatch, written_plans
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 0, raising=False)
    source = export(users=[*map(user, range(8))], friends=edges(pairwise(range(7))))
    chain_rows = [(n, n - 1, n - 1) for n in range(2, 7)]
    expected = Counter([(0, 1, 1), (1, 0, None), *chain_rows, (7, None, None)])
    assert to_multiset(friend_distance(spark, source)) == expected
    assert "BroadcastExchange" not in "".join(written_plans)


def test_taint_propagates_only_downstream_on_long_chains(spark, hub_with_chains):
    traced = to_records(trace_unverified_funds(spark, hub_with_chains))
    assert to_multiset(traced) == to_multiset(
        query_duckdb(hub_with_chains, plain_sql(trace_unverified_funds))
    )
    assert {856, 999} & {row["user_id"] for row in traced} == {856}


@pytest.mark.parametrize("data", ["sample_export", "odd_export"])
def test_transfer_components(spark, request, data):
    source = request.getfixturevalue(data)
    tables = read_export(source)
    calls = to_multiset(tables["procedure_calls"], "seq", "kind", "user_id", "other_id")
    holders = {row["user_id"] for row in tables["points_balance"]}
    holders |= {caller for _, kind, caller, _ in calls if kind == "open"}
    neighbours = build_adjacency(
        holders - {None}, (c[2:] for c in calls if c[1] == "transfer")
    )
    n_calls = Counter(c[2] for c in calls if c[1] in ("open", "transfer", "gift"))
    components = {
        holder: compute_hop_distances(holder, neighbours) for holder in neighbours
    }
    assert to_multiset(transfer_components(spark, source)) == Counter(
        (holder, min(members), len(members), sum(n_calls[n] for n in members))
        for holder, members in components.items()
    )


def test_influence_matches_exact_pagerank(spark, export, limit_task_rows):
    limit_task_rows(5)
    hub_rows = [(0, n, n) for n in range(1, 30)]
    cycle_rows = [(1, 2, 5), (2, 3, 5), (3, 1, 5)]
    rows = [*hub_rows, *cycle_rows, (7, 0, 1), (7, 0, 1), (7, 8, 3), (8, 9, 1)]
    ignored_rows = [(4, 4, 9), (None, 5, 9), (5, None, 9), (5, 40, 0), (5, 41, -3)]
    source = export(points_transactions=make_transfers(rows + ignored_rows))

    weights = np.zeros((30, 30))
    for sender, receiver, amount in rows:
        weights[receiver, sender] += amount
    weights[:, weights.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(30) - 0.85 * weights / weights.sum(axis=0), np.full(30, 0.15 / 30)
    )
    scores = column_by_key(points_influence(spark, source), "user_id", "score")
    assert scores == pytest.approx(dict(enumerate(exact)), rel=1e-6)


def test_influence_does_not_sort_or_broadcast_edges(spark, export, written_plans):
    source = export(
        points_transactions=make_transfers([(1, 2, 1), (1, 3, 3), (2, 3, 5)])
    )
    raw_scores = np.array([1, 1 + 0.85 / 4, 1 + 0.85 * (3 / 4 + 1 + 0.85 / 4)])
    scores = column_by_key(points_influence(spark, source), "user_id", "score")
    assert scores == pytest.approx(
        dict(enumerate(raw_scores / raw_scores.sum(), 1)), rel=1e-9
    )
    assert not any("Sort" in plan or "Broadcast" in plan for plan in written_plans)


@pytest.mark.parametrize(
    ("jaccard", "max_hubs"), [(True, 1024), (False, 1024), (False, 2)]
)
def test_top_matches_with_many_hubs(spark, monkeypatch, jaccard, max_hubs):
    """Cover more hubs than fit in one bitmask word, and items whose first candidates are excluded."""
    monkeypatch.setattr(overlap, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(overlap, "TILE_ROWS", 4)
    rng = random.Random(3)
    groups_by_item = defaultdict(set)
    for group_id, size in enumerate([300, 120, 100, *[8] * 70, *[3] * 100]):
        for item in rng.sample(range(300), size):
            groups_by_item[item].add(group_id)
    groups_by_item[300] = groups_by_item[301] = {0}
    excluded = (
        set()
        if jaccard
        else {(300, n) for n in range(290)} | {(301, n) for n in range(20)}
    )

    expected = Counter()
    for item, groups in groups_by_item.items():
        n_shared = {
            n: len(groups & groups_by_item[n])
            for n in groups_by_item
            if n != item and (item, n) not in excluded
        }
        scores = {
            n: s / len(groups | groups_by_item[n]) if jaccard else s
            for n, s in n_shared.items()
        }
        for rank, other in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:3], 1
        ):
            expected[item, rank, other, n_shared[other]] += 1

    memberships = [
        (item, group_id)
        for item, groups in groups_by_item.items()
        for group_id in groups
    ]
    matches_df = overlap.find_top_matches(
        spark.createDataFrame(memberships, "item bigint, group_id bigint"),
        k=3,
        jaccard=jaccard,
        excluded=(
            spark.createDataFrame(excluded, "item bigint, other bigint")
            if excluded
            else None
        ),
        smallest_hub=8,
    )
    assert to_multiset(matches_df, "item", "rank", "other", "n_shared") == expected


def test_overlapping_hubs_compare_less_than_a_third_of_their_pairs(
    spark, export, monkeypatch
):
    membership = np.random.default_rng(0).random((2000, 30)) < 1 / 3
    rows = [member(int(hub), int(item)) for item, hub in zip(*np.nonzero(membership))]
    original_within_reach = overlap._within_reach
    pair_counts = []

    def record_pair_count(*args):
        pairs_df = original_within_reach(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "_within_reach", record_pair_count)
    result_df = similar_servers(spark, export(users_in_servers=rows))

    n_shared = membership.astype(float) @ membership.T
    sizes = membership.sum(axis=1)
    scores = n_shared / (sizes[:, None] + sizes - n_shared) - 2 * np.eye(len(sizes))
    top_matches = np.argsort(-scores, kind="stable")[:, :5].tolist()
    assert to_multiset(result_df, "server_id", "rank", "other_server_id") == Counter(
        (item, *ranked)
        for item, matches in enumerate(top_matches)
        for ranked in enumerate(matches, 1)
    )
    assert sum(pair_counts) < (membership.sum(axis=0) ** 2).sum() / 3


def test_high_degree_hub_avoids_pair_explosion(spark, export):
    """Enumerating all pairs of the hub's 50,000 friends would produce 2.5 billion rows."""
    degree = 50_000
    source = export(
        users=[user(n) for n in range(degree + 1)],
        friends=edges([*((0, n) for n in range(1, degree + 1)), (degree, 1), (1, 9)]),
    )
    suggestions_df = friend_suggestions(spark, source).filter(f"user_id = {degree}")
    assert sorted(to_multiset(suggestions_df, "rank", "candidate_id", "n_mutual")) == [
        *((1, 9, 2), (2, 2, 1), (3, 3, 1), (4, 4, 1), (5, 5, 1))
    ]
    triangles_df = friend_triangles(spark, source).filter("n_triangles > 0")
    assert column_by_key(triangles_df, "user_id", "n_triangles") == {
        0: 2,
        1: 2,
        9: 1,
        degree: 1,
    }


@pytest.mark.parametrize("data", ["larger_export", "odd_export"])
def test_approx_reach_is_close_to_exact_count(spark, request, data):
    source = request.getfixturevalue(data)
    friends = load_friend_graph(source)
    estimates = to_records(approx_friend_reach(spark, source))
    assert {row["user_id"] for row in estimates} == friends.keys()
    for row in estimates:
        exact = sum(
            0 < hops <= 3
            for hops in compute_hop_distances(row["user_id"], friends).values()
        )
        assert row["n_friends"] == len(friends[row["user_id"]])
        assert row["reach"] == pytest.approx(exact, rel=0.1)


def test_recovers_planted_communities_with_high_degree_hub(spark, export):
    rng = random.Random(5)
    communities = [range(start, start + 15) for start in range(0, 300, 15)]
    pairs = {
        p
        for members in communities
        for p in combinations(members, 2)
        if rng.random() < 0.5
    }
    pairs |= {tuple(rng.sample(range(300), 2)) for _ in range(100)}
    pairs |= {(1000, n) for n in range(0, 300, 2)}
    pairs |= {(2000, 2000), (2000, 9999), (9999, 0)}
    source = export(
        users=[user(n) for n in (*range(300), 1000, 2000)], friends=edges(pairs)
    )

    assignments = to_records(friend_communities(spark, source))
    labels = column_by_key(assignments, "user_id", "community_id")
    assert (
        sum(labels[n] == members[0] for members in communities for n in members) >= 290
    )
    assert labels[2000] == 2000
    assert column_by_key(assignments, "community_id", "community_size") == Counter(
        labels.values()
    )

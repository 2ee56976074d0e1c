import math
from collections import Counter, defaultdict

import pytest

from guildbook.plans.shards import shard_ledger
from guildbook.sources.snapshot import Snapshot
from tests.support.tables import (
    to_multiset,
    column_by_key,
    read_export,
    make_transfers,
    user,
)


def closest_partner_placement(user_ids, pairs):
    """Group users with their most frequent partner, sort by group and split into eight shards."""
    partner_counts, groups = defaultdict(Counter), {n: {n} for n in user_ids}
    for a, b in pairs:
        partner_counts[a][b] += 1
        partner_counts[b][a] += 1
    for a, counts in partner_counts.items():
        merged = groups[a] | groups[min(counts, key=lambda b: (-counts[b], b))]
        groups |= dict.fromkeys(merged, merged)
    sorted_ids = sorted(user_ids, key=lambda n: (min(groups[n]), n))
    return {
        n: index // math.ceil(len(user_ids) / 8) for index, n in enumerate(sorted_ids)
    }


@pytest.mark.parametrize("data, share", [("larger_export", 0.95), ("odd_export", 1)])
def test_shards_are_balanced_complete_and_limit_cross_shard_transfers(
    spark, request, tmp_path, data, share
):
    source = request.getfixturevalue(data)
    tables = read_export(source)
    result = shard_ledger(spark, source, str(tmp_path)).toArrow()
    user_ids = {row["id"] for row in tables["users"]}
    shard_by_user = column_by_key(result, "user_id", "shard")
    endpoints = to_multiset(
        tables["points_transactions"], "sender_id", "receiver_id"
    ).elements()
    pairs = [pair for pair in endpoints if len(user_ids.intersection(pair)) == 2]
    cross_shard_pairs = [
        (a, b) for a, b in pairs if shard_by_user[a] != shard_by_user[b]
    ]
    n_transfers, n_cross_shard = (
        Counter(sum(transfers, ())) for transfers in (pairs, cross_shard_pairs)
    )
    assert to_multiset(result) == {
        (n, shard_by_user[n], n_transfers[n], n_cross_shard[n]): 1 for n in user_ids
    }
    assert set(shard_by_user.values()) <= set(range(8))
    assert max(Counter(shard_by_user.values()).values()) <= math.ceil(
        11 * len(user_ids) / 80
    )
    baseline = closest_partner_placement(user_ids, pairs)
    assert len(cross_shard_pairs) <= share * sum(
        baseline[a] != baseline[b] for a, b in pairs
    )

    snapshot = Snapshot.open(spark, str(tmp_path))
    for table in ("points_balance", "points_transactions"):
        sharded_rows, unassigned_rows = [], []
        for row in tables[table]:
            owner_ids = user_ids.intersection(
                map(row.get, ("user_id", "sender_id", "receiver_id"))
            )
            sharded_rows += [
                {**row, "shard": n}
                for n in {shard_by_user[owner] for owner in owner_ids}
            ]
            unassigned_rows += [] if owner_ids else [row]
        assert to_multiset(snapshot[f"sharded_{table}"]) == to_multiset(sharded_rows)
        assert to_multiset(snapshot[f"unplaced_{table}"]) == to_multiset(
            unassigned_rows
        )


def test_skewed_transfers_respect_shard_capacity(spark, export):
    source = export(
        users=[user(n) for n in range(80)],
        points_transactions=make_transfers([(n, 0, 1) for n in range(80)]),
    )
    assert max(to_multiset(shard_ledger(spark, source), "shard").values()) == 11


def test_empty_users_table_leaves_transfers_unassigned(spark, export, tmp_path):
    source = export(points_transactions=make_transfers([(1, 2, 1)]))
    assert shard_ledger(spark, source, str(tmp_path)).collect() == []
    assert (
        Snapshot.open(spark, str(tmp_path))["unplaced_points_transactions"].count() == 1
    )

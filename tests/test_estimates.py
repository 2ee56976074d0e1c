"""Test that sketch estimates are within their documented error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from guildbook.analytics.estimates import (
    approx_active_posters,
    approx_heavy_hitters,
    approx_transfer_quantiles,
)
from guildbook.sources.snapshot import Snapshot
from tests.support.tables import (
    query_duckdb,
    to_multiset,
    column_by_key,
    read_export,
    to_records,
)

EXACT_POSTERS_SQL = """
SELECT ['server_month', 'server', 'month', 'total'][grouping(server_id, month) + 1],
       server_id, month, count(*), count(DISTINCT user_id)
FROM (SELECT *, date_trunc('month', sent_at)::DATE AS month FROM messages_in_servers)
WHERE user_id IS NOT NULL AND server_id IS NOT NULL AND month IS NOT NULL
GROUP BY CUBE (server_id, month)
"""


@pytest.fixture(params=["larger_export", "odd_export"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_posters(spark, source):
    estimates = {
        row[:-1]: row[-1] for row in to_multiset(approx_active_posters(spark, source))
    }
    exact = {
        row[:-1]: row[-1]
        for row in to_multiset(query_duckdb(source, EXACT_POSTERS_SQL))
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_transfer_quantiles(spark, source):
    tables = read_export(source)
    badge_by_user = column_by_key(tables["users"], "id", "badge")
    amounts_by_badge = defaultdict(list)
    for row in tables["points_transactions"]:
        amounts_by_badge[badge_by_user.get(row["sender_id"])].append(row["amount_sent"])

    estimates = to_records(approx_transfer_quantiles(spark, source))
    assert len(estimates) == 5 * len(amounts_by_badge)
    for row in estimates:
        amounts = sorted(amounts_by_badge[row["badge"]])
        ranks = [
            rank for rank, amount in enumerate(amounts, 1) if amount == row["amount"]
        ]
        assert row["n_transfers"] == len(amounts)
        assert (
            min(abs(r - row["pct"] / 100 * len(amounts)) for r in ranks)
            <= 0.005 * len(amounts) + 1
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 400_000
    messages_df = spark.range(n_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2"
        " WHEN id % 261 = 5 THEN -3 ELSE id END AS user_id",
        "if(id % 2 = 0, id % 400, NULL) AS server_id",
    )
    snapshot = Snapshot(spark, frames={"messages_in_servers": messages_df})
    estimates = {
        row[:2]: row[2] for row in to_multiset(approx_heavy_hitters(spark, snapshot))
    }

    counts_by_author = Counter(messages_df.toArrow()["user_id"].to_pylist())
    expected = {("user", n): counts_by_author[n] for n in (-1, -2)}
    expected |= {("server", n): 1000 for n in range(0, 400, 2)}
    assert estimates == pytest.approx(expected, abs=0.001 * n_rows / 2)

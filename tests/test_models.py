"""Test the models against simple baselines on holdout data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from guildbook.functions.expressions import with_columns
from guildbook.models.churn import predict_poster_churn
from guildbook.models.deletion_risk import predict_message_deletion
from guildbook.models.recommendations import recommend_servers
from guildbook.models.segments import COUNT_FEATURES, segment_users
from guildbook.models.server_load import forecast_server_load
from guildbook.models.unusual_transfers import flag_unusual_transfers
from guildbook.sources.snapshot import Snapshot
from tests.support.tables import (
    to_multiset,
    make_balances,
    column_by_key,
    edges,
    message,
    read_export,
    to_records,
    make_transfers,
    user,
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def to_indexed_pandas(df, index) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index).sort_index()


def read_messages(source) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{source}/messages_in_servers.parquet")
        .set_index("id")
        .sort_index()
    )


def with_updated_messages(spark, source, **columns) -> Snapshot:
    snapshot = Snapshot.open(spark, source)
    updated_df = with_columns(snapshot["messages_in_servers"], **columns)
    return snapshot.with_tables({"messages_in_servers": updated_df})


def test_deletion_risk_beats_author_deletion_rate_baseline(spark, larger_export):
    messages = read_messages(larger_export)
    holdout = messages[messages.index % 5 == 0]
    train = messages[messages.index % 5 != 0]
    author_rates = holdout.user_id.map(train.groupby("user_id").is_deleted.mean())
    baseline_auc = area_under_roc(
        holdout.is_deleted, author_rates.fillna(train.is_deleted.mean())
    )

    scored = to_indexed_pandas(
        predict_message_deletion(spark, larger_export), "message_id"
    )
    assert scored.is_deleted.to_dict() == holdout.is_deleted.to_dict()
    assert area_under_roc(scored.is_deleted, scored.score) > baseline_auc


def test_deletion_risk_ignores_holdout_labels(spark, odd_export):
    flipped_snapshot = with_updated_messages(
        spark, odd_export, is_deleted="is_deleted <> (id % 5 = 0)"
    )
    scores = to_indexed_pandas(
        predict_message_deletion(spark, odd_export), "message_id"
    ).score
    assert scores.between(0, 1).all()
    assert np.allclose(
        scores,
        to_indexed_pandas(
            predict_message_deletion(spark, flipped_snapshot), "message_id"
        ).score,
    )


def test_churn_auc_is_comparable_to_recency_baseline(spark, larger_export):
    messages = read_messages(larger_export).dropna(subset=["user_id", "sent_at"])
    horizon = timedelta(days=28)
    cutoff = messages.sent_at.max() - horizon
    is_recent = messages.sent_at.between(cutoff - horizon, cutoff, "right")
    recent_by_user = messages[is_recent].groupby("user_id")
    retained_users = set(messages[messages.sent_at > cutoff].user_id)

    scored = to_indexed_pandas(predict_poster_churn(spark, larger_export), "user_id")
    assert scored.n_recent.to_dict() == recent_by_user.size().to_dict()
    assert scored.churned.to_dict() == {
        n: n not in retained_users for n in scored.index
    }
    assert scored.score.between(0, 1).all()
    baseline_auc = area_under_roc(scored.churned, cutoff - recent_by_user.sent_at.max())
    assert area_under_roc(scored.churned, scored.score) >= baseline_auc - 0.02


def test_churn_handles_window_boundaries_and_insufficient_training_data(spark, export):
    day = 86_400
    posts = [
        (1, -56 * day),
        (2, -56 * day + 1),
        (2, -28 * day + 1),
        (3, -28 * day),
        (4, 0),
    ]
    rows = [
        message(n, author, None, offset) for n, (author, offset) in enumerate(posts)
    ]
    rows += [message(8, None, 1, 9 * day), message(9, 3, 1, sent_at=None)]
    scored = to_indexed_pandas(
        predict_poster_churn(spark, export(messages_in_servers=rows)), "user_id"
    )
    assert scored.churned.to_dict() == {2: False, 3: True}
    assert scored.n_recent.to_dict() == {2: 1, 3: 1}
    assert scored.score.between(0, 1).all()


def test_churn_scores_ignore_data_after_cutoff(spark, larger_export):
    cutoff = read_messages(larger_export).dropna(
        subset="user_id"
    ).sent_at.max() - timedelta(days=28)
    perturbed_snapshot = with_updated_messages(
        spark, larger_export, user_id=f"user_id + int(sent_at > timestamp '{cutoff}')"
    )
    scores = to_indexed_pandas(
        predict_poster_churn(spark, larger_export), "user_id"
    ).score
    assert np.allclose(
        scores,
        to_indexed_pandas(
            predict_poster_churn(spark, perturbed_snapshot), "user_id"
        ).score,
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, larger_export):
    messages = read_messages(larger_export).dropna(subset=["server_id", "sent_at"])
    counts = Counter(zip(messages.server_id, messages.sent_at.dt.date))
    holdout_days = [messages.sent_at.max().date() - timedelta(days=n) for n in range(7)]
    keys = {
        (server_id, day)
        for server_id, sent_date in counts
        if sent_date < min(holdout_days)
        for day in holdout_days
    }

    forecast = to_indexed_pandas(
        forecast_server_load(spark, larger_export), ["server_id", "day"]
    )
    assert forecast.actual.to_dict() == {key: counts[key] for key in keys}
    assert (forecast.forecast >= 0).all()
    squared_error = ((forecast.forecast - forecast.actual) ** 2).sum()
    assert squared_error < sum(counts[key] ** 2 for key in keys)
    assert squared_error < sum(
        (counts[s, d] - counts[s, d - timedelta(days=7)]) ** 2 for s, d in keys
    )

    server_id_expr = f"if(sent_at >= timestamp '{min(holdout_days)} 00:00:00Z', server_id * 0 + 1, server_id)"
    perturbed_snapshot = with_updated_messages(
        spark, larger_export, server_id=server_id_expr
    )
    perturbed_forecast = to_indexed_pandas(
        forecast_server_load(spark, perturbed_snapshot), ["server_id", "day"]
    )
    assert np.allclose(forecast.forecast, perturbed_forecast.forecast)


@pytest.mark.parametrize("days_of_history", [3, 17])
def test_constant_load_produces_constant_forecast(spark, export, days_of_history):
    days = [*range(-days_of_history, 7)] * 4
    rows = [message(n, None, 1, day * 86_400) for n, day in enumerate(days)]
    rows += [
        message(-1, 1, None, 10**7),
        message(-2, 1, 1, sent_at=None),
        message(-3, 1, 2),
    ]
    forecast_df = forecast_server_load(spark, export(messages_in_servers=rows))
    assert to_multiset(forecast_df, "server_id", "actual", "forecast") == {
        (1, 4, 4.0): 7
    }


@pytest.mark.parametrize("data", ["larger_export", "odd_export"])
def test_recommendations_are_eligible_and_match_or_beat_popularity_baseline(
    spark, request, data
):
    source = request.getfixturevalue(data)
    tables = read_export(source)
    verified = column_by_key(tables["users"], "id", "verified")
    security_levels = column_by_key(tables["servers"], "id", "security_level")
    train_servers_by_user = defaultdict(set)
    holdout_pairs = set()
    for user_id, server_id in to_multiset(
        tables["users_in_servers"], "user_id", "server_id"
    ):
        if user_id % 5 == server_id % 5:
            holdout_pairs.add((user_id, server_id))
        elif user_id in verified and server_id in security_levels:
            train_servers_by_user[user_id].add(server_id)
    member_counts = Counter(
        server_id for servers in train_servers_by_user.values() for server_id in servers
    )
    ranked_servers = sorted(
        member_counts, key=lambda server_id: (-member_counts[server_id], server_id)
    )

    recommendations = to_indexed_pandas(
        recommend_servers(spark, source), ["user_id", "rank"]
    )
    baseline_pairs = set()
    for user_id, servers in train_servers_by_user.items():
        accessible = [
            s
            for s in ranked_servers
            if verified[user_id] or security_levels[s] != "Level 2"
        ]
        eligible = [s for s in accessible if s not in servers]
        baseline_pairs |= {(user_id, server_id) for server_id in eligible[:10]}
        user_recs = recommendations.loc[user_id:user_id]
        assert set(user_recs.server_id) <= set(eligible)
        assert user_recs.server_id.nunique() == len(user_recs) == min(10, len(eligible))
        assert user_recs.score.is_monotonic_decreasing
    recommended_pairs = set(
        zip(
            recommendations.index.get_level_values("user_id"), recommendations.server_id
        )
    )
    assert len(recommended_pairs & holdout_pairs) >= len(baseline_pairs & holdout_pairs)


def test_segment_inertia_is_comparable_to_kmeans_with_restarts(spark, larger_export):
    users = to_indexed_pandas(segment_users(spark, larger_export), "user_id")
    tables = read_export(larger_export)
    for feature, (table, column) in COUNT_FEATURES.items():
        counts = Counter(row[column] for row in tables[table])
        assert users[feature].to_dict() == {
            row["id"]: counts[row["id"]] for row in tables["users"]
        }

    points = np.log1p(users[list(COUNT_FEATURES)].to_numpy())
    segments = users.segment.to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(60):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.95
    inertia = compute_squared_distances(segments)[
        np.arange(len(points)), segments
    ].sum()
    assert inertia <= 1.15 * min(map(compute_kmeans_inertia, range(20)))


def test_handles_fewer_distinct_feature_vectors_than_segments(spark, export):
    source = export(
        users=[user(n) for n in range(4)], friends=edges([(1, 2), (2, 1), (2, 3)])
    )
    segments = column_by_key(segment_users(spark, source), "user_id", "segment")
    assert segments[0] == segments[3]
    assert set(segments.values()) == {0, 1, 2}


def test_large_amount_is_flagged_relative_to_sender_history(spark, export):
    rng = random.Random(2)
    typical_amounts = {sender: 10 if sender % 2 else 3000 for sender in range(1, 21)}
    normal_transfers = [
        (s, s % 20 + 1, round(typical_amounts[s] * rng.uniform(0.7, 1.3), 2))
        for s in [*typical_amounts] * 15
    ]
    source = export(
        users=[user(n, verified=n <= 20) for n in range(1, 22)],
        friends=edges((sender, sender % 20 + 1) for sender in typical_amounts),
        points_balance=make_balances(*((sender, 5000) for sender in typical_amounts)),
        points_transactions=make_transfers(
            [(1, 2, 3000), (2, 3, 3000), (4, 21, 3000), *normal_transfers]
        ),
    )
    flagged_df = flag_unusual_transfers(spark, source).where("flagged")
    reasons = column_by_key(flagged_df, "transaction_id", "main_reason")
    assert reasons.keys() == {1, 3}
    assert reasons[1] == "large_amount"


def test_every_edge_case_transfer_gets_a_finite_score(spark, odd_export):
    scored = to_records(flag_unusual_transfers(spark, odd_export))
    transactions = read_export(odd_export)["points_transactions"]
    assert to_multiset(scored, "transaction_id") == to_multiset(transactions, "id")
    assert np.isfinite([row["score"] for row in scored]).all()

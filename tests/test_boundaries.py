"""Tests for boundary conditions and tie-breaking, with hand-computed expected results."""

from collections import Counter

from guildbook.analytics.activity import message_floods, server_conversations
from guildbook.analytics.feeds import home_feed, top_posters
from guildbook.plans.snapshots import repair_friendships
from guildbook.sources.snapshot import Snapshot
from guildbook.streaming.activity import stream_deletion_delays
from guildbook.streaming.requests import stream_delete_messages
from tests.support.tables import (
    at,
    to_multiset,
    edges,
    sequence_requests,
    member,
    message,
    make_request,
    server,
    user,
)


def test_gap_of_exactly_30_minutes_continues_conversation(spark, export):
    posts = [message(n, n % 2, 1, time) for n, time in enumerate([0, 1800, 3600, 5401])]
    result = server_conversations(spark, export(messages_in_servers=posts))
    assert to_multiset(
        result, "started_at", "ended_at", "n_messages", "n_posters"
    ) == Counter([(at(0), at(3600), 3, 2), (at(5401), at(5401), 1, 1)])


def test_five_messages_within_exactly_ten_seconds_are_a_flood(spark, export):
    posts = [(1, time) for time in (0, 0, 5, 5, 10)] + [
        (2, time) for time in (0, 1, 5, 5, 11)
    ]
    rows = [message(n, author, 1, time) for n, (author, time) in enumerate(posts)]
    source = export(messages_in_servers=rows, users_in_servers=[member(1, 1)])
    assert to_multiset(message_floods(spark, source)) == Counter(
        [(1, 1, 5, 1, at(10), 2)]
    )


def test_deletion_delay_window_is_0_to_72_hours_inclusive(spark, export):
    delays = [-0.5, 0, 72 * 3600, 72 * 3600 + 0.5]
    calls = [
        {
            "seq": seq,
            "kind": "delete",
            "received_at": at(delay),
            "user_id": seq,
            "message_id": 1,
        }
        for seq, delay in enumerate(delays)
    ]
    source = export(messages_in_servers=[message(1, 1, 1)], procedure_calls=calls)
    result = to_multiset(
        stream_deletion_delays(spark, source), "seq", "delay_seconds", "by_author"
    )
    assert result == Counter([(1, 0, True), (2, 72 * 3600, False)])


def test_feed_breaks_ties_by_highest_id_and_excludes_hidden_messages(spark, export):
    posts = [
        message(1, 1, 1, 5),
        message(2, 2, 2, 5),
        message(3, 1, 1, 5),
        message(4, 1, 1, 4),
    ]
    posts += [message(n, 99, 1, 9) for n in (5, 6)] + [
        message(7, 1, 1, 9, is_deleted=True)
    ]
    source = export(
        users=[user(1), user(2)],
        servers=[server(1), server(2)],
        users_in_servers=[
            member(8, 1),
            member(8, 2),
            member(8, 3),
            member(9, 1, role_id=None),
        ],
        messages_in_servers=[*posts, message(8, 1, 3, 9)],
    )
    feed = to_multiset(
        home_feed(spark, source, k=2), "user_id", "position", "message_id", "author"
    )
    assert feed == Counter([(8, 1, 3, "u1"), (8, 2, 2, "u2")])


def test_feed_shards_large_server_members_before_sorting(
    spark, export, limit_task_rows, late_broadcasts, capsys
):
    limit_task_rows(10)
    source = export(
        users=[user(1)],
        servers=[server(1)],
        users_in_servers=[member(n, 1) for n in range(40)],
        messages_in_servers=[message(n, 1, 1, n) for n in range(5)],
    )
    feed = home_feed(spark, source, k=2)
    feed.explain()
    post_join_plan, join_plan = capsys.readouterr().out.split("Join", 1)
    assert "shard" in join_plan.splitlines()[0]
    assert post_join_plan.rindex("Sort [") < post_join_plan.index("Exchange")
    expected = Counter(
        (n, position, 5 - position) for n in range(40) for position in (1, 2)
    )
    assert to_multiset(feed, "user_id", "position", "message_id") == expected


def test_top_posters_breaks_ties_by_lowest_user_id(spark, export):
    posts = [message(n, author, 1) for n, author in enumerate([3, 3, 2, 1])]
    source = export(
        users=[*map(user, (1, 2, 3))], servers=[server(1)], messages_in_servers=posts
    )
    ranked = to_multiset(top_posters(spark, source, k=2), "rank", "user_id", "share")
    assert ranked == Counter([(1, 3, 0.5), (2, 1, 0.25)])


def test_streaming_deletion_appends_audit_row(spark, export, tmp_path):
    source = export(
        users=[*map(user, (1, 2, 3))],
        servers=[server(1), server(2)],
        users_in_servers=[member(2, 1), member(3, 2, role_id=3)],
        messages_in_servers=[message(5, 1, 1)],
        audit_logs=[{"id": 40}],
        procedure_calls=sequence_requests(
            make_request("delete", user_id=2, message_id=5, server_id=1),
            make_request("delete", user_id=3, message_id=5, server_id=2),
        ),
    )
    stream_delete_messages(spark, source, str(tmp_path))
    audit_logs = Snapshot.open(spark, str(tmp_path))["audit_logs"]
    assert to_multiset(audit_logs) == Counter(
        [(40, None, None, None, None), (41, 5, 1, 3, 2)]
    )


def test_repairs_only_one_way_friendships_between_existing_users(
    spark, export, tmp_path
):
    friendships = edges([(1, 2), (2, 1), (1, 3), (1, 99)])
    repair_friendships(
        spark, export(users=[*map(user, (1, 2, 3))], friends=friendships), str(tmp_path)
    )
    assert to_multiset(Snapshot.open(spark, str(tmp_path))["friends"]) == to_multiset(
        friendships
    ) + Counter([(5, 3, 1)])

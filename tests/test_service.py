"""The jobs that apply both logs, against the brute-force model of the service."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from guildbook.catalog import STORED_TABLES
from guildbook.plans import steps
from guildbook.plans.ingestion import register_users
from guildbook.plans.service import REPORTS, replay_requests_in_order, run_request_batch
from guildbook.reports.directory import server_members, user_friends, user_servers
from guildbook.sources.manifest import Manifest
from guildbook.sources.snapshot import Snapshot
from tests.support.plans import find_message_shuffles
from tests.support.serial_service import STAGES, SerialService
from tests.support.tables import (
    to_multiset,
    sequence_requests,
    message,
    read_export,
    collect_reasons,
    make_request,
    server,
    user,
)

COMPARED_OUTCOME_COLUMNS = ("seq", "kind", "outcome", "reason", "new_id")


def assert_same_tables(snapshot, model):
    for name, table in STORED_TABLES.items():
        assert to_multiset(snapshot[name], *table.columns) == to_multiset(
            model.tables[name], *table.columns
        ), name


def make_request_logs(*requests):
    """Each log ignores the other's kinds, so both can be given all the requests."""
    return dict.fromkeys(
        ("row_writes", "procedure_calls"), sequence_requests(*requests)
    )


def signup(name, verified=True):
    # The password hash is made up for the test.
    return make_request("signup", username=name, password_hash="x", verified=verified)


def join(user_id, server_id, **role):
    return make_request(
        "join", username=f"u{user_id}", server_name=f"s{server_id}", **role
    )


def test_replay_equals_one_request_at_a_time(spark, odd_export, tmp_path):
    model = SerialService(read_export(odd_export)).apply()
    outcomes = replay_requests_in_order(spark, odd_export, str(tmp_path))
    assert to_multiset(outcomes, *COMPARED_OUTCOME_COLUMNS) == to_multiset(
        model.outcomes, *COMPARED_OUTCOME_COLUMNS
    )
    assert_same_tables(Snapshot.open(spark, str(tmp_path)), model)


def test_staged_batch_equals_one_stage_at_a_time_despite_a_stop(
    spark, odd_export, tmp_path, monkeypatch
):
    model = SerialService(read_export(odd_export))
    for kinds in STAGES:
        model.apply(kinds)
    seqs = {}
    for row in model.outcomes:
        seqs.setdefault((row["kind"], row["outcome"]), []).append(row["seq"])

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Manifest, "publish", stop)
        run_request_batch(spark, odd_export, str(tmp_path))
    summary = run_request_batch(spark, odd_export, str(tmp_path))

    assert set(to_multiset(summary)) == {
        (*key, len(s), min(s), max(s)) for key, s in seqs.items()
    }
    snapshot = Snapshot.open(spark, str(tmp_path))
    assert_same_tables(snapshot, model)
    for report in REPORTS:
        assert to_multiset(snapshot[report.__name__]) == to_multiset(
            report(spark, snapshot)
        )


def test_replay_shows_each_request_only_what_came_before_it(spark, export):
    script = [
        (
            make_request("post", user_id=2, server_id=1, message="too early"),
            "foreign_key",
        ),
        (join(2, 1), "not_null"),
        (make_request("edit_user", user_id=2, verified=True), "no_such_row"),
        (signup("u2", verified=False), None),
        (join(2, 1), "unverified"),
        (make_request("open", user_id=2, amount=5), "unverified"),
        (make_request("edit_user", user_id=2, verified=True), None),
        (make_request("delete", user_id=2, server_id=1, message_id=1), "foreign_key"),
        (make_request("post", user_id=1, server_id=1, message="in time"), None),
        (make_request("delete", user_id=2, server_id=1, message_id=1), None),
        (join(2, 1, role_id=1), None),
        (make_request("delete", user_id=2, server_id=1, message_id=1), "muted"),
        (make_request("open", user_id=2, amount=5), None),
        (make_request("edit_user", user_id=2, verified=False), None),
        (join(1, 1), "unverified"),
        (make_request("edit_server", server_id=1, security_level=None), None),
        (join(1, 1), None),
    ]
    source = export(
        users=[user(1, verified=False)],
        servers=[server(1, security_level="Level 2")],
        **make_request_logs(*(row for row, _ in script)),
    )
    assert collect_reasons(replay_requests_in_order(spark, source)) == [
        reason for _, reason in script
    ]


def test_a_community_from_its_first_signup_to_its_reports(spark, export, tmp_path):
    authors_and_servers = [
        (1, 1),
        (1, 1),
        (3, 1),
        (1, 1),
        (3, 1),
        (4, 1),
        (2, 2),
        (1, 2),
    ]
    with_roles = [(1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 2), (4, 2, 1)]
    logs = make_request_logs(
        *(signup(f"u{n}", verified=n < 5) for n in range(1, 6)),
        make_request(
            "new_server",
            server_name="s1",
            display_name="Hall 1",
            security_level="Level 2",
        ),
        make_request("new_server", server_name="s2", display_name="Hall 2"),
        *(join(u, s, role_id=role) for u, s, role in with_roles),
        *(join(u, 1) for u in (3, 4, 5)),
        *(
            make_request("post", user_id=u, server_id=s, message=f"m{n}")
            for n, (u, s) in enumerate(authors_and_servers, 1)
        ),
        make_request("delete", message_id=5, user_id=1, server_id=1),
        make_request("delete", message_id=7, user_id=1, server_id=2),
        *(
            make_request("friend", user_id=a, other_id=b)
            for a, b in [(1, 3), (1, 4), (5, 1)]
        ),
        make_request("open", user_id=1, amount=10_000),
        make_request("open", user_id=3, amount=5_000),
        make_request("gift", user_id=1, other_id=3, gift_type="weighted blanket"),
        make_request("gift", user_id=3, other_id=1, gift_type="dim lights"),
        make_request("transfer", user_id=1, other_id=4, amount=5_000),
        make_request("transfer", user_id=5, other_id=3, amount=6_500),
    )
    outcomes = replay_requests_in_order(
        spark, export(), str(tmp_path), requests=export(**logs)
    )
    after = Snapshot.open(spark, str(tmp_path))

    assert [r for r in collect_reasons(outcomes) if r] == [
        "unverified",
        "not_author",
        "no_account",
    ]
    assert set(
        to_multiset(server_members(spark, after, 1), "username", "has_role")
    ) == {*(("u1", "Admin"), ("u2", "Admin"), ("u3", "Member"), ("u4", "Member"))}
    assert set(to_multiset(user_friends(spark, after, 1), "friends_name")) == {
        ("u3",),
        ("u4",),
        ("u5",),
    }
    assert set(
        to_multiset(user_servers(spark, after, 4), "servers_name", "permissions")
    ) == {*(("Hall 1", "Read,Write,Delete"), ("Hall 2", "Read"))}
    assert set(to_multiset(after["user_balances"])) == {("u1", 4_750), ("u3", 4_970)}
    assert set(to_multiset(after["points_log"])) == {("u1", "u4", 5_000)}
    assert set(to_multiset(after["audit_report"])) == {(1, "u3", "u1", "m5")}
    assert set(to_multiset(after["message_feed"], "message")) == {
        (f"m{n}",) for n in (1, 2, 3, 4, 6, 7, 8)
    }


def test_edits_and_deletions_sieve_the_messages_they_fetch(
    spark, export, late_broadcasts, written_plans
):
    logs = make_request_logs(
        make_request("edit_message", message_id=1, message="new"),
        make_request("delete", user_id=1, message_id=1, server_id=1),
    )
    source = export(
        users=[user(1)],
        servers=[server(1)],
        users_in_servers=[{"user_id": 1, "server_id": 1, "role_id": 3}],
        messages_in_servers=[message(n, 1, 1) for n in (1, 2)],
        **logs,
    )
    state = Snapshot.open(spark, source)
    for step in (steps.MESSAGE_EDITS, steps.DELETIONS):
        state = step.apply(state, step.pending(state)).applied_to(state)
    messages = to_multiset(state["messages_in_servers"], "id", "message", "is_deleted")
    assert messages == Counter([(1, "new", True), (2, "m2", False)])
    assert find_message_shuffles(written_plans) == []


def test_a_batch_fetches_messages_once_and_merges_profile_edits_once(
    spark, export, tmp_path, written_inputs
):
    logs = make_request_logs(
        make_request("edit_user", user_id=1, verified=True),
        make_request("post", user_id=1, server_id=1, message="m3"),
        *(make_request("edit_message", message_id=n, message="new") for n in (1, 3)),
        make_request("delete", user_id=1, message_id=3, server_id=1),
        make_request("open", user_id=1, amount=5),
    )
    source = export(
        users=[user(1, verified=False)],
        servers=[server(1)],
        messages_in_servers=[message(n, 1, 1) for n in (1, 2)],
        **logs,
    )
    run_request_batch(spark, source, str(tmp_path))
    after = Snapshot.open(spark, str(tmp_path))
    assert to_multiset(
        after["messages_in_servers"], "id", "message", "is_deleted"
    ) == Counter([(1, "new", False), (2, "m2", False), (3, "new", True)])
    assert to_multiset(after["user_balances"]) == Counter([("u1", 5)])
    # One fetch, and the rewrite.
    assert written_inputs.count("messages_in_servers.parquet") == 2
    # New names, posts, checking and merging the edits, and the rewrite.
    assert (
        written_inputs.count("users.parquet")
        == written_inputs.count("servers.parquet")
        == 5
    )


def test_a_batch_copes_with_null_unknown_and_repeated_ids(spark, export, tmp_path):
    # The messages and the broken rows are made up for the test.
    logs = make_request_logs(
        make_request("edit_user", user_id=2, bio="new"),
        make_request("dm", user_id=1, receiver_id=2, message="hello"),
        *(
            make_request("edit_message", message_id=n, attachment="a.png")
            for n in (1, 1, None, 99)
        ),
        *(
            make_request("delete", user_id=1, message_id=n, server_id=1)
            for n in (2, None, 99)
        ),
    )
    source = export(
        users=[user(1), user(2), user(2), user(None)],
        servers=[server(1)],
        messages_in_servers=[
            *(message(1, 1, 1), message(1, 1, 2, message=None)),
            *(
                message(2, None, None),
                message(3, 1, 1),
                message(3, 1, 1),
                message(None, 1, 1),
            ),
        ],
        **logs,
    )
    summary = run_request_batch(spark, source, str(tmp_path))
    assert set(to_multiset(summary, "kind", "outcome", "n_requests")) == {
        *(("edit_user", "accepted", 2), ("dm", "accepted", 2)),
        *(("edit_message", "accepted", 4), ("edit_message", "skipped", 2)),
        *(("delete", "accepted", 2), ("delete", "rejected", 1)),
    }
    after = Snapshot.open(spark, str(tmp_path))
    assert to_multiset(after["users"], "id", "bio") == {
        (1, None): 1,
        (2, "new"): 2,
        (None, None): 1,
    }
    assert to_multiset(
        after["messages_in_servers"], "id", "message", "attachment", "is_deleted"
    ) == {
        (1, "m1", "a.png", False): 1,
        (1, None, "a.png", False): 1,
        (2, "m2", None, True): 1,
        (3, "m3", None, False): 2,
        (None, "mNone", None, False): 1,
    }


def test_a_second_day_counts_only_its_own_requests(spark, export, tmp_path):
    run_request_batch(
        spark,
        export(row_writes=sequence_requests(signup("a"), signup("b"))),
        str(tmp_path),
    )
    next_day = export(row_writes=sequence_requests(signup("a"), signup("c"), first=3))
    assert to_multiset(
        run_request_batch(spark, str(tmp_path), requests=next_day)
    ) == Counter([("signup", "rejected", 1, 3, 3), ("signup", "accepted", 1, 4, 4)])


def test_a_rewritten_table_stays_clustered(spark, export, tmp_path):
    source = export(
        users=[user(2), user(1)], row_writes=sequence_requests(signup("z"), signup("a"))
    )
    register_users(spark, source, str(tmp_path))
    files = sorted((tmp_path / "users").rglob("*.parquet"))
    names = [
        name for file in files for name in pq.read_table(file)["username"].to_pylist()
    ]
    assert names == ["a", "u1", "u2", "z"]


def test_a_rewritten_table_is_shuffled_once(
    spark, export, late_broadcasts, written_plans
):
    source = export(
        messages_in_servers=[message(1, 1, 2), message(2, 1, None), message(3, 1, 1)],
        row_writes=sequence_requests(
            *(make_request("edit_message", message_id=n, message="x") for n in (1, 2))
        ),
    )
    files = steps.MESSAGE_EDITS.run(spark, source, None)[
        "messages_in_servers"
    ].inputFiles()
    written = [row for file in sorted(files) for row in pq.read_table(file).to_pylist()]
    assert [(row["id"], row["message"]) for row in written] == [
        (2, "x"),
        (3, "m3"),
        (1, "x"),
    ]
    assert find_message_shuffles(
        p for p in written_plans if "rangepartitioning" in p
    ) == ["range"]

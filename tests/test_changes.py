from guildbook.catalog import STORED_TABLES
from guildbook.cli import main
from guildbook.plans.changes import apply_changes, diff_snapshots
from guildbook.sources.snapshot import Snapshot
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.plans import find_message_shuffles
from tests.support.tables import to_multiset, edges, member, message, read_export, user


def test_detects_inserts_updates_and_deletes(spark, export, tmp_path):
    long_text = "x" * 1999
    account = {"id": 1, "user_id": 1, "balance": 5}
    old = export(
        users=[
            user(1),
            user(2, bio="café", status="Active"),
            user(3, bio="a"),
            user(4),
        ],
        users_in_servers=[member(1, 7), member(2, 7)],
        messages_in_servers=[message(n, 1, 7, message=long_text) for n in (1, 2)],
        friends=edges([(1, 2)]),
        points_balance=[account],
    )
    new = export(
        users=[
            user(1),
            user(2, bio="café"),
            user(3, bio="A", display_name=""),
            user(5),
        ],
        users_in_servers=[member(1, 7, None), member(7, 2)],
        messages_in_servers=[
            message(n, 1, 7, message=long_text + " " * (n - 1)) for n in (1, 2)
        ],
        friends=edges([(2, 1), (1, 2)]),
        points_balance=[{**account, "opened_with": 5}],
    )
    assert to_multiset(diff_snapshots(spark, old, new, str(tmp_path))) == dict.fromkeys(
        [
            ("users", 2, None, "update", ("bio", "status")),
            ("users", 3, None, "update", ("bio", "display_name")),
            ("users", 4, None, "delete", ()),
            ("users", 5, None, "insert", ()),
            ("users_in_servers", 1, 7, "update", ("role_id",)),
            ("users_in_servers", 2, 7, "delete", ()),
            ("users_in_servers", 7, 2, "insert", ()),
            ("messages_in_servers", 2, None, "update", ("message",)),
            ("friends", 1, 2, "update", ("id",)),
            ("friends", 2, 1, "insert", ()),
        ],
        1,
    )
    changes = Snapshot.open(spark, str(tmp_path))
    assert to_multiset(changes["users_upserts"]) == to_multiset(
        read_export(new)["users"][1:]
    )
    assert to_multiset(changes["users_in_servers_deletes"]) == {(2, 7): 1}


def test_applying_diff_reproduces_new_snapshot(spark, odd_export, export, tmp_path):
    new = export(**generate_edge_case_tables(seed=8))
    original_tables = read_export(odd_export)
    main(["diff_snapshots", odd_export, new, "--output", f"{tmp_path}/changes"], spark)
    apply_changes(spark, odd_export, f"{tmp_path}/changes", f"{tmp_path}/copy")
    actual = Snapshot.open(spark, f"{tmp_path}/copy")
    expected = read_export(new)
    for name, table in STORED_TABLES.items():
        columns = [column for column in table.columns if column != "opened_with"]
        assert actual[name].columns == table.columns
        assert to_multiset(actual[name], *columns) == to_multiset(
            expected[name], *columns
        )
    assert read_export(odd_export) == original_tables
    assert diff_snapshots(spark, actual, new).collect() == []


def test_unchanged_messages_are_not_shuffled(
    spark, export, tmp_path, late_broadcasts, written_plans
):
    old, new = (
        export(messages_in_servers=[message(n, 1, 7) for n in range(k)]) for k in (3, 4)
    )
    diff_snapshots(spark, old, new, str(tmp_path))
    upserts_df = Snapshot.open(spark, str(tmp_path))["messages_in_servers_upserts"]
    assert to_multiset(upserts_df, "id", "message") == {(3, "m3"): 1}
    assert find_message_shuffles(written_plans) == []


def test_narrow_tables_without_updates_are_read_once(
    spark, export, tmp_path, written_inputs
):
    # The oversized gift type is synthetic test data.
    gift = {"id": 1, "sender_id": 1, "receiver_id": None, "gift_type": "é" * 40}
    accounts = [{"id": n, "user_id": n, "balance": 5, "opened_with": 9} for n in (1, 2)]
    old = export(
        friends=edges([(1, 2), (3, 4)]), points_balance=[{**accounts[0], "balance": 9}]
    )
    new = export(
        friends=edges([(1, 2), (2, 1)]),
        points_balance=accounts,
        gifts_transactions=[gift],
    )
    diff_snapshots(spark, old, new, str(tmp_path))
    changes = Snapshot.open(spark, str(tmp_path))
    assert to_multiset(changes["friends_upserts"]) == {(2, 2, 1): 1}
    assert to_multiset(changes["friends_deletes"]) == {(3, 4): 1}
    assert to_multiset(changes["points_balance_upserts"]) == to_multiset(accounts)
    assert to_multiset(changes["gifts_transactions_upserts"]) == to_multiset([gift])
    for name in ("friends", "gifts_transactions"):
        assert written_inputs.count(f"{name}.parquet") == 2, "once in each snapshot"


def test_null_and_duplicate_keys_upsert_each_new_row_at_most_once(
    spark, export, tmp_path
):
    # The rows with null or duplicate keys are synthetic test data.
    old = export(
        audit_logs=[{"id": 1, "server_id": 1}],
        points_balance=[{"id": 1, "balance": 1}] * 2,
        users_in_servers=[member(None, 7)],
        friends=edges([(1, 2)]) * 2,
    )
    new = export(
        audit_logs=[{"id": 1, "server_id": n} for n in (1, 2)],
        points_balance=[{"id": 1, "balance": 2}],
        users_in_servers=[member(None, 7), member(1, 7)],
        friends=edges([(1, 2)]) * 2,
        gifts_transactions=[{"id": 1}] * 2,
    )
    assert to_multiset(
        diff_snapshots(spark, old, new, str(tmp_path)), "table_name", "key_1", "change"
    ) == {
        ("audit_logs", 1, "update"): 1,
        ("points_balance", 1, "update"): 2,
        ("users_in_servers", None, "delete"): 1,
        ("users_in_servers", None, "insert"): 1,
        ("users_in_servers", 1, "insert"): 1,
        ("gifts_transactions", 1, "insert"): 2,
    }
    changes = Snapshot.open(spark, str(tmp_path))
    assert to_multiset(changes["audit_logs_upserts"], "id", "server_id") == {
        (1, 1): 1,
        (1, 2): 1,
    }
    assert to_multiset(changes["points_balance_upserts"], "id", "balance") == {
        (1, 2): 1
    }
    assert to_multiset(changes["users_in_servers_upserts"]) == {(1, 7, 2): 1}
    assert to_multiset(changes["users_in_servers_deletes"]) == {(None, 7): 1}
    assert to_multiset(changes["gifts_transactions_upserts"], "id", "gift_type") == {
        (1, None): 2
    }
    assert not to_multiset(changes["friends_upserts"]) and not to_multiset(
        changes["points_transactions_upserts"]
    )

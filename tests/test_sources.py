"""Tests for loading, publishing, archiving and dumping tables."""

import json
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from guildbook.audits.integrity import check_foreign_keys, check_stored_rows
from guildbook.plans.ingestion import admit_members, post_messages, register_users
from guildbook.plans.snapshots import archive_messages, compact_snapshot, load_snapshot
from guildbook.sources import output
from guildbook.sources.csv_dump import export_dump, import_dump
from guildbook.sources.output import Output
from guildbook.sources.schema_check import SchemaMismatch
from guildbook.sources.snapshot import Snapshot
from guildbook.sources.tables import load_table, write_table
from tests.support.tables import (
    at,
    to_multiset,
    column_by_key,
    edges,
    sequence_requests,
    message,
    read_export,
    to_records,
    make_request,
    server,
    user,
)

MESSAGES = "messages_in_servers"


def test_load_snapshot_quarantines_foreign_key_violations(spark, export, tmp_path):
    source = export(
        users=[user(1)],
        servers=[server(1)],
        messages_in_servers=[message(1, 1, None), message(2, 98, 99)],
        audit_logs=[{"id": 1, "message_id": 1}, {"id": 2, "message_id": 2}],
    )
    row_counts = column_by_key(
        load_snapshot(spark, source, str(tmp_path)), "table_name", "n_written"
    )
    snapshot = Snapshot.open(spark, str(tmp_path))

    assert (len(row_counts), row_counts[MESSAGES], row_counts["friends"]) == (12, 1, 0)
    assert {
        (row["table_name"], json.loads(row["row"])["id"]): dict(row["broken"])
        for row in to_records(snapshot["quarantine"])
    } == {
        (MESSAGES, 2): {"user_id": "98", "server_id": "99"},
        ("audit_logs", 2): {"message_id": "2"},
    }
    assert check_foreign_keys(spark, snapshot).filter("n_orphans = 0").count() == 19
    roles_df, gifts_df = (
        snapshot.files[name].read(spark) for name in ("roles", "gift_inventory")
    )
    assert column_by_key(roles_df, "name", "permissions")["Member"] == [
        "Read",
        "Write",
        "Delete",
    ]
    assert column_by_key(gifts_df, "type", "price")["fragrance"] == 300


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda users: users.drop_columns("bio"),
            "bio should be string but is missing",
        ),
        (
            lambda users: users.set_column(0, "id", users["username"]),
            "id should be bigint but is string",
        ),
    ],
)
def test_load_snapshot_raises_on_schema_mismatch(spark, export, damage, complaint):
    source = export(users=[user(1)])
    path = f"{source}/users.parquet"
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatch, match=complaint):
        load_snapshot(spark, source)


def test_counts_constraint_violations_in_stored_rows(spark, export):
    source = export(
        users=[
            user(1),
            user(2, username="u1"),
            user(3, badge="?", bio="x" * 501),
            user(4, None),
        ],
        servers=[server(1, description="x" * 501)],
        friends=edges([(1, 1), (1, 2), (1, 2), (1, 2)]),
    )
    counts_by_table = {
        row[0]: row[1:] for row in to_multiset(check_stored_rows(spark, source))
    }
    assert counts_by_table.pop("users") == (4, 1, 0, 1, 0, 1)
    assert counts_by_table.pop("servers") == (1, 0, 1, 0, 0, 0)
    assert counts_by_table.pop("friends") == (4, 0, 0, 0, 1, 2)
    assert list(counts_by_table.values()) == [(0,) * 6] * 7


def test_compaction_preserves_rows_in_single_part(spark, export, tmp_path):
    target = Output(spark, export(servers=[server(1), server(2)]), str(tmp_path))
    updates_df = Snapshot.open(
        spark, export(servers=[server(2, icon="new.png"), server(3)])
    )["servers"]
    target.upsert("servers", updates_df.filter("id = 2"), ["id"]).append(
        "servers", updates_df.filter("id = 3")
    )
    target.publish()

    sizes_df = compact_snapshot(spark, str(tmp_path), str(tmp_path))
    files = Snapshot.open(spark, str(tmp_path)).files["servers"]
    assert column_by_key(sizes_df, "table_name", "n_rows")["servers"] == 3
    assert (len(files.parts), len(files.patches)) == (1, 0)
    assert column_by_key(files.read(spark), "id", "icon") == {
        1: None,
        2: "new.png",
        3: None,
    }


def test_written_files_are_sorted_by_lookup_key(spark, sample_export, tmp_path):
    users_df = load_table(spark, f"{sample_export}/users.parquet", "users")
    write_table(users_df, str(tmp_path / "users"), "users")
    files = sorted((tmp_path / "users").glob("*.parquet"))
    names = [
        name.encode()
        for f in files
        for name in pq.read_table(f)["username"].to_pylist()
    ]
    assert len(names) == users_df.count()
    assert all(a < b for a, b in pairwise(names))


def test_chained_jobs_apply_each_request_exactly_once(spark, export, tmp_path):
    # The password hash is a dummy test value.
    signup = make_request(
        "signup", username="new", password_hash="made-up", verified=True
    )
    post = make_request("post", user_id=1, message="hello")
    source = export(row_writes=sequence_requests(signup, post) * 2)
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")

    register_users(spark, source, first_path)
    assert to_multiset(post_messages(spark, first_path, second_path)) == to_multiset(
        post_messages(spark, first_path, second_path)
    )
    snapshot = Snapshot.open(spark, second_path)
    assert to_multiset(snapshot[MESSAGES], "id", "user_id", "is_deleted") == Counter(
        [(1, 1, False)]
    )
    assert column_by_key(snapshot["users"], "id", "password_hash") == {1: "made-up"}
    assert "password_hash" not in snapshot["signup_outcomes"].columns
    assert Snapshot.open(spark, first_path)[MESSAGES].isEmpty()


def test_small_writes_are_auto_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(output, "WRITES_PER_MERGE", 2)

    def make_df(value_expr, *ids):
        return (
            spark.range(10)
            .filter(f"id IN ({', '.join(map(str, ids))})")
            .selectExpr("id", value_expr)
        )

    target = Output(spark, None, str(tmp_path / "here"))
    target.replace("t", make_df("0 AS value", 0, 9)).publish()
    for n in range(1, 6):
        target.upsert("t", make_df(f"{n} AS value", n - 1, 9), ["id"])
        target.append("t", make_df("-1 AS value", n)).publish()

    copy_path = shutil.copytree(tmp_path / "here", tmp_path / "copy")
    snapshot = Snapshot.open(spark, str(copy_path))
    assert to_multiset(snapshot["t"]) == Counter(
        [*((n, n + 1) for n in range(5)), (5, -1), (9, 5)]
    )
    assert (len(snapshot.files["t"].parts), len(snapshot.files["t"].patches)) == (3, 2)
    assert all("/copy/" in path for path in snapshot["t"].inputFiles())


def test_publish_is_atomic_when_one_table_fails(spark, tmp_path):
    Output(spark, None, str(tmp_path)).replace("a", spark.range(1)).publish()
    target = Output(spark, None, str(tmp_path)).replace("a", spark.range(2))
    target.replace(
        "b", spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
    )
    with pytest.raises(Exception, match="disk full"):
        target.publish()
    assert Snapshot.open(spark, str(tmp_path))["a"].count() == 1


def test_concurrent_writers_cannot_publish_same_version(spark, tmp_path):
    first_writer, second_writer = (Output(spark, None, str(tmp_path)) for _ in range(2))
    first_writer.replace("a", spark.range(1)).publish()
    with pytest.raises(FileExistsError):
        second_writer.replace("a", spark.range(2)).publish()


def test_archive_overwrites_only_selected_month_partition(spark, export, tmp_path):
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    initial_rows = [
        message(1, 1, 1, -1),
        message(2, 1, 1, 0),
        message(3, 1, 1, sent_at=None),
    ]
    all_rows = [*initial_rows, message(4, 1, 1, -1), message(5, 1, 1, 0)]
    archive_messages(spark, export(messages_in_servers=initial_rows), str(tmp_path))
    totals_df = archive_messages(
        spark, export(messages_in_servers=all_rows), str(tmp_path), [march]
    )

    assert column_by_key(totals_df, "month", "n_messages") == {
        february: 1,
        march: 2,
        None: 1,
    }
    partition_paths = Snapshot.open(spark, str(tmp_path)).files[MESSAGES].parts
    months = sorted(path.rpartition("=")[2] for path in partition_paths)
    assert months == ["2024-02-01", "2024-03-01", "unknown"]


def test_archived_files_are_sorted_by_server_and_time(spark, sample_export, tmp_path):
    archive_messages(spark, sample_export, str(tmp_path))
    files = list(tmp_path.glob("*/*/month=2024-*/*.parquet"))
    assert len(files) >= 4
    for file in files:
        keys = pq.read_table(file, columns=["server_id", "sent_at"]).drop_null()
        assert keys == keys.sort_by(
            [("server_id", "ascending"), ("sent_at", "ascending")]
        )


@pytest.mark.parametrize("table", [MESSAGES, "points_balance"])
def test_csv_dump_round_trip_is_lossless(spark, odd_export, tmp_path, table):
    export_dump(Snapshot.open(spark, odd_export)[table], str(tmp_path / "dump"), table)
    imported_df = import_dump(spark, str(tmp_path / "dump"), table)
    assert to_multiset(imported_df) == to_multiset(read_export(odd_export)[table])


def test_invalid_csv_records_are_quarantined(spark, tmp_path):
    # All but the first record are deliberately corrupted for the test.
    lines = [
        "id,user_id,server_id,message,attachment,sent_at,is_deleted",
        r"1,\N,2,fine,\N,2024-03-01 05:00:00.000000+05:00,false",
        r"2,seven,2,not a number,\N,\N,false",
        r"3,1,2,\N,\N,\N,false",
        "4,1,2,cut short",
    ]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    imported_df = import_dump(
        spark, str(tmp_path / "dump.csv"), MESSAGES, str(tmp_path / "out")
    )

    assert to_records(imported_df) == [
        message(1, None, 2, message="fine", attachment=None)
    ]
    quarantine_df = Snapshot.open(spark, str(tmp_path / "out"))[
        f"{MESSAGES}_quarantine"
    ]
    assert column_by_key(quarantine_df, "id", "reason") == {
        2: "malformed",
        3: "not_null",
        4: "malformed",
    }


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("users", "verified"),
        ("users", "bio"),
        ("messages_in_servers", "sent_at"),
        ("points_balance", "opened_with"),
        ("users_in_servers", "role_id"),
    ],
)
def test_detects_column_missing_from_later_file(
    spark, tmp_path, odd_export, table, column
):
    rows = pq.read_table(f"{odd_export}/{table}.parquet")
    path = tmp_path / "two files"
    path.mkdir()
    for name in "ab":
        pq.write_table(rows, path / f"{name}.parquet")
    assert load_table(spark, str(path), table).count() == 2 * len(rows)

    pq.write_table(rows.drop_columns(column), path / "c.parquet")
    snapshot = Snapshot.open(spark, odd_export)
    invalid_snapshot = snapshot.with_files(
        {table: replace(snapshot.files[table], parts=[str(path)])}
    )
    with pytest.raises(SchemaMismatch, match=f"c.parquet: {column} .* missing"):
        load_snapshot(spark, invalid_snapshot)


def test_detects_type_mismatch_between_files(spark, tmp_path, odd_export):
    users = pq.read_table(f"{odd_export}/users.parquet")
    pq.write_table(users, tmp_path / "a.parquet")
    pq.write_table(
        users.set_column(0, "id", users["id"].cast("string")), tmp_path / "b.parquet"
    )
    with pytest.raises(SchemaMismatch, match="differ in a type"):
        load_table(spark, str(tmp_path), "users")


def test_admit_members_raises_on_missing_verified_column(spark, export):
    source = export(users=[user(1, verified=False)])
    path = f"{source}/users.parquet"
    pq.write_table(pq.read_table(path).drop_columns("verified"), path)
    with pytest.raises(SchemaMismatch, match="verified"):
        admit_members(spark, source)


def test_imports_plain_csv_database_export(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,user_id,server_id,message,attachment,sent_at,is_deleted\n"
        "1,7,,C:\\new,,2024-03-01 01:00:00+01,f\n"
        '2,7,1,"two\n""lines""","",2024-03-01 00:00:01,t\n'
        "3,seven,1,x,,,f\n"
    )
    output_path = str(tmp_path / "out")
    table = "messages_in_servers"
    assert to_multiset(
        import_dump(spark, str(tmp_path / "in.csv"), table, output_path, plain=True)
    ) == Counter(
        [
            (1, 7, None, "C:\\new", None, at(0), False),
            (2, 7, 1, 'two\n"lines"', "", at(1), True),
        ]
    )
    quarantine_df = Snapshot.open(spark, output_path)[f"{table}_quarantine"]
    assert column_by_key(quarantine_df, "id", "reason") == {3: "malformed"}

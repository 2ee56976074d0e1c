"""Test that streams match batch results regardless of batching, redelivery, delays or restarts."""

from collections import Counter
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from guildbook.distributed import workspace
from guildbook.jobs import all_jobs
from guildbook.plain_sql import plain_sql
from guildbook.sources.folders import Folder
from guildbook.sources.manifest import Manifest
from guildbook.sources.snapshot import Snapshot
from guildbook.streaming import activity, alerts, ledger, requests
from guildbook.streaming.backfill import read_stream
from tests.support.serial_service import LEDGER_KINDS, SerialService
from tests.support.tables import (
    query_duckdb,
    at,
    to_multiset,
    make_balances,
    column_by_key,
    sequence_requests,
    message,
    read_export,
    collect_reasons,
    make_request,
    server,
    user,
    write_export,
    write_rows,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a runner that restarts a job for each input batch and returns the output snapshot."""

    def run_batches(job, table, source, *batches):
        for batch_index, rows in enumerate(batches):
            write_rows(tmp_path / "in" / f"{batch_index}.parquet", table, rows)
            stream_df = read_stream(spark, str(tmp_path / "in"), table)
            writer = job(stream_df, source, str(tmp_path / "out"))
            writer.trigger(availableNow=True).start().awaitTermination()
        return Snapshot.open(spark, str(tmp_path / "out"))

    return run_batches


@pytest.fixture
def stop_in_second_batch(monkeypatch):
    """Inject a single failure just before or just after a job publishes its second micro-batch."""

    def inject_failure(after_publishing):
        publish, call_counter = Manifest.publish, count(1)

        def publish_with_failure(manifest, folder):
            should_fail = next(call_counter) == 2
            if after_publishing or not should_fail:
                publish(manifest, folder)
            if should_fail:
                raise InterruptedError

        monkeypatch.setattr(Manifest, "publish", publish_with_failure)

    return inject_failure


def test_ledger_recovers_from_mid_batch_failure(
    spark, odd_export, tmp_path, stop_in_second_batch
):
    stop_in_second_batch(after_publishing=False)
    with pytest.raises(StreamingQueryException):
        ledger.stream_settle_ledger(spark, odd_export, str(tmp_path))
    balances_df = ledger.stream_settle_ledger(spark, odd_export, str(tmp_path))

    model = SerialService(read_export(odd_export)).apply(LEDGER_KINDS)
    assert to_multiset(balances_df) == Counter(
        (*row, model.n_debits[row[0]], model.n_credits[row[0]])
        for row in to_multiset(
            model.tables["points_balance"], "id", "user_id", "balance"
        )
    )
    snapshot = Snapshot.open(spark, str(tmp_path))
    for table in ("points_transactions", "gifts_transactions"):
        assert to_multiset(snapshot[table]) == to_multiset(model.tables[table])


def test_ledger_does_not_broadcast_large_tables(
    spark, export, monkeypatch, written_plans
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 0, raising=False)
    source = export(
        users=[user(1), user(2)],
        points_balance=make_balances((1, 10), (2, 0)),
        procedure_calls=sequence_requests(
            make_request("transfer", user_id=1, other_id=2, amount=4)
        ),
    )
    balances_df = workspace.materialize(ledger.stream_settle_ledger(spark, source))
    assert to_multiset(balances_df) == Counter([(1, 1, 6, 1, 0), (2, 2, 4, 0, 1)])
    assert "BroadcastExchange" not in "".join(written_plans)


def test_retry_of_published_batch_is_idempotent(
    spark, export, tmp_path, stop_in_second_batch
):
    source = export(messages_in_servers=[message(n, n % 2, 1, n) for n in range(9)])
    stop_in_second_batch(after_publishing=True)
    with pytest.raises(StreamingQueryException):
        activity.stream_server_activity(spark, source, str(tmp_path))
    hourly_df = activity.stream_server_activity(spark, source, str(tmp_path))
    assert to_multiset(hourly_df) == Counter([(1, at(0), 9, 2, 0)])


def test_patches_contain_only_updates_to_existing_hours(spark, feed):
    first_batch = [message(n, 1, 1, 3600 * n) for n in range(3)]
    second_batch = [
        message(3, 2, 1, 5),
        message(4, 1, 1, 3600 * 4),
        message(5, 1, 2, 3600),
    ]
    snapshot = feed(
        activity.count_server_hours,
        "messages_in_servers",
        None,
        first_batch,
        second_batch,
    )
    files = snapshot.files["server_hours"]
    assert to_multiset(files.scan(spark, *files.patches)) == Counter(
        [(1, at(0), 2, 2, 0)]
    )
    assert snapshot["server_hours"].count() == 5


def test_hourly_counts_are_exact_with_nulls_duplicates_and_empty_batches(
    feed, export, monkeypatch
):
    monkeypatch.setattr("guildbook.sources.output.WRITES_PER_MERGE", 2)
    # The invalid rows are synthetic test data.
    batches = (
        [message(1, 1, None), message(2, 1, 1, sent_at=None)],
        [message(3, 1, 1), message(3, 1, 1), message(4, None, 1, 3600, attachment="")],
        [
            message(3, 1, 1),
            message(None, 2, 1, message=None),
            message(5, None, 2, 7200),
        ],
        [],
        [
            message(6, None, 1, 3601),
            message(7, 2, 1, 1),
            message(8, 2, 2, 7201, attachment="a"),
        ],
    )
    snapshot = feed(activity.count_server_hours, "messages_in_servers", None, *batches)
    source = export(messages_in_servers=[row for batch in batches for row in batch])
    expected = query_duckdb(source, plain_sql(activity.stream_server_activity))
    assert to_multiset(snapshot["server_hours"]) == to_multiset(expected)
    assert to_multiset(snapshot["server_hour_posters"]) == Counter(
        [(1, at(0), 1), (1, at(0), 2), (2, at(7200), 2)]
    )


def test_rerunning_completed_backfill_is_idempotent(spark, export, tmp_path):
    source = export(
        row_writes=sequence_requests(
            *[make_request("join", username="u1", server_name="s1")] * 4
        )
    )
    for _ in range(2):
        assert requests.stream_admissions(spark, source, str(tmp_path)).count() == 4


def test_mismatched_checkpoint_fails_instead_of_skipping_rows(spark, feed, tmp_path):
    batches = [message(1, 1, 1)], [message(2, 1, 1)]
    feed(activity.count_server_hours, "messages_in_servers", None, *batches)
    stream_df = read_stream(spark, str(tmp_path / "in"), "messages_in_servers")
    writer = activity.count_server_hours(stream_df, None, str(tmp_path / "out"))
    writer = writer.option("checkpointLocation", str(tmp_path / "elsewhere"))
    with pytest.raises(StreamingQueryException, match="is behind the tables"):
        writer.trigger(availableNow=True).start().awaitTermination()


def test_flood_alert_is_created_and_updated_across_batches(feed):
    messages = [message(n, 1, 1, n) for n in range(5)]
    job = partial(alerts.alert_on_floods, per_minute=3)
    snapshot = feed(
        job, "messages_in_servers", None, messages[:2], messages[2:4], messages[4:]
    )
    assert to_multiset(snapshot["flood_alerts"]) == Counter([(1, 1, at(0), 5)])


def test_ledger_rejects_late_calls_and_deduplicates_redeliveries(export, feed):
    source = export(users=[user(1)], points_balance=make_balances((1, 100)))
    first, second, third = sequence_requests(
        *[make_request("transfer", user_id=1, amount=10)] * 3
    )
    snapshot = feed(
        ledger.settle_in_batches,
        "procedure_calls",
        source,
        [first, third],
        [second, third],
    )
    assert collect_reasons(snapshot["ledger_outcomes"]) == [None, "late_command", None]
    assert snapshot["ledger_outcomes"].count() == 3
    assert column_by_key(snapshot["points_balance"], "id", "balance") == {1: 80}


def test_gift_spending_matches_serial_model(spark, odd_export):
    model = SerialService(read_export(odd_export)).apply(["gift"])
    expected = Counter()
    for sender in {row["user_id"] for row in model.outcomes} - {None}:
        costs = [
            row.get("cost", 0) for row in model.outcomes if row["user_id"] == sender
        ]
        accounts = model.find("points_balance", user_id=sender)
        balance = accounts[0]["balance"] if len(accounts) == 1 else None
        expected[
            sender, len(costs) - costs.count(0), costs.count(0), sum(costs), balance
        ] += 1
    assert to_multiset(ledger.stream_gift_spending(spark, odd_export)) == expected


@pytest.mark.parametrize(
    ("job", "kind", "table"),
    [
        (requests.stream_post_messages, "post", "messages_in_servers"),
        (requests.stream_make_friends, "friend", "friends"),
    ],
)
def test_new_rows_are_written_exactly_once(
    spark, odd_export, tmp_path, job, kind, table
):
    tables = read_export(odd_export)
    expected = SerialService(tables).apply([kind]).tables[table]
    inserted_rows = expected[len(tables[table]) :]

    result_df = job(spark, odd_export, str(tmp_path))
    stored_df = Snapshot.open(spark, str(tmp_path))[table]
    data_columns = [
        column for column in result_df.columns if column not in ("seq", "id")
    ]
    assert to_multiset(result_df, *data_columns) == to_multiset(
        inserted_rows, *data_columns
    )
    assert to_multiset(result_df, "id") == to_multiset(inserted_rows, "id")
    assert to_multiset(stored_df, *stored_df.columns[1:]) == to_multiset(
        expected, *stored_df.columns[1:]
    )


def test_late_edit_updates_only_columns_without_newer_edits(export, feed):
    older_edit, newer_edit, empty_edit = sequence_requests(
        make_request(
            "edit_message", message_id=1, message="older", attachment="older.png"
        ),
        make_request("edit_message", message_id=1, attachment=None),
        make_request("edit_message", message_id=1),
    )
    source = export(messages_in_servers=[message(1, 1, 1, attachment="stored.png")])
    snapshot = feed(
        requests.merge_message_edits,
        "row_writes",
        source,
        [newer_edit, empty_edit],
        [older_edit, newer_edit],
    )
    assert to_multiset(
        snapshot["messages_in_servers"], "message", "attachment"
    ) == Counter([("older", None)])
    assert collect_reasons(snapshot["edit_message_outcomes"]) == [
        None,
        None,
        "nothing_to_set",
    ]


def test_late_message_merges_two_sessions(feed):
    first_batch = [message(1, 1, 1, 0), message(2, 1, 2, 3600)]
    late_batch = [message(3, 1, 2, 1800), message(4, 1, None, -1800)]
    snapshot = feed(
        activity.track_sessions, "messages_in_servers", None, first_batch, late_batch
    )
    sessions_df = snapshot["user_sessions"].filter("NOT absorbed").drop("absorbed")
    assert to_multiset(sessions_df) == Counter([(1, at(-1800), at(3600), 4, 2)])


def test_detects_late_calls_when_timestamp_spans_batches(feed):
    def make_calls(*arrivals):
        return [
            {"seq": seq, "kind": "open", "received_at": at(seconds)}
            for seq, seconds in arrivals
        ]

    batches = make_calls((5, 0), (9, 1), (2, 1)), make_calls(
        (7, 1), (3, 1), (2, 1), (5, 0), (8, 2)
    )
    snapshot = feed(ledger.watch_late_calls, "procedure_calls", None, *batches)
    assert to_multiset(snapshot["late_calls"], "seq", "high_seq") == Counter(
        [(2, 5), (3, 5), (8, 9)]
    )


def test_flood_alert_includes_messages_arriving_days_late(spark, export):
    flood_messages = [message(n, 1, 1, n % 60) for n in (*range(4), *range(100, 104))]
    newer_messages = [message(n, 2, 1, 3 * 86_400 + 60 * n) for n in range(10, 30)]
    source = export(messages_in_servers=flood_messages + newer_messages)
    assert to_multiset(alerts.stream_flood_alerts(spark, source)) == Counter(
        [(1, 1, at(0), 8)]
    )


def make_tables_for_days(n_days):
    """Build a small dataset with the same mix of requests and messages for each day."""

    def make_daily_requests(n):
        return [
            # The password hash is a dummy test value.
            make_request(
                "signup", username=f"new{n}", password_hash="x", verified=True
            ),
            make_request("join", username=f"u{n}", server_name="s1"),
            make_request("post", user_id=n, server_id=1, message=f"post {n}"),
            make_request("edit_message", message_id=n, message=f"edit {n}"),
            make_request("friend", user_id=n, other_id=n + 1),
            make_request("delete", user_id=0, message_id=n, server_id=1),
            make_request("gift", user_id=0, other_id=n, gift_type="earplugs"),
            make_request("transfer", user_id=0, other_id=1, amount=5)
            | {"received_at": at(8 * n)},
        ]

    request_log = sequence_requests(
        *(row for n in range(n_days) for row in make_daily_requests(n))
    )
    return {
        "users": [*map(user, range(9))],
        "servers": [server(1)],
        "points_balance": make_balances((0, 100), (1, 0)),
        "messages_in_servers": [message(n, 0, 1) for n in (*range(4 * n_days), 99)],
        "row_writes": request_log,
        "procedure_calls": request_log,
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_failures_and_ingests_new_rows(
    spark, tmp_path, monkeypatch, name
):
    """Fail before a commit, restart and fail after a commit, then restart with new input rows."""
    job = STREAMING_JOBS[name]
    output_path = str(tmp_path / "out")
    source = write_export(tmp_path / "export", make_tables_for_days(2))
    # Spark's built-in file sink commits admissions after a batch is delivered, so patch delivery.
    target_class, method_name = (
        (Folder, "move") if name == "stream_admissions" else (Manifest, "publish")
    )
    commit = getattr(target_class, method_name)
    attempts = count(1)

    def commit_with_failures(*args):
        attempt = next(attempts)
        if attempt != 2:
            commit(*args)
        if attempt in (2, 3):
            raise InterruptedError

    monkeypatch.setattr(target_class, method_name, commit_with_failures)
    for _ in range(2):
        with pytest.raises((StreamingQueryException, InterruptedError)):
            job(spark, source, output_path)
    write_export(tmp_path / "export", make_tables_for_days(3))
    resumed_rows = to_multiset(job(spark, source, output_path))

    reference_sql = plain_sql(job)
    expected = (
        query_duckdb(source, reference_sql) if reference_sql else job(spark, source)
    )
    assert resumed_rows and resumed_rows == to_multiset(expected)
    for file in (tmp_path / "out" / "_backfill").rglob("*.parquet"):
        assert "password_hash" not in pq.read_schema(file).names

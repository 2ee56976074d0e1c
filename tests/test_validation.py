"""Tests for defaults, constraints and ids on caller-built rows rather than request logs."""

from collections import Counter
from decimal import Decimal

from guildbook.operators.edits import apply_updates
from guildbook.operators.inserts import apply_defaults, insert_rows
from guildbook.operators.social import join_servers
from guildbook.operators.validation import (
    check_lengths,
    coerce_decimals,
    normalize_timestamps,
)
from guildbook.sources.snapshot import Snapshot
from tests.support.tables import (
    at,
    to_multiset,
    column_by_key,
    member,
    collect_reasons,
    server,
    make_transfers,
    user,
)


def make_sequenced_df(spark, schema, *rows):
    rows = [(seq, *row) for seq, row in enumerate(rows, 1)]
    return spark.createDataFrame(rows, f"seq bigint, {schema}")


def test_length_check_truncates_only_excess_trailing_spaces(spark):
    names = "🙂" * 24, "a" * 25, "a" * 23 + "   ", "a" * 24 + "\t"
    checked_df = check_lengths(
        make_sequenced_df(spark, "username string", *zip(names)), "users"
    )
    assert collect_reasons(checked_df) == [None, "too_long", None, "too_long"]
    assert column_by_key(checked_df, "seq", "username")[3] == "a" * 23 + " "


def test_decimals_round_half_away_from_zero(spark):
    amounts = Decimal("1.005"), Decimal("-1.005"), Decimal("999999.995"), None
    input_df = make_sequenced_df(spark, "balance decimal(14,3)", *zip(amounts))
    coerced_df = coerce_decimals(input_df, "points_balance")
    assert collect_reasons(coerced_df) == [None, None, "numeric_overflow", None]
    assert to_multiset(coerced_df, "balance") == Counter(
        zip([Decimal("1.01"), Decimal("-1.01"), None, None])
    )


def test_timestamps_round_to_nearest_second(spark):
    pre_epoch_seconds = -2_000_000_000
    input_df = make_sequenced_df(
        spark,
        "sent_at timestamp",
        [at(1.499999)],
        [at(1.5)],
        [at(pre_epoch_seconds - 0.5)],
    )
    rounded = column_by_key(
        normalize_timestamps(input_df, "messages_in_servers"), "seq", "sent_at"
    )
    assert rounded == {1: at(1), 2: at(2), 3: at(pre_epoch_seconds)}


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    result_df = apply_defaults(
        make_sequenced_df(spark, "badge string", [None]), "users"
    )
    assert list(to_multiset(result_df, "badge", "pfp", "status", "bio")) == [
        (None, "xyz.jpg", "Active", None)
    ]


def test_generic_insert_enforces_constraints_and_assigns_ids(spark, export):
    source = export(users=[user(1)], points_transactions=make_transfers([(1, 1, 1)]))
    input_df = make_sequenced_df(
        spark,
        "sender_id bigint, amount_sent double",
        *((1, 5.0), (1, 0.004), (1, None), (99, 5.0), (1, float("nan")), (None, 1.0)),
    )
    change = insert_rows(Snapshot.open(spark, source), input_df, "points_transactions")
    assert collect_reasons(change.outcomes) == [
        *(None, "check_violation", "not_null", "foreign_key", "numeric_overflow", None)
    ]
    inserted_df = change.new_rows("points_transactions")
    assert to_multiset(inserted_df) == Counter([(2, 1, None, 5), (3, None, None, 1)])


def test_join_servers_validates_requests_by_id(spark, export):
    source = export(
        users=[user(1), user(2, verified=False)],
        servers=[server(1, security_level="Level 2"), server(2)],
        users_in_servers=[member(1, 1)],
    )
    cases = [
        ((2, 1, 99), "unverified"),
        ((2, 2, None), None),
        ((1, 1, 99), "duplicate_key"),
        ((99, 1, 2), "foreign_key"),
        ((None, 1, 2), "not_null"),
        ((1, 2, 99), "foreign_key"),
        ((1, 2, 2), None),
        ((1, 2, 99), "duplicate_key"),
    ]
    requests_df = make_sequenced_df(
        spark,
        "user_id bigint, server_id bigint, role_id int",
        *(row for row, _ in cases),
    )
    change = join_servers(Snapshot.open(spark, source), requests_df)
    assert collect_reasons(change.outcomes) == [reason for _, reason in cases]


def test_update_outcomes_omit_accepted_text_and_password_hashes(spark, export):
    # The password hashes are dummy test values.
    updates_df = make_sequenced_df(
        spark,
        "id bigint, column_list array<string>, bio string, password_hash string",
        (1, ["bio", "password_hash"], "first", "made-up"),
        (1, ["bio"], "second", None),
        (1, ["bio", "password_hash"], "x" * 501, "also-made-up"),
    )
    change = apply_updates(
        Snapshot.open(spark, export(users=[user(1)])), updates_df, "users"
    )
    assert to_multiset(change.updated["users"], "bio", "password_hash") == Counter(
        [("second", "made-up")]
    )
    assert column_by_key(change.outcomes, "seq", "bio") == {
        1: None,
        2: None,
        3: "x" * 501,
    }
    assert "password_hash" not in change.outcomes.columns

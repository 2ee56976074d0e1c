"""Tests for the audit jobs, using small tables with hand-computed expected results."""

from collections import Counter
from decimal import Decimal

from guildbook.audits.conduct import audit_deletions, audit_posting_rights
from guildbook.audits.integrity import (
    audit_duplicate_accounts,
    check_foreign_keys,
    reconcile_balances,
)
from guildbook.catalog import MUTED
from tests.support.tables import (
    to_multiset,
    make_balances,
    member,
    message,
    server,
    make_transfers,
    user,
)


def test_flags_posts_without_membership_or_write_permission(spark, export):
    members = [member(1, 1), member(2, 1, MUTED), member(3, 2), member(4, 1, None)]
    posts = [message(10 + n, author, 1) for n, author in enumerate([1, 2, 3, 4, None])]
    result = audit_posting_rights(
        spark, export(users_in_servers=members, messages_in_servers=posts)
    )
    assert to_multiset(result, "message_id", "reason") == Counter(
        [(11, "no_write"), (12, "not_member"), (13, "no_write"), (14, "not_member")]
    )


def test_flags_each_deletion_violation_separately(spark, export):
    columns = ("id", "message_id", "deleted_by_id", "server_id")
    audit_rows = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 1, 2), (4, 3, 9, 1), (5, 1, 9, 2)]
    audit_rows += [(6, None, 1, 1), (7, None, 1, 1), (8, 99, 1, 1)]
    source = export(
        users_in_servers=[member(1, 1), member(1, 2)],
        messages_in_servers=[message(n, 1, 1) for n in (1, 2, 3)],
        audit_logs=[dict(zip(columns, row)) for row in audit_rows],
    )
    assert to_multiset(audit_deletions(spark, source)) == Counter(
        [
            (2, True, False, False),
            (3, False, True, False),
            (4, False, False, True),
            (5, True, True, True),
        ]
    )


def test_duplicate_account_audit_ignores_null_user_ids(spark, export):
    rows = make_balances((1, 5), (2, "0.10"), (None, 1), (None, 1), (2, "0.20"))
    result = audit_duplicate_accounts(spark, export(points_balance=rows))
    assert to_multiset(result) == Counter([(2, 2, Decimal("0.30"), 2)])


def test_reconciliation_reports_shortfall_for_receiver_without_balance_row(
    spark, export
):
    balances = [{**row, "opened_with": 100} for row in make_balances((1, 60), (2, 131))]
    transfers = make_transfers([(1, 2, 30), (1, 3, 10), (2, 2, 7)])
    result = reconcile_balances(
        spark, export(points_balance=balances, points_transactions=transfers)
    )
    assert to_multiset(result) == Counter(
        [(1, 60, 60, 0), (2, 130, 131, 1), (3, 10, 0, -10)]
    )


def test_reports_every_foreign_key_and_excludes_nulls_from_orphans(spark, export):
    source = export(
        users=[user(1)],
        servers=[server(1)],
        users_in_servers=[member(1, 1, 4), member(1, 2, None)],
        messages_in_servers=[
            message(n, author, 1) for n, author in enumerate([1, 8, 8, 9, None])
        ],
    )
    result = to_multiset(check_foreign_keys(spark, source))
    assert result.total() == 19
    assert {row for row in result if row[2:] != (0, 0, 0, 0)} == {
        ("users_in_servers", "user_id", 2, 0, 0, 0),
        ("users_in_servers", "server_id", 2, 0, 1, 1),
        ("users_in_servers", "role_id", 2, 1, 1, 1),
        ("messages_in_servers", "user_id", 5, 1, 3, 2),
        ("messages_in_servers", "server_id", 5, 0, 0, 0),
    }

"""Asking the reports for some keys only, from Python, SQL and the command line."""

import pyarrow.parquet as pq
import pytest

from guildbook.cli import main
from guildbook.plans.moderation import authorize_deletes
from guildbook.reports.directory import (
    lookup_users,
    server_members,
    user_friends,
    user_servers,
)
from guildbook.reports.messages import audit_report
from guildbook.reports.sql_access import (
    SERVER_REPORTS,
    USER_REPORTS,
    VIEWS,
    create_functions,
    create_views,
)
from guildbook.sources.snapshot import Snapshot
from tests.support.tables import (
    to_multiset,
    make_balances,
    column_by_key,
    member,
    message,
    to_records,
    server,
    user,
)


@pytest.fixture(scope="module")
def snapshot(spark, odd_export):
    snapshot = Snapshot.open(spark, odd_export)
    create_views(snapshot)
    create_functions(snapshot)
    return snapshot


@pytest.mark.parametrize("report", USER_REPORTS + SERVER_REPORTS)
def test_a_report_for_one_id_or_a_table_of_ids(spark, snapshot, report):
    key = "user_id" if report in USER_REPORTS else "server_id"
    everything = to_records(report(spark, snapshot))

    def rows_of(*ids):
        return to_multiset(row for row in everything if row[key] in ids)

    assert rows_of(1)
    assert to_multiset(report(spark, snapshot, 1)) == rows_of(1)
    assert to_multiset(
        report(spark, snapshot, spark.sql("VALUES 1, 2, 2, NULL"))
    ) == rows_of(1, 2)
    assert to_multiset(spark.sql(f"SELECT * FROM {report.__name__}(1)")) == rows_of(1)
    by_name = "(SELECT id FROM users WHERE username = 'u1')"
    assert to_multiset(
        spark.sql(f"SELECT * FROM {report.__name__}({by_name})")
    ) == rows_of(1)


@pytest.mark.parametrize("view", VIEWS)
def test_views_equal_the_reports(spark, snapshot, view):
    assert to_multiset(spark.table(view.__name__)) == to_multiset(view(spark, snapshot))


def test_the_deletion_check_in_sql(spark, snapshot):
    calls = snapshot["procedure_calls"].filter("kind = 'delete'").distinct()
    checked = spark.sql(
        """SELECT seq, verdict.* FROM {calls} AS c,
           LATERAL authorize_delete(c.message_id, c.user_id, c.server_id) AS verdict""",
        calls=calls,
    )
    assert to_multiset(checked) == to_multiset(authorize_deletes(spark, snapshot))
    unknown = spark.sql("SELECT * FROM authorize_delete(-99, NULL, 1)")
    assert list(to_multiset(unknown)) == [(None, "accepted", None, None)]


def test_a_single_key_is_pushed_down_to_the_files(spark, snapshot, capsys):
    user_friends(spark, snapshot, 7).explain("formatted")
    lookup_users(spark, snapshot, "u7").explain("formatted")
    plans = capsys.readouterr().out
    assert "EqualTo(user_1_id,7)" in plans
    assert "EqualTo(username,u7)" in plans


def test_the_command_line_passes_options_on(spark, export, tmp_path):
    source = export(
        users=[user(1)], points_balance=make_balances((1, "10.50"), (1, "10.51"))
    )
    main(
        [
            "balances_above",
            source,
            "--threshold",
            "10.5",
            "--result",
            f"{tmp_path}/rich",
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "rich")["balance"].cast("string").to_pylist() == [
        "10.51"
    ]


def test_reports_by_server_name_and_permissions_as_an_array(spark, export):
    source = export(
        users=[user(1)],
        servers=[server(1), server(2)],
        users_in_servers=[member(1, 1, role_id=1), member(1, 2)],
        messages_in_servers=[message(n, 1, n) for n in (1, 2)],
        audit_logs=[
            dict(id=n, message_id=n, deleted_of_id=1, deleted_by_id=1) for n in (1, 2)
        ],
    )
    for report in (server_members, audit_report):
        assert [
            row.server_id for row in report(spark, source, names="s2").collect()
        ] == [2]
    permissions = column_by_key(
        user_servers(spark, source, separator=None), "server_id", "permissions"
    )
    assert permissions == {1: ["Read"], 2: ["Read", "Write", "Delete"]}

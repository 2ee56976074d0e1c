"""Servers as self-contained bundles, to hand over or to host separately.

All bundles share one set of tables, whose rows carry their server's id as ``bundle_id`` and are
sorted by it. So millions of small servers do not make millions of files, a huge server is spread
over many, and reading one bundle skips the files of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildbook.catalog import SECRET_COLUMNS, STORED_TABLES
from guildbook.distributed.workspace import materialize, temporary_steps
from guildbook.functions.expressions import (
    explode_rows,
    named_columns,
    union_all,
    with_columns,
)
from guildbook.reports.directory import server_members
from guildbook.reports.messages import audit_report
from guildbook.reports.selection import Keys, only, filter_by_servers
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.sources.tables import cluster_table

_MEMBERS = "users_in_servers"
_MESSAGES = "messages_in_servers"
_AUDITS = "audit_logs"
# Each report, and the column along which the rows of a huge server are spread over files.
_REPORTS = {server_members: "user_id", audit_report: "victim"}


def export_servers(
    spark: SparkSession, source: Source, output: str | None = None, names: Keys = None
) -> DataFrame:
    """Write a bundle for every server, or for those with exactly the given ``names``.

    A bundle holds the server, its memberships, its messages (also the deleted ones), the audit rows
    of those messages, and every stored user whom these rows name, without the password hash. The
    reports ``server_members`` and ``audit_report`` are written too, with the ``server_name``.
    ``read_bundle`` reads one back.

    Returns, from the written files, one row per bundle and user in it: the user's role there, if
    any, and how often the bundle names them as an author, a victim and a deleter.
    """
    snapshot = Snapshot.open(spark, source)
    target = Output(spark, None, output)

    def add(table: str, rows: DataFrame) -> None:
        columns = [
            name for name in STORED_TABLES[table].columns if name not in SECRET_COLUMNS
        ]
        target.replace(
            table,
            cluster_table(rows.select(*columns, "bundle_id"), table, ["bundle_id"]),
        )

    target.replace(
        "servers",
        cluster_table(only(snapshot["servers"], "server_name", names), "servers"),
    )
    target.replace("roles", snapshot["roles"].coalesce(1))
    with temporary_steps(spark):
        for table in (_MEMBERS, _MESSAGES):
            add(
                table,
                with_columns(
                    _filter_table_by_servers(snapshot, table, names),
                    bundle_id="server_id",
                ),
            )
        written = target.flush()

    homes = written[_MESSAGES].selectExpr("id AS message_id", "bundle_id")
    add(_AUDITS, snapshot[_AUDITS].join(homes, "message_id"))
    exported = snapshot.with_tables(
        {table: written[table] for table in (_MEMBERS, _MESSAGES)}
    )
    for report, spread in _REPORTS.items():
        rows = _with_server_name(written, report(spark, exported))
        by_name = rows.repartitionByRange("server_name", spread).sortWithinPartitions(
            "server_name"
        )
        target.replace(report.__name__, by_name)

    mentioned = (
        _get_user_references(target.flush())
        .selectExpr("bundle_id", "user_id AS id")
        .distinct()
    )
    add("users", snapshot["users"].join(mentioned, "id"))
    return _summarize_users(target.publish())


def read_bundle(spark: SparkSession, bundles: Source, name: str) -> Snapshot:
    """One exported server as a snapshot of its own. An unknown name gives empty tables."""
    written = Snapshot.open(spark, bundles)
    by_name = ("servers", *(report.__name__ for report in _REPORTS))
    frames = {table: only(written[table], "server_name", name) for table in by_name}
    # As a literal, the id reaches the scans and lets them skip files.
    ids = [server.id for server in frames["servers"].select("id").collect()]
    for table in (_MEMBERS, _MESSAGES, _AUDITS, "users"):
        frames[table] = only(written[table], "bundle_id", ids).drop("bundle_id")
    return Snapshot(spark, frames=frames)


def _filter_table_by_servers(snapshot: Snapshot, table: str, names: Keys) -> DataFrame:
    """A table's rows that belong to a stored server, with one of the names if any are given."""
    rows = snapshot[table].filter("server_id IS NOT NULL")
    if names is not None:
        return filter_by_servers(snapshot, rows, None, names)
    # Unknown servers are usually few enough to be ruled out without shuffling the wide rows.
    stored = snapshot["servers"].selectExpr("id AS server_id")
    unknown = rows.select("server_id").distinct().join(stored, "server_id", "left_anti")
    return rows.join(materialize(unknown), "server_id", "left_anti")


def _with_server_name(written: Snapshot, rows: DataFrame) -> DataFrame:
    return (
        written["servers"]
        .selectExpr("id AS server_id", "server_name")
        .join(rows, "server_id")
    )


def _get_user_references(written: Snapshot) -> DataFrame:
    """One row each time that a bundle names a user, with the ``part`` that they play."""
    both_sides = explode_rows(
        "user_id, part", "deleted_of_id, 'victim'", "deleted_by_id, 'deleter'"
    )
    parts = [
        written[_MEMBERS].selectExpr(
            "bundle_id", "user_id", "'member' AS part", "role_id"
        ),
        written[_MESSAGES].selectExpr("bundle_id", "user_id", "'author' AS part"),
        written[_AUDITS].selectExpr("bundle_id", both_sides),
    ]
    return union_all(parts)


def _summarize_users(written: Snapshot) -> DataFrame:
    counts = {
        "n_messages": "count_if(part = 'author')",
        "n_deleted_of": "count_if(part = 'victim')",
        "n_deleted_by": "count_if(part = 'deleter')",
    }
    users = written["users"].selectExpr("bundle_id", "id AS user_id", "username")
    described = (
        _get_user_references(written)
        .groupBy("bundle_id", "user_id")
        .agg(
            *named_columns(
                is_member="any(part = 'member')", role_id="max(role_id)", **counts
            )
        )
        .join(users, ["bundle_id", "user_id"])
        .withColumnRenamed("bundle_id", "server_id")
    )
    three_roles = written["roles"].selectExpr(
        "id AS role_id", "name AS has_role", "CAST(permissions AS array<string>)"
    )
    described = described.join(F.broadcast(three_roles), "role_id", "left")
    role = ("is_member", "has_role", "permissions")
    return _with_server_name(written, described).select(
        "server_id", "server_name", "user_id", "username", *role, *counts
    )

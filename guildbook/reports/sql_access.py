"""Expose tables and reports to ``spark.sql`` as temporary views and table-valued functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import LOOKUP_TABLES, STORED_TABLES
from guildbook.functions.points import to_total_type, total
from guildbook.functions.rules import deletion_denial_reason
from guildbook.reports.directory import server_members, user_friends, user_servers
from guildbook.reports.messages import audit_report, message_feed
from guildbook.reports.points import (
    gifts_log,
    points_log,
    user_balances,
    user_gift_history,
    user_points_history,
)
from guildbook.sources.snapshot import Snapshot, Source

VIEWS = (message_feed, points_log, gifts_log, user_balances)
USER_REPORTS = (user_friends, user_servers, user_points_history, user_gift_history)
SERVER_REPORTS = (server_members, audit_report)

_ACTIVITY_BY_USERNAME = f"""
SELECT username,
       count_if(part = 'message') AS n_messages,
       {total("if(part = 'points sent', points, NULL)")} AS points_sent,
       {total("if(part = 'points received', points, NULL)")} AS points_received,
       count_if(part = 'gift sent') AS gifts_sent,
       count_if(part = 'gift received') AS gifts_received,
       {to_total_type("sum(if(part = 'balance', points, NULL))")} AS balance
FROM (
    SELECT username, 'balance' AS part, balance AS points FROM user_balances
    UNION ALL
    SELECT username, 'message', NULL FROM message_feed
    UNION ALL
    SELECT stack(2, sender, 'points sent', receiver, 'points received'), amount_sent FROM points_log
    UNION ALL
    SELECT stack(2, sender, 'gift sent', receiver, 'gift received'), NULL FROM gifts_log
)
GROUP BY username
"""

_AUTHORIZE_DELETE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION authorize_delete(target BIGINT, deleter BIGINT, named BIGINT)
RETURNS TABLE (role_id INT, outcome STRING, reason STRING, deleted_of_id BIGINT)
RETURN
    SELECT role_id,
           if(reason IS NULL, 'accepted', 'rejected'),
           reason,
           if(reason IS NULL, author, NULL)
    FROM (
        SELECT *, {deletion_denial_reason("role_id", "deleter", "author")} AS reason
        FROM (
            SELECT (SELECT max(role_id) FROM users_in_servers
                    WHERE user_id = caller AND server_id = place) AS role_id,
                   (SELECT max(user_id) FROM messages_in_servers WHERE id = message_id) AS author
            FROM (SELECT target AS message_id, deleter AS caller, named AS place)
        )
    )
"""


def create_views(snapshot: Snapshot) -> None:
    """Register the twelve tables and four reports as temporary views in the session."""
    _register_table_views(snapshot)
    for view in VIEWS:
        view(snapshot.spark, snapshot).createOrReplaceTempView(view.__name__)


def create_functions(snapshot: Snapshot) -> None:
    """Register the per-user and per-server reports as table functions, e.g. ``user_friends(7)``.

    The argument may be a literal, a subquery or, with LATERAL, another table's column. Spark
    inlines the body, so calling a function for every user becomes a single join. Also registers
    ``authorize_delete(message_id, deleter_id, server_id)``.
    """
    spark = snapshot.spark
    _register_table_views(snapshot)
    for reports, key_col in ((USER_REPORTS, "user_id"), (SERVER_REPORTS, "server_id")):
        for report in reports:
            name = report.__name__
            report(spark, snapshot).createOrReplaceTempView(f"all_{name}")
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted BIGINT) RETURNS TABLE"
                f" RETURN SELECT * FROM all_{name} WHERE {key_col} = wanted"
            )
    spark.sql(_AUTHORIZE_DELETE)


def register_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the SQL views and use them to aggregate messages, points and gifts per user."""
    create_views(Snapshot.open(spark, source))
    return spark.sql(_ACTIVITY_BY_USERNAME)


def register_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Register the SQL functions and return each report's row count per user or server."""
    create_functions(Snapshot.open(spark, source))
    queries = (
        f"""SELECT '{report.__name__}' AS function_name, owner.id AS argument_id, n_rows
            FROM {table} AS owner,
            LATERAL (SELECT count(*) AS n_rows FROM {report.__name__}(owner.id))"""
        for reports, table in ((USER_REPORTS, "users"), (SERVER_REPORTS, "servers"))
        for report in reports
    )
    return spark.sql(" UNION ALL ".join(queries))


def _register_table_views(snapshot: Snapshot) -> None:
    for name in STORED_TABLES | LOOKUP_TABLES:
        snapshot[name].createOrReplaceTempView(name)

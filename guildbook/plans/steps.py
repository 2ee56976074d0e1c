"""Pipeline steps that map request kinds to operators and publish the resulting changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import TABLES
from guildbook.distributed.workspace import temporary_steps
from guildbook.functions.expressions import is_in
from guildbook.operators import inserts, moderation, social
from guildbook.operators.change import Change, rewrite_table
from guildbook.operators.edits import apply_updates
from guildbook.operators.ledger.calls import (
    CALL_COLUMNS,
    TABLE_BY_KIND,
    open_balances,
    settle_calls,
)
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source

# Tables that grow without bound. Inserts are appended without rewriting the existing rows.
LOG_TABLES = frozenset(
    {
        "messages_in_servers",
        "messages_in_dms",
        "audit_logs",
        "points_transactions",
        "gifts_transactions",
    }
)


@dataclass(frozen=True)
class Step:
    """A pipeline step: a request log, the kinds and columns to read, and the operator to apply.

    Each step maintains an outcomes table. It stores rejection reasons and tracks which requests
    have been processed, which makes the step idempotent.
    """

    outcomes: str
    log: str
    kinds: tuple[str, ...]
    columns: tuple[str, ...]
    apply: Callable[[Snapshot, DataFrame], Change]

    def select(self, log: DataFrame) -> DataFrame:
        """Select this step's rows and columns from a log or stream, without deduplicating."""
        return log.filter(is_in("kind", self.kinds)).selectExpr(
            "seq", "kind", *self.columns
        )

    def unseen(
        self, snapshot: Snapshot, requests: DataFrame, since: int | None = None
    ) -> DataFrame:
        """Return the requests that have no outcome yet.

        ``since`` is their minimum seq, if known, and is used to skip older outcomes. Applying the
        same filter to the requests drops no rows, but lets Spark build runtime Bloom filters from
        them, so a small batch avoids shuffling the large tables it joins against.
        """
        seq_filter = "true" if since is None else f"seq >= {since}"
        requests = requests.filter(seq_filter)
        if self.outcomes not in snapshot:
            return requests
        return requests.join(
            snapshot[self.outcomes].filter(seq_filter), "seq", "left_anti"
        )

    def pending(self, snapshot: Snapshot) -> DataFrame:
        """Return the unprocessed requests, deduplicating redeliveries."""
        return self.unseen(snapshot, self.select(snapshot[self.log]).distinct())

    def record(self, output: Output, change: Change, rewrite: bool) -> Output:
        """Queue writes for the outcomes and the changed tables.

        With ``rewrite``, each changed table is fully rewritten and clustered on its lookup keys,
        except for log tables with only inserts. Otherwise, only the changed rows are written.
        """
        output.append(self.outcomes, change.outcomes)
        for table in change.tables:
            if rewrite and (table in change.updated or table not in LOG_TABLES):
                output.replace(table, rewrite_table(output.snapshot, table, [change]))
                continue
            if table in change.updated:
                output.upsert(table, change.updated[table], TABLES[table].key)
            if table in change.inserted:
                output.append(table, change.new_rows(table))
        return output

    def run(self, spark: SparkSession, source: Source, output: str | None) -> Snapshot:
        """Apply the source's pending requests and publish the result."""
        target = Output(spark, source, output)
        with temporary_steps(spark):
            change = self.apply(target.snapshot, self.pending(target.snapshot))
            return self.record(target, change, rewrite=True).publish()

    def outcomes_of_run(
        self, spark: SparkSession, source: Source, output: str | None
    ) -> DataFrame:
        """Run the step and return all published outcomes for its request kinds."""
        return self.run(spark, source, output)[self.outcomes].filter(
            is_in("kind", self.kinds)
        )


def _make_write_step(kind: str, columns: str, apply: Callable) -> Step:
    input_cols = ("received_at", "column_list", *columns.split())
    return Step(f"{kind}_outcomes", "row_writes", (kind,), input_cols, apply)


def _make_call_step(kind: str, columns: str, apply: Callable) -> Step:
    return Step(
        f"{kind}_outcomes", "procedure_calls", (kind,), tuple(columns.split()), apply
    )


def _make_edit_step(kind: str, table: str, id_col: str) -> Step:
    outcomes_table = f"{kind}_outcomes"

    def apply_edits(snapshot: Snapshot, edits: DataFrame) -> Change:
        return apply_updates(
            snapshot, edits, table, earlier=snapshot.get(outcomes_table)
        )

    columns = ("column_list", f"{id_col} AS id", *TABLES[table].editable)
    return Step(outcomes_table, "row_writes", (kind,), columns, apply_edits)


SIGNUPS = _make_write_step(
    "signup",
    "username password_hash display_name badge pfp bio status verified",
    inserts.insert_users,
)
NEW_SERVERS = _make_write_step(
    "new_server",
    "server_name display_name banner icon description security_level",
    inserts.insert_servers,
)
JOINS = _make_write_step("join", "username server_name role_id", social.join_servers)
POSTS = _make_write_step(
    "post", "user_id server_id message attachment sent_at", inserts.insert_posts
)
DIRECT_MESSAGES = _make_write_step(
    "dm", "user_id receiver_id message attachment", inserts.insert_direct_messages
)

USER_EDITS = _make_edit_step("edit_user", "users", "user_id")
SERVER_EDITS = _make_edit_step("edit_server", "servers", "server_id")
MESSAGE_EDITS = _make_edit_step("edit_message", "messages_in_servers", "message_id")

FRIENDSHIPS = _make_call_step("friend", "user_id other_id", social.befriend)
DELETIONS = _make_call_step(
    "delete", "user_id message_id server_id", moderation.soft_delete
)

# The ledger steps share one outcomes table, so no call is settled by more than one step.
LEDGER = Step(
    "ledger_outcomes", "procedure_calls", (*TABLE_BY_KIND,), CALL_COLUMNS, settle_calls
)
OPENINGS = replace(LEDGER, kinds=("open",), apply=open_balances)
TRANSFERS = replace(
    LEDGER, kinds=("transfer",), apply=partial(settle_calls, kinds=["transfer"])
)
GIFTS = replace(LEDGER, kinds=("gift",), apply=partial(settle_calls, kinds=["gift"]))

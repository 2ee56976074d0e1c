"""End-to-end jobs that apply both request logs to a snapshot and publish the next snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import REQUEST_LOGS, STORED_TABLES
from guildbook.distributed.workspace import (
    run_concurrently,
    materialize,
    temporary_steps,
)
from guildbook.functions.expressions import named_columns, union_all
from guildbook.operators.change import Change, rewrite_table
from guildbook.plans import steps
from guildbook.plans.timeline import Timeline
from guildbook.reports.messages import audit_report, message_feed
from guildbook.reports.points import gifts_log, points_log, user_balances
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source

# Steps depend only on changes from earlier waves, so the steps within a wave run concurrently.
_EARLY_WAVES = (
    (steps.SIGNUPS, steps.NEW_SERVERS),
    (steps.USER_EDITS, steps.SERVER_EDITS, steps.POSTS),
)
# These steps never modify users or servers, and read only the server messages they reference.
_LATE_WAVES = (
    (steps.JOINS, steps.MESSAGE_EDITS, steps.DIRECT_MESSAGES),
    (steps.DELETIONS, steps.FRIENDSHIPS, steps.LEDGER),
)
WAVES = _EARLY_WAVES + _LATE_WAVES
REPORTS = (message_feed, user_balances, points_log, gifts_log, audit_report)

_EARLY_WRITE_TABLES = ("users", "servers")
_MESSAGES = "messages_in_servers"
_MESSAGE_ID_COLUMNS = {steps.MESSAGE_EDITS: "id", steps.DELETIONS: "message_id"}

_RequestsByStep = Mapping[steps.Step, DataFrame]


def run_request_batch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    requests: Source | None = None,
) -> DataFrame:
    """Apply both request logs by request type, and publish all tables, outcomes and reports.

    Each type sees all changes made by earlier types regardless of ``seq``, so a user can register
    and join a server in the same batch. ``requests`` is the log directory, if the logs are not
    stored with the tables. Returns request counts by ``kind`` and ``outcome``.
    """
    outcomes = _process_requests(spark, source, output, requests, in_order=False)
    return outcomes.groupBy("kind", "outcome").agg(
        *named_columns(n_requests="count(*)", first_seq="min(seq)", last_seq="max(seq)")
    )


def replay_requests_in_order(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    requests: Source | None = None,
) -> DataFrame:
    """Replay both logs in global ``seq`` order to reproduce the live service's database.

    Each request sees the effects of all earlier requests and no later ones: a post that precedes
    its author's signup is rejected, and verification is checked as of the membership request.
    Publishes the same tables as ``run_request_batch``. Returns one row per request, with its
    outcome, reason and ``new_id``, the id of the first row it inserted.
    """
    return _process_requests(spark, source, output, requests, in_order=True)


def _process_requests(
    spark: SparkSession,
    source: Source,
    output: str | None,
    requests: Source | None,
    in_order: bool,
) -> DataFrame:
    """Apply pending requests and publish atomically, so an interrupted run is safe to retry."""
    target = Output(spark, Snapshot.open(spark, source).with_requests(requests), output)
    has_prior_outcomes = any(
        step.outcomes in target.snapshot for wave in WAVES for step in wave
    )
    # Open the logs up front; otherwise concurrent steps would each check the same files.
    pending = {step: step.pending(target.snapshot) for wave in WAVES for step in wave}
    apply_requests = _apply_in_order if in_order else _apply_by_kind
    with temporary_steps(spark):
        apply_requests(target, pending)
        written = target.flush()
    for report in REPORTS:
        target.replace(report.__name__, report(spark, written))
    snapshot = target.publish()
    outcomes = union_all(_outcomes(snapshot, step) for wave in WAVES for step in wave)
    if not has_prior_outcomes:
        return outcomes
    request_keys = union_all(
        snapshot[log].select("seq", "kind") for log in REQUEST_LOGS
    )
    return outcomes.join(request_keys, ["seq", "kind"], "left_semi")


def _apply_in_order(target: Output, pending: _RequestsByStep) -> None:
    """Stage all outcomes and tables. Each request sees only changes with a lower ``seq``."""
    _, changes = _apply_waves(target, Timeline(target.snapshot), WAVES, pending)
    for table in STORED_TABLES:
        target.replace(table, rewrite_table(target.snapshot, table, changes))


def _apply_by_kind(target: Output, pending: _RequestsByStep) -> None:
    """Write or stage all outcomes and tables. Each request type sees earlier types' changes.

    Users and servers are written as soon as they are final, so that later lookups do not recompute
    the merged edits. Edits and deletions share a single read of the messages they reference.
    """
    message_requests = run_concurrently(
        target.spark, *((materialize, pending[s]) for s in _MESSAGE_ID_COLUMNS)
    )
    pending = {**pending, **dict(zip(_MESSAGE_ID_COLUMNS, message_requests))}

    state, early_changes = _apply_waves(target, target.snapshot, _EARLY_WAVES, pending)
    for table in _EARLY_WRITE_TABLES:
        target.replace(table, rewrite_table(target.snapshot, table, early_changes))
    written, messages = run_concurrently(
        target.spark, (target.flush,), (_named_messages, state, pending)
    )
    state = state.with_tables(
        {_MESSAGES: messages, **{t: written[t] for t in _EARLY_WRITE_TABLES}}
    )

    _, late_changes = _apply_waves(target, state, _LATE_WAVES, pending)
    for table in STORED_TABLES:
        if table not in _EARLY_WRITE_TABLES:
            target.replace(
                table,
                rewrite_table(target.snapshot, table, early_changes + late_changes),
            )


def _named_messages(state: Snapshot, pending: _RequestsByStep) -> DataFrame:
    """Return the existing or newly posted messages referenced by a pending edit or deletion."""
    message_ids = union_all(
        pending[step].selectExpr(f"{column} AS id")
        for step, column in _MESSAGE_ID_COLUMNS.items()
    )
    return materialize(
        state.sieved(_MESSAGES, message_ids).join(
            message_ids.distinct(), "id", "left_semi"
        )
    )


def _apply_waves(
    target: Output,
    state: Snapshot,
    waves: Sequence[Sequence[steps.Step]],
    pending: _RequestsByStep,
) -> tuple[Snapshot, list[Change]]:
    """Run each wave and stage its outcomes. Returns the final state and the ordered change sets."""
    applied_changes = []
    for wave in waves:
        changes = run_concurrently(
            target.spark, *((step.apply, state, pending[step]) for step in wave)
        )
        for step, change in zip(wave, changes):
            target.append(step.outcomes, change.outcomes)
            state = (
                state.after(change)
                if isinstance(state, Timeline)
                else change.applied_to(state)
            )
        applied_changes += changes
    return state, applied_changes


def _outcomes(snapshot: Snapshot, step: steps.Step) -> DataFrame:
    generates_no_id = step in (
        steps.JOINS,
        steps.USER_EDITS,
        steps.SERVER_EDITS,
        steps.MESSAGE_EDITS,
    )
    new_id_expr = "bigint(NULL) AS new_id" if generates_no_id else "id AS new_id"
    return snapshot[step.outcomes].selectExpr(
        "seq", "kind", "outcome", "reason", new_id_expr
    )

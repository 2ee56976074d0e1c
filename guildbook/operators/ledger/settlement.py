"""Settle point movements (moves) with the same result as serial execution in seq order.

A running sum is not enough: with a balance of 100, debits of 80, 50 and 20 are accepted, rejected
and accepted. Accounts cannot be settled independently either, because a credit may fund the
receiver's next debit.

Running sums do provide *bounds*. Before any move, an account's balance is at least its settled
balance minus all pending debits, and at most that balance plus all pending credits. A move is
resolved if it succeeds in the worst case or fails in the best case, which tightens the bounds for
the others. Each pass is a balanced shuffle of only the pending moves, and usually resolves more
than half of them. Once the remainder fits in one task, it is replayed sequentially.

Passes stall when a balance stays near zero or the maximum, where each move depends on the previous
one. The first fallback scans all accounts in parallel, each in seq order, updating the bounds as
soon as a move is resolved. If that also stalls, connected components of the pending moves are
replayed in parallel. Any remainder is bisected by seq and settled recursively, earlier half first.
There is no iteration limit, and the result is always exact.

A move has the following columns, with amounts in cents:

- ``seq`` and ``cents``;
- ``payer`` and ``payee``: the debited and credited accounts. A gift has no payee. An additional
  account opening has no payer and raises the payee's balance to at least ``cents``, because a user
  with multiple balance rows is represented by the highest balance, which overflows first;
- ``payer_balance`` and ``payee_balance``: the balances excluding all moves in the DataFrame;
- ``moved``: the amount transferred, 0 if the move fails and null while it is pending.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from guildbook.catalog import MAX_BALANCE_CENTS
from guildbook.distributed.components import split_by_component_size
from guildbook.distributed.ordered import SkewPartitioner
from guildbook.distributed.tasks import integer_rows, shipped
from guildbook.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    disable_broadcast_if_large,
    get_max_task_rows,
)
from guildbook.functions.expressions import (
    explode_rows,
    named_columns,
    union_all,
    with_columns,
)

MOVE_COLUMNS = (
    "seq",
    "cents",
    "payer",
    "payee",
    "payer_balance",
    "payee_balance",
    "moved",
)
# A pass has stalled if more than this fraction of its moves remains pending.
STALL_RATIO_THRESHOLD = 0.8
# After a stall, retry the bounds only if the moves exceed the replay capacity of this many tasks.
REPLAYS_WORTH_A_PASS = 8

_NET_AMOUNT = "if(pays, -moved, moved)"
_PENDING_DEBITS = "if(moved IS NULL AND pays, cents, 0)"
_PENDING_CREDITS = """CASE WHEN moved IS NOT NULL OR pays THEN 0
                        WHEN payer IS NOT NULL THEN cents
                        ELSE greatest(cents - least(payee_balance, 0), 0) END"""
_HAS_SUFFICIENT_FUNDS = "payer_balance - payer_debits >= cents"
_WITHIN_BALANCE_LIMIT = (
    f"(payee IS NULL OR payee_balance + payee_credits + cents <= {MAX_BALANCE_CENTS})"
)
_VERDICT = f"""CASE
    WHEN payer IS NULL THEN CASE
        WHEN cents <= payee_balance - payee_debits THEN 0
        WHEN payee_debits = 0 AND payee_credits = 0 THEN cents - payee_balance END
    WHEN payer_balance + payer_credits < cents
        OR payee_balance - payee_debits + cents > {MAX_BALANCE_CENTS} THEN 0
    WHEN {_HAS_SUFFICIENT_FUNDS} AND {_WITHIN_BALANCE_LIMIT} THEN cents END"""


def settle_moves(moves: DataFrame, debits_only: bool = False) -> DataFrame:
    """Populate ``moved`` and set both balances to their values immediately before each move.

    Also adds ``payee_received`` and ``payee_n_received``, the sum and count of the payee's prior
    credits. Other columns pass through. ``moves`` is read multiple times. ``debits_only`` enables
    a fast path; the caller must guarantee that no move has a payee.
    """
    slicing = SkewPartitioner.of(_explode_legs(moves), by=["account"], order=["seq"])
    pending_moves = moves.filter("moved IS NULL").selectExpr(*MOVE_COLUMNS)
    find_successful = _find_successful_debits if debits_only else _find_successful_moves
    successful_moves = find_successful(pending_moves, slicing).select("seq", "moved")
    resolved_moves = moves.drop("moved").join(
        disable_broadcast_if_large(successful_moves), "seq", "left"
    )
    return _with_running_balances(
        with_columns(resolved_moves, moved="coalesce(moved, 0)"),
        slicing,
        received="if(NOT pays AND payer IS NOT NULL, moved, 0)",
        n_received="int(NOT pays AND payer IS NOT NULL AND moved > 0)",
    )


def _find_successful_debits(moves: DataFrame, slicing: SkewPartitioner) -> DataFrame:
    """Return successful debits. With no credits linking accounts, only hot keys need bounds."""
    if not slicing.cuts:
        return _replay_moves(moves, group="payer")
    debits = _explode_legs(moves)
    is_hot_key = f"{slicing.slice_number()} >= 0"
    hot_key_debits = debits.filter(is_hot_key).selectExpr(*MOVE_COLUMNS)
    return union_all(
        [
            _replay_moves(debits.filter(f"NOT {is_hot_key}"), "payer"),
            _find_successful_moves(hot_key_debits, slicing),
        ]
    )


def _find_successful_moves(moves: DataFrame, slicing: SkewPartitioner) -> DataFrame:
    """Resolve pending moves and return those that transfer a positive amount."""
    max_task_rows = get_max_task_rows(moves.sparkSession)
    successful_dfs = []
    resolver = _resolve_by_running_sums
    is_split = False
    while True:
        moves_with_bounds = _with_running_balances(
            moves, slicing, debits=_PENDING_DEBITS, credits=_PENDING_CREDITS
        )
        evaluated_moves, counts = materialize_with_metrics(
            resolver(moves_with_bounds.filter("moved IS NULL")).selectExpr(
                *MOVE_COLUMNS
            ),
            judged="count(*)",
            open="count_if(moved IS NULL)",
        )
        successful_dfs.append(evaluated_moves.filter("moved > 0"))
        if counts["open"] == 0:
            return union_all(successful_dfs)
        moves = evaluated_moves.filter("moved IS NULL OR moved > 0")
        if max_task_rows < counts["open"] <= STALL_RATIO_THRESHOLD * counts["judged"]:
            continue
        if max_task_rows < counts["open"] and resolver is _resolve_by_running_sums:
            resolver = _resolve_by_account_scan
            continue

        pending_moves = _get_pending_moves(moves, slicing)
        if counts["open"] <= max_task_rows:
            return union_all([*successful_dfs, _replay_moves(pending_moves)])
        if is_split:
            return union_all([*successful_dfs, _in_halves(pending_moves, slicing)])
        small_components, moves = split_by_component_size(
            materialize(pending_moves), "payer", "payee"
        )
        successful_dfs.append(_replay_moves(small_components, group="component"))
        is_split = True


def _resolve_by_running_sums(moves: DataFrame) -> DataFrame:
    return with_columns(moves, moved=_VERDICT)


def _resolve_by_account_scan(moves: DataFrame) -> DataFrame:
    """Scan each account in seq order, resolving moves that both accounts accept or either rejects.

    Each task streams its moves and keeps only the current account's two bounds as state.
    """
    legs = _explode_legs(moves).selectExpr(
        "account",
        "row_number() OVER (PARTITION BY account ORDER BY seq) AS turn",
        "seq",
        "if(pays, -cents, cents) AS change",
        "int(payer IS NULL) AS lifts",
        "if(pays, payer_balance, payee_balance) AS balance",
        f"int(if(pays, {_WITHIN_BALANCE_LIMIT}, {_HAS_SUFFICIENT_FUNDS})) AS other_side_is_sure",
    )
    scan_results = (
        legs.sortWithinPartitions("account", "seq")
        .drop("account")
        .mapInArrow(_scan_sorted_legs, "seq bigint, allowed bigint")
        .groupBy("seq")
        .agg(
            *named_columns(
                allowed="min(allowed)", both_know="count(allowed) = count(*)"
            )
        )
    )
    moved_expr = f"coalesce({_VERDICT}, if(allowed = 0 OR both_know, allowed, NULL))"
    return with_columns(moves.join(scan_results.hint("merge"), "seq"), moved=moved_expr)


def _in_halves(moves: DataFrame, slicing: SkewPartitioner) -> DataFrame:
    """Bisect interdependent moves by seq and return the successful ones, settling in order."""
    max_task_rows = get_max_task_rows(moves.sparkSession)
    moves, seq_stats = materialize_with_metrics(
        moves, n="count(*)", first="min(seq)", mean="avg(seq)", last="max(seq)"
    )
    if seq_stats["n"] <= max_task_rows:
        return _replay_moves(moves)
    split_seq = min(
        max(int(seq_stats["mean"]), seq_stats["first"]), seq_stats["last"] - 1
    )
    earlier_moves = moves.filter(f"seq <= {split_seq}")
    later_moves = moves.filter(f"seq > {split_seq}")
    if seq_stats["n"] <= REPLAYS_WORTH_A_PASS * max_task_rows:
        earlier_successes = _in_halves(earlier_moves, slicing)
        later_successes = _in_halves(
            _get_pending_moves(union_all([later_moves, earlier_successes]), slicing),
            slicing,
        )
        return union_all([earlier_successes, later_successes])
    earlier_successes = _find_successful_moves(earlier_moves, slicing)
    later_successes = _find_successful_moves(
        union_all([later_moves, earlier_successes]), slicing
    )
    return materialize(union_all([earlier_successes, later_successes]))


def _get_pending_moves(moves: DataFrame, slicing: SkewPartitioner) -> DataFrame:
    """Return pending moves, with prior resolved moves applied to their balances."""
    return _with_running_balances(moves, slicing).filter("moved IS NULL")


def _explode_legs(moves: DataFrame) -> DataFrame:
    """Explode each move into one row (leg) per account involved."""
    legs = moves.selectExpr(
        "*", explode_rows("account, pays", "payer, true", "payee, false")
    )
    return legs.filter("account IS NOT NULL")


def _with_running_balances(
    moves: DataFrame, slicing: SkewPartitioner, **sum_exprs: str
) -> DataFrame:
    """Update each move's payer and payee balances to include prior resolved moves.

    Each expression in ``sum_exprs`` is summed over the account's preceding legs and added as
    ``payer_<name>`` and ``payee_<name>``.
    """
    sum_exprs["net"] = _NET_AMOUNT
    running_aggs = {name: ("sum", expr) for name, expr in sum_exprs.items()}
    pivot_aggs = {
        f"{side}_{name}": f"max(if({condition}, {name}, NULL))"
        for side, condition in (("payer", "pays"), ("payee", "NOT pays"))
        for name in sum_exprs
    }
    legs = slicing.running(_explode_legs(moves), include_current=False, **running_aggs)
    return with_columns(
        legs.groupBy(*moves.columns).agg(*named_columns(**pivot_aggs)),
        payer_balance="payer_balance + payer_net",
        payee_balance="payee_balance + payee_net",
    ).drop("payer_net", "payee_net")


def _replay_moves(moves: DataFrame, group: str | None = None) -> DataFrame:
    """Replay each group's moves in seq order. Tasks stream moves and hold one group's balances.

    A window co-locates each group. A repartition is not enough: Spark removes it after a join on
    the same column, and adaptive query execution may then convert that join to a broadcast join.
    """
    if group:
        row_number_expr = f"row_number() OVER (PARTITION BY {group} ORDER BY seq)"
        sorted_moves = with_columns(moves, turn=row_number_expr).sortWithinPartitions(
            group, "seq"
        )
    else:
        sorted_moves = (
            with_columns(moves, turn="0").repartition(1).sortWithinPartitions("seq")
        )
    return materialize(
        sorted_moves.selectExpr("turn", *MOVE_COLUMNS)
        .drop("moved")
        .mapInArrow(
            _replay_sorted_moves, "seq bigint, payer bigint, payee bigint, moved bigint"
        )
        .filter("moved > 0")
    )


@shipped
def _scan_sorted_legs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the amount in cents that each leg's account allows, or null if it is unresolved.

    ``min_net`` and ``max_net`` bound the net balance change from the account's prior pending moves.
    """
    min_net = max_net = 0
    for batch in batches:
        allowed_amounts = []
        for (
            row_number,
            _,
            delta,
            is_opening,
            balance,
            counterparty_accepts,
        ) in integer_rows(batch):
            if row_number == 1:
                min_net = max_net = 0
            if is_opening:
                max_increase, min_increase = (
                    max(delta - balance - net, 0) for net in (min_net, max_net)
                )
                allowed_amounts.append(
                    max_increase if max_increase == min_increase else None
                )
                min_net, max_net = min_net + max_increase, max_net + min_increase
                continue
            balance_bounds = (balance + net + delta for net in (min_net, max_net))
            within_limits = [
                bound >= 0 if delta < 0 else bound <= MAX_BALANCE_CENTS
                for bound in balance_bounds
            ]
            allowed_amounts.append(
                abs(delta) if all(within_limits) else None if any(within_limits) else 0
            )
            if all(within_limits) and counterparty_accepts:
                min_net, max_net = min_net + delta, max_net + delta
            elif any(within_limits):
                min_net, max_net = min_net + min(delta, 0), max_net + max(delta, 0)
        yield batch.select(["seq"]).append_column(
            "allowed", pa.array(allowed_amounts, pa.int64())
        )


@shipped
def _replay_sorted_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    net_by_account = {}
    for batch in batches:
        moved_amounts = []
        for (
            row_number,
            _,
            cents,
            payer,
            payee,
            payer_balance,
            payee_balance,
        ) in integer_rows(batch):
            if row_number == 1:
                net_by_account = {}
            current_payee_balance = (
                0 if payee is None else payee_balance + net_by_account.get(payee, 0)
            )
            if payer is None:
                moved = max(cents - current_payee_balance, 0)
            elif (
                payer_balance + net_by_account.get(payer, 0) >= cents
                and current_payee_balance + cents <= MAX_BALANCE_CENTS
            ):
                moved = cents
                net_by_account[payer] = net_by_account.get(payer, 0) - moved
            else:
                moved = 0
            if payee is not None:
                net_by_account[payee] = net_by_account.get(payee, 0) + moved
            moved_amounts.append(moved)
        output_batch = batch.select(["seq", "payer", "payee"])
        yield output_batch.append_column("moved", pa.array(moved_amounts, pa.int64()))

"""Apply the points ledger's business rules to calls, producing outcomes, balances and logs.

These rules match the service's behaviour, including its unexpected edge cases:

- Opening an account always adds a balance row. A user with multiple rows can no longer send, and
  a transfer to that user credits every row.
- A transfer to a null receiver, or a user without a balance row, succeeds and destroys the points.
- A self-transfer requires sufficient funds but changes no balance. A gift credits no account.
- Verification is checked only when an account is opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from guildbook.catalog import MAX_BALANCE_CENTS, TABLES
from guildbook.distributed.ordered import top_k
from guildbook.distributed.workspace import materialize, disable_broadcast_if_large
from guildbook.functions.expressions import (
    explode_rows,
    named_columns,
    is_in,
    union_all,
    with_columns,
)
from guildbook.functions.points import (
    from_cents,
    gift_price,
    to_storable_amount,
    to_cents,
)
from guildbook.operators.change import Change
from guildbook.operators.inserts import assign_ids
from guildbook.operators.ledger.settlement import settle_moves
from guildbook.operators.validation import apply_rejection_rules, with_outcome
from guildbook.sources.snapshot import Snapshot

TABLE_BY_KIND = {
    "open": "points_balance",
    "transfer": "points_transactions",
    "gift": "gifts_transactions",
}
CALL_COLUMNS = ("user_id", "other_id", "amount", "gift_type")
OUTCOME_COLUMNS = (
    *("seq", "kind", *CALL_COLUMNS),
    *("outcome", "reason", "points", "id", "balance_after"),
)
_IS_SELF_TRANSFER = "(kind = 'transfer' AND other_id <=> user_id)"
_MIN_SEQ = f"bigint({-(2**63)})"


@dataclass(frozen=True, kw_only=True)
class LedgerChange(Change):
    """A change set with debit and credit counts per balance row in ``activity``."""

    activity: DataFrame


def open_balances(snapshot: Snapshot, calls: DataFrame) -> Change:
    """Apply ``open`` calls. These do not depend on balances, so no settlement is needed."""
    df = with_columns(
        _prevalidate_calls(snapshot, calls),
        balance_after="if(reason IS NULL, points, NULL)",
    )
    df = assign_ids(snapshot, with_outcome(df), {"points_balance": "true"})
    return Change(
        df.selectExpr(*OUTCOME_COLUMNS), {"points_balance": _get_opened_balances(df)}
    )


def settle_calls(
    snapshot: Snapshot,
    calls: DataFrame,
    kinds: Sequence[str] = tuple(TABLE_BY_KIND),
    keep_logs: bool = True,
) -> LedgerChange:
    """Apply interleaved open, transfer and gift calls, filtered to ``kinds``.

    Calls have ``seq``, ``kind``, ``user_id``, ``other_id``, ``amount`` and ``gift_type``. The
    outcomes add ``points`` (the rounded amount or gift price), ``id`` (of the inserted row) and
    ``balance_after`` (of the opened or debited row). If ``keep_logs`` is false, only balances
    change and no transaction log rows are inserted.
    """
    calls = calls.filter(is_in("kind", kinds))
    prevalidated_calls = _prevalidate_calls(snapshot, calls)
    accounts = materialize(_get_account_states(snapshot, calls, prevalidated_calls))
    calls = materialize(
        _build_moves(prevalidated_calls, disable_broadcast_if_large(accounts))
    )
    needs_settlement = "(payer IS NOT NULL OR payee IS NOT NULL)"
    settled_calls = settle_moves(
        calls.filter(needs_settlement), debits_only=set(kinds) == {"gift"}
    )
    validated_calls = _check_balances(
        union_all([settled_calls, calls.filter(f"NOT {needs_settlement}")])
    )
    logged_kinds = [kind for kind in kinds if keep_logs and kind != "open"]
    table_conditions = {
        TABLE_BY_KIND[kind]: f"kind = '{kind}'" for kind in ("open", *logged_kinds)
    }
    calls = assign_ids(snapshot, validated_calls, table_conditions)

    balances = materialize(_compute_updated_balances(snapshot, calls))
    accepted_calls = calls.filter("reason IS NULL").selectExpr(
        "*", "user_id AS sender_id", "other_id AS receiver_id", "points AS amount_sent"
    )
    logs = {
        TABLE_BY_KIND[kind]: accepted_calls.filter(f"kind = '{kind}'")
        for kind in logged_kinds
    }
    updated_balances = balances.filter("seq IS NULL").selectExpr(
        *TABLES["points_balance"].columns
    )
    return LedgerChange(
        calls.selectExpr(*OUTCOME_COLUMNS),
        inserted={"points_balance": balances.filter("seq IS NOT NULL"), **logs},
        updated={"points_balance": updated_balances},
        activity=balances.select("id", "n_debits", "n_credits"),
    )


def _compute_updated_balances(snapshot: Snapshot, calls: DataFrame) -> DataFrame:
    """Return balance rows opened or affected by settled calls, with ``n_debits`` and ``n_credits``.

    ``seq`` identifies the opening call and is null for existing rows. Credits are aggregated per
    user rather than per row; an additional row excludes credits received before it was opened.
    """
    legs_expr = explode_rows(
        "user_id, debited, n_debits, n_to_self, received, n_received",
        f"payer, moved, 1, int({_IS_SELF_TRANSFER}), 0L, 0",
        "payee, 0L, 0, 0, moved, 1",
    )
    legs = calls.filter("reason IS NULL AND kind <> 'open'").selectExpr(legs_expr)
    metric_columns = legs.columns[1:]
    totals = legs.groupBy("user_id").agg(
        *named_columns(**{name: f"sum({name})" for name in metric_columns})
    )
    opened_balances = _get_opened_balances(calls, "payee_received", "payee_n_received")
    balances = union_all([snapshot["points_balance"], opened_balances]).join(
        disable_broadcast_if_large(materialize(totals)), "user_id", "left"
    )
    affected_balances = balances.filter(
        "seq IS NOT NULL OR n_debits IS NOT NULL"
    ).fillna(0, metric_columns)
    is_additional_row = "payee_received IS NOT NULL"
    balance_cents = f"{to_cents('balance')} + received - if({is_additional_row}, payee_received, debited)"
    return affected_balances.selectExpr(
        "seq",
        "id",
        "user_id",
        f"{from_cents(balance_cents)} AS balance",
        "opened_with",
        f"if({is_additional_row}, 0, n_debits) AS n_debits",
        f"n_received + if({is_additional_row}, -payee_n_received, n_to_self) AS n_credits",
    )


def _get_opened_balances(calls: DataFrame, *extra_columns: str) -> DataFrame:
    return calls.filter("reason IS NULL AND kind = 'open'").selectExpr(
        "seq",
        "id",
        "user_id",
        "points AS balance",
        "points AS opened_with",
        *extra_columns,
    )


def _prevalidate_calls(snapshot: Snapshot, calls: DataFrame) -> DataFrame:
    """Compute each call's points and apply the validation rules that precede balance checks."""
    df, n_users = calls, snapshot["users"].count()
    for join_key, lookup_columns in (
        ("user_id", {"verified": "verified"}),
        ("other_id", {"receiver": "id"}),
    ):
        df = snapshot.lookup(
            disable_broadcast_if_large(df, n_users),
            "users",
            {join_key: "id"},
            **lookup_columns,
        )
    df = with_columns(
        df,
        points=f"if(kind = 'gift', {gift_price()}, {to_storable_amount('amount')})",
        dangling="""user_id IS NOT NULL AND verified IS NULL
            OR kind <> 'open' AND other_id IS NOT NULL AND receiver IS NULL""",
    )
    return apply_rejection_rules(
        df,
        (
            "numeric_overflow",
            "kind <> 'gift' AND amount IS NOT NULL AND points IS NULL",
        ),
        ("unverified", "kind = 'open' AND NOT verified"),
        ("not_null", "kind = 'open' AND amount IS NULL"),
        ("foreign_key", "kind = 'open' AND dangling"),
        ("non_positive_amount", "kind = 'transfer' AND points <= 0"),
        ("no_such_gift", "kind = 'gift' AND gift_type IS NULL"),
        ("invalid_enum", "kind = 'gift' AND points IS NULL"),
    ).drop("verified", "receiver")


def _get_account_states(
    snapshot: Snapshot, calls: DataFrame, prevalidated_calls: DataFrame
) -> DataFrame:
    """Return the starting balance and seqs of the first two balance rows per user in ``calls``."""
    user_ids = calls.selectExpr(
        explode_rows("user_id", "user_id", "other_id")
    ).distinct()
    existing_balances = snapshot["points_balance"].filter("user_id IS NOT NULL")
    valid_openings = prevalidated_calls.filter(
        "reason IS NULL AND kind = 'open' AND user_id IS NOT NULL"
    )
    balances = existing_balances.selectExpr(
        "user_id", f"{_MIN_SEQ} AS seq", "balance"
    ).union(valid_openings.select("user_id", "seq", "points"))
    return (
        top_k(balances, ["user_id"], "seq, balance DESC", 2)
        .groupBy("user_id")
        .agg(
            *named_columns(
                start=to_cents("min_by(balance, rank)"),
                first_row="min(seq)",
                second_row="max(if(rank = 2, seq, NULL))",
            )
        )
        .join(user_ids.hint("merge"), "user_id", "left_semi")
    )


def _build_moves(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reject calls from missing or ambiguous accounts and convert the rest to moves.

    A call that cannot move points at any balance enters settlement already resolved. It is only
    included to obtain the running balance, which may still determine its rejection reason.
    """
    account_struct = "struct(start, first_row, second_row)"
    df = calls.join(
        accounts.selectExpr("user_id", f"{account_struct} AS own"), "user_id", "left"
    ).join(
        accounts.selectExpr("user_id AS other_id", f"{account_struct} AS other"),
        "other_id",
        "left",
    )
    df = apply_rejection_rules(
        df,
        ("no_account", "kind <> 'open' AND (own IS NULL OR own.first_row > seq)"),
        ("ambiguous_account", "kind <> 'open' AND own.second_row <= seq"),
    )
    return with_columns(
        df,
        cents=to_cents("points"),
        payer="if(reason IS NULL AND kind <> 'open', user_id, NULL)",
        payee="""CASE WHEN reason IS NOT NULL THEN NULL
            WHEN kind = 'open' AND own.second_row <= seq THEN user_id
            WHEN kind = 'transfer' AND other_id <> user_id AND other.first_row <= seq THEN other_id
            END""",
        payer_balance="own.start",
        payee_balance="if(kind = 'open', own.start, other.start)",
        moved=f"if(dangling OR points IS NULL OR {_IS_SELF_TRANSFER}, 0L, NULL)",
    ).drop("own", "other")


def _check_balances(calls: DataFrame) -> DataFrame:
    """Validate each call against the settled balances immediately before it.

    This re-evaluates each call independently of settlement. Only the result of serial execution
    can pass this consistency check, so the job fails on any mismatch.
    """
    df = apply_rejection_rules(
        calls,
        (
            "insufficient_balance",
            "payer IS NOT NULL AND payer_balance < greatest(cents, 1)",
        ),
        ("not_null", "cents IS NULL"),
        (
            "numeric_overflow",
            f"payer IS NOT NULL AND payee_balance + cents > {MAX_BALANCE_CENTS}",
        ),
        ("foreign_key", "dangling"),
    )
    should_move = f"reason IS NULL AND NOT {_IS_SELF_TRANSFER}"
    df = with_columns(
        df,
        balance_after=f"""CASE
            WHEN payer IS NOT NULL AND ({should_move}) <> (moved > 0)
                THEN raise_error(concat('settlement is inconsistent at seq ', seq))
            WHEN reason IS NULL
                THEN if(kind = 'open', points, {from_cents("payer_balance - moved")}) END""",
    )
    return with_outcome(df).drop(
        "dangling",
        "cents",
        "payer_balance",
        "payee_balance",
        "payer_received",
        "payer_n_received",
    )

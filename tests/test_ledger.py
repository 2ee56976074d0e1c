"""Test that every settlement code path matches serial execution of the calls."""

import random
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from guildbook.catalog import GIFT_PRICES, MAX_BALANCE_CENTS
from guildbook.operators.ledger import settlement
from guildbook.plans.ledger import (
    closing_balances,
    send_gifts,
    settle_ledger,
    transfer_points,
)
from guildbook.sources.snapshot import Snapshot
from tests.support.serial_service import LEDGER_KINDS, SerialService
from tests.support.tables import (
    to_multiset,
    make_balances,
    sequence_requests,
    read_export,
    collect_reasons,
    make_request,
    user,
)

COMPARED_OUTCOME_COLUMNS = (
    "seq",
    "kind",
    "outcome",
    "reason",
    "new_id",
    "balance_after",
)
CHANGED_TABLE_COLUMNS = {
    "points_balance": ("id", "user_id", "balance"),
    "points_transactions": ("id", "sender_id", "receiver_id", "amount_sent"),
    "gifts_transactions": ("id", "sender_id", "receiver_id", "gift_type"),
}


def pay(sender, receiver, amount):
    return make_request("transfer", user_id=sender, other_id=receiver, amount=amount)


def give(sender, receiver, gift):
    return make_request("gift", user_id=sender, other_id=receiver, gift_type=gift)


def open_with(owner, amount):
    return make_request("open", user_id=owner, amount=amount)


@pytest.fixture
def assert_serial(spark, tmp_path_factory):
    def settle_and_compare(source):
        output_dir = str(tmp_path_factory.mktemp("settled"))
        reference = SerialService(read_export(source)).apply(LEDGER_KINDS)
        outcomes_df = settle_ledger(spark, source, output_dir)
        assert to_multiset(outcomes_df, *COMPARED_OUTCOME_COLUMNS) == to_multiset(
            reference.outcomes, *COMPARED_OUTCOME_COLUMNS
        )
        snapshot = Snapshot.open(spark, output_dir)
        for table, columns in CHANGED_TABLE_COLUMNS.items():
            assert to_multiset(snapshot[table], *columns) == to_multiset(
                reference.tables[table], *columns
            )
        return outcomes_df

    return settle_and_compare


def test_validation_rules_apply_in_order(export, assert_serial):
    cases = [
        # A rejected debit leaves the balance available for a smaller one.
        *(
            (pay(1, 2, 80), None),
            (pay(1, 2, 50), "insufficient_balance"),
            (pay(1, 2, 20), None),
        ),
        # A credit funds only subsequent debits.
        *(
            (pay(3, 1, 50), "insufficient_balance"),
            (pay(2, 3, 50), None),
            (pay(3, 1, 50), None),
        ),
        (pay(1, 2, 0), "non_positive_amount"),
        (pay(1, 2, "0.004"), "non_positive_amount"),
        (pay(1, 2, None), "not_null"),
        (pay(3, 2, None), "insufficient_balance"),
        (pay(1, 2, "999999.995"), "numeric_overflow"),
        *((pay(1, 1, 50), None), (pay(1, 1, 51), "insufficient_balance")),
        *((pay(1, 99, 10), "foreign_key"), (pay(1, 99, 500), "insufficient_balance")),
        (pay(1, None, 10), None),
        (pay(1, 4, "0.01"), "numeric_overflow"),
        *((pay(1, 5, 10), None), (pay(5, 1, 1), "no_account"), (open_with(5, 0), None)),
        *((pay(1, 5, 10), None), (pay(5, 1, 11), "insufficient_balance")),
        *((open_with(5, "999995"), None), (pay(5, 1, 1), "ambiguous_account")),
        *((pay(1, 5, 5), "numeric_overflow"), (pay(1, 5, 4), None)),
        *((open_with(6, 1), "unverified"), (open_with(99, 1), "foreign_key")),
        *((open_with(2, None), "not_null"), (open_with(None, -5), None)),
        *((give(2, 1, "kite"), "invalid_enum"), (give(2, 1, None), "no_such_gift")),
        (give(2, 1, "fragrance"), "insufficient_balance"),
        (give(2, 99, "earplugs"), "foreign_key"),
        (give(2, 2, "fidget spinners"), None),
    ]
    source = export(
        users=[user(n, verified=n < 6) for n in range(1, 7)],
        points_balance=make_balances((1, 100), (2, 0), (3, 0), (4, "999999.99")),
        procedure_calls=sequence_requests(*(call for call, _ in cases)),
    )
    assert collect_reasons(assert_serial(source)) == [reason for _, reason in cases]


def test_sample_calls_match_serial_execution(sample_export, assert_serial):
    assert_serial(sample_export)


def test_transfer_points_and_closing_balances_match_serial_execution(spark, odd_export):
    tables = read_export(odd_export)
    expected_outcomes = SerialService(tables).apply(["transfer"]).outcomes
    assert to_multiset(transfer_points(spark, odd_export)) == to_multiset(
        expected_outcomes, "seq", "outcome", "reason", "balance_after"
    )
    expected_balances = (
        SerialService(tables).apply(LEDGER_KINDS).tables["points_balance"]
    )
    assert to_multiset(closing_balances(spark, odd_export)) == to_multiset(
        expected_balances, *CHANGED_TABLE_COLUMNS["points_balance"]
    )


@pytest.mark.usefixtures("late_broadcasts")
def test_settles_dependency_chains_too_long_for_bounds_or_one_task(
    export, assert_serial, limit_task_rows, monkeypatch
):
    """Each transfer depends on the previous one. Short chains fit in a task; the long one is bisected."""
    limit_task_rows(8)
    monkeypatch.setattr(settlement, "REPLAYS_WORTH_A_PASS", 2)
    chains = [range(100, 124), range(200, 206), range(300, 307)]
    source = export(
        users=[user(n) for chain in chains for n in chain],
        points_balance=make_balances(
            *((n, 10 * (n == chain[0])) for chain in chains for n in chain)
        ),
        procedure_calls=sequence_requests(
            *(pay(n, n + 1, 10) for chain in chains for n in chain[:-1])
        ),
    )
    assert set(collect_reasons(assert_serial(source))) == {None}


def test_settles_hot_account_near_max_balance(
    export, assert_serial, limit_task_rows, monkeypatch
):
    monkeypatch.setattr("guildbook.distributed.ordered.SMALLEST_GROUP_TO_SPLIT", 10)
    limit_task_rows(60)
    randint = random.Random(1).randint
    calls = [
        [
            pay(randint(2, 30), 1, randint(1, 90)),
            pay(1, randint(2, 30), randint(1, 90)),
        ][randint(0, 2) // 2]
        for _ in range(200)
    ]
    source = export(
        users=[user(n) for n in range(1, 31)],
        points_balance=make_balances((1, 999_900), *((n, 200) for n in range(2, 31))),
        procedure_calls=sequence_requests(*calls),
    )
    assert set(collect_reasons(assert_serial(source))) == {
        None,
        "numeric_overflow",
        "insufficient_balance",
    }


def test_settles_near_zero_balances_without_bisection(
    export, assert_serial, limit_task_rows, monkeypatch
):
    limit_task_rows(25)
    monkeypatch.delattr(settlement, "_in_halves")
    randint = random.Random(2).randint
    calls = [
        (
            pay(randint(1, 2), 3, randint(1, 99))
            if randint(0, 1)
            else pay(randint(4, 30), randint(1, 2), randint(1, 75))
        )
        for _ in range(1000)
    ]
    source = export(
        users=[user(n) for n in range(1, 31)],
        points_balance=make_balances(
            (1, 0), (2, 0), *((n, 50_000) for n in range(3, 31))
        ),
        procedure_calls=sequence_requests(*calls),
    )
    assert set(collect_reasons(assert_serial(source))) == {None, "insufficient_balance"}


def test_gifts_with_skewed_senders_match_serial_execution(spark, export, monkeypatch):
    monkeypatch.setattr("guildbook.distributed.ordered.SMALLEST_GROUP_TO_SPLIT", 10)
    choice = random.Random(4).choice
    gifts = [
        give(choice([1, choice(range(2, 40))]), 1, choice([*GIFT_PRICES]))
        for _ in range(300)
    ]
    source = export(
        users=[user(n) for n in range(1, 40)],
        points_balance=make_balances((1, 9_000), *((n, 400) for n in range(2, 40))),
        procedure_calls=sequence_requests(*gifts),
    )
    expected = SerialService(read_export(source)).apply(["gift"]).outcomes
    columns = ("seq", "outcome", "reason", "cost", "balance_after")
    assert to_multiset(send_gifts(spark, source)) == to_multiset(expected, *columns)


USERS = st.integers(1, 8)
AMOUNTS = st.sampled_from([-30, 10, 40, 70, 999_900, Decimal("999999.99")])
PAYMENTS = st.builds(pay, USERS, USERS, AMOUNTS)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.lists(AMOUNTS, min_size=6, max_size=6),
    calls=st.tuples(
        st.lists(PAYMENTS, min_size=60, max_size=90),
        st.lists(
            st.builds(give, USERS, USERS, st.just("earplugs")), min_size=3, max_size=9
        ),
        st.lists(st.builds(open_with, USERS, AMOUNTS), min_size=4, max_size=9),
    ).flatmap(lambda call_lists: st.permutations(sum(call_lists, []))),
)
def test_interleaved_calls_near_balance_limits(
    export, assert_serial, limit_task_rows, stored, calls
):
    limit_task_rows(25)
    source = export(
        users=[user(n) for n in range(1, 9)],
        points_balance=make_balances(*enumerate(stored, 1)),
        procedure_calls=sequence_requests(*calls),
    )
    assert (
        assert_serial(source).filter("kind <> 'open' AND balance_after < 0").isEmpty()
    )


CENTS = st.sampled_from([10, 40, 70, MAX_BALANCE_CENTS - 50])
# The counterparty is either known to accept the transfer, or will later accept or reject it.
COUNTERPARTY_STATES = st.sampled_from(["sure", "allows", "refuses"])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    CENTS,
    st.lists(st.tuples(st.sampled_from("-+^"), CENTS, COUNTERPARTY_STATES), min_size=1),
)
def test_account_scan_results_are_correct_or_undecided(opening_balance, legs):
    balance = opening_balance
    expected_amounts = []
    rows = []
    for seq, (kind, cents, counterparty_state) in enumerate(legs, 1):
        delta = -cents if kind == "-" else cents
        rows.append(
            (
                seq,
                seq,
                delta,
                int(kind == "^"),
                opening_balance,
                int(counterparty_state == "sure"),
            )
        )
        if kind == "^":
            expected_amounts.append(max(cents - balance, 0))
            balance = max(balance, cents)
        else:
            expected_amounts.append(
                cents if 0 <= balance + delta <= MAX_BALANCE_CENTS else 0
            )
            balance += (
                delta if expected_amounts[-1] and counterparty_state != "refuses" else 0
            )
    columns = ("turn", "seq", "change", "lifts", "balance", "other_side_is_sure")
    (result_batch,) = settlement._scan_sorted_legs(
        [pa.record_batch(dict(zip(columns, zip(*rows))))]
    )
    allowed_amounts = result_batch["allowed"].to_pylist()
    assert all(
        actual in (expected, None)
        for actual, expected in zip(allowed_amounts, expected_amounts)
    )
    assert allowed_amounts == expected_amounts or any(
        counterparty_state != "sure" for _, _, counterparty_state in legs
    )


def test_inconsistent_settlement_raises_and_writes_no_output(
    spark, export, tmp_path, monkeypatch
):
    monkeypatch.setattr(settlement, "_VERDICT", "cents")
    source = export(
        users=[user(1), user(2)],
        points_balance=make_balances((1, 100), (2, 0)),
        procedure_calls=sequence_requests(pay(1, 2, 80), pay(1, 2, 50)),
    )
    with pytest.raises(Exception, match="settlement is inconsistent"):
        settle_ledger(spark, source, str(tmp_path))
    assert not any(tmp_path.iterdir())

"""Jobs that settle points transactions. Balances and logs are published atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.operators.ledger.calls import settle_calls
from guildbook.plans import steps
from guildbook.plans.results import mask_unless_accepted
from guildbook.sources.output import publish_table
from guildbook.sources.snapshot import Snapshot, Source


def open_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Open pending accounts, rejecting unverified users. Returns one row per request."""
    return steps.OPENINGS.outcomes_of_run(spark, source, output).selectExpr(
        "seq",
        "user_id",
        "outcome",
        "reason",
        "id AS balance_id",
        "balance_after AS balance",
    )


def transfer_points(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Settle only pending transfers, in order. Returns each one's outcome and sender balance."""
    return steps.TRANSFERS.outcomes_of_run(spark, source, output).selectExpr(
        "seq", "outcome", "reason", "balance_after AS sender_balance"
    )


def send_gifts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Settle only pending gifts, in order. Returns each one's outcome, price and sender balance."""
    return steps.GIFTS.outcomes_of_run(spark, source, output).selectExpr(
        "seq",
        "outcome",
        "reason",
        *mask_unless_accepted(
            price="CAST(points AS decimal(7,2))", sender_balance="balance_after"
        ),
    )


def settle_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Settle pending account openings, transfers and gifts, interleaved in request order.

    Returns one row per request, with the inserted row's id and the resulting balance. Processing
    the three request types one after another would produce different results.
    """
    return steps.LEDGER.outcomes_of_run(spark, source, output).selectExpr(
        "seq", "kind", "outcome", "reason", "id AS new_id", "balance_after"
    )


def closing_balances(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Settle all pending ledger requests and publish only the resulting balance table."""
    snapshot = Snapshot.open(spark, source)
    change = settle_calls(snapshot, steps.LEDGER.pending(snapshot), keep_logs=False)
    balances = change.table_after(snapshot, "points_balance")
    return publish_table(balances, "points_balance", output).select(
        "id", "user_id", "balance"
    )

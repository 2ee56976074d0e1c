"""Balance, transfer history and gift history reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildbook.functions.points import gift_price
from guildbook.reports.selection import Keys, only, with_username
from guildbook.sources.snapshot import Snapshot, Source


def points_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all transfers with sender and receiver usernames."""
    return _build_transaction_log(
        Snapshot.open(spark, source), "points_transactions", "amount_sent"
    )


def gifts_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all gifts with sender and receiver usernames."""
    return _build_transaction_log(
        Snapshot.open(spark, source), "gifts_transactions", "gift_type"
    )


def user_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return every balance row with its owner's username, without aggregating per user."""
    snapshot = Snapshot.open(spark, source)
    balances = with_username(
        snapshot, snapshot["points_balance"], "user_id", "username"
    )
    return balances.select("username", "balance")


def balances_above(
    spark: SparkSession, source: Source, threshold: Decimal | int | str = Decimal(3000)
) -> DataFrame:
    """Return the balance rows strictly above ``threshold``, with their owners' usernames."""
    return user_balances(spark, source).filter(
        F.col("balance") > Decimal(str(threshold))
    )


def user_points_history(
    spark: SparkSession, source: Source, user_ids: Keys = None
) -> DataFrame:
    """Return the transfers sent by each user."""
    return _get_sent_transactions(
        Snapshot.open(spark, source), "points_transactions", user_ids, "amount_sent"
    )


def user_gift_history(
    spark: SparkSession, source: Source, user_ids: Keys = None
) -> DataFrame:
    """Return the gifts sent by each user at current prices, since the price paid is not logged."""
    gift_cols = ("gift_type", f"{gift_price()} AS gift_price")
    gifts = _get_sent_transactions(
        Snapshot.open(spark, source), "gifts_transactions", user_ids, *gift_cols
    )
    return gifts.filter("gift_price IS NOT NULL")


def _build_transaction_log(
    snapshot: Snapshot, table: str, detail_col: str
) -> DataFrame:
    df = with_username(snapshot, snapshot[table], "sender_id", "sender")
    df = with_username(snapshot, df, "receiver_id", "receiver")
    return df.select("sender", "receiver", detail_col)


def _get_sent_transactions(
    snapshot: Snapshot, table: str, user_ids: Keys, *detail_cols: str
) -> DataFrame:
    df = only(snapshot[table].filter("sender_id IS NOT NULL"), "sender_id", user_ids)
    df = with_username(snapshot, df, "receiver_id", "receiver_name")
    df = with_username(snapshot, df, "sender_id", "sender_name", "left")
    return df.selectExpr(
        "sender_id AS user_id", "sender_name", "receiver_name", *detail_cols
    )

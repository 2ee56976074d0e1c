"""Message deletion risk scoring, used to prioritize the moderators' review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildbook.distributed.workspace import (
    collect_aggregates,
    run_concurrently,
    keeps_only_result,
    materialize,
)
from guildbook.functions.expressions import named_columns
from guildbook.models.logistic import fit_logistic_regression
from guildbook.sources.snapshot import Snapshot, Source

# Words are hashed into this many buckets to bound the size of the word statistics table.
WORD_BUCKETS = 1 << 18
# Smoothing: at this many messages, a word's or author's deletion rate has the same weight as the
# base rate.
PRIOR_MESSAGES = 10

_WORDS = r"array_distinct(split(lower(message), r'[\s\p{Punct}]+'))"


@keeps_only_result
def predict_message_deletion(
    spark: SparkSession, source: Source, held_out: str = "id % 5 = 0"
) -> DataFrame:
    """Return each held-out message's predicted deletion probability and actual outcome.

    Words and authors are target-encoded using deletion rates from all other messages. A logistic
    regression then combines a message's maximum word risk, mean word risk and author risk. Texts
    are therefore read twice, regardless of the number of training iterations. ``held_out`` is a SQL
    predicate on the messages.
    """
    messages = Snapshot.open(spark, source)["messages_in_servers"].selectExpr(
        "*", f"if({held_out}, NULL, int(is_deleted)) AS label"
    )
    words = messages.selectExpr("*", f"explode({_WORDS}) AS word").selectExpr(
        "id",
        "user_id",
        "is_deleted",
        "label",
        f"pmod(hash(word), {WORD_BUCKETS}) AS bucket",
    )
    word_stats, author_stats = run_concurrently(
        spark,
        (_count_deletions_by_key, words, "bucket"),
        (_count_deletions_by_key, messages, "user_id"),
    )
    base_rate = collect_aggregates(
        author_stats, rate="nvl(try_divide(sum(n_deleted), sum(n_known)), 0)"
    )["rate"]
    if base_rate in (0, 1):
        rows, probability = messages, f"{base_rate!r}D"
    else:
        rows = materialize(
            words.join(F.broadcast(word_stats), "bucket")
            .selectExpr("*", f"{_leave_one_out_risk(base_rate)} AS risk")
            .groupBy("id", "user_id", "is_deleted", "label")
            .agg(*named_columns(worst_word="max(risk)", all_words="avg(risk)"))
            .join(author_stats, "user_id", "left")
            .selectExpr("*", f"nvl({_leave_one_out_risk(base_rate)}, 0) AS author")
        )
        features = ("worst_word", "all_words", "author")
        probability = fit_logistic_regression(
            rows.filter("label IS NOT NULL"), "label", features
        )
    scoring_rows = rows.filter("label IS NULL")
    return scoring_rows.selectExpr(
        "id AS message_id", "is_deleted", f"{probability} AS score"
    )


def _count_deletions_by_key(rows: DataFrame, key: str) -> DataFrame:
    counts = named_columns(n_known="count(label)", n_deleted="count_if(label = 1)")
    return materialize(rows.groupBy(key).agg(*counts))


def _leave_one_out_risk(base_rate: float) -> str:
    """Build a SQL expression for the log ratio of the smoothed deletion rate to the base rate.

    The message's own label is excluded to avoid target leakage.
    """
    smoothed_deletions = f"n_deleted - nvl(label, 0) + {PRIOR_MESSAGES * base_rate!r}D"
    return f"ln(({smoothed_deletions}) / (n_known - nvl2(label, 1, 0) + {PRIOR_MESSAGES}) / {base_rate!r}D)"

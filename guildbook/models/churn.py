"""Churn prediction: which recently active users will stop posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.analytics.activity import get_timestamped_messages
from guildbook.distributed.workspace import materialize_with_metrics
from guildbook.functions.expressions import floor_div, literal, named_columns
from guildbook.functions.times import MICROS_PER_DAY
from guildbook.models.logistic import fit_logistic_regression
from guildbook.sources.snapshot import Snapshot, Source

# Training cutoff offsets, in weeks before the latest cutoff whose outcome is known.
TRAINING_WEEKS = (0, 1, 2)
FEATURES = (
    "silent_days",
    "log1p(silent_days)",
    "log1p(n_recent)",
    "log1p(active_days)",
    "log1p(earlier_days)",
)


def predict_poster_churn(
    spark: SparkSession, source: Source, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that a user active before a cutoff posts nothing in the next horizon.

    The cutoff is one horizon before the last message, so ``churned`` holds the actual outcome. To
    avoid leakage, the model is trained on earlier cutoffs whose horizons end by this one. Features
    cover time since the user's last post, posting volume and earlier activity.
    """
    user_features, class_counts = materialize_with_metrics(
        _build_cutoff_features(
            get_timestamped_messages(Snapshot.open(spark, source), "user_id"),
            horizon_days,
        ),
        left=f"count_if(cutoff > {horizon_days} AND churned)",
        stayed=f"count_if(cutoff > {horizon_days} AND NOT churned)",
    )
    if all(class_counts.values()):
        probability = fit_logistic_regression(
            user_features.filter(f"cutoff > {horizon_days}"), "churned", FEATURES
        )
    else:
        # Training requires both classes, so fall back to a recency heuristic.
        probability = f"silent_days / {horizon_days}"
    scoring_rows = user_features.filter(f"cutoff = {horizon_days}")
    return scoring_rows.selectExpr(
        "user_id", "n_recent", "churned", f"{probability} AS score"
    )


def _build_cutoff_features(messages: DataFrame, horizon_days: int) -> DataFrame:
    """Build features per cutoff and recently active user. Times are days before the last message."""
    (latest_micros,) = messages.selectExpr("unix_micros(max(sent_at))").collect()[0]
    age_micros = f"({latest_micros or 0}L - unix_micros(sent_at))"
    cutoffs = (
        horizon_days,
        *(2 * horizon_days + 7 * weeks for weeks in TRAINING_WEEKS),
    )
    is_recent = f"age >= cutoff AND age < cutoff + {horizon_days}"
    is_earlier = f"age >= cutoff + {horizon_days} AND age < cutoff + {2 * horizon_days}"
    return (
        messages.groupBy(
            "user_id", *named_columns(age=floor_div(age_micros, MICROS_PER_DAY))
        )
        .agg(
            *named_columns(
                n="count(*)", exact_age=f"min({age_micros}) / {MICROS_PER_DAY}"
            )
        )
        .selectExpr("*", f"explode({literal(cutoffs)}) AS cutoff")
        .groupBy("user_id", "cutoff")
        .agg(
            *named_columns(
                n_recent=f"sum(if({is_recent}, n, 0))",
                active_days=f"count_if({is_recent})",
                earlier_days=f"count_if({is_earlier})",
                silent_days=f"min(if({is_recent}, exact_age - cutoff, NULL))",
                churned=f"NOT bool_or(age < cutoff AND age >= cutoff - {horizon_days})",
            )
        )
        .filter("n_recent > 0")
    )

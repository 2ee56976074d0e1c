"""Seven-day forecast of message volume per server, for capacity planning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from guildbook.analytics.activity import get_timestamped_messages
from guildbook.distributed.workspace import materialize_with_metrics
from guildbook.functions.expressions import (
    explode_rows,
    literal,
    named_columns,
    with_columns,
)
from guildbook.functions.times import SECONDS_PER_DAY, period_number
from guildbook.sources.snapshot import Snapshot, Source

# Weekly exponential decay factor for low-volume servers. Busier servers decay faster.
SLOWEST_DECAY = 0.8
# Approximate weekly message count above which a server's signal outweighs its noise.
HIGH_WEEKLY_VOLUME = 2500
_WEEKDAYS = range(7)


def forecast_server_load(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the last seven days from prior history and return daily forecasts and actuals.

    The service-wide weekly forecast is allocated by each server's recent share of volume.
    Low-volume servers use a long history and the global weekly seasonality. As volume grows, a
    server's own latest week carries more weight in both its share and its seasonality.
    """
    daily_counts, day_range = materialize_with_metrics(
        get_timestamped_messages(Snapshot.open(spark, source), "server_id")
        .groupBy(
            "server_id", *named_columns(day=period_number("sent_at", SECONDS_PER_DAY))
        )
        .agg(*named_columns(n="count(*)")),
        first="nvl(min(day), 0)",
        last="nvl(max(day), 0)",
    )
    forecast_start = day_range["last"] - len(_WEEKDAYS) + 1
    # Week 0 is the forecast week, week 1 is the week before it, and so on.
    daily_counts = daily_counts.selectExpr(
        "*",
        f"({day_range['last']} - day) DIV 7 AS week",
        f"pmod(day - ({forecast_start}), 7) AS weekday",
    )
    counts, weekly_forecast, seasonality = _forecast_total_load(
        daily_counts, forecast_start - day_range["first"]
    )

    # Service-wide volume per weekday, weighted by each server's own decay factor.
    service_volumes = {
        f"service_{d}": f"aggregate({literal(tuple(weekly_counts))}, 0D, (old, n) -> old * decay + n)"
        for d, weekly_counts in enumerate(counts[::-1].T.tolist())
    }
    share = f"try_divide({' + '.join(f'volume_{d}' for d in _WEEKDAYS)}, {' + '.join(service_volumes)})"

    def build_forecast_expr(d: int) -> str:
        prior = f"{HIGH_WEEKLY_VOLUME * seasonality[d]!r}D"
        seasonal_adjustment = (
            f"(volume_{d} + {prior}) / (share * service_{d} + {prior})"
        )
        return f"share * {weekly_forecast * seasonality[d]!r}D * {seasonal_adjustment}"

    day_exprs = (
        f"date_from_unix_date({forecast_start + d}), actual_{d}, {build_forecast_expr(d)}"
        for d in _WEEKDAYS
    )
    return (
        with_columns(_aggregate_server_history(daily_counts), **service_volumes)
        .selectExpr("*", f"nvl({share}, 0) AS share")
        .selectExpr("server_id", explode_rows("day, actual, forecast", *day_exprs))
    )


def _aggregate_server_history(daily_counts: DataFrame) -> DataFrame:
    """Return the decay factor, weighted weekday volumes and actuals of each server with history."""
    avg_weekly_volume = (
        "sum(if(week BETWEEN 1 AND 4, n, 0)) OVER (PARTITION BY server_id) / 4"
    )
    weighted_count = "if(week > 0, n * pow(decay, week - 1), 0)"
    volumes = {
        f"volume_{d}": f"sum(if(weekday = {d}, {weighted_count}, 0))" for d in _WEEKDAYS
    }
    actuals = {
        f"actual_{d}": f"sum(if(weekday = {d} AND week = 0, n, 0))" for d in _WEEKDAYS
    }
    return (
        daily_counts.selectExpr(
            "*",
            f"{SLOWEST_DECAY}D / (1 + {avg_weekly_volume} / {HIGH_WEEKLY_VOLUME}) AS decay",
        )
        .groupBy("server_id")
        .agg(
            *named_columns(
                decay="max(decay)", has_past="max(week) > 0", **volumes, **actuals
            )
        )
        .filter("has_past")
    )


def _forecast_total_load(
    daily_counts: DataFrame, days_of_history: int
) -> tuple[np.ndarray, float, list[float]]:
    """Return global counts by past week and weekday, the weekly forecast and weekday shares."""
    counts = np.zeros(
        (max(days_of_history, 0) // 7 + 1, len(_WEEKDAYS)), dtype=np.int64
    )
    for week, weekday, n in (
        daily_counts.filter("week > 0").groupBy("week", "weekday").sum("n").collect()
    ):
        counts[week - 1, weekday] = n
    age_weeks, weekday = np.indices(counts.shape)
    observed_mask = 7 * (age_weeks + 1) - weekday <= days_of_history

    def compute_weekday_means(decay: float) -> np.ndarray:
        weights = decay**age_weeks * observed_mask
        weighted_means = np.ma.divide(
            (weights * counts).sum(axis=0), weights.sum(axis=0)
        )
        return weighted_means.filled(counts.sum() / max(observed_mask.sum(), 1))

    daily_forecast = compute_weekday_means(
        SLOWEST_DECAY / (1 + counts[:4].sum() / 4 / HIGH_WEEKLY_VOLUME)
    )
    seasonality = compute_weekday_means(SLOWEST_DECAY) + 1e-9
    return (
        counts,
        float(daily_forecast.sum()),
        (seasonality / seasonality.sum()).tolist(),
    )

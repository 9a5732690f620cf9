"""Forecast next week's hourly listens as a recent level times weekly and daily seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod

from playmart.functions.calendar import (
    HOUR_MS,
    epoch_ms_to_timestamp,
    midnight_ms,
    slot,
)
from playmart.schema import PLAY_PAGE

WEEK_HOURS = 168

# Weekly exponential decay factors. Seasonality changes slowly and benefits from a long history,
# while the level tracks recent weeks.
_RHYTHM_MEMORY, _LEVEL_MEMORY = 0.9, 0.5
# Prior strength: the listens an hour of the week needs to weigh as much as the seasonal baseline.
_PRIOR_LISTENS = 2_000


def forecast_week(events: DataFrame, cutoff: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` listens for the 168 hours from the start of ``cutoff``."""
    start_ms = midnight_ms(cutoff)
    listens = events.filter(col("page") == PLAY_PAGE).select(
        "ts", (slot("ts", HOUR_MS) - start_ms // HOUR_MS).alias("hour")
    )
    forecast = _fit_weekly_forecast(listens.filter(col("ts") < start_ms))

    holdout = listens.filter(
        col("ts").between(start_ms, start_ms + WEEK_HOURS * HOUR_MS - 1)
    )
    hours = events.sparkSession.range(WEEK_HOURS, numPartitions=1).toDF("hour")
    return hours.join(holdout.groupBy("hour").count(), "hour", "left").select(
        epoch_ms_to_timestamp(start_ms + col("hour") * HOUR_MS).alias("hour_start"),
        coalesce("count", lit(0)).alias("actual"),
        lit(forecast)[col("hour")].alias("forecast"),
    )


def _fit_weekly_forecast(history: DataFrame) -> np.ndarray:
    """Fit the model to listens whose ``hour`` is a negative offset from the cutoff.

    A single pass aggregates the history to one row per hour of the week, which is enough to fit it.
    """
    age_weeks = -floor(col("hour") / WEEK_HOURS) - 1
    decays = (_RHYTHM_MEMORY, _LEVEL_MEMORY)
    weighted_sums = (
        history.groupBy("hour")
        .count()
        .groupBy(pmod("hour", lit(WEEK_HOURS)))
        .agg(
            F.min("hour"),
            *(F.sum(col("count") * F.pow(decay, age_weeks)) for decay in decays),
        )
    )
    min_hours, season_sums, level_sums = np.zeros((3, WEEK_HOURS))
    for hour, *values in weighted_sums.collect():
        min_hours[hour], season_sums[hour], level_sums[hour] = values

    # For each hour of the week, sum the decay weights of the weeks covered by the event log.
    weeks_observed = (np.arange(WEEK_HOURS) - min_hours.min()) // WEEK_HOURS
    season_weights, level_weights = (
        (1 - decay**weeks_observed) / (1 - decay) for decay in decays
    )
    if not level_sums.any():
        return np.zeros(WEEK_HOURS)
    mean_rate = season_sums.sum() / season_weights.sum()

    def seasonal_index(axis: int) -> np.ndarray:
        sums, weights = (
            arr.reshape(7, 24).sum(axis) for arr in (season_sums, season_weights)
        )
        return np.divide(
            sums, weights * mean_rate, out=np.ones_like(sums), where=weights > 0
        )

    baseline = (
        mean_rate * np.outer(seasonal_index(axis=1), seasonal_index(axis=0)).ravel()
    )
    profile = (
        baseline
        * (season_sums + _PRIOR_LISTENS)
        / (baseline * season_weights + _PRIOR_LISTENS)
    )
    return profile * level_sums.sum() / (profile * level_weights).sum()

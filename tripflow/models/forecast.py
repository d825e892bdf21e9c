"""Hourly demand forecasts based on each location's daily and weekly seasonality.

Each location gets a 168-hour weekly profile. Sparse hours are shrunk towards a smoothed baseline:
daily level times weekday factor times hourly share. Observed counts get more weight as volume grows
and week-to-week variance falls, so recurring peaks are forecast in full while one-off spikes are
damped. Recent days are weighted more heavily.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import HOUR, time_bucket_index, slot_start
from tripflow.scratch import materialize
from tripflow.shipping import ship_library

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
_HALF_LIFE_DAYS = 56
# Pseudo-counts added to every hour and weekday; observed counts outweigh them as they grow.
_HOUR_PRIOR = 1.0
_WEEKDAY_PRIOR = 30.0
_NEIGHBOR_HOURS_PRIOR = 40.0

# Favor the median over the mean once week-to-week variance exceeds this multiple of Poisson's.
_HIGH_DISPERSION = 6.0
# Typical relative deviation from the baseline, and the z-score above which one is significant.
_TYPICAL_DEVIATION = 0.07
_SIGNIFICANCE_Z_SCORE = 3.0


def hourly_counts(df: DataFrame, time_col: str, key_col: str) -> DataFrame:
    """Compute and materialize the row `count` per `key_col` and epoch `hour`."""
    counts = df.groupBy(
        key_col, time_bucket_index(time_col, HOUR).alias("hour")
    ).count()
    return materialize(counts, "hourly-counts")


def _epoch_day() -> Column:
    return F.floor(F.col("hour") / HOURS_PER_DAY)


class Calendar(NamedTuple):
    """The epoch days that have data. Days with no rows are treated as outages, not zero demand."""

    days: list[int]
    next_hour: int

    @classmethod
    def of(cls, counts: DataFrame) -> "Calendar":
        last_hour_by_day = dict(
            counts.groupBy(_epoch_day()).agg(F.max("hour")).collect()
        )
        return cls(
            sorted(last_hour_by_day), max(last_hour_by_day.values(), default=0) + 1
        )

    @property
    def last_day(self) -> int:
        return max(self.days, default=0)

    @property
    def finished_days(self) -> list[int]:
        """Days excluding a partial last day (it understates demand), unless it is the only one."""
        return self.days_before(self.next_hour // HOURS_PER_DAY) or self.days

    def days_before(self, cutoff_day: int) -> list[int]:
        return [day for day in self.days if day < cutoff_day]


def _estimate_hourly_stats(
    counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the robust mean count and week-to-week variance for each hour of one weekday."""
    norm_weights = weights / weights.sum()
    mean = norm_weights @ counts
    variance = (
        norm_weights @ (counts - mean) ** 2 / max(1 - norm_weights @ norm_weights, 1e-9)
    )
    order = counts.argsort(axis=0, kind="stable")
    median_idx = (norm_weights[order].cumsum(axis=0) >= 0.5).argmax(axis=0)
    median = np.sort(counts, axis=0)[median_idx, np.arange(HOURS_PER_DAY)]
    blend_weight = 1 / (1 + (variance / (_HIGH_DISPERSION * mean + 1e-9)) ** 4)
    return median + blend_weight * (mean - median), variance


def _smooth_profile(robust_mean: np.ndarray, weighted_weeks: np.ndarray) -> np.ndarray:
    """Return the baseline (level * weekday factor * hourly share), excluding weekly peaks."""
    hourly_median = np.median(robust_mean[weighted_weeks > 0], axis=0)
    totals = (
        np.where(robust_mean > 3 * hourly_median + 5, hourly_median, robust_mean)
        * weighted_weeks[:, None]
    )
    by_weekday = totals.sum(axis=1)
    by_hour = totals.sum(axis=0)
    level = np.mean(by_weekday[weighted_weeks > 0] / weighted_weeks[weighted_weeks > 0])
    weekday_factors = (by_weekday + _WEEKDAY_PRIOR) / (
        level * weighted_weeks + _WEEKDAY_PRIOR
    )
    moving_avg = (np.roll(by_hour, 1) + 2 * by_hour + np.roll(by_hour, -1)) / 4
    hour_weights = (
        moving_avg
        + (by_hour - moving_avg) * moving_avg / (moving_avg + _NEIGHBOR_HOURS_PRIOR)
        + _HOUR_PRIOR
    )
    return level * np.outer(weekday_factors, hour_weights / hour_weights.sum())


def fit_weekly_profile(counts: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Estimate the expected count for each hour of the week from 24 `counts` per epoch day."""
    weights = np.maximum(0.5 ** ((days.max() - days) / _HALF_LIFE_DAYS), 1e-9)
    weekdays = days % DAYS_PER_WEEK
    weighted_weeks = np.bincount(weekdays, weights, DAYS_PER_WEEK)
    robust_mean, variance = np.zeros((2, DAYS_PER_WEEK, HOURS_PER_DAY))
    for weekday in np.unique(weekdays):
        mask = weekdays == weekday
        robust_mean[weekday], variance[weekday] = _estimate_hourly_stats(
            counts[mask], weights[mask]
        )

    baseline = _smooth_profile(robust_mean, weighted_weeks)
    weighted_weeks = weighted_weeks[:, None]
    deviation = robust_mean - baseline
    # One week of data cannot distinguish a recurring peak from a one-off spike.
    variance = np.where(weighted_weeks > 1.1, variance, deviation**2)
    noise = (np.max([baseline, robust_mean, variance], axis=0) + 1e-9) / np.maximum(
        weighted_weeks, 1e-18
    )
    signal = np.maximum(
        (_TYPICAL_DEVIATION * baseline) ** 2,
        deviation**2 - _SIGNIFICANCE_Z_SCORE**2 * noise,
    )
    profile = baseline + deviation * signal / (signal + noise)
    return (
        profile.ravel()
        * robust_mean.sum()
        / max(profile[np.unique(weekdays)].sum(), 1e-300)
    )


def seasonal_forecast(
    counts: DataFrame, key_col: str, days: Sequence[int], hours: range
) -> DataFrame:
    """Return a `forecast` per `key_col` and epoch `hour` in `hours`.

    Each key is fitted on its hourly counts through the last of `days`. The history collected per
    key is bounded by the number of hours in the calendar.
    """
    ship_library(counts.sparkSession)
    training_days = np.array(days)

    def fit_predict(
        history_hours: np.ndarray, history_counts: np.ndarray
    ) -> np.ndarray:
        count_matrix = np.zeros((len(training_days), HOURS_PER_DAY))
        day, hour = np.divmod(history_hours, HOURS_PER_DAY)
        count_matrix[np.searchsorted(training_days, day), hour] = history_counts
        return fit_weekly_profile(count_matrix, training_days).take(
            np.array(hours) % _HOURS_PER_WEEK
        )

    @F.pandas_udf("array<double>")
    def forecast_udf(history_hours: pd.Series, history_counts: pd.Series) -> pd.Series:
        return pd.Series(map(fit_predict, history_hours, history_counts))

    histories = (
        counts.where(F.lit(bool(days)) & (_epoch_day() <= max(days, default=0)))
        .groupBy(key_col)
        .agg(F.collect_list(F.struct("hour", "count")).alias("history"))
    )
    forecast_steps = F.posexplode_outer(
        forecast_udf("history.hour", "history.count")
    ).alias("step", "forecast")
    hour = (F.col("step").cast("long") + hours[0]).alias("hour")
    return histories.select(key_col, forecast_steps).select(key_col, hour, "forecast")


def _week_hour_range(start_day: int) -> range:
    return range(start_day * HOURS_PER_DAY, (start_day + DAYS_PER_WEEK) * HOURS_PER_DAY)


def _format_city_forecast(forecast: DataFrame, *extra_cols: Column) -> DataFrame:
    hour_start = slot_start(F.col("hour"), HOUR).alias("hour_start")
    return forecast.select(
        "city", hour_start, F.col("forecast").alias("forecast_rides"), *extra_cols
    )


def forecast_next_week(rides: DataFrame) -> DataFrame:
    """Forecast each city's hourly rides for the seven days after the last recorded day."""
    counts = hourly_counts(rides, "event_time", "city")
    calendar = Calendar.of(counts)
    next_week = _week_hour_range(calendar.last_day + 1)
    return _format_city_forecast(
        seasonal_forecast(counts, "city", calendar.finished_days, next_week)
    )


def backtest_last_week(rides: DataFrame) -> DataFrame:
    """Return forecast and actual rides for the last seven days, training only on earlier days."""
    counts = hourly_counts(rides, "event_time", "city")
    calendar = Calendar.of(counts)
    first_test_day = calendar.last_day - DAYS_PER_WEEK + 1
    training_days = calendar.days_before(first_test_day)
    forecast = seasonal_forecast(
        counts, "city", training_days, _week_hour_range(first_test_day)
    )
    with_actuals = forecast.join(
        counts.where(_epoch_day() >= first_test_day), ["city", "hour"], "left"
    )
    return _format_city_forecast(
        with_actuals, F.coalesce("count", F.lit(0)).alias("actual_rides")
    )

"""Per-city linear regression of fare on duration, and detection of overcharged rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.rides import COMPLETED, has_status
from tripflow.operators.lookup import join_lookup

# Longer durations indicate a meter that was left running.
MAX_RIDE_SEC = 7200
_MIN_DURATIONS = 3
_MIN_RMSE = 0.01


def _filter_metered_rides(rides: DataFrame) -> DataFrame:
    duration = F.col("duration_sec")
    has_valid_duration = (duration > 0) & (duration <= MAX_RIDE_SEC)
    return rides.filter(
        has_status(COMPLETED) & (F.col("fare") > 0) & has_valid_duration
    )


def fit_tariffs(rides: DataFrame) -> DataFrame:
    """Fit each city's `base_fare` and `fare_per_minute` to its completed rides by least squares.

    `spread` is the root mean squared error (RMSE) of the fit. Cities with fewer than three
    distinct durations get nulls.
    """
    fare = F.col("fare")
    minutes = F.col("duration_sec") / 60
    moments = (
        _filter_metered_rides(rides)
        .groupBy("city")
        .agg(
            F.count("*").alias("rides"),
            F.count_distinct("duration_sec").alias("durations"),
            F.avg(fare).alias("mean_fare"),
            F.avg(minutes).alias("mean_minutes"),
            F.var_pop(fare).alias("fare_variance"),
            F.var_pop(minutes).alias("minutes_variance"),
            F.covar_pop(fare, minutes).alias("covariance"),
            (F.min(fare) < F.max(fare)).alias("fares_differ"),
        )
    )
    has_enough_durations = F.col("durations") >= _MIN_DURATIONS
    slope = F.when(has_enough_durations, F.try_divide("covariance", "minutes_variance"))
    explained_variance = slope * F.col("covariance")
    residual_variance = F.col("fare_variance") - explained_variance
    return moments.select(
        "city",
        "rides",
        (F.col("mean_fare") - slope * F.col("mean_minutes")).alias("base_fare"),
        slope.alias("fare_per_minute"),
        F.when(
            F.col("fares_differ"), F.try_divide(explained_variance, "fare_variance")
        ).alias("r_squared"),
        F.sqrt(F.abs(residual_variance)).alias("spread"),
    )


def find_overcharged_rides(rides: DataFrame, score_threshold: float = 4.0) -> DataFrame:
    """Return completed rides priced more than `score_threshold` RMSEs above the expected fare."""
    tariffs = fit_tariffs(rides).filter(F.col("spread") >= _MIN_RMSE)
    expected_fare = (
        F.col("base_fare") + F.col("fare_per_minute") * F.col("duration_sec") / 60
    )
    return (
        join_lookup(_filter_metered_rides(rides), tariffs, "city", weight="rides")
        .select(
            *("event_time", "ride_id", "driver_id", "city", "duration_sec", "fare"),
            expected_fare.alias("expected_fare"),
            F.try_divide(F.col("fare") - expected_fare, "spread").alias("score"),
        )
        .filter(F.col("score") > score_threshold)
    )

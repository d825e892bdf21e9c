"""Forecasts of a zone's remaining surge duration from features known at the end of a window.

An isolated price spike ends immediately, whereas a sustained surge has many high-priced requests,
continues to the end of the window and has usually been running for a while. A ridge regression is
fitted on these features. It needs only sums of pairwise products, so training is one aggregation.
"""

from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    day_start,
    to_seconds,
    time_bucket_index,
    slot_start,
)
from tripflow.operators.bookings import deduplicate_requests
from tripflow.operators.series import get_latest_time, with_run_start
from tripflow.operators.zones import SURGE_MULTIPLIER
from tripflow.scratch import materialize

_L2_PENALTY = 1.0
_FEATURE_EXPRESSIONS = [
    "1D",
    "ln(surged)",
    "1 / surged",
    "surged / requests",
    "1 / peak_multiplier",
    "first_surged",
    "last_surged",
    "last_surged * ln(surged)",
    "1 / age",
    "ln(age)",
    "ln(surged) / age",
    "1 / (peak_multiplier * age)",
    "ln(surged_so_far)",
]


def find_surging_cells(
    requests: DataFrame, window: timedelta, surge_threshold: float
) -> DataFrame:
    """Return each surging zone and `slot` with end-of-slot features and its run's `last_slot`."""
    is_surged = F.col("surge_multiplier") >= surge_threshold
    slot_fraction = F.when(
        is_surged, F.unix_seconds("request_ts") / to_seconds(window) - F.col("slot")
    )
    requests_with_zone = requests.dropna(subset="zone_id")
    cells = (
        deduplicate_requests(
            requests_with_zone, "zone_id", "request_ts", "surge_multiplier"
        )
        .withColumn("slot", time_bucket_index("request_ts", window))
        .groupBy("zone_id", "slot")
        .agg(
            F.max("surge_multiplier").alias("peak_multiplier"),
            F.count("*").alias("requests"),
            F.count_if(is_surged).alias("surged"),
            F.min(slot_fraction).alias("first_surged"),
            F.max(slot_fraction).alias("last_surged"),
        )
        .filter(F.col("surged") > 0)
    )
    run_window = Window.partitionBy("zone_id", "first_slot")
    return with_run_start(cells, ["zone_id"], "slot", "first_slot").withColumns(
        {
            "age": F.col("slot") - F.col("first_slot") + 1,
            "surged_so_far": F.sum("surged").over(run_window.orderBy("slot")),
            "last_slot": F.max("slot").over(run_window),
        }
    )


def fit_remaining_slots(cells: DataFrame) -> Column:
    """Fit a ridge regression on `cells` and return a column predicting remaining surge slots."""
    terms = [*_FEATURE_EXPRESSIONS, "CAST(last_slot - slot AS DOUBLE)"]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    training_df = cells.selectExpr(*(f"{term} AS x{i}" for i, term in enumerate(terms)))
    sums = training_df.selectExpr(*(f"sum(x{i} * x{j})" for i, j in pairs)).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums, strict=True):
        gram[i, j] = gram[j, i] = total or 0.0
    weights = np.linalg.solve(
        gram[:-1, :-1] + _L2_PENALTY * np.eye(len(_FEATURE_EXPRESSIONS)), gram[:-1, -1]
    )
    # Round the weights so that floating-point summation order does not affect the forecasts.
    prediction = sum(
        weight * F.expr(feature)
        for weight, feature in zip(weights.round(6).tolist(), _FEATURE_EXPRESSIONS)
    )
    return F.greatest(F.nanvl(prediction, F.lit(0.0)), F.lit(0.0))


def backtest_last_week(
    requests: DataFrame,
    window: timedelta = 10 * MINUTE,
    surge_threshold: float = SURGE_MULTIPLIER,
) -> DataFrame:
    """Return forecast and actual remaining minutes for surging cells in the last seven days."""
    cells = materialize(
        find_surging_cells(requests, window, surge_threshold), "surging-cells"
    )
    first_test_slot = (
        day_start(get_latest_time(requests, "request_ts")) - 6 * DAY - EPOCH
    ) // window
    is_test = F.col("slot") >= first_test_slot
    # Truncate runs that extend into the test week to prevent label leakage.
    capped_last_slot = F.least("last_slot", F.lit(first_test_slot - 1))
    remaining_slots = fit_remaining_slots(
        cells.filter(~is_test).withColumn("last_slot", capped_last_slot)
    )
    minutes_per_slot = window // MINUTE
    return cells.filter(is_test).select(
        slot_start(F.col("slot"), window).alias("window_start"),
        "zone_id",
        "peak_multiplier",
        (remaining_slots * minutes_per_slot).alias("forecast_minutes"),
        ((F.col("last_slot") - F.col("slot")) * minutes_per_slot).alias(
            "actual_minutes"
        ),
    )

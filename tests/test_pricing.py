"""Tests for price suggestions on a synthetic experiment and the recorded one's holdout week."""

from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from tests.builders import (
    make_df,
    make_position,
    make_positions_df,
    make_quote,
    make_request,
    make_requests_df,
    collect_sorted_rows,
)
from tripflow import schemas
from tripflow.functions.times import day_start
from tripflow.models.pricing import suggest_multipliers
from tripflow.operators.series import get_latest_time
from tripflow.sources import dataset


def test_prices_change_only_where_demand_is_high_relative_to_supply(spark):
    completion_rates = {1.0: 0.8, 1.5: 0.7, 2.5: 0.45, 3.9: 0.1}
    quotes = [
        make_quote("08:00", 1, multiplier, "completed" if draw < rate else "not_booked")
        for multiplier, rate in completion_rates.items()
        for draw in np.arange(200) / 200
    ]
    # Per zone: (requests, driver position reports, current multiplier, expected suggestion).
    scenarios = {
        "pressed": (200, 100, 1.0, 1.5),
        "calm": (200, 2000, 1.0, 1.0),
        "thin": (1, 0, 1.0, 1.0),
        "too dear": (200, 100, 3.9, 2.5),
        "beyond the trial": (200, 100, 12.0, 12.0),
    }
    requests = [make_request(zone=None), make_request(multiplier=None)]
    positions = []
    for zone, (demand, supply, multiplier, _) in enumerate(scenarios.values()):
        requests += [make_request("08:00", zone, multiplier) for _ in range(demand)]
        positions += [make_position("08:00", zone, driver) for driver in range(supply)]
    result = suggest_multipliers(
        make_requests_df(spark, *requests),
        make_positions_df(spark, *positions),
        make_df(spark, schemas.QUOTE_SCHEMA, quotes),
    )
    assert collect_sorted_rows(
        result, "zone_id", "current_multiplier", "suggested_multiplier"
    ) == [(zone, *scenario[2:]) for zone, scenario in enumerate(scenarios.values())]


def test_price_changes_increase_revenue_and_retain_riders_in_holdout_week(
    spark, data_root
):
    requests_df, positions_df, quotes_df = (
        dataset.read_table(spark, str(data_root / "sf0.1"), name)
        for name in (
            dataset.REQUESTS_TABLE,
            dataset.POSITIONS_TABLE,
            dataset.QUOTES_TABLE,
        )
    )
    cutoff = day_start(get_latest_time(quotes_df, "quote_ts")) - timedelta(days=6)
    schedule = (
        suggest_multipliers(
            requests_df.where(F.col("request_ts") < cutoff),
            positions_df.where(F.col("report_ts") < cutoff),
            quotes_df.where(F.col("quote_ts") < cutoff),
        )
        .toArrow()
        .to_pandas()
    )
    holdout = (
        quotes_df.where(F.col("quote_ts") >= cutoff)
        .dropna()
        .distinct()
        .toArrow()
        .to_pandas()
    )
    holdout = holdout.assign(hour_of_day=holdout.quote_ts.dt.hour).merge(
        schedule[schedule.change_price]
    )
    tested_multipliers = np.unique(holdout.surge_multiplier)

    def estimate_outcome(multiplier):
        """Estimate rides and revenue from quotes at `multiplier` or the adjacent tested values."""
        weights = sum(
            (holdout.surge_multiplier == level)
            * np.interp(multiplier, tested_multipliers, tested_multipliers == level)
            for level in tested_multipliers
        )
        weighted_rides = weights * (holdout.outcome == "completed") / weights.sum()
        return np.array(
            [
                weighted_rides.sum(),
                (weighted_rides * multiplier * holdout.base_fare).sum(),
            ]
        )

    rides_ratio, revenue_ratio = estimate_outcome(
        holdout.suggested_multiplier
    ) / estimate_outcome(holdout.current_multiplier)
    assert revenue_ratio > 1.1 and rides_ratio > 0.65
    assert 0.02 < schedule.change_price.mean() < 0.3

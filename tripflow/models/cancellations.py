"""Predict a request's cancellation probability from features available at booking time.

The log-odds are a linear function of the price multiplier plus city and zone effects. The effects
are shrunk towards zero, so sparse and unseen locations fall back to the global curve. Training only
needs counts per location and price, so the requests are scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.amounts import finite_or_null
from tripflow.functions.rides import CANCELLED, has_status
from tripflow.functions.times import DAY, day_start
from tripflow.operators.bookings import deduplicate_requests
from tripflow.operators.lookup import join_lookup
from tripflow.operators.series import get_latest_time
from tripflow.scratch import materialize

_PRICE_SCALE = 10.0
_LOG_ODDS_LIMIT = 12.0
_NEWTON_STEPS = 200
_CURVE_PENALTY = 1.0
# Inverse prior variances of the location effects, from the coarsest level to the finest.
_PLACE_PENALTIES = {"city": 50.0, "zone_id": 25.0}


def price_bucket() -> Column:
    """Return the scaled surge multiplier rounded to 0.1, or null if it is missing or not finite.

    The scaling is nearly linear for typical prices and logarithmic for extreme ones. This preserves
    ordering while keeping the bucket count low and stopping any one bucket from dominating the fit.
    """
    scaled = (
        F.asinh(finite_or_null(F.col("surge_multiplier")) / _PRICE_SCALE) * _PRICE_SCALE
    )
    return F.rint(scaled * 10) / 10


@dataclass(frozen=True)
class PriceCurve:
    """Cancellation log-odds at the mean multiplier, and their slope with respect to the multiplier."""

    mean_price: float
    log_odds: float
    slope: float

    @classmethod
    def fit(cls, counts: DataFrame) -> PriceCurve:
        """Fit a ridge logistic regression to `requests` and `cancelled` counts per `price` bucket."""
        buckets = (
            counts.groupBy("price").agg(F.sum("requests"), F.sum("cancelled")).collect()
        )
        table = np.array(buckets, dtype=float).reshape(-1, 3)
        price, requests, cancelled = table[np.argsort(table[:, 0])].T
        has_price = ~np.isnan(price)
        mean_price = (
            np.average(price[has_price], weights=requests[has_price])
            if has_price.any()
            else 1.0
        )
        design = np.column_stack(
            [np.ones_like(price), np.nan_to_num(price - mean_price)]
        )
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            risk = (1 + np.tanh(design @ weights / 2)) / 2
            gradient = (
                design.T @ (cancelled - requests * risk) - _CURVE_PENALTY * weights
            )
            hessian = (design.T * requests * risk * (1 - risk)) @ design
            step = np.linalg.solve(hessian + _CURVE_PENALTY * np.eye(2), gradient)
            weights += step / max(1.0, np.abs(step).max())
        return cls(float(mean_price), *map(float, weights))

    def risk(self, price: Column, effect: Column) -> Column:
        """Return the cancellation probability, strictly between 0 and 1. Null prices use the mean."""
        centered_price = F.coalesce(price - self.mean_price, F.lit(0.0))
        log_odds = self.log_odds + self.slope * centered_price + effect
        clipped = F.greatest(
            F.least(log_odds, F.lit(_LOG_ODDS_LIMIT)), F.lit(-_LOG_ODDS_LIMIT)
        )
        return 1 / (1 + F.exp(-clipped))


def _add_effect(joined: DataFrame) -> DataFrame:
    effect = F.col("effect") + F.coalesce("place_effect", F.lit(0.0))
    return joined.withColumn("effect", effect).drop("place_effect", "place_requests")


@dataclass(frozen=True)
class CancellationModel:
    """A price curve plus a lookup table of effects for each location level."""

    curve: PriceCurve
    places: dict[str, DataFrame]

    @classmethod
    def fit(cls, requests: DataFrame) -> CancellationModel:
        """Fit the price curve, then fit each location level with one Newton step on the residuals."""
        labelled = requests.withColumns(
            {"price": price_bucket(), "label": has_status(CANCELLED)}
        )
        counts = materialize(
            deduplicate_requests(labelled, *_PLACE_PENALTIES, "price", "label")
            .groupBy(*_PLACE_PENALTIES, "price")
            .agg(
                F.count("*").alias("requests"), F.count_if("label").alias("cancelled")
            ),
            "price-cells",
        ).withColumn("effect", F.lit(0.0))
        curve = PriceCurve.fit(counts)
        risk = curve.risk(F.col("price"), F.col("effect"))
        gradient = F.sum(F.col("cancelled") - F.col("requests") * risk)
        hessian = F.sum(F.col("requests") * risk * (1 - risk))
        location_effects = {}
        for location_key, penalty in _PLACE_PENALTIES.items():
            location_effects[location_key] = counts.groupBy(location_key).agg(
                F.sum("requests").alias("place_requests"),
                F.round(gradient / (hessian + penalty), 6).alias("place_effect"),
            )
            counts = _add_effect(
                counts.join(location_effects[location_key], location_key, "left")
            )
        return cls(curve, location_effects)

    def with_effect(self, df: DataFrame) -> DataFrame:
        """Add an `effect` column with the combined city and zone contribution to the log-odds."""
        df = df.withColumn("effect", F.lit(0.0))
        for location_key, effects in self.places.items():
            df = _add_effect(
                join_lookup(df, effects, location_key, "place_requests", how="left")
            )
        return df

    def with_risk(self, requests: DataFrame) -> DataFrame:
        """Add a `risk` column with the cancellation probability. Supports streaming DataFrames."""
        risk = self.curve.risk(price_bucket(), F.col("effect"))
        return self.with_effect(requests).withColumn("risk", risk).drop("effect")


def in_last_week(requests: DataFrame) -> Column:
    """Return a predicate for the seven UTC dates ending on the date of the latest request."""
    return (
        F.col("request_ts")
        >= day_start(get_latest_time(requests, "request_ts")) - 6 * DAY
    )


def backtest_last_week(requests: DataFrame) -> DataFrame:
    """Return predicted risk and actual outcome for the last seven days, training on earlier days."""
    is_test = in_last_week(requests)
    model = CancellationModel.fit(requests.filter(~is_test))
    scored = model.with_risk(requests.filter(is_test)).withColumn(
        "cancelled", has_status(CANCELLED)
    )
    return deduplicate_requests(scored, "risk", "cancelled")

"""Price suggestions per zone and hour of the day that increase revenue where drivers are scarce.

Price response is estimated from an experiment with randomized multipliers. Historical prices are
unsuitable because they are confounded by demand and omit riders who never booked.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.amounts import exact_mean, finite_or_null
from tripflow.functions.rides import COMPLETED
from tripflow.functions.times import HOUR, MINUTE, utc_hour
from tripflow.operators.bookings import deduplicate_requests
from tripflow.operators.zones import filter_on_duty
from tripflow.scratch import materialize

_CELL_KEY = ["zone_id", "hour_of_day"]
# Pseudo-counts that shrink sparse cells towards the hourly completion rate and a pressure of 1.
_POOLED_QUOTES = 50
_POOLED_REQUESTS = 20


@dataclass(frozen=True)
class PricingRules:
    """Thresholds and capacity assumptions for price changes.

    Attributes:
        least_pressure: Minimum ratio of requests to driver capacity for a price change.
        rides_per_driver_hour: Number of rides one driver can serve per hour.
        report_span: On-duty time represented by each position report.
        least_gain: Relative revenue increase that a new price must exceed.
        most_riders_lost: Maximum fraction of riders that a new price may lose.
    """

    least_pressure: float = 1.25
    rides_per_driver_hour: float = 3.0
    report_span: timedelta = 4.5 * MINUTE
    least_gain: float = 0.02
    most_riders_lost: float = 0.35


def suggest_multipliers(
    requests: DataFrame,
    positions: DataFrame,
    quotes: DataFrame,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Return the current mean multiplier and a suggested one per zone and UTC hour of the day.

    Low-pressure cells keep their price. High-pressure cells get the tested multiplier with the
    highest revenue per quote, among those that keep drivers fully utilized. A `completion_rate` is
    the fraction of quotes that convert to completed rides. It is interpolated between tested
    multipliers; outside their range it is null and the price is also left unchanged.
    """
    current_multiplier = F.col("current_multiplier")
    current_rate = F.col("current_completion_rate")
    lower = F.array_max(
        F.filter("options", lambda option: option["multiplier"] <= current_multiplier)
    )
    upper = F.array_min(
        F.filter("options", lambda option: option["multiplier"] >= current_multiplier)
    )
    fraction = F.try_divide(
        current_multiplier - lower["multiplier"],
        upper["multiplier"] - lower["multiplier"],
    )
    interpolated_rate = lower["rate"] + F.coalesce(fraction, F.lit(0.0)) * (
        upper["rate"] - lower["rate"]
    )

    def score_if_eligible(option: Column) -> Column:
        revenue = option["multiplier"] * option["rate"]
        min_retention = F.greatest(
            1 / F.col("pressure"), F.lit(1 - rules.most_riders_lost)
        )
        is_eligible = (
            (F.col("pressure") >= rules.least_pressure)
            & (option["rate"] >= min_retention * current_rate)
            & (revenue > (1 + rules.least_gain) * current_multiplier * current_rate)
        )
        return F.when(is_eligible, F.struct(revenue, option.alias("option")))

    cells = _compute_demand_pressure(requests, positions, rules)
    return (
        _with_price_options(cells, quotes)
        .withColumn("current_completion_rate", interpolated_rate)
        .withColumn(
            "best", F.array_max(F.transform("options", score_if_eligible))["option"]
        )
        .select(
            *cells.columns,
            "current_completion_rate",
            F.col("best").isNotNull().alias("change_price"),
            F.coalesce("best.multiplier", current_multiplier).alias(
                "suggested_multiplier"
            ),
            F.coalesce("best.rate", current_rate).alias("suggested_completion_rate"),
        )
    )


def _compute_demand_pressure(
    requests: DataFrame, positions: DataFrame, rules: PricingRules
) -> DataFrame:
    """Compute each cell's request count, driver hours, `pressure` and mean multiplier."""
    priced_requests = requests.dropna(subset="zone_id").withColumns(
        {
            "hour_of_day": utc_hour("request_ts"),
            "price": finite_or_null(F.col("surge_multiplier")),
        }
    )
    demand = (
        deduplicate_requests(priced_requests, *_CELL_KEY, "price")
        .groupBy(_CELL_KEY)
        .agg(
            F.count("*").alias("requests"),
            exact_mean(F.col("price")).alias("current_multiplier"),
        )
        .dropna()
    )
    supply = (
        filter_on_duty(positions)
        .distinct()
        .groupBy("zone_id", utc_hour("report_ts").alias("hour_of_day"))
        .agg((F.count("*") * (rules.report_span / HOUR)).alias("driver_hours"))
    )
    capacity = F.col("driver_hours") * rules.rides_per_driver_hour
    pressure = (F.col("requests") + _POOLED_REQUESTS) / (capacity + _POOLED_REQUESTS)
    return (
        demand.join(supply, _CELL_KEY, "left")
        .fillna({"driver_hours": 0.0})
        .withColumn("pressure", pressure)
        .select(
            *_CELL_KEY, "requests", "driver_hours", "pressure", "current_multiplier"
        )
    )


def _with_price_options(cells: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `options`: each `multiplier` tested in the cell's hour (nearest 0.1) and its `rate`."""
    rounded_multiplier = (
        F.rint(finite_or_null(F.col("surge_multiplier")) * 10) / 10
    ).alias("multiplier")
    trial_counts = materialize(
        quotes.select("quote_id", "zone_id", "quote_ts", "outcome", rounded_multiplier)
        .dropna(subset=["outcome", "multiplier"])
        .distinct()
        .groupBy("zone_id", utc_hour("quote_ts").alias("hour_of_day"), "multiplier")
        .agg(
            F.count("*").alias("shown"),
            F.count_if(F.col("outcome") == COMPLETED).alias("taken"),
        ),
        "price-trials",
    )
    hourly_rates = trial_counts.groupBy("hour_of_day", "multiplier").agg(
        (F.sum("taken") / F.sum("shown")).alias("usual")
    )
    smoothed_rate = (F.col("taken") + _POOLED_QUOTES * F.col("usual")) / (
        F.col("shown") + _POOLED_QUOTES
    )
    return (
        cells.join(hourly_rates, "hour_of_day", "left")
        .join(trial_counts, [*_CELL_KEY, "multiplier"], "left")
        .fillna(0, ["shown", "taken"])
        .groupBy(cells.columns)
        .agg(
            F.collect_list(F.struct("multiplier", smoothed_rate.alias("rate"))).alias(
                "options"
            )
        )
    )

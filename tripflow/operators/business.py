"""Revenue, fare and cancellation metrics. Input rows follow `schemas.RIDE_SCHEMA`."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.amounts import exact_mean, rounded_sum, sum_or_zero
from tripflow.functions.rides import CANCELLED, COMPLETED, completed_only, has_status
from tripflow.functions.times import DAY, HOUR, day_start, floor_time, utc_date
from tripflow.operators.percentiles import exact_percentiles
from tripflow.operators.ranking import with_global_row_number

Period = Literal["day", "week", "month"]


def _revenue() -> Column:
    return rounded_sum(completed_only("fare")).alias("revenue")


def status_fare_summary(
    rides: DataFrame, now: datetime | None = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Compute ride count and mean fare per status for rides strictly after `now - lookback`."""
    return (
        rides.filter(F.col("event_time") > (now or datetime.now(UTC)) - lookback)
        .groupBy("status")
        .agg(F.count("*").alias("rides"), F.avg("fare").alias("avg_fare"))
    )


def revenue_trend(
    rides: DataFrame, bucket_size: timedelta = HOUR, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Sum completed-ride revenue per time bucket, with the change from the previous non-empty bucket."""
    bucket_totals = (
        rides.filter(has_status(COMPLETED))
        .groupBy(floor_time("event_time", bucket_size).alias("slot_start"), *keys)
        .agg(F.count("*").alias("rides"), _revenue())
    )
    window_spec = Window.partitionBy(*keys).orderBy("slot_start")
    return bucket_totals.withColumns(
        {
            "avg_fare": F.col("revenue") / F.col("rides"),
            "previous_slot_start": F.lag("slot_start").over(window_spec),
            "revenue_change": F.round(
                F.col("revenue") - F.lag("revenue").over(window_spec), 2
            ),
        }
    )


def cancellation_rates(rides: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Compute cancellation and completion rates per key, ranked by the former. Ties share a rank."""
    rates = rides.groupBy(*keys).agg(
        F.count("*").alias("rides"),
        F.count_if(has_status(CANCELLED)).alias("cancelled"),
        F.count_if(has_status(COMPLETED)).alias("completed"),
        (F.count_if(has_status(CANCELLED)) / F.count("*")).alias("cancellation_rate"),
        (F.count_if(has_status(COMPLETED)) / F.count("*")).alias("completion_rate"),
    )
    ordered = with_global_row_number(rates, [F.desc("cancellation_rate"), *keys])
    ranks = ordered.groupBy("cancellation_rate").agg(
        F.min("sort_position").alias("rate_rank")
    )
    return ordered.join(ranks, "cancellation_rate").select(*rates.columns, "rate_rank")


def _period_start(timestamp: Column, period: Period) -> Column:
    return (
        utc_date(timestamp) if period == "day" else F.trunc(utc_date(timestamp), period)
    )


def _next_period(start: Column, period: Period) -> Column:
    if period == "month":
        return F.add_months(start, 1)
    return F.date_add(start, {"day": 1, "week": 7}[period])


def period_comparison(
    rides: DataFrame, period: Period = "week", keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Compare rides, revenue and cancellations with the previous calendar period.

    Weeks start on Monday. An inactive key still gets a zero-filled row for the period after its
    last active one.
    """
    start_col = f"{period}_start"
    metrics = ("rides", "revenue", "cancellations")
    period_totals = rides.groupBy(
        _period_start(F.col("event_time"), period).alias("own"), *keys
    ).agg(
        F.count("*").alias("rides"),
        _revenue(),
        F.count_if(has_status(CANCELLED)).alias("cancellations"),
    )
    last_period = rides.agg(_period_start(F.max("event_time"), period)).scalar()
    is_current = F.col(start_col) == F.col("own")

    def pct_change(name: str) -> Column:
        previous = F.col(f"prev_{name}")
        return F.try_divide(100 * (F.col(name) - previous), previous)

    return (
        period_totals.withColumn(
            start_col, F.explode(F.array("own", _next_period(F.col("own"), period)))
        )
        .filter(F.col(start_col) <= last_period)
        .groupBy(start_col, *keys)
        .agg(
            *(
                sum_or_zero(F.when(is_current, F.col(name))).alias(name)
                for name in metrics
            ),
            *(
                sum_or_zero(F.when(~is_current, F.col(name))).alias(f"prev_{name}")
                for name in metrics
            ),
        )
        .withColumns({f"{name}_change_pct": pct_change(name) for name in metrics})
    )


def _report_level() -> Column:
    levels = F.lit(["day_city", "day", "city", "total"])
    return F.get(levels, F.grouping("event_date") * 2 + F.grouping("city")).alias(
        "report_level"
    )


def executive_report(rides: DataFrame) -> DataFrame:
    """Aggregate business metrics by day and city, with subtotals and a grand total.

    Rides are pre-aggregated by day, city and driver, so the cube expands only those rows across
    its four grouping levels. This grain still gives exact distinct driver counts at every level.
    """
    per_driver = rides.groupBy(
        utc_date("event_time").alias("event_date"), "city", "driver_id"
    ).agg(
        F.count("*").alias("rides"),
        F.count_if(has_status(COMPLETED)).alias("completed"),
        F.count_if(has_status(CANCELLED)).alias("cancelled"),
        F.sum(completed_only("fare")).alias("fares"),
        F.sum(completed_only("duration_sec")).alias("seconds"),
        F.count(completed_only("duration_sec")).alias("timed"),
    )
    revenue = rounded_sum(F.col("fares"))
    report = per_driver.cube("event_date", "city").agg(
        *(F.sum(name).alias(name) for name in ("rides", "completed", "cancelled")),
        revenue.alias("revenue"),
        F.try_divide(revenue, F.sum("completed")).alias("avg_fare"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_duration_sec"),
        F.count_distinct("driver_id").alias("drivers"),
        _report_level(),
    )
    return report.select("report_level", *report.columns[:-1])


def fare_vs_last_week(live: DataFrame, archived: DataFrame, now: datetime) -> DataFrame:
    """Compare each city's mean fare on the UTC date of `now` with that of the previous seven days."""
    midnight = day_start(now)

    def aggregate_fares(
        rides: DataFrame, start: datetime, end: datetime, suffix: str
    ) -> DataFrame:
        return (
            rides.filter((F.col("event_time") >= start) & (F.col("event_time") < end))
            .groupBy("city")
            .agg(
                F.count("*").alias(f"rides_{suffix}"),
                exact_mean(F.col("fare")).alias(f"avg_fare_{suffix}"),
            )
        )

    return (
        aggregate_fares(live, midnight, midnight + DAY, "today")
        .join(
            aggregate_fares(archived, midnight - 7 * DAY, midnight, "last_week"),
            "city",
            "full",
        )
        .fillna(0, ["rides_today", "rides_last_week"])
        .withColumn("fare_ratio", F.try_divide("avg_fare_today", "avg_fare_last_week"))
    )


def fare_percentile_rollup(rides: DataFrame) -> DataFrame:
    """Compute exact fare percentiles per day and city, per city and overall."""
    grouping_sets = [("event_date", "city", "fare"), ("city", "fare"), ("fare",)]
    histogram = (
        rides.withColumn("event_date", utc_date("event_time"))
        .groupingSets(grouping_sets, "event_date", "city", "fare")
        .agg(_report_level(), F.count("*").alias("rides"))
    )
    percentiles = {"p50_fare": 50, "p95_fare": 95, "p99_fare": 99}
    keys = ["city", "event_date", "report_level"]
    rollup = exact_percentiles(histogram, keys, "fare", "rides", percentiles)
    return rollup.select(*reversed(keys), "rides", *percentiles)


def fare_limits(rides: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute each city's ride count and the exact fare percentile used as its outlier threshold."""
    histogram = rides.groupBy("city", "fare").agg(F.count("*").alias("rides"))
    return exact_percentiles(
        histogram, ["city"], "fare", "rides", {"fare_limit": percentile}
    )

"""Historical analysis of the serving table: hourly rollups, volume anomalies and feed health."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.amounts import sum_or_zero, weighted_mean
from tripflow.functions.rides import is_minute_window
from tripflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    time_bucket_index,
    slot_start,
)


def hourly_rollup(metrics: DataFrame) -> DataFrame:
    """Roll up non-empty one-minute windows to hours, using event-weighted means."""
    return (
        metrics.filter(is_minute_window() & (F.col("events") > 0))
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "city")
        .agg(
            F.count("*").alias("windows"),
            F.sum("events").alias("events"),
            weighted_mean("avg_fare", "events").alias("avg_fare"),
            weighted_mean("avg_duration_sec", "events").alias("avg_duration_sec"),
            F.max("p95_fare").alias("max_p95_fare"),
        )
    )


def _select_minute_counts(metrics: DataFrame) -> DataFrame:
    minute = time_bucket_index("window_start", MINUTE).alias("minute")
    return metrics.filter(is_minute_window()).select("city", minute, "events")


def volume_anomalies(
    metrics: DataFrame,
    history: int = 5,
    threshold_pct: int = 40,
    min_baseline: int = 10,
) -> DataFrame:
    """Find closed minutes whose count deviates from the trailing mean by at least `threshold_pct`.

    Missing minutes count as zero. To avoid gap filling, each stored minute contributes its count
    to the baselines of the next `history` minutes, the only ones it can affect.
    """
    minute_counts = _select_minute_counts(metrics)
    first_minutes = minute_counts.groupBy("city").agg(
        F.min("minute").alias("first_minute")
    )
    open_minute = minute_counts.agg(F.max("minute")).scalar()

    minutes_ahead = F.col("ahead")
    events = F.col("events")
    baseline_sum = F.col("events_before")
    scaled_deviation = events * history - baseline_sum
    anomalies = (
        minute_counts.withColumn("ahead", F.explode(F.lit(list(range(history + 1)))))
        .groupBy("city", (F.col("minute") + minutes_ahead).alias("minute"))
        .agg(
            sum_or_zero(F.when(minutes_ahead == 0, events)).alias("events"),
            sum_or_zero(F.when(minutes_ahead > 0, events)).alias("events_before"),
        )
        .filter(baseline_sum >= min_baseline * history)
        .filter(F.abs(scaled_deviation) * 100 >= baseline_sum * threshold_pct)
    )
    return (
        anomalies.join(first_minutes, "city")
        .filter(
            F.col("minute").between(F.col("first_minute") + history, open_minute - 1)
        )
        .select(
            slot_start(F.col("minute"), MINUTE).alias("window_start"),
            "city",
            "events",
            (baseline_sum / history).alias("baseline"),
            F.try_divide(scaled_deviation, baseline_sum).alias("change_ratio"),
            F.when(scaled_deviation > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def _merge_minute_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's minute ranges into a single range, counting the gaps between them."""
    prev_range_end = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    gap = F.col("gap")
    return (
        ranges.withColumn(
            "gap", F.coalesce(F.col("first") - prev_range_end - 1, F.lit(0))
        )
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("gaps") + F.count_if(gap > 0)).alias("gaps"),
            F.sum(F.col("missing") + F.greatest(gap, F.lit(0))).alias("missing"),
            F.max(F.greatest("longest", gap)).alias("longest"),
        )
    )


def feed_health(metrics: DataFrame) -> DataFrame:
    """Report each city's lag behind the latest minute overall, and its missing minutes.

    Minutes are merged within each day first and then across days, so no task sorts more than
    one day of a city's minutes.
    """
    minute_counts = _select_minute_counts(metrics)
    minute = F.col("minute")
    first_minute = F.col("first")
    last_minute = F.col("last")
    ranges = minute_counts.select(
        "city",
        F.floor(minute / (DAY // MINUTE)).alias("day"),
        minute.alias("first"),
        minute.alias("last"),
        *(F.lit(0).alias(name) for name in ("gaps", "missing", "longest")),
    )
    return _merge_minute_ranges(
        _merge_minute_ranges(ranges, "city", "day"), "city"
    ).select(
        "city",
        (last_minute - first_minute + 1 - F.col("missing")).alias("windows"),
        slot_start(last_minute, MINUTE).alias("last_window_start"),
        (minute_counts.agg(F.max("minute")).scalar() - last_minute).alias(
            "minutes_behind"
        ),
        "gaps",
        F.col("missing").alias("missing_minutes"),
        F.col("longest").alias("longest_gap_minutes"),
    )

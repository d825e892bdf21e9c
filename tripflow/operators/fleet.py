"""Driver utilization and supply metrics. Input rows follow `schemas.RIDE_SCHEMA`.

Rides can be heavily skewed toward one city or shared fleet account, so they are only sorted
within short time buckets, never across an entire city or driver.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.amounts import sum_or_zero
from tripflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    to_seconds,
    add_duration,
    time_bucket_index,
    slot_start,
    utc_date,
)
from tripflow.operators.series import with_run_start

_SLOTS_PER_CHUNK = 4096


def _filter_valid_trips(rides: DataFrame, key: str) -> DataFrame:
    """Keep rides with a non-null `key` and a non-empty interval [pickup_ts, dropoff_ts)."""
    is_valid = F.col(key).isNotNull() & (F.col("dropoff_ts") > F.col("pickup_ts"))
    return rides.filter(is_valid).select(key, "pickup_ts", "dropoff_ts")


def _split_at_slots(trips: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Explode trips into one row per time bucket (`slot`), with `start` and `end` clipped to it.

    Buckets are generated in chunks so that a far-future dropoff cannot create a huge array.
    """
    last_bucket = time_bucket_index(
        add_duration("dropoff_ts", -timedelta(microseconds=1)), bucket_size
    )
    chunk_starts = F.sequence(
        time_bucket_index("pickup_ts", bucket_size),
        last_bucket,
        F.lit(_SLOTS_PER_CHUNK),
    )
    buckets = F.sequence(
        "slot", F.least(F.col("slot") + _SLOTS_PER_CHUNK - 1, last_bucket)
    )
    segments = trips.withColumn("slot", F.explode(chunk_starts)).withColumn(
        "slot", F.explode(buckets)
    )
    return segments.withColumns(
        {
            "start": F.greatest("pickup_ts", slot_start(F.col("slot"), bucket_size)),
            "end": F.least("dropoff_ts", slot_start(F.col("slot") + 1, bucket_size)),
        }
    )


def driver_utilization(rides: DataFrame, bucket_size: timedelta = HOUR) -> DataFrame:
    """Compute busy seconds per driver and time bucket, counting overlapping time only once.

    Segments that start in the same second and reach its end all overlap, so they are merged before
    sorting. This caps a bucket at about one row per second, regardless of a driver's trip count.
    """
    start_second = floor_time("start", SECOND)
    reaches_next_second = F.col("end") >= add_duration(start_second, SECOND)
    segments = (
        _split_at_slots(_filter_valid_trips(rides, "driver_id"), bucket_size)
        .groupBy(
            "driver_id",
            "slot",
            reaches_next_second,
            F.when(reaches_next_second, start_second).otherwise(F.col("start")),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    window_spec = Window.partitionBy("driver_id", "slot").orderBy("start")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_micros = F.greatest(
        micros_between(F.greatest("start", max_prev_end), "end"), F.lit(0)
    )
    return (
        segments.select("driver_id", "slot", added_micros.alias("micros"))
        .groupBy("driver_id", "slot")
        .agg((F.sum("micros") / MICROS_PER_SECOND).alias("busy_sec"))
        .select(
            "driver_id",
            slot_start(F.col("slot"), bucket_size).alias("slot_start"),
            "busy_sec",
            (F.col("busy_sec") / to_seconds(bucket_size)).alias("utilization"),
        )
    )


def overlapping_trips(
    rides: DataFrame, bucket_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find drivers with distinct trips that overlap in time, and count the affected trips.

    In pickup order, a trip overlaps if an earlier one is still in progress or the next one starts
    before it ends. Trips are sorted only within their pickup time bucket, regardless of duration.
    Only the latest dropoff and the earliest pickup are propagated between buckets.
    """

    def get_neighbor_bounds(*keys: str) -> tuple[Column, Column]:
        window_spec = Window.partitionBy(*keys).orderBy("pickup_ts", "dropoff_ts")
        preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return F.max("dropoff_ts").over(preceding_rows), F.lead("pickup_ts").over(
            window_spec
        )

    keys = ["driver_id", "block"]
    trips = (
        _filter_valid_trips(rides, "driver_id")
        .distinct()
        .withColumn("block", time_bucket_index("pickup_ts", bucket_size))
    )
    cross_bucket_bounds = (
        trips.groupBy(keys)
        .agg(
            F.min("pickup_ts").alias("pickup_ts"),
            F.max("dropoff_ts").alias("dropoff_ts"),
        )
        .select(*keys, *get_neighbor_bounds("driver_id"))
        .toDF(*keys, "carried_dropoff", "later_pickup")
    )
    max_prev_dropoff, next_pickup = get_neighbor_bounds(*keys)
    overlaps = (
        F.greatest(max_prev_dropoff, "carried_dropoff") > F.col("pickup_ts")
    ) | (F.coalesce(next_pickup, "later_pickup") < F.col("dropoff_ts"))
    return (
        trips.join(cross_bucket_bounds.hint("merge"), keys)
        .withColumn("overlaps", overlaps)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if("overlaps").alias("overlapping_trips"),
            F.min(F.when(F.col("overlaps"), F.col("pickup_ts"))).alias(
                "first_overlap_pickup"
            ),
        )
        .filter(F.col("overlapping_trips") > 0)
    )


def _preaggregate_per_batch(deltas: DataFrame) -> DataFrame:
    """Sum `change` by `city` and timestamp `at` within each Arrow batch.

    This reduces skew from hot timestamps. A `groupBy` would also shuffle all other timestamps.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["city", "at"], use_threads=False)
            sums = grouped.aggregate([("change", "sum")])
            yield from sums.rename_columns({"change_sum": "change"}).to_batches()

    schema = "city string, at timestamp, change long"
    return deltas.select("city", "at", "change").mapInArrow(aggregate_batches, schema)


def _aggregate_peak_level(
    deltas: DataFrame, period: Column, peak: str = "peak"
) -> DataFrame:
    """Combine deltas in time order into a single delta per city and `period`.

    Each delta has a net `change` and a `peak`, relative to its starting level, reached at time `at`.
    Decrements sort before increments at the same timestamp to avoid false peaks. The period is
    derived from `at`, so it is recomputed after the shuffle instead of being shuffled as a column.
    """
    window_spec = Window.partitionBy("period", "city").orderBy("at", "change")
    running_sum = F.sum("change").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    first_peak = F.min(F.struct((-F.col("level")).alias("depth"), "at"))
    return (
        deltas.repartition("city", period)
        .withColumn("period", period)
        .withColumn("level", running_sum - F.col("change") + F.col(peak))
        .groupBy("period", "city")
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("peak"),
            first_peak["at"].alias("at"),
        )
        .drop("period")
    )


def peak_concurrent_rides(
    rides: DataFrame, bucket_size: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute peak concurrent rides per city and UTC date, and when the peak was first reached.

    Starts count as +1 and ends as -1. The running sum is computed within time buckets, then across
    each day's buckets. Each day starts at zero, so end events at the following midnight are dropped.
    """
    boundary_events = [
        F.struct(F.col(boundary).alias("at"), F.lit(change).alias("change"))
        for boundary, change in (("start", 1), ("end", -1))
    ]
    deltas = _preaggregate_per_batch(
        _split_at_slots(_filter_valid_trips(rides, "city"), DAY)
        .select("city", "slot", F.inline(F.array(*boundary_events)))
        .filter(time_bucket_index("at", DAY) == F.col("slot"))
    )
    midnight = floor_time("at", DAY)
    bucket_peaks = _aggregate_peak_level(
        deltas, F.greatest(floor_time("at", bucket_size), midnight), peak="change"
    )
    daily_peaks = _aggregate_peak_level(bucket_peaks, midnight)
    return daily_peaks.select(
        utc_date("at").alias("ride_date"),
        "city",
        F.col("peak").alias("peak_rides"),
        F.col("at").alias("peak_at"),
    )


def surge_episodes(
    rides: DataFrame, window: timedelta = 10 * MINUTE, threshold: float = 1.25
) -> DataFrame:
    """Find runs of consecutive windows where a city has at least `threshold` rides per known driver."""
    surge_windows = (
        rides.groupBy("city", time_bucket_index("event_time", window).alias("slot"))
        .agg(
            F.count("*").alias("rides"), F.count_distinct("driver_id").alias("drivers")
        )
        .withColumn("ratio", F.try_divide("rides", "drivers"))
        .filter(F.col("ratio") >= threshold)
    )
    return (
        with_run_start(surge_windows, ["city"], "slot", "first_slot")
        .groupBy("city", "first_slot")
        .agg(
            slot_start(F.col("first_slot"), window).alias("episode_start"),
            slot_start(F.max("slot") + 1, window).alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum("rides").alias("rides"),
            F.max("ratio").alias("peak_ratio"),
        )
        .drop("first_slot")
    )


def supply_vs_baseline(rides: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare hourly distinct drivers per city with the mean for the same hour on previous days.

    Only hours with `baseline_days` of history are evaluated. Each count is exploded onto the later
    days whose baseline it contributes to, so an hour with no active drivers still gets a row.
    """
    hours_per_day = DAY // HOUR
    hour_range = rides.agg(
        F.struct(
            (
                (time_bucket_index(F.min("event_time"), DAY) + baseline_days)
                * hours_per_day
            ).alias("first"),
            time_bucket_index(F.max("event_time"), HOUR).alias("last"),
        )
    ).scalar()
    days_ahead = F.col("days_ahead")
    drivers = F.col("drivers")
    return (
        rides.filter(F.col("driver_id").isNotNull())
        .groupBy("city", time_bucket_index("event_time", HOUR).alias("hour"))
        .agg(F.count_distinct("driver_id").alias("drivers"))
        .withColumn("days_ahead", F.explode(F.lit(list(range(baseline_days + 1)))))
        .withColumn("hour", F.col("hour") + days_ahead * hours_per_day)
        .filter(F.col("hour").between(hour_range["first"], hour_range["last"]))
        .groupBy(slot_start(F.col("hour"), HOUR).alias("hour_start"), "city")
        .agg(
            sum_or_zero(F.when(days_ahead == 0, drivers)).alias("active_drivers"),
            (sum_or_zero(F.when(days_ahead > 0, drivers)) / baseline_days).alias(
                "usual_drivers"
            ),
        )
        .withColumn("supply_ratio", F.try_divide("active_drivers", "usual_drivers"))
    )

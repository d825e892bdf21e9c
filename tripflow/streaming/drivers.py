"""Per-driver state and sessions, computed from the ride stream.

Both are aggregations, so partial aggregation before the shuffle limits skew from high-volume
drivers, and the results do not depend on arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.amounts import exact_sum, rounded_sum
from tripflow.functions.times import MINUTE, to_seconds, add_duration
from tripflow.operators.window_metrics import WindowedMetric

SESSION_GAP = 30 * MINUTE


def filter_rides_with_driver(rides: DataFrame) -> DataFrame:
    return rides.filter(F.col("driver_id").isNotNull())


def get_latest_driver_state(rides: DataFrame) -> DataFrame:
    """Return each driver's ride count and the city, status and dropoff of their latest ride."""
    state_columns = ["city", "status", "dropoff_ts"]
    latest_ride = F.max(
        F.struct("event_time", "topic_partition", "msg_offset", *state_columns)
    )
    return (
        filter_rides_with_driver(rides)
        .groupBy("driver_id")
        .agg(F.count("*").alias("rides"), latest_ride.alias("newest"))
        .select(
            "driver_id",
            "rides",
            *(f"newest.{name}" for name in ["event_time", *state_columns]),
        )
    )


def partial_sessions(gap: timedelta = SESSION_GAP) -> WindowedMetric:
    """Aggregate driver activity in tumbling windows of length `gap`, too short to span sessions.

    A late ride can merge two sessions, which would require retracting rows already written. It
    only ever updates one partial session, so these can be upserted and then combined with
    `merge_partial_sessions`.
    """
    measures = {
        "first_event_time": F.min("event_time"),
        "last_event_time": F.max("event_time"),
        "rides": F.count("*"),
        "fares": exact_sum(F.col("fare")),
    }
    return WindowedMetric(
        "event_time", f"{to_seconds(gap)} seconds", ["driver_id"], measures
    )


def merge_partial_sessions(
    partials: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge stored `partial_sessions` rows into sessions, split by inactivity longer than `gap`."""
    driver_window = Window.partitionBy("driver_id").orderBy("window_start")
    is_same_session = F.col("first_event_time") <= add_duration(
        F.lag("last_event_time").over(driver_window), gap
    )
    new_session_start = F.when(is_same_session, None).otherwise(
        F.col("first_event_time")
    )
    return (
        partials.withColumn("opens", new_session_start)
        .withColumn("session_start", F.max("opens").over(driver_window))
        .groupBy("driver_id", "session_start")
        .agg(
            F.max("last_event_time").alias("last_event_time"),
            F.sum("rides").alias("rides"),
            rounded_sum(F.col("fares")).alias("fare_total"),
        )
    )

"""Streaming alerts. Emitted rows are final, so they can be written by `sinks.append_to_folder`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import MINUTE, to_seconds, add_duration
from tripflow.models.cancellations import CancellationModel
from tripflow.operators.business import fare_limits
from tripflow.operators.lookup import join_lookup


def detect_volume_drops(
    rides: DataFrame,
    window: timedelta = 5 * MINUTE,
    drop_percent: int = 40,
    min_previous_rides: int = 5,
    partition_lag: str = "0 seconds",
) -> DataFrame:
    """Detect arrival-time windows in which a city's ride count drops by at least `drop_percent`.

    Each window is compared with the previous one by counting both as halves of one sliding window.
    A city with no new rides therefore still has state when its window closes and raises an alert.
    If topic partitions are consumed at different rates, set `partition_lag` to the maximum lag
    between them.
    """
    seconds = to_seconds(window)
    sliding_window = F.window(
        "broker_ts", f"{2 * seconds} seconds", f"{seconds} seconds"
    )
    current_start = add_duration(F.col("pair.start"), window)
    current = F.col("rides")
    previous = F.col("previous_rides")
    return (
        rides.withWatermark("broker_ts", partition_lag)
        .select("broker_ts", "city", sliding_window.alias("pair"))
        .select(
            "pair", "city", (F.col("broker_ts") >= current_start).alias("is_judged")
        )
        .groupBy("pair", "city")
        .agg(
            F.count_if("is_judged").alias("rides"),
            F.count_if(~F.col("is_judged")).alias("previous_rides"),
        )
        .filter(
            (previous >= min_previous_rides)
            & ((previous - current) * 100 >= previous * drop_percent)
        )
        .select(
            current_start.alias("window_start"),
            "city",
            "rides",
            "previous_rides",
            F.try_divide(previous - current, previous).alias("drop_ratio"),
        )
    )


def detect_fare_outliers(
    rides: DataFrame, history: DataFrame, percentile: int = 99
) -> DataFrame:
    """Return rides whose fare exceeds the given `percentile` for their city in `history`.

    The thresholds are computed once, when the stream is defined, rather than per micro-batch.
    """
    return (
        join_lookup(rides, fare_limits(history, percentile), "city", weight="rides")
        .filter(F.col("fare") > F.col("fare_limit"))
        .select(
            "topic_partition",
            "msg_offset",
            "event_time",
            "driver_id",
            "city",
            "fare",
            "fare_limit",
        )
    )


def predict_cancellations(
    requests: DataFrame,
    model: CancellationModel,
    min_risk: float = 0.25,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Return deduplicated requests with a cancellation risk of at least `min_risk`.

    Only the keys of alerts are kept in state. They are retained indefinitely unless a
    `watermark_delay` such as "1 day" is set, in which case requests that arrive behind the
    watermark raise no alert.
    """
    alerts = (
        model.with_risk(requests)
        .filter(F.col("risk") >= min_risk)
        .select(
            "request_id", "request_ts", "city", "zone_id", "surge_multiplier", "risk"
        )
    )
    if watermark_delay is not None:
        alerts = alerts.withWatermark("request_ts", watermark_delay)
    return alerts.dropDuplicates(["request_id", "request_ts"])

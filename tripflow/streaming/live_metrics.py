"""Windowed metrics for the live topic, intended to be written with `sinks.upsert_changes`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.amounts import rounded_sum
from tripflow.functions.rides import STATUSES, has_status, is_valid_ride
from tripflow.operators.ingest import parse_events, payload_bytes
from tripflow.operators.window_metrics import WindowedMetric


def observe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's broker timestamp, payload size and validity flag.

    Each micro-batch reports its accepted and rejected counts as observed metrics.
    """
    validation_results = parse_events(messages).select(
        "broker_ts", payload_bytes().alias("bytes"), is_valid_ride().alias("is_ride")
    )
    return validation_results.observe(
        "ingest",
        F.count_if("is_ride").alias("accepted"),
        F.count_if(~F.col("is_ride")).alias("rejected"),
    )


def ingest_counts(interval: str = "5 seconds") -> WindowedMetric:
    """Count received, accepted and rejected rows from `observe_messages` by broker timestamp."""
    measures = {
        "received": F.count("*"),
        "accepted": F.count_if("is_ride"),
        "rejected": F.count_if(~F.col("is_ride")),
        "payload_bytes": F.sum("bytes"),
    }
    return WindowedMetric("broker_ts", interval, [], measures)


def rides_by_status(window: str = "1 minute") -> WindowedMetric:
    """Count rides by status across all cities. Null and unrecognized statuses count as `other`."""
    status_counts = {status: F.count_if(has_status(status)) for status in STATUSES}
    measures = {
        "rides": F.count("*"),
        **status_counts,
        "other": F.count("*") - sum(status_counts.values()),
    }
    return WindowedMetric("event_time", window, [], measures)


def sliding_ride_counts(
    window: str = "5 minutes", slide: str = "1 minute"
) -> WindowedMetric:
    """Count rides and sum fares per city over a sliding `window` that advances every `slide`."""
    measures = {"rides": F.count("*"), "fare_total": rounded_sum(F.col("fare"))}
    return WindowedMetric("event_time", window, ["city"], measures, slide)


def active_drivers(window: str = "1 hour", sketch_bits: int = 13) -> WindowedMetric:
    """Compute the ride count and approximate distinct driver count per city.

    The state is a HyperLogLog sketch of at most 2**`sketch_bits` bytes per city and window. The
    default is exact for small counts and has a standard error of about 1% for large ones.
    """
    approx_driver_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("driver_id", sketch_bits)
    )
    measures = {"rides": F.count("*"), "active_drivers": approx_driver_count}
    return WindowedMetric("event_time", window, ["city"], measures)

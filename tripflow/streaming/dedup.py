"""Streaming deduplication of redelivered messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import schemas


def deduplicate_rides(
    rides: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Emit each distinct ride once, in its first micro-batch. Use with `sinks.append_changes`.

    This uses an aggregation because streaming `dropDuplicates` would shuffle every duplicate from
    a producer stuck in a retry loop to the same task. A ride is new if all its occurrences have
    the same batch timestamp, which Spark preserves when it replays a batch.

    State is retained indefinitely unless a `watermark_delay` such as "3 days" is set. Rides that
    far behind the latest event time are then evicted from state, and dropped if they arrive late.
    """
    if watermark_delay is not None:
        rides = rides.withWatermark("event_time", watermark_delay)
    return (
        rides.withColumn("batch_time", F.current_timestamp())
        .groupBy(*schemas.EVENT_SCHEMA.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

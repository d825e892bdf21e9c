"""Audit a recorded topic for schema drift, message loss and late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tripflow import schemas
from tripflow.functions.amounts import sum_or_zero
from tripflow.functions.json_text import (
    CORRUPT_RECORD_FIELD,
    json_type,
    mark_strings,
    decode_payload,
    parse_json_object,
)
from tripflow.functions.rides import is_minute_window, is_valid_ride
from tripflow.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    add_duration,
    time_bucket_index,
    slot_start,
)
from tripflow.operators.ingest import parse_events, parse_valid_rides
from tripflow.operators.percentiles import approx_percentiles, repartition_for_sketches
from tripflow.scratch import materialize


def _deduplicate_members(members: Column) -> Column:
    """Return a parsed JSON object's entries, keeping only the last occurrence of each key."""
    keys = F.map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    entries = F.map_entries(members)
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with first and last seen timestamps."""
    # Only struct schemas report corrupt records, so wrap the schemaless object in a struct.
    marked_json = mark_strings(decode_payload(F.col("payload")))
    wrapper_schema = schemas.build_schema(members=MapType(StringType(), StringType()))
    parsed = parse_json_object(
        F.concat(F.lit('{"members":'), marked_json, F.lit("}")), wrapper_schema
    )
    return (
        messages.select("broker_ts", F.inline(F.array(parsed)))
        .filter(F.col(CORRUPT_RECORD_FIELD).isNull())
        .select("broker_ts", F.inline(_deduplicate_members(F.col("members"))))
        .groupBy("key", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("field_name", F.substr("key", F.lit(2)))
        .withColumn("declared", F.col("field_name").isin(schemas.EVENT_SCHEMA.names))
        .select(
            "field_name", "json_type", "declared", "messages", "first_seen", "last_seen"
        )
    )


def offset_gaps(messages: DataFrame, block_size: int = 2**20) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each topic partition.

    A topic has few partitions, so each is split into offset blocks for parallelism. Gaps are
    detected within each block, then between one block's last message and the next block's first.
    """
    message = F.struct("msg_offset", "broker_ts")
    blocks = messages.withColumn("block", F.expr(f"msg_offset div {int(block_size)}"))
    block_window = Window.partitionBy("topic_partition", "block").orderBy("msg_offset")
    within_block_pairs = blocks.select(
        "topic_partition",
        F.lag(message).over(block_window).alias("below"),
        message.alias("above"),
    )

    def build_message_struct(offset: Column, broker_ts: Column) -> Column:
        return F.struct(offset.alias("msg_offset"), broker_ts.alias("broker_ts"))

    block_bounds = blocks.groupBy("topic_partition", "block").agg(
        build_message_struct(
            F.min("msg_offset"), F.min_by("broker_ts", "msg_offset")
        ).alias("above"),
        build_message_struct(
            F.max("msg_offset"), F.max_by("broker_ts", "msg_offset")
        ).alias("last"),
    )
    partition_window = Window.partitionBy("topic_partition").orderBy("block")
    cross_block_pairs = block_bounds.select(
        "topic_partition", F.lag("last").over(partition_window).alias("below"), "above"
    )

    prev_offset = F.col("below.msg_offset")
    next_offset = F.col("above.msg_offset")
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(next_offset > prev_offset + 1)
        .select(
            "topic_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("lost_messages"),
            F.col("below.broker_ts").alias("before_ts"),
            F.col("above.broker_ts").alias("after_ts"),
        )
    )


def arrival_lag(rides: DataFrame) -> DataFrame:
    """Summarize latency from `event_time` to `broker_ts` per city, against a 100 ms target."""
    lags = rides.select("city", seconds_between("event_time", "broker_ts").alias("lag"))
    by_city = repartition_for_sketches(lags).groupBy("city")
    lag = F.col("lag")
    return by_city.agg(
        F.count("*").alias("rides"),
        F.count_if(lag < 0.1).alias("under_100ms"),
        *approx_percentiles(
            lag, {"p50_lag_sec": 50, "p95_lag_sec": 95, "p99_lag_sec": 99}
        ),
        F.max(lag).alias("max_lag_sec"),
    )


def _with_watermark_event_time(
    batches: DataFrame, batch_interval: timedelta
) -> DataFrame:
    """Compute, for each batch, the maximum event time (`newest`) seen as of two batches earlier.

    The running maximum is computed within each hour, then carried forward using one row per hour.
    """
    hour_window = Window.partitionBy("hour").orderBy("batch")
    local_maxima = batches.withColumn(
        "hour", time_bucket_index(slot_start(F.col("batch"), batch_interval), HOUR)
    ).select(
        "*",
        F.row_number().over(hour_window).alias("place"),
        F.max("newest")
        .over(hour_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("one_back"),
        F.max("newest")
        .over(hour_window.rowsBetween(Window.unboundedPreceding, -2))
        .alias("two_back"),
    )
    hourly_maxima = local_maxima.groupBy("hour").agg(
        F.max("newest").alias("of_all"),
        F.max("one_back").alias("of_all_but_last"),
    )
    global_window = Window.orderBy("hour")
    prior_max = F.max("of_all").over(
        global_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_excl_last = F.greatest(
        F.max("of_all").over(global_window.rowsBetween(Window.unboundedPreceding, -2)),
        F.lag("of_all_but_last").over(global_window),
    )
    prior_maxima = hourly_maxima.select(
        "hour", prior_max.alias("before"), prior_max_excl_last.alias("before_but_last")
    )
    carried_max = F.when(F.col("place") == 1, F.col("before_but_last")).otherwise(
        F.col("before")
    )
    return local_maxima.join(prior_maxima, "hour").select(
        "batch", F.greatest("two_back", carried_max).alias("seen")
    )


def lateness_cost(
    messages: DataFrame,
    thresholds_sec: Sequence[int] = (0, 30, 60, 300, 3600),
    batch_interval: timedelta = timedelta(seconds=5),
    window: timedelta = MINUTE,
) -> DataFrame:
    """Count the rides that each watermark threshold would drop, and the windows affected.

    A stream drops a ride if its window ended at least the threshold before the maximum event time
    seen two batches earlier. Batches with no valid rides still count as batches.
    """
    arrivals = materialize(
        parse_events(messages)
        .withColumn("event_time", F.when(is_valid_ride(), F.col("event_time")))
        .groupBy(
            time_bucket_index("broker_ts", batch_interval).alias("batch"),
            "city",
            add_duration(floor_time("event_time", window), window).alias("window_end"),
        )
        .agg(F.count("event_time").alias("rides"), F.max("event_time").alias("newest")),
        "arrivals",
    )
    batches = arrivals.groupBy("batch").agg(F.max("newest").alias("newest"))
    lateness_sec = seconds_between("window_end", "seen")
    threshold_by_col = {
        f"lost_{index}": threshold for index, threshold in enumerate(thresholds_sec)
    }
    window_counts = (
        arrivals.join(_with_watermark_event_time(batches, batch_interval), "batch")
        .groupBy("city", "window_end")
        .agg(
            sum_or_zero("rides").alias("rides"),
            *(
                sum_or_zero(
                    F.when(lateness_sec >= threshold_by_col[name], F.col("rides"))
                ).alias(name)
                for name in threshold_by_col
            ),
        )
    )
    summaries = [
        F.struct(
            F.lit(threshold).cast("long").alias("limit_sec"),
            sum_or_zero("rides").alias("rides"),
            sum_or_zero(name).alias("lost_rides"),
            F.count_if(F.col(name) > 0).alias("affected_windows"),
        )
        for name, threshold in threshold_by_col.items()
    ]
    return window_counts.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )


def reconcile(messages: DataFrame, metrics: DataFrame) -> DataFrame:
    """Find event count mismatches between the serving table and the topic, per minute and city.

    Only the overlapping period is compared: from the first arrival to the latest stored window.
    """
    in_period = F.col("window_start").between(
        messages.agg(F.min("broker_ts")).scalar(),
        metrics.agg(F.max("window_start")).scalar(),
    )
    topic_counts = (
        parse_valid_rides(messages)
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"), "city")
        .agg(F.count("*").alias("topic_events"))
        .filter(in_period)
    )
    serving_counts = metrics.filter(is_minute_window() & in_period).select(
        "window_start",
        "city",
        F.col("events").alias("served_events"),
        F.lit(True).alias("stored"),
    )
    mismatch_type = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("topic_events") == 0, "extra")
        .otherwise("different")
    )
    return (
        topic_counts.join(serving_counts, ["window_start", "city"], "full")
        .fillna({"topic_events": 0})
        .filter(~F.col("topic_events").eqNullSafe(F.col("served_events")))
        .select(
            "window_start",
            "city",
            "topic_events",
            "served_events",
            mismatch_type.alias("finding"),
        )
    )

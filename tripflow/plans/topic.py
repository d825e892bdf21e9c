"""Batch queries on the recorded topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.jobs.quarantine import route_messages
from tripflow.operators import business, ingest, topic_audit
from tripflow.operators.series import get_latest_time
from tripflow.operators.window_metrics import city_metrics
from tripflow.scratch import create_scratch_dir
from tripflow.sources.dataset import (
    ARCHIVE_TABLE,
    MESSAGES_TABLE,
    MINUTE_METRICS_TABLE,
    read_table,
    get_recorded_topic,
)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_recorded_topic(spark, data_dir).read(spark)


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_valid_rides(_messages(spark, data_dir))


def _latest_broker_ts(spark: SparkSession, data_dir: str) -> datetime:
    return get_latest_time(read_table(spark, data_dir, MESSAGES_TABLE), "broker_ts")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's eight event fields, returning null for any that cannot be parsed."""
    parsed_df = ingest.parse_events(_messages(spark, data_dir))
    return parsed_df.select(
        *schemas.MESSAGE_ID_SCHEMA.names, *schemas.EVENT_SCHEMA.names
    )


def valid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that pass validation as rides, including their duration."""
    return _rides(spark, data_dir).select(
        *schemas.MESSAGE_ID_SCHEMA.names, *schemas.RIDE_SCHEMA.names
    )


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute city metrics from raw messages in a single stateless pass."""
    return city_metrics().compute(_rides(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rides and rejected messages separately, and return the rejected messages with reasons."""
    output_path = f"{create_scratch_dir(spark, 'quarantine')}/messages"
    return route_messages(_messages(spark, data_dir), output_path).quarantined.drop(
        "payload"
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads, whether or not the schema declares them."""
    return topic_audit.field_drift(_messages(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of lost messages, which the streaming job silently skips."""
    return topic_audit.offset_gaps(read_table(spark, data_dir, MESSAGES_TABLE))


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city percentiles of the lag between a ride event and its arrival in the topic."""
    return topic_audit.arrival_lag(_rides(spark, data_dir))


def lateness_setting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate data loss in the metrics for five watermark delays, assuming a 5-second trigger interval."""
    return topic_audit.lateness_cost(_messages(spark, data_dir))


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table with the topic to find missing, extra or miscounted windows."""
    metrics_df = read_table(spark, data_dir, MINUTE_METRICS_TABLE)
    return topic_audit.reconcile(_messages(spark, data_dir), metrics_df)


def status_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and mean fare per status for the hour before the latest broker timestamp."""
    return business.status_fare_summary(
        _rides(spark, data_dir), _latest_broker_ts(spark, data_dir)
    )


def fare_vs_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean fare on the topic's last day with the preceding week in the archive."""
    live_df = _rides(spark, data_dir)
    archive_df = read_table(spark, data_dir, ARCHIVE_TABLE)
    return business.fare_vs_last_week(
        live_df, archive_df, _latest_broker_ts(spark, data_dir)
    )

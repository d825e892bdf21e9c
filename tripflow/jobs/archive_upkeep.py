"""Batch jobs for loading, deduplicating and reprocessing the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tripflow import schemas
from tripflow.functions.amounts import rounded_sum
from tripflow.functions.times import utc_date
from tripflow.operators.archive_quality import deduplicate_rides
from tripflow.operators.ingest import encode_events, parse_valid_rides
from tripflow.operators.window_metrics import city_metrics
from tripflow.scratch import materialize
from tripflow.sources.archive import (
    DATE_COLUMN,
    append_to_archive,
    to_archive_schema,
    event_date_string,
    event_date_in,
    read_archive,
)
from tripflow.sources.folder_tables import DatePartitionedTable
from tripflow.sources.keyed import KeyedTable
from tripflow.sources.topic import JsonLinesTopic, KafkaTopic

DEDUPLICATED_RIDE_SCHEMA = schemas.build_schema(
    schemas.RIDE_SCHEMA, copies=LongType(), event_date=DateType()
)


def load_backlog(messages_df: DataFrame, archive_path: str) -> None:
    """Append valid rides to their date partitions, skipping messages that are already archived.

    The archive itself records what has been loaded, so a failed run cannot leave separate load
    state out of sync. Only the date partitions present in the backlog are read.
    """
    join_keys = schemas.MESSAGE_ID_SCHEMA.names
    backlog_df = materialize(
        to_archive_schema(parse_valid_rides(messages_df)), "backlog"
    )
    is_missing_id = F.col("topic_partition").isNull() | F.col("msg_offset").isNull()
    missing_id_by_day = dict(
        backlog_df.groupBy(event_date_string()).agg(F.bool_or(is_missing_id)).collect()
    )
    if any(missing_id_by_day.values()):
        raise ValueError(
            "Backlog messages need a partition and an offset to be loaded only once"
        )
    archived_ids_df = (
        read_archive(messages_df.sparkSession, archive_path)
        .filter(event_date_in(missing_id_by_day) & ~is_missing_id)
        .select(*join_keys)
    )
    # Force a sort-merge join: offsets compress so well that Spark could pick an unsafe broadcast.
    new_rides_df = backlog_df.join(
        archived_ids_df.hint("merge"), join_keys, "left_anti"
    )
    append_to_archive(new_rides_df.distinct(), archive_path)


def build_load_report(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return daily row counts (initial, added from messages and final) and fare totals."""
    return (
        read_archive(spark, archive_path)
        .groupBy(DATE_COLUMN)
        .agg(
            F.count_if(F.col("msg_offset").isNull()).alias("rows_before"),
            F.count("msg_offset").alias("rows_added"),
            F.count("*").alias("rows_after"),
            rounded_sum(F.col("fare")).alias("fare_total"),
        )
    )


def write_deduplicated_rides(
    rides_df: DataFrame, output_path: str
) -> DatePartitionedTable:
    """Write deduplicated rides to a date-partitioned table and return the table."""
    table = DatePartitionedTable(
        rides_df.sparkSession, output_path, DEDUPLICATED_RIDE_SCHEMA, DATE_COLUMN
    )
    deduplicated_df = deduplicate_rides(rides_df).withColumn(
        DATE_COLUMN, utc_date("event_time")
    )
    table.replace_days(deduplicated_df.hint("rebalance", DATE_COLUMN))
    return table


def backfill_metrics(
    rides_df: DataFrame, table: KeyedTable, window: str = "1 minute"
) -> int:
    """Recompute and upsert metrics for the windows covered by `rides_df`, including late rides."""
    return table.upsert(city_metrics(window).compute(rides_df))


def republish(rides_df: DataFrame, topic: KafkaTopic | JsonLinesTopic) -> None:
    """Republish stored rides to `topic` in the wire format."""
    topic.publish(encode_events(rides_df))

"""Readers for a recorded dataset: a directory with one Parquet file or subdirectory per table."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.sources.files import StoragePath, stream_files
from tripflow.sources.topic import RecordedTopic

MESSAGES_TABLE = "ride_messages"
ARCHIVE_TABLE = "ride_archive"
MINUTE_METRICS_TABLE = "minute_metrics"
METRIC_UPDATES_TABLE = "metric_updates"
REQUESTS_TABLE = "ride_requests"
ZONES_TABLE = "city_zones"
BORDERS_TABLE = "zone_borders"
TRAVEL_TIMES_TABLE = "zone_travel_times"
POSITIONS_TABLE = "driver_positions"
QUOTES_TABLE = "price_quotes"
QUESTIONS_TABLE = "metric_questions"

TABLE_SCHEMAS = {
    MESSAGES_TABLE: schemas.MESSAGE_SCHEMA,
    ARCHIVE_TABLE: schemas.RIDE_SCHEMA,
    MINUTE_METRICS_TABLE: schemas.METRICS_SCHEMA,
    METRIC_UPDATES_TABLE: schemas.METRIC_UPDATE_SCHEMA,
    REQUESTS_TABLE: schemas.REQUEST_SCHEMA,
    ZONES_TABLE: schemas.ZONE_SCHEMA,
    BORDERS_TABLE: schemas.BORDER_SCHEMA,
    TRAVEL_TIMES_TABLE: schemas.TRAVEL_TIME_SCHEMA,
    POSITIONS_TABLE: schemas.POSITION_SCHEMA,
    QUOTES_TABLE: schemas.QUOTE_SCHEMA,
    QUESTIONS_TABLE: schemas.QUESTION_SCHEMA,
}

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
MAX_BATCH_BYTES = 8 * 2**30

# File scans assign at least 4 MB per task. CPU-bound work benefits from much smaller partitions.
_MIN_SCAN_BYTES = 4 * 2**20
_MIN_CPU_BOUND_PARTITION_BYTES = 128 * 2**10


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, interpreting timezone-naive timestamps as UTC."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream."""
    path = table_path(data_dir, table)
    return stream_files(
        spark, path, TABLE_SCHEMAS[table], max_bytes_per_batch=MAX_BATCH_BYTES
    )


def stream_table_in_batches(
    spark: SparkSession, data_dir: str, table: str, num_batches: int, copy_path: str
) -> DataFrame:
    """Stream a table in about `num_batches` micro-batches, or more if it is large.

    The file source reads whole files, so a table with too few is first repartitioned and written
    to `copy_path`. A restarted stream reuses that copy.
    """
    source = StoragePath(spark, table_path(data_dir, table))
    df = read_table(spark, data_dir, table)
    if len(df.inputFiles()) < num_batches:
        source = StoragePath(spark, copy_path)
        if not source.exists():
            staging_dir = StoragePath(spark, f"{copy_path}-{uuid.uuid4().hex}")
            df.repartition(num_batches).write.parquet(staging_dir.path)
            staging_dir.move_to(source)
    max_bytes = min(MAX_BATCH_BYTES, source.size() // num_batches + 1)
    return stream_files(
        spark, source.path, TABLE_SCHEMAS[table], max_bytes_per_batch=max_bytes
    )


def get_table_size_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    return StoragePath(spark, table_path(data_dir, table)).size()


def _get_repartition_count(
    spark: SparkSession, data_dir: str, table: str
) -> int | None:
    """Return the target partition count, or None if the scan already has at least half as many."""
    size = get_table_size_bytes(spark, data_dir, table)
    target = min(
        spark.sparkContext.defaultParallelism, size // _MIN_CPU_BOUND_PARTITION_BYTES
    )
    return target if target > 2 * (size // _MIN_SCAN_BYTES + 1) else None


def read_table_parallel(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for text processing, repartitioning only if too small to keep the cores busy."""
    df = read_table(spark, data_dir, table)
    num_partitions = _get_repartition_count(spark, data_dir, table)
    return df.repartition(num_partitions) if num_partitions else df


def get_recorded_topic(spark: SparkSession, data_dir: str) -> RecordedTopic:
    """Return the messages table as a topic, repartitioned if needed for parallel parsing."""
    num_partitions = _get_repartition_count(spark, data_dir, MESSAGES_TABLE)
    return RecordedTopic(
        table_path(data_dir, MESSAGES_TABLE), MAX_BATCH_BYTES, num_partitions
    )

"""The ride archive: a Parquet dataset partitioned by the UTC date of `event_time`.

A streaming file sink keeps a metadata log, and Spark reads only the files listed in that log.
Batch loads into such an archive therefore go to a subdirectory, and `read_archive` unions both.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.times import DAY, utc_date
from tripflow.sources.files import StoragePath, read_parquet_or_empty

DATE_COLUMN = "event_date"

_STREAM_METADATA_DIR = "_spark_metadata"
_BATCH_LOADS_DIR = "batch_loads"


def utc_today() -> date:
    return datetime.now(UTC).date()


def event_date_string() -> Column:
    """Return the event date as an ISO string, since producers may send dates outside Python's range."""
    return F.col(DATE_COLUMN).cast("string")


def event_date_in(days: Iterable[date | str]) -> Column:
    """Build a predicate matching event dates in `days`. Filtering on it enables partition pruning."""
    return F.col(DATE_COLUMN).isin([F.lit(str(day)).cast("date") for day in days])


def to_archive_schema(rides_df: DataFrame) -> DataFrame:
    """Conform rides to the archive schema, filling missing message ID columns with nulls."""
    missing_columns = [
        name for name in schemas.MESSAGE_ID_SCHEMA.names if name not in rides_df.columns
    ]
    null_columns = {name: F.lit(None).cast("long") for name in missing_columns}
    return rides_df.withColumns(
        {**null_columns, DATE_COLUMN: utc_date("event_time")}
    ).select(*schemas.ARCHIVED_RIDE_SCHEMA.names)


def _has_stream_metadata(spark: SparkSession, path: str) -> bool:
    return StoragePath(spark, f"{path}/{_STREAM_METADATA_DIR}").exists()


def require_streamable(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if a new streaming metadata log at `path` would hide existing partitions."""
    names = StoragePath(spark, path).names()
    if _STREAM_METADATA_DIR not in names and any(
        name.startswith(f"{DATE_COLUMN}=") for name in names
    ):
        raise ValueError(
            f"{path} holds rides that no stream wrote; stream into a new folder"
        )


def append_to_archive(rides_df: DataFrame, path: str) -> None:
    """Append rides by date, rebalancing to split large partitions across tasks and coalesce small ones."""
    target_path = (
        f"{path}/{_BATCH_LOADS_DIR}"
        if _has_stream_metadata(rides_df.sparkSession, path)
        else path
    )
    rebalanced_df = to_archive_schema(rides_df).hint("rebalance", DATE_COLUMN)
    rebalanced_df.write.mode("append").partitionBy(DATE_COLUMN).parquet(target_path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived rides, from both streaming and batch writes."""
    df = read_parquet_or_empty(spark, path, schemas.ARCHIVED_RIDE_SCHEMA)
    if not _has_stream_metadata(spark, path):
        return df
    return df.unionByName(
        read_parquet_or_empty(
            spark, f"{path}/{_BATCH_LOADS_DIR}", schemas.ARCHIVED_RIDE_SCHEMA
        )
    )


def read_archive_day(
    spark: SparkSession, path: str, day: date | None = None
) -> DataFrame:
    """Read one date partition of the archive, defaulting to yesterday in UTC."""
    return read_archive(spark, path).filter(event_date_in([day or utc_today() - DAY]))

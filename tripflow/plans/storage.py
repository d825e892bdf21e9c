"""Plans that run each batch job against isolated storage and read back its output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.jobs import archive_upkeep
from tripflow.jobs.retention import RetentionJob
from tripflow.operators.archive_quality import with_id_collisions
from tripflow.operators.ingest import parse_events
from tripflow.operators.panels import infer_current_time
from tripflow.scratch import create_scratch_dir
from tripflow.sources.archive import DATE_COLUMN, append_to_archive
from tripflow.sources.database import DatabaseTable, get_session_database
from tripflow.sources.dataset import (
    ARCHIVE_TABLE,
    METRIC_UPDATES_TABLE,
    MINUTE_METRICS_TABLE,
    read_table,
    read_table_parallel,
    get_recorded_topic,
)
from tripflow.sources.folder_tables import KeyedFolder
from tripflow.sources.keyed import METRICS_SPEC, VERSIONED_METRICS_SPEC
from tripflow.sources.topic import JsonLinesTopic

TABLE_SETTING = "spark.tripflow.database.table"


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as JSON Lines and return each payload with its parsed fields."""
    topic = JsonLinesTopic(create_scratch_dir(spark, "topic"))
    archive_upkeep.republish(read_table_parallel(spark, data_dir, ARCHIVE_TABLE), topic)
    parsed_df = parse_events(topic.read(spark))
    return parsed_df.select(
        parsed_df["payload"].cast("string"), *schemas.EVENT_SCHEMA.names
    )


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-minute city metrics from the full archive into a keyed table."""
    table = KeyedFolder(spark, create_scratch_dir(spark, "metrics"), METRICS_SPEC)
    archive_upkeep.backfill_metrics(read_table(spark, data_dir, ARCHIVE_TABLE), table)
    return table.read()


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the archive and report occurrence counts per ride and per ID."""
    rides_df = read_table(spark, data_dir, ARCHIVE_TABLE)
    deduplicated_table = archive_upkeep.write_deduplicated_rides(
        rides_df, create_scratch_dir(spark, "distinct")
    )
    return with_id_collisions(deduplicated_table.read().drop(DATE_COLUMN))


def archive_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a copy of the archive twice to exercise idempotency, and report by day."""
    archive_path = create_scratch_dir(spark, "archive")
    append_to_archive(read_table(spark, data_dir, ARCHIVE_TABLE), archive_path)
    backlog_df = get_recorded_topic(spark, data_dir).read(spark)
    archive_upkeep.load_backlog(backlog_df, archive_path)
    archive_upkeep.load_backlog(backlog_df, archive_path)
    return archive_upkeep.build_load_report(spark, archive_path)


def serving_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly retention job on a copy of the serving table and report on hot and cold storage."""
    metrics_df = read_table(spark, data_dir, MINUTE_METRICS_TABLE)
    root = create_scratch_dir(spark, "retention")
    hot_table = KeyedFolder(spark, f"{root}/hot", METRICS_SPEC)
    hot_table.replace(metrics_df)
    retention_job = RetentionJob(spark, hot_table, f"{root}/cold")
    retention_job.run(infer_current_time(metrics_df))
    return retention_job.report()


def serving_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a database table with the metrics, overwrite it with the latest updates and read it back.

    Uses the database from `get_session_database`. A new table is created unless `TABLE_SETTING` names
    one, in which case its contents are replaced.
    """
    table_name = spark.conf.get(TABLE_SETTING, f"minute_metrics_{uuid.uuid4().hex[:8]}")
    table = DatabaseTable(
        spark, get_session_database(spark), table_name, METRICS_SPEC
    ).create_if_missing()
    table.append(read_table(spark, data_dir, MINUTE_METRICS_TABLE))
    table.replace(
        VERSIONED_METRICS_SPEC.incoming(
            read_table(spark, data_dir, METRIC_UPDATES_TABLE)
        )
    )
    return table.read()

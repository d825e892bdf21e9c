"""Plans that run each streaming job to the end of a recorded table and read back its output."""

import uuid
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    time_bucket_index,
    slot_start,
)
from tripflow.models.cancellations import CancellationModel, in_last_week
from tripflow.operators.ingest import parse_valid_rides
from tripflow.operators.outcomes import split_by_outcome
from tripflow.operators.window_metrics import WindowedMetric
from tripflow.scratch import materialize, create_scratch_dir
from tripflow.sources import dataset
from tripflow.sources.archive import read_archive
from tripflow.sources.database import DatabaseTable, get_session_database
from tripflow.sources.dataset import read_table, get_recorded_topic, stream_table
from tripflow.sources.folder_tables import HistoryFolderTable, KeyedFolder
from tripflow.sources.keyed import METRICS_SPEC, VERSIONED_METRICS_SPEC, KeyedTable
from tripflow.sources.topic import Topic
from tripflow.streaming.alerts import predict_cancellations
from tripflow.streaming.live_job import LiveJob, LiveOutput
from tripflow.streaming.live_tables import AppendOnlyTable, UpsertTable
from tripflow.streaming.monitor import await_all, reporting_batches
from tripflow.streaming.replay import TopicReplay
from tripflow.streaming.ride_job import (
    MetricsOutput,
    RideJob,
    WriteStrategy,
    start_archive_query,
)
from tripflow.streaming.sinks import RunOptions, upsert_changes

UPSERT_TABLE_SETTING = "spark.tripflow.database.upsertTable"
UPSERT_CHECKPOINT_SETTING = "spark.tripflow.database.upsertCheckpoint"

_QUARTER_HOUR = 15 * MINUTE
_UPDATE_BATCHES = 3


def _backlog_run_options(
    spark: SparkSession, data_dir: str, table: str = dataset.MESSAGES_TABLE
) -> RunOptions:
    return RunOptions.for_backlog(
        spark, dataset.get_table_size_bytes(spark, data_dir, table)
    )


def _replay_run_options(
    spark: SparkSession, data_dir: str, idle_batches: bool = False
) -> RunOptions:
    """Return run options that process each replay slice as soon as it is released."""
    return replace(
        _backlog_run_options(spark, data_dir),
        trigger="0 seconds",
        idle_batches=idle_batches,
    )


def _create_replay(
    spark: SparkSession, data_dir: str, interval: timedelta
) -> TopicReplay:
    return TopicReplay(
        get_recorded_topic(spark, data_dir).read(spark),
        time_bucket_index("broker_ts", interval),
    )


def _create_ride_job(
    spark: SparkSession, topic: Topic, options: RunOptions, **metrics_options: object
) -> RideJob:
    root = create_scratch_dir(spark, "ride-job")
    output = MetricsOutput(
        KeyedFolder(spark, f"{root}/serving", METRICS_SPEC), **metrics_options
    )
    return RideJob(topic, f"{root}/archive", output, f"{root}/checkpoints", options)


def _count_archived_per_window(spark: SparkSession, job: RideJob) -> DataFrame:
    return (
        read_archive(spark, job.archive_path)
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"), "city")
        .agg(F.count("*").alias("archived_rides"))
    )


def _create_live_job(
    spark: SparkSession, topic: Topic, history: DataFrame | None = None
) -> LiveJob:
    root = create_scratch_dir(spark, "live-job")
    return LiveJob(
        spark, topic, f"{root}/tables", f"{root}/checkpoints", history=history
    )


def _run_live_job(
    spark: SparkSession,
    data_dir: str,
    output: LiveOutput,
    history: DataFrame | None = None,
) -> DataFrame:
    job = _create_live_job(spark, get_recorded_topic(spark, data_dir), history)
    await_all(job.start([output], _backlog_run_options(spark, data_dir)))
    return job.read(output)


def ride_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with full refreshes, so all late rides are counted, and return the serving table."""
    topic = get_recorded_topic(spark, data_dir)
    options = _backlog_run_options(spark, data_dir)
    job = _create_ride_job(spark, topic, options, strategy=WriteStrategy.REFRESH)
    job.run(spark)
    return job.metrics.table.read()


def ride_stream_job_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with upserts, one hour of arrivals per micro-batch, and return the serving table."""
    replay = _create_replay(spark, data_dir, HOUR)
    job = _create_ride_job(spark, replay.topic, _replay_run_options(spark, data_dir))
    replay.play(job.start(spark))
    return job.metrics.table.read()


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job halfway through the topic, resume it, and compare its outputs per window."""
    arrival_us = F.unix_micros("broker_ts")
    min_max_sum_df = read_table(spark, data_dir, dataset.MESSAGES_TABLE).agg(
        F.min(arrival_us) + F.max(arrival_us)
    )
    replay = TopicReplay(
        get_recorded_topic(spark, data_dir).read(spark),
        2 * arrival_us > min_max_sum_df.scalar(),
    )
    job = _create_ride_job(
        spark, replay.topic, _backlog_run_options(spark, data_dir), lateness=None
    )
    join_keys = ["window_start", "city"]

    replay.release(0)
    job.run(spark)
    serving_df = job.metrics.table.read().select(
        *join_keys, F.col("events").alias("events_at_stop")
    )
    snapshot_df = materialize(serving_df, "at-stop")
    replay.release(1)
    job.run(spark)
    return (
        snapshot_df.join(
            job.metrics.table.read().select(*join_keys, "events", "avg_fare"),
            join_keys,
            "full",
        )
        .join(_count_archived_per_window(spark, job), join_keys, "full")
        .fillna(0, ["events_at_stop", "events", "archived_rides"])
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late rides per window that are archived but dropped from the metrics, using 15-minute batches."""
    replay = _create_replay(spark, data_dir, _QUARTER_HOUR)
    job = _create_ride_job(spark, replay.topic, _replay_run_options(spark, data_dir))
    replay.play(job.start(spark))
    join_keys = ["window_start", "city"]
    metric_counts_df = job.metrics.table.read().select(
        *join_keys, F.col("events").alias("counted_rides")
    )
    return (
        _count_archived_per_window(spark, job)
        .join(metric_counts_df, join_keys, "full")
        .fillna(0, ["archived_rides", "counted_rides"])
        .withColumn("dropped_rides", F.col("archived_rides") - F.col("counted_rides"))
    )


def stream_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update history of each window's metrics, using 15-minute batches."""
    replay = _create_replay(spark, data_dir, _QUARTER_HOUR)
    root = create_scratch_dir(spark, "history")
    history_table = HistoryFolderTable(spark, f"{root}/table", schemas.METRICS_SCHEMA)
    output = MetricsOutput(history_table, WriteStrategy.HISTORY)
    rides_df = parse_valid_rides(replay.topic.stream(spark))
    replay.play(
        [
            output.start(
                rides_df, f"{root}/history", _replay_run_options(spark, data_dir)
            )
        ]
    )
    bucket_index = F.get(F.lit(replay.slices), F.col("batch_id").cast("int"))
    batch_start = slot_start(bucket_index, _QUARTER_HOUR).alias("batch_start")
    return history_table.read().select(
        batch_start, "window_start", "city", "events", "avg_fare"
    )


def stream_archive_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a date-partitioned archive and return the archived rides."""
    root = create_scratch_dir(spark, "archive")
    rides_df = parse_valid_rides(get_recorded_topic(spark, data_dir).stream(spark))
    options = _backlog_run_options(spark, data_dir)
    await_all(
        [start_archive_query(rides_df, f"{root}/rides", f"{root}/archive", options)]
    )
    return read_archive(spark, f"{root}/rides").select(*schemas.DATED_RIDE_SCHEMA.names)


def _merge_updates(
    spark: SparkSession, data_dir: str, table: KeyedTable, checkpoint_dir: str
) -> DataFrame:
    updates_df = dataset.stream_table_in_batches(
        spark,
        data_dir,
        dataset.METRIC_UPDATES_TABLE,
        _UPDATE_BATCHES,
        f"{checkpoint_dir}/input",
    )
    options = _backlog_run_options(spark, data_dir, dataset.METRIC_UPDATES_TABLE)
    await_all([upsert_changes(updates_df, table, f"{checkpoint_dir}/updates", options)])
    return table.read().withColumnRenamed("batch_id", "last_batch_id")


def _read_initial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.MINUTE_METRICS_TABLE).withColumn(
        "batch_id", F.lit(None)
    )


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into a copy of the serving table and return the result."""
    root = create_scratch_dir(spark, "upsert")
    table = KeyedFolder(spark, f"{root}/table", VERSIONED_METRICS_SPEC)
    table.replace(_read_initial_metrics(spark, data_dir))
    return _merge_updates(spark, data_dir, table, root)


def serving_database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into a database table of the metrics and return the result.

    Uses the database from `get_session_database`. A new table and checkpoint are created unless
    `UPSERT_TABLE_SETTING` and `UPSERT_CHECKPOINT_SETTING` point to a previous run to resume.
    """
    table_name = spark.conf.get(
        UPSERT_TABLE_SETTING, f"current_metrics_{uuid.uuid4().hex[:8]}"
    )
    checkpoint_dir = spark.conf.get(
        UPSERT_CHECKPOINT_SETTING, None
    ) or create_scratch_dir(spark, "upsert")
    table = DatabaseTable(
        spark, get_session_database(spark), table_name, VERSIONED_METRICS_SPEC
    )
    table.create_if_missing().append(_read_initial_metrics(spark, data_dir))
    return _merge_updates(spark, data_dir, table, checkpoint_dir)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, accepted and rejected messages per 5-second arrival-time window."""
    with reporting_batches(spark):
        counts_df = _run_live_job(spark, data_dir, LiveOutput.INGEST_COUNTS)
    return counts_df.drop("window_end").withColumnRenamed(
        "window_start", "interval_start"
    )


def custom_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a user-defined streaming metric: request count and mean fare per zone and 5-minute window."""
    aggregations = {"requests": F.count("*"), "avg_fare": F.avg("fare")}
    metric = WindowedMetric("request_ts", "5 minutes", ["zone_id"], aggregations)
    requests_df = stream_table(spark, data_dir, dataset.REQUESTS_TABLE)
    root = create_scratch_dir(spark, "custom")
    table = UpsertTable(metric.compute(requests_df), f"{root}/table", metric.table_key)
    await_all(
        [
            table.start(
                f"{root}/custom",
                _backlog_run_options(spark, data_dir, dataset.REQUESTS_TABLE),
            )
        ]
    )
    return table.read()


def stream_rides_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, cancelled and active rides per minute."""
    return _run_live_job(spark, data_dir, LiveOutput.RIDES_BY_STATUS).drop("window_end")


def stream_sliding_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per city over a five-minute window that slides every minute."""
    return _run_live_job(spark, data_dir, LiveOutput.SLIDING_RIDE_COUNTS)


def stream_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct driver count per city and hour."""
    hourly_df = _run_live_job(spark, data_dir, LiveOutput.ACTIVE_DRIVERS)
    return hourly_df.drop("window_end").withColumnRenamed("window_start", "hour_start")


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's activity, starting a new session after a gap of over 30 minutes."""
    return _run_live_job(spark, data_dir, LiveOutput.DRIVER_SESSIONS)


def stream_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's last known city, status and dropoff."""
    return _run_live_job(spark, data_dir, LiveOutput.DRIVER_STATE)


def stream_dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rides in the topic."""
    return _run_live_job(spark, data_dir, LiveOutput.DISTINCT_RIDES)


def stream_volume_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for drops of 40% or more in a city's arrival volume between five-minute windows."""
    replay = _create_replay(spark, data_dir, HOUR)
    job = _create_live_job(spark, replay.topic)
    replay.play(
        job.start(
            [LiveOutput.VOLUME_ALERTS],
            _replay_run_options(spark, data_dir, idle_batches=True),
        )
    )
    return job.read(LiveOutput.VOLUME_ALERTS)


def stream_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live rides for review when the fare exceeds the city's historical 99th percentile."""
    history_df = read_table(spark, data_dir, dataset.ARCHIVE_TABLE)
    return _run_live_job(spark, data_dir, LiveOutput.FARE_OUTLIERS, history_df)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages quarantined by the live stream, with their rejection reasons."""
    classified_df = _run_live_job(spark, data_dir, LiveOutput.SORTED_MESSAGES)
    return split_by_outcome(classified_df).quarantined.drop("payload")


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's request stream with a model trained on earlier weeks and return the alerts."""
    requests_df = read_table(spark, data_dir, dataset.REQUESTS_TABLE)
    root = create_scratch_dir(spark, "risk")
    is_live = in_last_week(requests_df)
    model = CancellationModel.fit(requests_df.filter(~is_live))
    live_df = stream_table(spark, data_dir, dataset.REQUESTS_TABLE).filter(is_live)
    table = AppendOnlyTable(predict_cancellations(live_df, model), f"{root}/table")
    await_all(
        [
            table.start(
                f"{root}/risk",
                _backlog_run_options(spark, data_dir, dataset.REQUESTS_TABLE),
            )
        ]
    )
    return table.read()

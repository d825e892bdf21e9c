import logging
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    AppendableTopic,
    at,
    message,
    ride,
    rides,
    collect_sorted_rows,
)
from tests.comparison import run_sql
from tripflow import schemas
from tripflow.plans import streams
from tripflow.plans.definitions import load_sql_definition
from tripflow.sources.archive import append_to_archive, read_archive
from tripflow.sources.database import DatabaseTable, get_session_database
from tripflow.sources.folder_tables import HistoryFolderTable, KeyedFolder
from tripflow.sources.keyed import METRICS_SPEC
from tripflow.streaming.monitor import stop_all
from tripflow.streaming.ride_job import MetricsOutput, RideJob, WriteStrategy
from tripflow.streaming.sinks import RunOptions

# By the last batch, the 00:00 window has closed. The 00:04 window is still open, even though its
# ride is also behind the watermark.
BATCHES = [
    ["00:00:10", "00:00:50"],
    ["00:05:00"],
    ["00:05:10"],
    ["00:00:20", "00:04:10"],
]


@pytest.fixture
def inbox(tmp_path):
    return AppendableTopic(tmp_path / "topic")


@pytest.fixture
def new_job(spark, inbox, tmp_path):
    def build_job(strategy=WriteStrategy.UPSERT, table=None):
        serving_path = str(tmp_path / "serving")
        if strategy == WriteStrategy.HISTORY:
            table = HistoryFolderTable(spark, serving_path, schemas.METRICS_SCHEMA)
        output = MetricsOutput(
            table or KeyedFolder(spark, serving_path, METRICS_SPEC), strategy
        )
        archive_path = str(tmp_path / "archive")
        checkpoint_path = str(tmp_path / "checkpoints")
        return RideJob(
            inbox.topic,
            archive_path,
            output,
            checkpoint_path,
            RunOptions(None, 2, False),
        )

    return build_job


def read_serving_rows(job):
    rows = collect_sorted_rows(job.metrics.table.read(), "window_start", "events")
    return [(start.minute, events) for start, events in rows]


@pytest.mark.parametrize(
    "strategy, expected, open_windows",
    [
        (WriteStrategy.UPSERT, [(0, 2), (4, 1), (5, 2)], 2),
        (WriteStrategy.REFRESH, [(0, 3), (4, 1), (5, 2)], 3),
        (WriteStrategy.HISTORY, [(0, 2), (4, 1), (5, 1), (5, 2)], 2),
    ],
)
def test_late_ride_handling_per_write_strategy(
    spark, inbox, new_job, strategy, expected, open_windows
):
    job = replace(new_job(strategy), options=RunOptions("0 seconds", 2, False))
    queries = job.start(spark)
    try:
        for event_times in BATCHES:
            inbox.send(*map(ride, event_times))
            for query in queries:
                query.processAllAvailable()
    finally:
        stop_all(queries)
    assert read_serving_rows(job) == expected
    assert read_archive(spark, job.archive_path).count() == 6
    assert queries[1].lastProgress.stateOperators[0].numRowsTotal == open_windows


@pytest.mark.parametrize("strategy", WriteStrategy)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, inbox, new_job, tmp_path, strategy
):
    inbox.send(ride("00:00:10"), ride("00:00:20"))
    new_job(strategy).run(spark)
    commit_files = list((tmp_path / "checkpoints").glob("*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    new_job(strategy).run(spark)

    inbox.send(ride("00:00:30"))
    job = new_job(strategy)
    job.run(spark)
    assert read_serving_rows(job) == (
        [(0, 2), (0, 3)] if strategy == WriteStrategy.HISTORY else [(0, 3)]
    )
    assert read_archive(spark, job.archive_path).count() == 3


@pytest.mark.parametrize("strategy", [WriteStrategy.UPSERT, WriteStrategy.REFRESH])
def test_window_is_updated_in_database_across_runs(spark, inbox, new_job, strategy):
    table = DatabaseTable(
        spark, get_session_database(spark), f"served_{strategy}", METRICS_SPEC
    )
    job = new_job(strategy, table.create_if_missing())
    for fare in (10.0, 15.01):
        inbox.send(ride(fare=fare))
        job.run(spark)
    assert collect_sorted_rows(table.read()) == [
        (at("00:00"), at("00:01"), "Aster", 2, 12.51, 15.01, None)
    ]


def test_batches_are_logged_and_empty_batches_skipped(
    spark, inbox, new_job, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tripflow")
    for batch in ([ride(), ride("2024-01-02T00:00")], [message(b"")]):
        inbox.send(*batch)
        new_job().run(spark)
    assert (
        "batch 0: 2 rows written" in caplog.text
        and "batch 1: 0 rows written" in caplog.text
    )
    assert "input_rows=2, archived=2" in caplog.text
    assert len(list((tmp_path / "serving").glob("commit=*"))) == 1
    partitions = sorted(
        path.name for path in (tmp_path / "archive").glob("event_date=*")
    )
    assert partitions == ["event_date=2024-01-01", "event_date=2024-01-02"]


def test_job_stops_and_raises_when_metrics_sink_fails(spark, inbox, new_job):
    missing_table = DatabaseTable(
        spark, get_session_database(spark), "absent", METRICS_SPEC
    )
    inbox.send(ride())
    with pytest.raises(StreamingQueryException):
        replace(new_job(table=missing_table), options=RunOptions()).run(spark)
    assert not spark.streams.active


def test_job_stops_and_raises_when_archive_sink_fails(spark, inbox, new_job, tmp_path):
    inbox.send(ride())
    new_job().run(spark)
    (tmp_path / "archive" / "event_date=2024-01-02").write_text("a file in the way")
    inbox.send(ride("2024-01-02T00:00"))
    with pytest.raises(StreamingQueryException):
        replace(new_job(), options=RunOptions()).run(spark)
    assert not spark.streams.active


def test_stream_rejects_batch_loaded_archive(spark, new_job):
    job = new_job()
    append_to_archive(rides(spark, ride()), job.archive_path)
    with pytest.raises(ValueError, match="no stream wrote"):
        job.start(spark)


def test_job_leaves_session_config_unchanged(spark, inbox, new_job):
    original_settings = spark.conf.getAll
    inbox.send(ride())
    new_job().run(spark)
    assert spark.conf.getAll == original_settings


def test_incremental_job_counts_all_on_time_rides(spark, data_dir):
    bounds = run_sql(
        f"""
        WITH rides AS (
            SELECT date_trunc('minute', event_time) AS window_start, city,
                   max(event_time) OVER (ORDER BY broker_ts) AS seen
            FROM ({load_sql_definition("topic_rides")})
        ), on_time AS (
            SELECT window_start, city,
                   count(*) FILTER (window_start + INTERVAL 90 SECOND > seen) AS punctual
            FROM rides GROUP BY ALL
        )
        SELECT * FROM on_time JOIN ({load_sql_definition("window_metrics")}) USING (window_start, city)
        """,
        data_dir,
    )
    result = collect_sorted_rows(streams.ride_stream_job_incremental(spark, data_dir))
    metrics_by_key = {
        (start.replace(tzinfo=None), city): measures
        for start, _, city, *measures in result
    }
    for window in bounds.to_pylist():
        row = metrics_by_key.pop((window["window_start"], window["city"]), [0])
        assert window["punctual"] <= row[0] <= window["events"]
        if window["punctual"] == window["events"]:
            assert row[1:] == [
                window[name] for name in schemas.METRICS_SCHEMA.names[4:]
            ]
    assert not metrics_by_key


def test_first_batch_includes_pre_epoch_windows(spark, inbox, new_job):
    event_times = ["1901-01-01T00:00:00", "1969-12-31T23:58:00", "2024-01-01T00:00:00"]
    inbox.send(*map(ride, event_times))
    job = new_job()
    job.run(spark)
    assert collect_sorted_rows(job.metrics.table.read(), "window_start") == [
        (at(time),) for time in event_times
    ]

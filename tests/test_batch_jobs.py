from datetime import UTC, date, datetime, timedelta

import pytest

from tests.builders import (
    AppendableTopic,
    at,
    message,
    make_messages_df,
    make_metric,
    metrics,
    ride,
    rides,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows
from tripflow.jobs import archive_upkeep
from tripflow.jobs.compaction import CompactionJob
from tripflow.jobs.retention import RetentionJob
from tripflow.operators.ingest import parse_valid_rides
from tripflow.sources.archive import (
    append_to_archive,
    to_archive_schema,
    read_archive,
    read_archive_day,
)
from tripflow.sources.folder_tables import KeyedFolder
from tripflow.sources.keyed import METRICS_SPEC
from tripflow.streaming.monitor import await_all
from tripflow.streaming.ride_job import start_archive_query
from tripflow.streaming.sinks import RunOptions

FIRST, SECOND, THIRD = DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


def get_file_mtimes(directory, pattern="*"):
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(f"{pattern}/*.parquet")
    }


@pytest.fixture
def landing(spark, tmp_path):
    records = [
        ride(f"{day}T23:{n:02}", ride_id=n // 2) for day in DAYS for n in range(10)
    ] * 2
    writer = to_archive_schema(rides(spark, *records)).write.option(
        "maxRecordsPerFile", 2
    )
    writer.partitionBy("event_date").parquet(str(tmp_path / "landing"))
    return tmp_path / "landing"


def test_compaction_preserves_rows_and_leaves_source_files_unchanged(
    spark, landing, tmp_path
):
    original_mtimes = get_file_mtimes(landing)
    job = CompactionJob(spark, str(landing), str(tmp_path / "compacted"))
    for day in (SECOND, SECOND, date(2030, 1, 1)):
        job.compact_day(day)
        assert_same_rows(
            job.compacted.read(), read_archive_day(spark, str(landing), SECOND)
        )
        assert len(job.compacted.read().inputFiles()) <= 2
    assert get_file_mtimes(landing) == original_mtimes and len(original_mtimes) >= 30


def test_read_prefers_compacted_partitions_and_falls_back_to_landing(
    spark, landing, tmp_path
):
    job = CompactionJob(spark, str(landing), str(tmp_path / "compacted"))
    expected = read_archive(spark, str(landing)).toArrow()
    assert_same_rows(job.read(), expected)
    job.compact_day(SECOND)
    for path in get_file_mtimes(landing, "*-02"):
        path.write_text("deliberately corrupted, to show that it is no longer read")
    assert_same_rows(job.read(), expected)


def test_read_includes_late_arriving_rides_after_compaction(spark, landing, tmp_path):
    job = CompactionJob(spark, str(landing), str(tmp_path / "compacted"), sort=True)
    job.catch_up(today=THIRD)
    append_to_archive(rides(spark, ride(f"{SECOND}T08:00", city="late")), str(landing))
    assert_same_rows(job.read(), read_archive(spark, str(landing)))


def test_compaction_defaults_to_yesterday(spark, tmp_path):
    now = datetime.now(UTC)
    archive_dir = str(tmp_path / "archive")
    append_to_archive(
        rides(spark, *(ride(now - timedelta(days=n)) for n in range(3))), archive_dir
    )
    job = CompactionJob(spark, archive_dir, str(tmp_path / "compacted"))
    day = job.compact_day()
    assert now.date() <= day + timedelta(days=1) <= datetime.now(UTC).date()
    assert collect_sorted_rows(job.compacted.read(), "event_date") == [(day,)]


def test_catch_up_compacts_only_missing_and_stale_partitions(spark, landing, tmp_path):
    job = CompactionJob(spark, str(landing), str(tmp_path / "compacted"), files=1)
    job.compact_day(SECOND)
    assert job.catch_up(today=THIRD) == ["2024-01-01"]
    assert job.catch_up(today=THIRD) == []
    append_to_archive(
        rides(spark, ride(f"{SECOND}T00:00"), ride(f"{THIRD}T00:00")), str(landing)
    )
    assert job.catch_up(today=THIRD) == ["2024-01-02"]
    assert collect_sorted_rows(job.report()) == [
        (FIRST, 20, 20, 200.0, 2, 1),
        (SECOND, 21, 21, 210.0, 3, 1),
    ]


@pytest.mark.parametrize("target", ["landing", "landing/inner", "."])
def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        CompactionJob(spark, str(tmp_path / "landing"), f"file:{tmp_path}/{target}")


def test_backlog_load_is_idempotent_and_writes_only_affected_partitions(spark, landing):
    other_day_mtimes = get_file_mtimes(landing, "*-0[13]")
    first, resent, later = (
        message(ride(f"{SECOND}T23:00", ride_id=0)) for _ in range(3)
    )
    for backlog in (
        [first, first, resent, message("[]")],
        [first, resent],
        [resent, later],
    ):
        archive_upkeep.load_backlog(make_messages_df(spark, *backlog), str(landing))
    report_df = archive_upkeep.build_load_report(spark, str(landing))
    assert collect_sorted_rows(report_df, "event_date", "rows_added") == [
        (FIRST, 0),
        (SECOND, 3),
        (THIRD, 0),
    ]
    assert get_file_mtimes(landing, "*-0[13]") == other_day_mtimes


def test_backlog_load_and_compaction_handle_extreme_dates(spark, tmp_path):
    times = [
        "0001-01-01T00:00:00+01:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    backlog_df = make_messages_df(
        spark, *(message(ride(event_time=time)) for time in times)
    )
    archive_dir = str(tmp_path / "archive")
    for _ in range(2):
        archive_upkeep.load_backlog(backlog_df, archive_dir)
    assert read_archive(spark, archive_dir).count() == 3
    job = CompactionJob(spark, archive_dir, str(tmp_path / "compacted"))
    assert [job.catch_up(), job.catch_up()] == [["0000-12-31", "1582-10-10"], []]


def test_backlog_load_rejects_missing_offsets(spark, tmp_path):
    backlog_df = make_messages_df(spark, message(ride(), msg_offset=None))
    with pytest.raises(ValueError, match="offset"):
        archive_upkeep.load_backlog(backlog_df, str(tmp_path))


def test_backlog_load_and_compaction_work_on_streaming_archive(spark, tmp_path):
    source = AppendableTopic(tmp_path / "topic")
    archive_dir = str(tmp_path / "archive")
    streamed = message(ride(fare=1.0))
    missed = message(ride(fare=2.0))
    source.send(streamed)
    stream_df = parse_valid_rides(source.topic.stream(spark))
    await_all(
        [
            start_archive_query(
                stream_df, archive_dir, str(tmp_path / "checkpoint"), RunOptions(None)
            )
        ]
    )

    archive_upkeep.load_backlog(make_messages_df(spark, streamed, missed), archive_dir)
    job = CompactionJob(spark, archive_dir, str(tmp_path / "compacted"))
    job.compact_day(FIRST)
    for stored_df in (read_archive(spark, archive_dir), job.compacted.read()):
        assert collect_sorted_rows(stored_df, "fare") == [(1.0,), (2.0,)]


def test_backfill_upserts_windows_idempotently(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path), METRICS_SPEC)
    table.replace(
        metrics(spark, make_metric("00:00", events=1), make_metric("00:09", events=9))
    )
    for _ in range(2):
        archive_upkeep.backfill_metrics(rides(spark, ride(), ride()), table)
        assert collect_sorted_rows(table.read(), "events") == [(2,), (9,)]


def test_retention_recovers_from_failure_between_write_and_delete(
    spark, tmp_path, monkeypatch
):
    def fail_delete(cutoff):
        raise ConnectionError

    hot_table = KeyedFolder(spark, str(tmp_path / "hot"), METRICS_SPEC)
    hot_table.replace(
        metrics(spark, *(make_metric(f"0{hour}:00", events=hour) for hour in range(5)))
    )
    job = RetentionJob(spark, hot_table, str(tmp_path / "cold"))
    assert job.run(at("05:00")) == ["2024-01-01"]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(hot_table, "delete", fail_delete)
        job.run(at("06:00"))
    assert hot_table.read().count() == 4

    assert job.run(at("07:00")) == ["2024-01-01"]
    assert job.run(at("07:00")) == []
    assert collect_sorted_rows(job.cold.read(), "events") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(hot_table.read(), "events") == [(3,), (4,)]

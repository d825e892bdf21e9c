"""Tests for live tables across micro-batches. The job is restarted between batches."""

import logging

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    AppendableTopic,
    at,
    message,
    ride,
    rides,
    collect_sorted_rows,
)
from tests.comparison import run_sql
from tripflow.plans import streams
from tripflow.plans.definitions import load_sql_definition
from tripflow.streaming import live_metrics
from tripflow.streaming.live_job import LiveJob, LiveOutput
from tripflow.streaming.monitor import await_all, reporting_batches
from tripflow.streaming.sinks import RunOptions


@pytest.fixture
def feed(spark, tmp_path):
    source = AppendableTopic(tmp_path / "topic")

    def run_batch(output, *records, **job_options):
        if records:
            source.send(*records)
        job = LiveJob(
            spark,
            source.topic,
            f"{tmp_path}/out",
            f"{tmp_path}/checkpoints",
            **job_options,
        )
        await_all(job.start([output], RunOptions(trigger=None, state_partitions=2)))
        return job.read(output)

    return run_batch


def test_deduplicates_after_restart_and_after_crash(feed, tmp_path):
    first_ride = ride(status=None)
    same_id_ride = ride(fare=11.0)
    old_ride = ride("2001-01-01T00:00", fare=9.0)
    feed(LiveOutput.DISTINCT_RIDES, first_ride, first_ride, same_id_ride)
    for commit_file in (tmp_path / "checkpoints").glob("*/commits/*0*"):
        commit_file.unlink()
    feed(LiveOutput.DISTINCT_RIDES)
    distinct_df = feed(
        LiveOutput.DISTINCT_RIDES, message(first_ride, topic_partition=3), old_ride
    )
    assert collect_sorted_rows(distinct_df, "fare") == [(9.0,), (10.0,), (11.0,)]


def test_deduplication_drops_events_older_than_watermark(feed):
    feed(LiveOutput.DISTINCT_RIDES, ride("00:00"), ride("05:00"), lateness="1 hour")
    second_batch = (
        ride(event_time) for event_time in ("00:00", "00:01", "04:30", "05:00")
    )
    distinct_df = feed(LiveOutput.DISTINCT_RIDES, *second_batch, lateness="1 hour")
    assert collect_sorted_rows(distinct_df, "event_time") == [
        (at("00:00"),),
        (at("04:30"),),
        (at("05:00"),),
    ]


def test_late_ride_merges_two_sessions(feed):
    columns = ("session_start", "last_event_time", "rides", "fare_total")
    last_event_time = at("01:30:00.000001")
    first_batch = (
        ride("00:00"),
        ride("01:00"),
        ride(last_event_time),
        ride(driver_id=None),
    )
    assert feed(LiveOutput.DRIVER_SESSIONS, *first_batch).count() == 3
    assert collect_sorted_rows(
        feed(LiveOutput.DRIVER_SESSIONS, ride("00:30")), *columns
    ) == [
        (at("00:00"), at("01:00"), 3, 30.0),
        (last_event_time, last_event_time, 1, 10.0),
    ]


def test_out_of_order_ride_is_counted_without_replacing_latest_ride(feed):
    feed(LiveOutput.DRIVER_STATE, ride("02:00", city="Norby", status=None))
    state_df = feed(LiveOutput.DRIVER_STATE, ride("01:00", dropoff="01:10"))
    assert collect_sorted_rows(state_df) == [(7, 2, at("02:00"), "Norby", None, None)]


def test_volume_alerts_are_emitted_once_after_window_closes(feed):
    def make_messages(arrival_time, **city_counts):
        return [
            message(ride(city=city), arrival_time)
            for city, n in city_counts.items()
            for _ in range(n)
        ]

    first_window = make_messages("00:01", silent=5, fallen=5, steady=5, small=4)
    second_window = make_messages("00:09:59.999", fallen=3, steady=4)
    assert feed(LiveOutput.VOLUME_ALERTS, *first_window, *second_window).isEmpty()
    for arrival_time in ("00:10", "00:11"):
        assert collect_sorted_rows(
            feed(LiveOutput.VOLUME_ALERTS, *make_messages(arrival_time, steady=1))
        ) == [
            (at("00:05"), "fallen", 3, 5, 0.4),
            (at("00:05"), "silent", 0, 5, 1.0),
        ]


def test_fare_outliers_strictly_exceed_known_threshold(spark, feed):
    history_df = rides(spark, *(ride(fare=float(fare)) for fare in range(1, 201)))
    feed(
        LiveOutput.FARE_OUTLIERS,
        ride(fare=198.0),
        ride(fare=198.01),
        history=history_df,
    )
    outliers_df = feed(
        LiveOutput.FARE_OUTLIERS, ride(city="new", fare=900.0), history=history_df
    )
    assert collect_sorted_rows(outliers_df, "fare", "fare_limit") == [(198.01, 198.0)]
    with pytest.raises(ValueError, match="archive"):
        feed(LiveOutput.FARE_OUTLIERS)


def test_ingest_counts_accumulate_and_each_batch_is_logged(spark, feed, caplog):
    caplog.set_level(logging.INFO, "tripflow")
    with reporting_batches(spark):
        feed(LiveOutput.INGEST_COUNTS, ride(), ride(), message(None))
        counts_df = feed(LiveOutput.INGEST_COUNTS, ride(city=None))
    assert collect_sorted_rows(counts_df, "received", "accepted", "rejected") == [
        (4, 2, 2)
    ]
    assert (
        "accepted=2, rejected=1" in caplog.text
        and "accepted=0, rejected=1" in caplog.text
    )


def test_messages_are_accepted_or_quarantined_on_arrival(feed):
    feed(LiveOutput.SORTED_MESSAGES, ride())
    routed_df = feed(LiveOutput.SORTED_MESSAGES, message("[]"))
    assert collect_sorted_rows(routed_df, "outcome", "reason", "payload") == [
        ("accepted", None, None),
        ("quarantined", "malformed", b"[]"),
    ]


def is_close_count(estimate, exact_count):
    return abs(estimate - exact_count) <= max(3, exact_count / 10) and (
        estimate == 0
    ) == (exact_count == 0)


def test_active_driver_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        f"""
        SELECT date_trunc('hour', event_time), city, count(*), count(DISTINCT driver_id)
        FROM ({load_sql_definition("topic_rides")}) GROUP BY ALL ORDER BY ALL
        """,
        data_dir,
    )
    estimated_counts = collect_sorted_rows(
        streams.stream_active_drivers(spark, data_dir)
    )
    for (hour, city, count, estimate), expected in zip(
        estimated_counts, exact_counts.to_pylist(), strict=True
    ):
        *exact_values, driver_count = expected.values()
        assert [hour.replace(tzinfo=None), city, count] == exact_values
        assert is_close_count(estimate, driver_count)


@pytest.mark.parametrize("drivers", [0, 900, 300_000])
def test_driver_sketch_is_accurate_across_cardinalities(spark, drivers):
    driver_id = F.when(F.col("id") < drivers, F.col("id"))
    columns = {
        "driver_id": driver_id,
        "city": F.lit("Aster"),
        "event_time": F.lit(at("00:00")),
    }
    result_df = live_metrics.active_drivers().compute(
        spark.range(drivers + 5).withColumns(columns)
    )
    assert is_close_count(result_df.first().active_drivers, drivers)

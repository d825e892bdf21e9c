"""Hand-computed test cases for the reports, using settings that differ from the catalog queries."""

from datetime import date, timedelta
from random import Random

import pytest

from tests.builders import (
    at,
    make_borders_df,
    message,
    make_messages_df,
    make_metric,
    metrics,
    make_position,
    make_positions_df,
    make_request,
    make_requests_df,
    ride,
    rides,
    collect_sorted_rows,
    make_trip,
)
from tripflow import schemas
from tripflow.operators import (
    bookings,
    business,
    fleet,
    metric_history,
    topic_audit,
    zones,
)
from tripflow.session import session_settings

MINUTE = timedelta(minutes=1)


def test_last_hour_has_exclusive_lower_bound_and_no_upper_bound(spark):
    rides_df = rides(
        spark, ride("01:00"), ride("01:00:00.000001", fare=4.0), ride("09:00", fare=6.0)
    )
    assert collect_sorted_rows(business.status_fare_summary(rides_df, at("02:00"))) == [
        ("completed", 2, 5.0)
    ]


def test_period_comparison_uses_calendar_months(spark):
    days = ["2024-01-31", "2024-01-01", "2024-02-29", "2024-04-01"]
    rides_df = rides(spark, *(ride(f"{day}T00:00") for day in days))
    result = business.period_comparison(rides_df, "month", keys=["driver_id"])
    assert collect_sorted_rows(
        result, "month_start", "rides", "prev_rides", "rides_change_pct"
    ) == [
        (date(2024, 1, 1), 2, 0, None),
        (date(2024, 2, 1), 1, 2, -50.0),
        (date(2024, 3, 1), 0, 1, -100.0),
        (date(2024, 4, 1), 1, 0, None),
    ]


def test_busy_time_merges_overlaps_and_splits_at_bucket_boundaries(spark):
    rides_df = rides(
        spark,
        make_trip("00:10", "00:40"),
        make_trip("00:15", "00:20"),
        make_trip("00:35", "01:00"),
        make_trip("02:00:00.1", "02:00:00.2"),
        make_trip("02:00:00.5", "02:00:01.5"),
        make_trip("02:00:00.9", "02:00:03"),
    )
    assert collect_sorted_rows(
        fleet.driver_utilization(rides_df, 30 * MINUTE), "slot_start", "busy_sec"
    ) == [
        (at("00:00"), 1200.0),
        (at("00:30"), 1800.0),
        (at("02:00"), 2.6),
    ]


def test_overlap_detection_ignores_adjacent_and_duplicate_trips_but_flags_nested_trips(
    spark,
):
    non_overlapping = [
        make_trip("00:10", "01:00"),
        make_trip("00:10", "01:00"),
        make_trip("01:00", "01:30"),
    ]
    overlapping = [
        make_trip("00:00", "00:30"),
        make_trip("00:30", "09:00"),
        make_trip("07:10", "07:20"),
    ]
    rides_df = rides(
        spark, *non_overlapping, *({**record, "driver_id": 8} for record in overlapping)
    )
    assert collect_sorted_rows(fleet.overlapping_trips(rides_df)) == [
        (8, 3, 2, at("00:30"))
    ]


def test_daily_peak_can_occur_at_midnight(spark):
    rides_df = rides(
        spark,
        make_trip("22:00", "2024-01-03T00:00"),
        make_trip("23:00", "23:30"),
        make_trip("23:30", "2024-01-02T00:10"),
    )
    assert collect_sorted_rows(
        fleet.peak_concurrent_rides(rides_df), "peak_at", "peak_rides"
    ) == [
        (at("23:00"), 2),
        (at("2024-01-02T00:00"), 2),
    ]


@pytest.mark.parametrize("block", [15 * MINUTE, 7 * 60 * MINUTE, timedelta(days=2)])
def test_peaks_are_exact_when_equal_timestamps_span_arrow_batches(spark, block):
    rng = Random(0)
    hours = [at("1969-12-30T00:00") + timedelta(hours=hour) for hour in range(0, 97, 3)]
    records = [
        ride(
            "00:00", *rng.choices([*hours, None], k=2), city=rng.choice(["A", "", None])
        )
        for _ in range(300)
    ] * 2
    complete_records = [
        row
        for row in records
        if None not in (row["city"], row["pickup_ts"], row["dropoff_ts"])
    ]
    expected_peaks = {}
    for hour in hours:
        active_ride_cities = [
            row["city"]
            for row in complete_records
            if row["pickup_ts"] <= hour < row["dropoff_ts"]
        ]
        for city in set(active_ride_cities):
            if (
                active_ride_cities.count(city)
                > expected_peaks.get((hour.date(), city), (0,))[0]
            ):
                expected_peaks[hour.date(), city] = (
                    active_ride_cities.count(city),
                    hour,
                )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        result = collect_sorted_rows(
            fleet.peak_concurrent_rides(rides(spark, *records), block)
        )
    assert result == sorted(key + peak for key, peak in expected_peaks.items())


def test_rides_without_positive_duration_produce_no_peak(spark):
    rides_df = rides(
        spark,
        ride(),
        make_trip("01:00", None),
        make_trip("01:00", "01:00"),
        make_trip("02:00", "01:00"),
    )
    assert collect_sorted_rows(fleet.peak_concurrent_rides(rides_df)) == []
    assert collect_sorted_rows(fleet.peak_concurrent_rides(rides(spark))) == []


def test_volume_anomalies_flag_missing_minutes_as_drops_and_skip_open_window(spark):
    event_counts = {"00:00": 10, "00:01": 10, "00:02": 14, "00:04": 99}
    metrics_df = metrics(
        spark,
        *(make_metric(start, events=events) for start, events in event_counts.items()),
    )
    assert collect_sorted_rows(
        metric_history.volume_anomalies(metrics_df, history=2)
    ) == [
        (at("00:02"), "Aster", 14, 10.0, 0.4, "spike"),
        (at("00:03"), "Aster", 0, 12.0, -1.0, "drop"),
    ]


def test_offset_gaps_are_found_within_and_between_blocks(spark):
    messages_df = make_messages_df(
        spark, *(message(None, msg_offset=n) for n in (1, 3, 4, 7, 8, 21))
    )
    gaps_df = topic_audit.offset_gaps(messages_df, block_size=4)
    assert collect_sorted_rows(gaps_df, "first_missing", "last_missing") == [
        (2, 2),
        (5, 6),
        (9, 20),
    ]


def test_lateness_uses_watermark_from_two_batches_earlier_across_idle_hours(spark):
    messages_df = make_messages_df(
        spark,
        message(ride("00:01:30"), "00:59:55"),
        message(ride("00:00:10"), "03:00:00"),
        message(ride("00:00:20"), "05:00:00"),
    )
    assert collect_sorted_rows(topic_audit.lateness_cost(messages_df, [30, 31])) == [
        (30, 3, 1, 1),
        (31, 3, 0, 0),
    ]


def test_extremely_long_trip_overlaps_later_trips_and_yields_one_row(spark):
    earlier_trip = make_trip("00:00", "01:00")
    later_trip = make_trip("2030-01-01T00:00", "2030-01-01T00:10")
    long_trip = make_trip("01:00", "2999-01-01T00:00")
    result = fleet.overlapping_trips(rides(spark, earlier_trip, long_trip, later_trip))
    assert collect_sorted_rows(result) == [(7, 3, 2, at("01:00"))]


def test_cancellation_rates_include_every_zone_and_rank_ties_equally(spark):
    statuses_by_zone = {
        1: ["cancelled", "completed"],
        2: ["Cancelled"],
        9: ["cancelled", None],
        None: [""],
    }
    requests = [
        make_request(zone=zone, status=status)
        for zone in statuses_by_zone
        for status in statuses_by_zone[zone]
    ]
    zones_df = spark.createDataFrame(
        [(zone, "Aster", "Dock") for zone in (1, 2, 3)], schemas.ZONE_SCHEMA
    )
    assert collect_sorted_rows(
        bookings.zone_cancellation_rates(
            make_requests_df(spark, *requests, *requests), zones_df
        )
    ) == [
        (1, "Aster", "Dock", 2, 1, 1, 0.5, 0.5, 1),
        (2, "Aster", "Dock", 1, 0, 0, 0.0, 0.0, 3),
        (3, "Aster", "Dock", 0, 0, 0, None, None, None),
        (9, None, None, 2, 1, 0, 0.5, 0.0, 1),
    ]


def test_weekly_wait_change_compares_only_consecutive_weeks(spark):
    waits = [("01T00:00", 2), ("07T23:59", 4), ("08T00:00", -1), ("22T00:00", 1)]
    times = [(at(f"2024-01-{time}"), wait * MINUTE) for time, wait in waits]
    requests = [make_request(time, pickup_ts=time + wait) for time, wait in times] + [
        make_request()
    ]
    assert collect_sorted_rows(
        bookings.weekly_wait_change(make_requests_df(spark, *requests, requests[0]))
    ) == [
        (date(2024, 1, 1), "Aster", 2, 180.0, 0, None, None),
        (date(2024, 1, 8), "Aster", 1, -60.0, 2, 180.0, -240.0),
        (date(2024, 1, 22), "Aster", 1, 60.0, 0, None, None),
    ]


def test_surge_causes_distinguish_high_demand_low_supply_and_low_volume(spark):
    # (requests, drivers) per zone on the last day, after a baseline week at (10, 20).
    last_day_counts = {
        1: (40, 20),
        2: (10, 4),
        3: (40, 4),
        4: (1, 20),
        5: (1, 4),
        6: (14, 12),
    }
    requests, positions = [], []
    for zone, zone_counts in last_day_counts.items():
        for day, (demand, supply) in enumerate([(10, 20)] * 7 + [zone_counts]):
            time = at("08:00") + timedelta(days=day)
            requests += [make_request(time, zone, 2.0) for _ in range(demand)]
            positions += [
                make_position(time, zone + 10 * (n % 2), n) for n in range(supply)
            ]
    borders_df = make_borders_df(
        spark, *((zone, zone + 10) for zone in last_day_counts)
    )
    result = zones.surge_causes(
        make_requests_df(spark, *requests),
        make_positions_df(spark, *positions),
        borders_df,
    )
    causes = [cause for _, cause in collect_sorted_rows(result, "zone_id", "cause")]
    assert causes == ["demand", "supply", "both", "unclear", "unclear", "unclear"]

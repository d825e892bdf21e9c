from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import at, make_metric, metrics, collect_sorted_rows
from tripflow.jobs.dashboard import DashboardSettings, read_dashboard, refresh_dashboard
from tripflow.operators import panels
from tripflow.scratch import create_scratch_dir
from tripflow.sources.files import StoragePath

NOW = at("00:05")


@pytest.fixture(scope="module")
def served(spark):
    return metrics(
        spark,
        make_metric("00:00", "Aster", 10, 20.0, 30.0, 600.0),
        make_metric("00:00", "Norby", 4, 12.0, 15.0, 300.0),
        make_metric("00:01", "Aster", 20, 22.0, 32.0, None),
        make_metric("00:03", "Selm", 6, 18.0, 25.0, 500.0),
        make_metric("00:04", "Aster", 30, 10.0, 20.0, 400.0),
        make_metric("00:04", "Norby", 10, 30.0, 50.0, None),
    )


def test_lookback_has_inclusive_lower_bound_and_no_upper_bound(served):
    assert panels.lookback(served, 4, NOW).count() == 4
    assert panels.lookback(served, 1, at("00:02")).count() == 4


def test_lookback_defaults_to_current_time(spark):
    metrics_df = metrics(
        spark, make_metric("00:00", "old"), make_metric(datetime.now(UTC), "fresh")
    )
    assert collect_sorted_rows(panels.lookback(metrics_df), "city") == [("fresh",)]


def test_normalize_utc_preserves_ntz_wall_clock_time(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS time")
    assert collect_sorted_rows(panels.normalize_utc(dst_gap_df)) == [
        (at("2024-03-10T02:30:00.000001"),)
    ]


def test_kpi_cards_show_unweighted_and_weighted_means(served):
    assert collect_sorted_rows(panels.with_card_labels(panels.latest_kpis(served))) == [
        (at("00:04"), 40, 2, 20.0, 35.0, 400.0, 15.0, 400.0, "$20.00", "$35.00", "400")
    ]


def test_row_based_window_spans_gaps_but_time_based_window_does_not(served):
    aster_df = panels.filter_cities(served, ["Aster"])
    row_based_df = panels.rolling_event_rate(aster_df, 2)
    time_based_df = panels.rolling_event_rate_by_time(aster_df, timedelta(minutes=2))
    assert collect_sorted_rows(row_based_df, "events_smoothed") == [(10,), (15,), (25,)]
    assert collect_sorted_rows(time_based_df, "events_smoothed") == [
        (10,),
        (15,),
        (30,),
    ]


def test_duration_ranking_treats_equal_decimals_as_ties(spark):
    metrics_df = metrics(
        spark,
        make_metric("00:00", "a", duration=0.1),
        make_metric("00:01", "a", duration=0.2),
        make_metric("00:00", "b", duration=0.15),
        make_metric("00:00", "Z"),
    )
    ranking_df = panels.duration_by_city(metrics_df)
    assert collect_sorted_rows(ranking_df, "sort_position", "city") == [
        (1, "a"),
        (2, "b"),
        (3, "Z"),
    ]


def test_durations_can_be_weighted_by_events(served):
    ranking_df = panels.duration_by_city(served, weighted=True)
    assert collect_sorted_rows(ranking_df) == [
        ("Aster", 450.0, 2),
        ("Norby", 300.0, 1),
        ("Selm", 500.0, 3),
    ]


def test_heatmap_pivots_to_wide_format(served):
    grid_df = panels.heatmap_grid(panels.event_heatmap(served))
    assert grid_df.columns == ["city", "00:00", "00:01", "00:03", "00:04"]
    assert collect_sorted_rows(grid_df)[0] == ("Aster", 10, 20, None, 30)


@pytest.mark.parametrize("keep, start", [("newest", "00:04"), ("oldest", "00:00")])
def test_recent_rows_selects_newest_or_oldest(served, keep, start):
    result = panels.recent_rows(served, 2, keep)
    assert collect_sorted_rows(result, "sort_position", "window_start", "city") == [
        (1, at(start), "Aster"),
        (2, at(start), "Norby"),
    ]


def test_city_filter_applies_to_all_panels_except_city_list(served, tmp_path):
    dashboard = refresh_dashboard(
        served, str(tmp_path), DashboardSettings(NOW, cities=["Selm"])
    )
    assert collect_sorted_rows(dashboard.cities) == [
        ("Aster", 1),
        ("Norby", 2),
        ("Selm", 3),
    ]
    assert collect_sorted_rows(dashboard.cards, "window_start", "total_events") == [
        (at("00:03"), 6)
    ]
    assert collect_sorted_rows(dashboard.heatmap) == [("00:03", "Selm", 6)]
    for panel in (
        dashboard.comparison,
        dashboard.series,
        dashboard.durations,
        dashboard.recent_rows,
    ):
        assert collect_sorted_rows(panel, "city") == [("Selm",)]


def test_refresh_leaves_no_files_in_scratch_dir(spark, served, tmp_path):
    scratch_root = StoragePath(
        spark, create_scratch_dir(spark, "probe").rpartition("/")[0]
    )
    original_names = scratch_root.names()
    refresh_dashboard(served, str(tmp_path), DashboardSettings(NOW))
    assert scratch_root.names() == original_names


def test_empty_lookback_publishes_empty_panels(spark, served, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_dashboard(spark, str(tmp_path))
    refresh_dashboard(served, str(tmp_path), DashboardSettings(NOW))
    refresh_dashboard(served, str(tmp_path), DashboardSettings(at("09:00")))
    dashboard = read_dashboard(spark, str(tmp_path))
    assert all(panel.isEmpty() for panel in (*dashboard, dashboard.overview()))


@pytest.mark.parametrize("control", [{"lookback_minutes": 241}, {"rolling_length": 0}])
def test_settings_reject_out_of_range_values(control):
    with pytest.raises(ValueError, match="must be between"):
        DashboardSettings(**control)

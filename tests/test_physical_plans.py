"""Tests for the physical plan properties that determine whether a query scales."""

import contextlib
import io
import re
from datetime import date

import pytest

from tests.builders import at, make_metric, metrics, ride, rides
from tripflow.models import metric_text
from tripflow.plans import dashboard, reports, topic
from tripflow.plans.catalog import all_queries
from tripflow.sources.archive import append_to_archive, read_archive_day
from tripflow.sources.folder_tables import KeyedFolder
from tripflow.sources.keyed import METRICS_SPEC

REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (topic.__name__, dashboard.__name__, reports.__name__)
}
# These use unpartitioned windows on small inputs: 500 rows, one row per hour and one per lookback minute.
GLOBAL_WINDOW_ALLOWLIST = {"recent_rows", "lateness_setting_audit", "metrics_lookback"}


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_row_wise_python_udf_or_unexpected_global_window(
    spark, data_dir, name
):
    plan = get_physical_plan(REPORTS[name](spark, data_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    has_global_window = re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specified)", plan
    )
    assert bool(has_global_window) == (name in GLOBAL_WINDOW_ALLOWLIST)


def test_window_metrics_parses_once_and_shuffles_once(spark, data_dir):
    plan = get_physical_plan(topic.window_metrics(spark, data_dir))
    assert plan.count("from_json(StructField(event_time") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_percentile_approx" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(reports.revenue_trend(spark, data_dir))
    assert "EqualNullSafe(status,completed)" in plan
    assert (
        "ReadSchema: struct<event_time:timestamp,city:string,fare:double,status:string>"
        in plan
    )
    assert "IsNotNull(pickup_ts)" in get_physical_plan(
        reports.wait_time_histogram(spark, data_dir)
    )
    assert "GreaterThanOrEqual(event_time" in get_physical_plan(
        topic.fare_vs_last_week(spark, data_dir)
    )
    assert "payload" not in get_physical_plan(topic.topic_offset_gaps(spark, data_dir))


def test_trips_are_not_exploded_and_parsing_is_not_coalesced(spark, data_dir):
    assert "Generate" not in get_physical_plan(
        reports.overlapping_trips(spark, data_dir)
    )
    assert "Coalesce" not in get_physical_plan(
        topic.arrival_lag_percentiles(spark, data_dir)
    )


def test_ride_start_and_end_events_are_shuffled_once_without_derived_columns(
    spark, data_dir
):
    plan = get_physical_plan(reports.peak_concurrent_rides(spark, data_dir))
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    shuffled_columns = [
        re.findall(r"(\w+)#", exchange_input) for exchange_input in exchange_inputs
    ]
    assert shuffled_columns == [
        ["city", "at", "change"],
        ["city", "change", "peak", "at"],
    ]


def test_read_archive_day_uses_partition_pruning(spark, tmp_path):
    append_to_archive(rides(spark, ride(), ride("2024-01-02T00:00")), str(tmp_path))
    plan = get_physical_plan(read_archive_day(spark, str(tmp_path), date(2024, 1, 2)))
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-01-02", plan)


def test_lookback_filter_is_pushed_down_before_merging_upserts(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path), METRICS_SPEC)
    for start in ("00:00", "00:01"):
        table.upsert(metrics(spark, make_metric(start)))
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(
        table.read(since=at("00:01"))
    )


def test_search_prunes_scored_windows_before_sorting(spark, tmp_path):
    index = KeyedFolder(spark, str(tmp_path), metric_text.EMBEDDING_LAYOUT)
    metric_text.index_windows(
        metrics(spark, make_metric("00:00"), make_metric("00:01", events=9)), index
    )
    plan = get_physical_plan(
        metric_text.search_windows(index.read(), {0: "When was it busy?"})
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("BroadcastHashJoin")
        < operators.index("MapInArrow")
        < operators.index("Sort")
    )

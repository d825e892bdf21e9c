"""Queries on the serving table, using its latest window start plus one minute as "now"."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.dashboard import DashboardSettings, refresh_dashboard
from tripflow.operators import metric_history, panels
from tripflow.scratch import create_scratch_dir
from tripflow.sources.dataset import MINUTE_METRICS_TABLE, read_table

WATCHED_CITIES = ("Tarnwick", "São Verrim", "Drävmark")


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MINUTE_METRICS_TABLE)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every panel with the default settings and return the per-city overview."""
    metrics = _read_metrics(spark, data_dir)
    settings = DashboardSettings(now=panels.infer_current_time(metrics))
    return refresh_dashboard(
        metrics, create_scratch_dir(spark, "dashboard"), settings
    ).overview()


def metrics_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 15 minutes of metrics, with windows numbered chronologically."""
    metrics = _read_metrics(spark, data_dir)
    return panels.with_window_number(
        panels.lookback(metrics, now=panels.infer_current_time(metrics))
    )


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the city selector."""
    return panels.city_list(_read_metrics(spark, data_dir))


def selected_cities_latest_slice(
    spark: SparkSession, data_dir: str, cities: Collection[str] = WATCHED_CITIES
) -> DataFrame:
    """Filter to the selected cities and return the rows of the latest window among them."""
    return panels.latest_slice(
        panels.filter_cities(_read_metrics(spark, data_dir), cities)
    )


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest window's KPIs, both unweighted and weighted by ride count."""
    return panels.latest_kpis(_read_metrics(spark, data_dir))


def latest_city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cities in the latest window by event count."""
    return panels.latest_city_comparison(_read_metrics(spark, data_dir))


def event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsmoothed event counts per city and window start."""
    return panels.event_series(_read_metrics(spark, data_dir))


def rolling_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's rolling mean event count over its last five stored windows."""
    return panels.rolling_event_rate(_read_metrics(spark, data_dir))


def rolling_event_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's rolling mean event count over the trailing five minutes."""
    return panels.rolling_event_rate_by_time(_read_metrics(spark, data_dir))


def duration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean ride duration."""
    return panels.duration_by_city(_read_metrics(spark, data_dir))


def event_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum events per minute of day and city."""
    return panels.event_heatmap(_read_metrics(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent rows."""
    return panels.recent_rows(_read_metrics(spark, data_dir))


def metrics_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by hour using event-weighted means."""
    return metric_history.hourly_rollup(_read_metrics(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a city's volume deviates by 40% or more from its previous five."""
    return metric_history.volume_anomalies(_read_metrics(spark, data_dir))


def city_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness and completeness of each city's metrics."""
    return metric_history.feed_health(_read_metrics(spark, data_dir))

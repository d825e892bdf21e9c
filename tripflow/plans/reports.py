"""Batch reports on the ride archive and booking tables."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import archive_quality, bookings, business, fleet, zones
from tripflow.sources.dataset import (
    ARCHIVE_TABLE,
    BORDERS_TABLE,
    POSITIONS_TABLE,
    REQUESTS_TABLE,
    ZONES_TABLE,
    read_table,
)


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's data quality issues by day."""
    return archive_quality.quality_profile(read_table(spark, data_dir, ARCHIVE_TABLE))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue and its change for each city."""
    hourly_df = business.revenue_trend(read_table(spark, data_dir, ARCHIVE_TABLE))
    return hourly_df.toDF(*(name.replace("slot", "hour") for name in hourly_df.columns))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by cancellation rate."""
    return business.cancellation_rates(read_table(spark, data_dir, ARCHIVE_TABLE))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rides, revenue and cancellations week over week for each city."""
    return business.period_comparison(read_table(spark, data_dir, ARCHIVE_TABLE))


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business metrics by day and city, with subtotals and a grand total."""
    return business.executive_report(read_table(spark, data_dir, ARCHIVE_TABLE))


def fare_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare percentiles per day and city, per city and overall."""
    return business.fare_percentile_rollup(read_table(spark, data_dir, ARCHIVE_TABLE))


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each hour that each driver spends on trips."""
    hourly_df = fleet.driver_utilization(read_table(spark, data_dir, ARCHIVE_TABLE))
    return hourly_df.withColumnRenamed("slot_start", "hour_start")


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver accounts with overlapping trips."""
    return fleet.overlapping_trips(read_table(spark, data_dir, ARCHIVE_TABLE))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per city and day."""
    return fleet.peak_concurrent_rides(read_table(spark, data_dir, ARCHIVE_TABLE))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a city's ride demand exceeds its driver supply."""
    return fleet.surge_episodes(read_table(spark, data_dir, ARCHIVE_TABLE))


def driver_supply_vs_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly active drivers with a baseline of the previous seven days."""
    return fleet.supply_vs_baseline(read_table(spark, data_dir, ARCHIVE_TABLE))


def wait_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rider wait times per city, in one-minute buckets."""
    return bookings.wait_time_histogram(read_table(spark, data_dir, REQUESTS_TABLE))


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait time percentiles per city."""
    return bookings.wait_time_percentiles(read_table(spark, data_dir, REQUESTS_TABLE))


def wait_time_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in mean rider wait time per city."""
    return bookings.weekly_wait_change(read_table(spark, data_dir, REQUESTS_TABLE))


def zone_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all zones by cancellation rate."""
    requests_df = read_table(spark, data_dir, REQUESTS_TABLE)
    return bookings.zone_cancellation_rates(
        requests_df, read_table(spark, data_dir, ZONES_TABLE)
    )


def zone_cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by cancellation count for each day."""
    requests_df = read_table(spark, data_dir, REQUESTS_TABLE)
    return bookings.cancellation_hotspots(
        requests_df, read_table(spark, data_dir, ZONES_TABLE)
    )


def cancellation_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down this week's change in cancellations by contributor."""
    return bookings.cancellation_change(read_table(spark, data_dir, REQUESTS_TABLE))


def surge_pricing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly surge pricing with the previous day."""
    return bookings.surge_pricing_trend(read_table(spark, data_dir, REQUESTS_TABLE))


def zone_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's requests with driver supply in and around it, per ten-minute window."""
    requests_df = read_table(spark, data_dir, REQUESTS_TABLE)
    return zones.supply_and_demand(
        requests_df, read_table(spark, data_dir, BORDERS_TABLE)
    )


def surge_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surge events and the zones and time range each one spans."""
    requests_df = read_table(spark, data_dir, REQUESTS_TABLE)
    return zones.surge_regions(requests_df, read_table(spark, data_dir, BORDERS_TABLE))


def nearest_calm_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each surging zone and hour, find the nearest non-surge zone that could supply drivers."""
    requests_df = read_table(spark, data_dir, REQUESTS_TABLE)
    return zones.nearest_non_surge_zone(
        requests_df, read_table(spark, data_dir, BORDERS_TABLE)
    )


def surge_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each surge by whether it coincided with above-baseline demand, reduced supply or both."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (REQUESTS_TABLE, POSITIONS_TABLE, BORDERS_TABLE)
    )
    return zones.surge_causes(*tables)

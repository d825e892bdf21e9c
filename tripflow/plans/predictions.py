"""Queries that fit and apply models on the recorded tables."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.models import (
    allocation,
    cancellations,
    dispatch,
    fares,
    forecast,
    metric_text,
    patterns,
    pricing,
    surge_duration,
)
from tripflow.scratch import create_scratch_dir
from tripflow.sources.dataset import (
    ARCHIVE_TABLE,
    BORDERS_TABLE,
    MINUTE_METRICS_TABLE,
    POSITIONS_TABLE,
    QUESTIONS_TABLE,
    QUOTES_TABLE,
    REQUESTS_TABLE,
    TRAVEL_TIMES_TABLE,
    read_table,
    read_table_parallel,
)
from tripflow.sources.folder_tables import KeyedFolder


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly rides per city for the archive's last week."""
    return forecast.backtest_last_week(read_table(spark, data_dir, ARCHIVE_TABLE))


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly rides per city for the week after the archive ends."""
    return forecast.forecast_next_week(read_table(spark, data_dir, ARCHIVE_TABLE))


def demand_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by daily demand pattern."""
    return patterns.cluster_cities(read_table(spark, data_dir, ARCHIVE_TABLE))


def similar_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily demand patterns and find the five most similar to each city's latest day."""
    rides = read_table(spark, data_dir, ARCHIVE_TABLE)
    vector_table = patterns.store_day_patterns(
        rides, create_scratch_dir(spark, "patterns")
    )
    return patterns.find_similar_days(vector_table.read())


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's base fare and price per minute."""
    return fares.fit_tariffs(read_table(spark, data_dir, ARCHIVE_TABLE)).drop("spread")


def fare_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed rides priced far above the expected fare for their city and duration."""
    return fares.find_overcharged_rides(read_table(spark, data_dir, ARCHIVE_TABLE))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's requests with cancellation risk at booking and the actual outcome."""
    return cancellations.backtest_last_week(read_table(spark, data_dir, REQUESTS_TABLE))


def dynamic_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a surge multiplier for each zone and hour of day."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (REQUESTS_TABLE, POSITIONS_TABLE, QUOTES_TABLE)
    )
    return pricing.suggest_multipliers(*tables)


def surge_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual remaining duration of each surge in the last week."""
    return surge_duration.backtest_last_week(
        read_table(spark, data_dir, REQUESTS_TABLE)
    )


def driver_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign free drivers to requests in five-minute windows.

    The assignment maximizes the number of matched requests, then minimizes travel time.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in (REQUESTS_TABLE, POSITIONS_TABLE, TRAVEL_TIMES_TABLE)
    )
    return dispatch.dispatch(*tables)


def driver_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan driver rebalancing between zones for the six hours after the last request."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (REQUESTS_TABLE, BORDERS_TABLE, ARCHIVE_TABLE)
    )
    return allocation.allocation_plan(*tables)


def metric_text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a text summary and embedding for every metric window, and return that table."""
    table = KeyedFolder(
        spark, create_scratch_dir(spark, "embeddings"), metric_text.EMBEDDING_LAYOUT
    )
    metric_text.index_windows(
        read_table_parallel(spark, data_dir, MINUTE_METRICS_TABLE), table
    )
    return table.read()


def metric_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five most relevant metric windows for each recorded question."""
    questions = read_table(spark, data_dir, QUESTIONS_TABLE)
    return metric_text.answer_questions(
        metric_text_embeddings(spark, data_dir), questions
    )

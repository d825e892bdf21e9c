"""Dashboard views of the serving table, whose rows follow `schemas.METRICS_SCHEMA`.

Order matters: apply `lookback`, compute `city_list`, apply `filter_cities`, then compute the rest.
"""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tripflow.functions.amounts import exact_mean, sum_or_zero, weighted_mean
from tripflow.functions.times import (
    DAY,
    MINUTE,
    format_minute_of_day,
    time_bucket_index,
    ntz_to_timestamp,
)
from tripflow.operators.ranking import with_global_row_number
from tripflow.operators.series import (
    get_latest_time,
    over_trailing_rows,
    over_trailing_time,
)

MEASURES = ("avg_fare", "p95_fare", "avg_duration_sec")


def normalize_utc(df: DataFrame) -> DataFrame:
    """Convert every TIMESTAMP_NTZ column to TIMESTAMP, interpreting its values as UTC."""
    ntz_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.withColumns({name: ntz_to_timestamp(F.col(name)) for name in ntz_columns})


def infer_current_time(metrics: DataFrame) -> datetime:
    """Infer the current time of a recorded table as its latest window start plus one minute."""
    return get_latest_time(metrics, "window_start") + MINUTE


def lookback(
    metrics: DataFrame, minutes: int = 15, now: datetime | None = None
) -> DataFrame:
    """Filter to windows that start at most `minutes` before `now`, with no upper bound.

    `now` defaults to the current system time.
    """
    return metrics.filter(
        F.col("window_start") >= (now or datetime.now(UTC)) - minutes * MINUTE
    )


def with_window_number(metrics: DataFrame) -> DataFrame:
    """Add `window_no`, which numbers the distinct window starts from 1, oldest first.

    Intended for the output of `lookback`, which has at most one distinct start per minute.
    """
    window_starts = metrics.select("window_start").distinct()
    row_number = F.row_number().over(Window.orderBy("window_start")).cast("long")
    numbered = window_starts.withColumn("window_no", row_number)
    return metrics.join(numbered, "window_start").select(*metrics.columns, "window_no")


def city_list(metrics: DataFrame) -> DataFrame:
    """Return the distinct cities, numbered in code-point order."""
    return with_global_row_number(metrics.select("city").dropna().distinct(), ["city"])


def filter_cities(metrics: DataFrame, cities: Collection[str]) -> DataFrame:
    """Filter to the selected cities. An empty selection keeps all rows."""
    return metrics.filter(F.col("city").isin(*cities)) if cities else metrics


def latest_slice(metrics: DataFrame) -> DataFrame:
    """Return the rows at the latest overall window start. Cities with no row there are omitted."""
    return metrics.filter(
        F.col("window_start") == metrics.agg(F.max("window_start")).scalar()
    )


def latest_kpis(metrics: DataFrame) -> DataFrame:
    """Compute the KPIs for the latest window. The result is empty if there are no metrics.

    The unweighted means treat all rows equally, so `p95_fare` is a mean of percentiles. The
    weighted means weight each row by its ride count.
    """
    return (
        latest_slice(metrics)
        .groupBy("window_start")
        .agg(
            sum_or_zero("events").alias("total_events"),
            F.count_distinct("city").alias("active_cities"),
            *(F.avg(name).alias(name) for name in MEASURES),
            weighted_mean("avg_fare", "events").alias("weighted_avg_fare"),
            weighted_mean("avg_duration_sec", "events").alias(
                "weighted_avg_duration_sec"
            ),
        )
    )


def with_card_labels(kpis: DataFrame) -> DataFrame:
    """Add KPI card labels, formatting fares as dollars and cents and durations as whole seconds."""
    formats = dict(zip(MEASURES, ("$%.2f", "$%.2f", "%.0f"), strict=True))
    return kpis.withColumns(
        {
            f"{name}_label": F.when(F.col(name).isNotNull(), F.format_string(fmt, name))
            for name, fmt in formats.items()
        }
    )


def latest_city_comparison(metrics: DataFrame) -> DataFrame:
    """Return per-city measures for the latest window, ranked by descending event count."""
    city_stats = (
        latest_slice(metrics)
        .groupBy("city")
        .agg(
            sum_or_zero("events").alias("events"),
            *(F.avg(name).alias(name) for name in MEASURES),
        )
    )
    return with_global_row_number(city_stats, [F.desc("events"), "city"])


def event_series(metrics: DataFrame) -> DataFrame:
    """Sum events per window start and city, combining windows of different lengths."""
    return metrics.groupBy("window_start", "city").agg(
        sum_or_zero("events").alias("events")
    )


def rolling_event_rate(metrics: DataFrame, length: int = 5) -> DataFrame:
    """Return the event series with a rolling mean over each city's last `length` rows.

    The frame is row-based, so it spans any time gaps.
    """
    return over_trailing_rows(
        event_series(metrics),
        keys=["city"],
        order="window_start",
        block=time_bucket_index("window_start", DAY),
        length=length,
        measures=lambda frame: {"events_smoothed": F.avg("events").over(frame)},
    )


def rolling_event_rate_by_time(
    metrics: DataFrame, span: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the event series with a rolling mean over each city's rows in the last `span`.

    The frame is time-based, so it does not extend further back after an outage.
    """
    return over_trailing_time(
        event_series(metrics),
        keys=["city"],
        time="window_start",
        span=span,
        measures=lambda frame: {
            "windows_used": F.count("*").over(frame),
            "events_smoothed": F.avg("events").over(frame),
        },
    )


def duration_by_city(metrics: DataFrame, weighted: bool = False) -> DataFrame:
    """Rank cities by ascending mean `avg_duration_sec`, optionally weighted by event count."""
    column = "avg_duration_sec"
    mean = weighted_mean(column, "events") if weighted else exact_mean(F.col(column))
    city_durations = metrics.groupBy("city").agg(mean.alias(column))
    return with_global_row_number(city_durations, [F.asc_nulls_last(column), "city"])


def event_heatmap(metrics: DataFrame) -> DataFrame:
    """Sum events per UTC minute of day and city, across all dates."""
    minute_of_day = F.pmod(
        time_bucket_index("window_start", MINUTE), F.lit(DAY // MINUTE)
    )
    return (
        metrics.groupBy(minute_of_day.alias("minute"), "city")
        .agg(sum_or_zero("events").alias("events"))
        .select(
            format_minute_of_day(F.col("minute")).alias("minute_label"),
            "city",
            "events",
        )
    )


def heatmap_grid(heatmap: DataFrame) -> DataFrame:
    """Pivot `event_heatmap` to one row per city and one column per minute (at most 1,440)."""
    return heatmap.groupBy("city").pivot("minute_label").sum("events")


def recent_rows(
    metrics: DataFrame, limit: int = 500, keep: Literal["newest", "oldest"] = "newest"
) -> DataFrame:
    """Return the newest or oldest `limit` rows, numbered newest first."""
    newest_first = [F.desc("window_start"), F.asc("city"), F.asc("window_end")]
    oldest_first = [F.asc("window_start"), F.desc("city"), F.desc("window_end")]
    limited = metrics.orderBy(
        {"newest": newest_first, "oldest": oldest_first}[keep]
    ).limit(limit)
    row_number = F.row_number().over(Window.orderBy(*newest_first))
    return limited.withColumn("sort_position", row_number.cast("long"))

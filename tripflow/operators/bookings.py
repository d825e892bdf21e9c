"""Wait time, cancellation and pricing metrics. Input rows follow `schemas.REQUEST_SCHEMA`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.rides import CANCELLED, has_status
from tripflow.functions.times import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    to_seconds,
    utc_date,
    utc_hour,
    week_start,
)
from tripflow.operators.business import cancellation_rates
from tripflow.operators.percentiles import approx_percentiles
from tripflow.operators.ranking import top_per_group
from tripflow.operators.series import get_latest_time
from tripflow.scratch import materialize


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` with one row per request. Assumes rows sharing a `request_id` are identical."""
    return requests.select("request_id", *columns).distinct()


def _compute_wait_times(
    requests: DataFrame, start_col: str, end_col: str, *extra_cols: str
) -> DataFrame:
    with_wait = requests.withColumn("wait", seconds_between(start_col, end_col))
    return deduplicate_requests(
        with_wait.filter(F.col("wait").isNotNull()), "city", "wait", *extra_cols
    )


def wait_time_histogram(
    requests: DataFrame,
    bucket_sec: int = 60,
    start_col: str = "request_ts",
    end_col: str = "pickup_ts",
) -> DataFrame:
    """Build a fixed-width histogram of wait times per city, including negative waits."""
    bucket = F.floor(F.col("wait") / bucket_sec) * bucket_sec
    city_window = Window.partitionBy("city")
    cumulative = F.sum("requests").over(city_window.orderBy("bucket_start_sec"))
    total = F.sum("requests").over(city_window)
    return (
        _compute_wait_times(requests, start_col, end_col)
        .groupBy("city", bucket.alias("bucket_start_sec"))
        .agg(F.count("*").alias("requests"))
        .withColumns(
            {"share": F.col("requests") / total, "cumulative_share": cumulative / total}
        )
    )


def wait_time_percentiles(
    requests: DataFrame, start_col: str = "request_ts", end_col: str = "pickup_ts"
) -> DataFrame:
    """Compute the mean and approximate p50, p90 and p95 wait times per city."""
    percentiles = {"p50_wait_sec": 50, "p90_wait_sec": 90, "p95_wait_sec": 95}
    return (
        _compute_wait_times(requests, start_col, end_col)
        .groupBy("city")
        .agg(
            F.count("*").alias("requests"),
            F.avg("wait").alias("avg_wait_sec"),
            *approx_percentiles(F.col("wait"), percentiles),
        )
    )


def weekly_wait_change(requests: DataFrame) -> DataFrame:
    """Compute the week-over-week change in mean wait time per city. Weeks start on Monday."""
    with_week = requests.withColumn(
        "week_start", F.trunc(utc_date("request_ts"), "week")
    )
    prev_week_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        _compute_wait_times(with_week, "request_ts", "pickup_ts", "week_start")
        .groupBy("week_start", "city")
        .agg(F.count("*").alias("requests"), F.avg("wait").alias("avg_wait_sec"))
        .withColumn(
            "prev_requests",
            F.coalesce(F.max("requests").over(prev_week_window), F.lit(0)),
        )
        .withColumn("prev_avg_wait_sec", F.max("avg_wait_sec").over(prev_week_window))
        .withColumn("change_sec", F.col("avg_wait_sec") - F.col("prev_avg_wait_sec"))
    )


def zone_cancellation_rates(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank zones from either input by cancellation rate. Zones without requests get a null rank."""
    zoned_requests = deduplicate_requests(
        requests.dropna(subset="zone_id"), "zone_id", "status"
    )
    rates = cancellation_rates(zoned_requests, ["zone_id"]).withColumnRenamed(
        "rides", "requests"
    )
    return zones.join(rates, "zone_id", "full").fillna(
        0, ["requests", "cancelled", "completed"]
    )


def cancellation_hotspots(
    requests: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` zones by cancellation count, with their peak cancellation hour."""
    zoned_requests = requests.filter(F.col("zone_id").isNotNull())
    hourly_counts = (
        deduplicate_requests(zoned_requests, "request_ts", "zone_id", "status")
        .groupBy(
            utc_date("request_ts").alias("request_date"),
            "zone_id",
            utc_hour("request_ts").alias("hour"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(has_status(CANCELLED)).alias("cancelled"),
        )
    )
    peak_hour_score = F.col("cancelled") * (DAY // HOUR) - F.col(
        "hour"
    )  # Earliest hour wins ties.
    daily_counts = (
        hourly_counts.groupBy("request_date", "zone_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("cancelled").alias("cancellations"),
            F.max_by("hour", peak_hour_score).alias("peak_hour"),
        )
        .filter(F.col("cancellations") > 0)
    )
    order = [F.desc("cancellations"), "zone_id"]
    top_zones = top_per_group(
        daily_counts, ["request_date"], order, top_n, position="sort_position"
    )
    return top_zones.join(zones, "zone_id", "left").select(
        "request_date",
        "zone_id",
        "sort_position",
        "city",
        "zone_name",
        "requests",
        "cancellations",
        (F.col("cancellations") / F.col("requests")).alias("cancellation_rate"),
        "peak_hour",
    )


def cancellation_change(requests: DataFrame) -> DataFrame:
    """Break down the latest week-over-week change in cancellations by city, hour and `cancelled_by`."""
    latest_week_start = week_start(get_latest_time(requests, "request_ts"))
    cancelled = (
        requests.filter(
            has_status(CANCELLED) & (F.col("request_ts") >= latest_week_start - 7 * DAY)
        )
        .withColumn("is_recent", F.col("request_ts") >= latest_week_start)
        .withColumn("hour", F.lpad(utc_hour("request_ts").cast("string"), 2, "0"))
    )
    dimensions = ["city", "cancelled_by", "hour"]
    segments = materialize(
        deduplicate_requests(cancelled, "is_recent", *dimensions)
        .unpivot("is_recent", dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count_if("is_recent").alias("this_week"),
            F.count_if(~F.col("is_recent")).alias("last_week"),
        )
        .withColumn("difference", F.col("this_week") - F.col("last_week")),
        "segments",
    )
    total_change = (
        segments.filter(F.col("dimension") == "hour").agg(F.sum("difference")).scalar()
    )
    return segments.withColumn(
        "share_of_change", F.try_divide("difference", total_change)
    )


def surge_pricing_trend(requests: DataFrame) -> DataFrame:
    """Compute hourly surge counts and multipliers per city, with the mean from 24 hours earlier."""
    multiplier = F.col("surge_multiplier")
    priced_requests = requests.filter(multiplier.isNotNull())
    prev_day_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-to_seconds(DAY), -to_seconds(DAY))
    )
    return (
        deduplicate_requests(priced_requests, "request_ts", "city", "surge_multiplier")
        .groupBy(floor_time("request_ts", HOUR).alias("hour_start"), "city")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(multiplier > 1).alias("surged_requests"),
            F.avg(multiplier).alias("avg_multiplier"),
            F.max(multiplier).alias("max_multiplier"),
        )
        .withColumn(
            "day_before_avg_multiplier", F.max("avg_multiplier").over(prev_day_window)
        )
    )

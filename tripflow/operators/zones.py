"""Demand, supply and surge analysis by zone.

`requests` follows `schemas.REQUEST_SCHEMA`, `positions` follows `schemas.POSITION_SCHEMA` and
`borders` follows `schemas.BORDER_SCHEMA`. Borders are treated as undirected edges.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    add_duration,
    time_bucket_index,
    slot_start,
    utc_hour,
)
from tripflow.operators.bookings import deduplicate_requests
from tripflow.operators.graphs import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from tripflow.operators.series import with_run_start
from tripflow.scratch import materialize

SURGE_MULTIPLIER = 1.5
FREE, BUSY = "free", "busy"


def _filter_known_zones(df: DataFrame) -> DataFrame:
    return df.filter(F.col("zone_id").isNotNull())


def _border_edges(borders: DataFrame) -> DataFrame:
    return borders.select("zone_id", "neighbor_id")


def filter_on_duty(positions: DataFrame) -> DataFrame:
    """Filter to position reports from free or busy drivers in a known zone."""
    return _filter_known_zones(positions).filter(F.col("state").isin(FREE, BUSY))


def _count_nearby_drivers(
    driver_locations: DataFrame, borders: DataFrame, time_col: str
) -> DataFrame:
    """Count the distinct drivers in each zone and its adjacent zones, per `time_col`."""
    edges = (
        symmetrize_edges(_border_edges(borders))
        .distinct()
        .toDF("zone_id", "neighbor_id")
    )
    adjacency = edges.groupBy("zone_id").agg(
        F.collect_list("neighbor_id").alias("neighbors")
    )
    served_zones = F.array_append(F.coalesce("neighbors", F.array()), F.col("zone_id"))
    return (
        driver_locations.select(time_col, "zone_id", "driver_id")
        .dropna()
        .distinct()
        .join(adjacency, "zone_id", "left")
        .withColumn("zone_id", F.explode(served_zones))
        .groupBy(time_col, "zone_id")
        .agg(F.count_distinct("driver_id").alias("nearby_drivers"))
    )


def supply_and_demand(
    requests: DataFrame, borders: DataFrame, window: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compare requests per zone and window with the distinct drivers in or adjacent to the zone."""
    keys = ["window_start", "zone_id"]
    zone_requests = _filter_known_zones(requests).withColumn(
        "window_start", floor_time("request_ts", window)
    )
    demand = (
        deduplicate_requests(zone_requests, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("requests"))
    )
    return (
        demand.join(
            _count_nearby_drivers(zone_requests, borders, "window_start"), keys, "left"
        )
        .fillna({"nearby_drivers": 0})
        .withColumn("requests_per_driver", F.try_divide("requests", "nearby_drivers"))
    )


def surge_regions(
    requests: DataFrame,
    borders: DataFrame,
    window: timedelta = 10 * MINUTE,
    surge_threshold: float = SURGE_MULTIPLIER,
) -> DataFrame:
    """Merge surges across adjacent zones and consecutive windows into one row per region.

    Each zone's consecutive surge windows are first collapsed into a single node, so the connected
    components search only traverses zone borders, not time.
    """
    surge_windows = (
        deduplicate_requests(
            _filter_known_zones(requests), "zone_id", "request_ts", "surge_multiplier"
        )
        .groupBy("zone_id", time_bucket_index("request_ts", window).alias("slot"))
        .agg(F.count("*").alias("requests"), F.max("surge_multiplier").alias("peak"))
        .filter(F.col("peak") >= surge_threshold)
    )
    surge_runs = with_run_start(surge_windows, ["zone_id"], "slot", "first_slot")
    run_id = F.min("cell_id").over(Window.partitionBy("zone_id", "first_slot"))
    numbered = surge_runs.withColumn("cell_id", F.monotonically_increasing_id())
    cells = materialize(numbered.withColumn("node", run_id), "cells")

    neighbor_cells = cells.select("zone_id", "slot", "node").toDF(
        "neighbor_id", "slot", "other"
    )
    edges = cells.join(_border_edges(borders), "zone_id").join(
        neighbor_cells, ["neighbor_id", "slot"]
    )
    components = connected_components(edges.select("node", "other"))
    return (
        cells.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("region"))
        .agg(
            slot_start(F.min("slot"), window).alias("region_start"),
            F.min(F.struct("slot", "zone_id"))["zone_id"].alias("first_zone_id"),
            slot_start(F.max("slot") + 1, window).alias("region_end"),
            F.count_distinct("zone_id").alias("zones"),
            F.count("*").alias("cells"),
            F.sum("requests").alias("requests"),
            F.max("peak").alias("peak_multiplier"),
        )
        .drop("region")
    )


def nearest_non_surge_zone(
    requests: DataFrame, borders: DataFrame, surge_threshold: float = SURGE_MULTIPLIER
) -> DataFrame:
    """Find the nearest zone with drivers and no surge for each surging zone and hour."""
    zone_hours = materialize(
        _filter_known_zones(requests)
        .groupBy(
            floor_time("request_ts", HOUR).alias("layer"),
            F.col("zone_id").alias("node"),
        )
        .agg(
            (F.count_if(F.col("surge_multiplier") >= surge_threshold) > 0).alias(
                "surges"
            ),
            (F.count("driver_id") > 0).alias("has_driver"),
        ),
        "zone-hours",
    )
    eligible_zones = zone_hours.filter(F.col("surges") | F.col("has_driver"))
    nodes = eligible_zones.withColumn("is_source", ~F.col("surges"))
    nearest = nearest_sources(nodes, _border_edges(borders))
    return nearest.select(
        F.col("layer").alias("hour_start"),
        F.col("node").alias("zone_id"),
        "hops",
        F.col("source").alias("calm_zone_id"),
    )


def surge_causes(
    requests: DataFrame,
    positions: DataFrame,
    borders: DataFrame,
    baseline_days: int = 7,
    min_change_percent: int = 40,
    surge_threshold: float = SURGE_MULTIPLIER,
) -> DataFrame:
    """Classify the likely `cause` of each surge, per zone and hour.

    The baseline is the same hour over the previous `baseline_days` days. The cause is "demand" if
    requests are above baseline. It is "supply" if on-duty drivers in or adjacent to the zone are
    below baseline and requests per driver are above it. It is "both" if both hold, and "unclear"
    if neither does.

    A change must reach both `min_change_percent` and twice the Poisson noise of the count, so one
    extra request or missing driver is not significant. Days without rows count as zero, so hours
    are only evaluated once `baseline_days` days of request history exist.
    """
    baseline_window = (
        Window.partitionBy("zone_id", utc_hour("hour_start"))
        .orderBy(time_bucket_index("hour_start", DAY))
        .rangeBetween(-baseline_days, -1)
    )
    evaluation_start = requests.agg(
        add_duration(floor_time(F.min("request_ts"), DAY), baseline_days * DAY)
    ).scalar()
    metric_names = ["requests", "nearby_drivers"]
    baseline_totals = {name: F.col(f"earlier_{name}") for name in metric_names}

    def is_significant_change(name: str, direction: int) -> Column:
        deviation = direction * (F.col(name) * baseline_days - baseline_totals[name])
        noise = F.sqrt(baseline_days * (baseline_totals[name] + baseline_days))
        return (deviation >= 2 * noise) & (
            deviation * 100 >= baseline_totals[name] * min_change_percent
        )

    has_higher_load = F.col("requests") * baseline_totals["nearby_drivers"] > (
        baseline_totals["requests"] * F.col("nearby_drivers")
    )
    high_demand = is_significant_change("requests", 1)
    low_supply = is_significant_change("nearby_drivers", -1) & has_higher_load
    cause = (
        F.when(high_demand & low_supply, "both")
        .when(high_demand, "demand")
        .when(low_supply, "supply")
    )
    on_duty = filter_on_duty(positions).withColumn(
        "hour_start", floor_time("report_ts", HOUR)
    )
    return (
        deduplicate_requests(
            _filter_known_zones(requests), "zone_id", "request_ts", "surge_multiplier"
        )
        .groupBy(floor_time("request_ts", HOUR).alias("hour_start"), "zone_id")
        .agg(
            F.max("surge_multiplier").alias("peak_multiplier"),
            F.count("*").alias("requests"),
        )
        .join(
            _count_nearby_drivers(on_duty, borders, "hour_start"),
            ["hour_start", "zone_id"],
            "full",
        )
        .withColumns(
            {
                f"earlier_{name}": F.sum(name).over(baseline_window)
                for name in metric_names
            }
        )
        .fillna(0, [*metric_names, *(f"earlier_{name}" for name in metric_names)])
        .filter(
            (F.col("peak_multiplier") >= surge_threshold)
            & (F.col("hour_start") >= evaluation_start)
        )
        .select(
            "hour_start",
            "zone_id",
            "peak_multiplier",
            *metric_names,
            *(
                (baseline_totals[name] / baseline_days).alias(f"usual_{name}")
                for name in metric_names
            ),
            cause.otherwise("unclear").alias("cause"),
        )
    )

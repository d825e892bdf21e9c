"""Plan driver rebalancing between zones to match forecast demand over the coming hours."""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import DAY, HOUR, time_bucket_index, slot_start, utc_hour
from tripflow.models.forecast import (
    HOURS_PER_DAY,
    Calendar,
    hourly_counts,
    seasonal_forecast,
)
from tripflow.operators.bookings import deduplicate_requests
from tripflow.operators.graphs import symmetrize_edges, connected_components
from tripflow.operators.ranking import top_per_group
from tripflow.scratch import materialize

_MOVE_SCHEMA = (
    "hour long, from_zone_id long, to_zone_id long, hops long, drivers long, "
    "forecast_requests double, drivers_present long, drivers_wanted long"
)


def estimate_driver_supply(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Estimate driver `supply` per zone and hour of day.

    Each driver is assigned to the zone of their latest request and weighted by the fraction of
    recorded days on which they had a ride in that hour.
    """
    day = time_bucket_index("event_time", DAY)
    recorded_days = rides.agg(F.count_distinct(day)).scalar()
    driver_activity = rides.groupBy(
        "driver_id", utc_hour("event_time").alias("hour_of_day")
    ).agg(F.count_distinct(day).alias("days_worked"))
    locations = requests.select("driver_id", "request_ts", "zone_id").dropna()
    latest_locations = top_per_group(
        locations, ["driver_id"], [F.desc("request_ts"), "zone_id"]
    )
    return (
        driver_activity.join(latest_locations, "driver_id")
        .groupBy("zone_id", "hour_of_day")
        .agg(F.sum("days_worked").alias("days_worked"))
        .select(
            "zone_id",
            "hour_of_day",
            (F.col("days_worked") / recorded_days).alias("supply"),
        )
    )


def plan_moves(supply_demand: DataFrame, borders: DataFrame) -> DataFrame:
    """Plan the moves that rebalance each area's drivers for every hour in `supply_demand`.

    `supply_demand` has `forecast` and `supply` per `area`, `hour` and `zone_id`; `borders` has
    `area`, `node` and `neighbor`. Each area's supply is rounded to whole drivers and apportioned by
    forecast. Drivers then move from surplus zones to deficit zones: all one-hop moves first, then
    two-hop moves, and so on. Each group holds one area's zone graph for one hour, so its size is
    independent of the number of rides.
    """

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def apportion(total: int, weights: np.ndarray) -> np.ndarray:
        quotas = total * weights / weights.sum()
        allocated = np.floor(quotas).astype(int)
        allocated[
            np.argsort(allocated - quotas, kind="stable")[: total - allocated.sum()]
        ] += 1
        return allocated

    def match_nearest_zones(
        surplus: dict[int, int], neighbors: dict[int, set[int]]
    ) -> list[tuple]:
        bfs_states = {
            zone: ({zone}, {zone}) for zone, drivers in surplus.items() if drivers > 0
        }
        moves, hops = [], 0
        while bfs_states:
            hops += 1
            for origin, (frontier, visited) in list(bfs_states.items()):
                frontier = (
                    set().union(*(neighbors[zone] for zone in frontier)) - visited
                )
                bfs_states[origin] = frontier, visited | frontier
                for target in sorted(
                    frontier, key=lambda zone: (surplus.get(zone, 0), zone)
                ):
                    num_moved = min(surplus[origin], -surplus.get(target, 0))
                    if num_moved > 0:
                        surplus[origin] -= num_moved
                        surplus[target] += num_moved
                        moves.append((origin, target, hops, num_moved))
                if not frontier or not surplus[origin]:
                    del bfs_states[origin]
        return moves

    def plan_hour(key: tuple, zones: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        zones, fleet_size = zones.set_index("zone_id").sort_index(), round(
            zones["supply"].sum()
        )
        if not fleet_size or not zones["forecast"].any():
            return pd.DataFrame()
        neighbors, moves = defaultdict(set), []
        for zone, neighbor in zip(edges["node"], edges["neighbor"], strict=True):
            neighbors[zone].add(neighbor)
        zones["present"] = apportion(fleet_size, zones["supply"].to_numpy())
        zones["wanted"] = apportion(fleet_size, zones["forecast"].to_numpy())
        surplus = (zones["present"] - zones["wanted"]).to_dict()
        for origin, target, hops, num_moved in match_nearest_zones(surplus, neighbors):
            target_stats = (
                zones.at[target, name] for name in ("forecast", "present", "wanted")
            )
            moves.append((key[1], origin, target, hops, num_moved, *target_stats))
        return pd.DataFrame(moves)

    supply_demand = materialize(supply_demand, "outlook")
    group_keys = ["area", "hour"]
    edges = materialize(
        borders.join(supply_demand.select(group_keys).distinct(), "area"),
        "hourly-borders",
    )
    return (
        supply_demand.groupBy(group_keys)
        .cogroup(edges.groupBy(group_keys))
        .applyInPandas(plan_hour, _MOVE_SCHEMA)
    )


def allocation_plan(
    requests: DataFrame, borders: DataFrame, rides: DataFrame, hours: int = 6
) -> DataFrame:
    """Plan how many drivers to move between zones in each of the `hours` after the latest request.

    Each hour is planned from the drivers' last known locations, separately for each area (connected
    component of bordering zones). The last three columns describe the destination zone.
    """
    unique_requests = deduplicate_requests(
        requests.dropna(subset="zone_id"), "zone_id", "request_ts"
    )
    counts = hourly_counts(unique_requests, "request_ts", "zone_id")
    calendar = Calendar.of(counts)
    horizon = range(calendar.next_hour, calendar.next_hour + hours)
    demand = seasonal_forecast(counts, "zone_id", calendar.finished_days, horizon)

    edges = borders.select("zone_id", "neighbor_id")
    areas = connected_components(edges).withColumnRenamed("component", "area")
    matching_hours = F.filter(
        F.lit(list(horizon)), lambda h: h % HOURS_PER_DAY == F.col("hour_of_day")
    )
    supply = estimate_driver_supply(requests, rides).withColumn(
        "hour", F.explode(matching_hours)
    )
    supply_demand = (
        demand.join(supply, ["zone_id", "hour"], "full")
        .fillna(0.0, ["forecast", "supply"])
        .join(areas.toDF("zone_id", "area"), "zone_id")
    )
    moves = plan_moves(supply_demand, symmetrize_edges(edges).join(areas, "node"))
    return moves.select(
        slot_start(F.col("hour"), HOUR).alias("hour_start"), *moves.columns[1:]
    )

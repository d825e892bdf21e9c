"""Match available drivers to as many pending requests as possible, with minimum total travel time.

Drivers within a zone are interchangeable, as are requests. Each round is therefore a small
transportation problem between zones, whose size depends on the zone graph rather than the number of
rides. It is solved exactly, and joins then expand the zone-level flows into driver-request pairs.
"""

from collections import defaultdict, deque
from collections.abc import Sequence
from datetime import timedelta
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import MINUTE, floor_time
from tripflow.operators.bookings import deduplicate_requests
from tripflow.operators.graphs import connected_components
from tripflow.operators.zones import FREE
from tripflow.scratch import materialize
from tripflow.shipping import ship_library

_ROUTE_KEY = ["from_zone_id", "to_zone_id"]

# (origin zone, target zone, travel seconds, drivers at the origin, requests at the target)
Route = tuple[int, int, int, int, int]


def shortest_routes(travel_times: DataFrame, limit_sec: int) -> DataFrame:
    """Return the shortest `travel_sec` for each pair of distinct zones reachable in `limit_sec`."""

    def prune_routes(routes: DataFrame) -> DataFrame:
        reachable = routes.where(F.col("travel_sec").between(0, limit_sec))
        shortest = reachable.groupBy(_ROUTE_KEY).agg(
            F.min("travel_sec").alias("travel_sec")
        )
        return materialize(
            shortest.where(F.col("from_zone_id") != F.col("to_zone_id")), "routes"
        )

    routes, previous_totals = prune_routes(travel_times), None
    while (
        totals := routes.agg(F.count("*"), F.sum("travel_sec")).first()
    ) != previous_totals:
        next_legs = routes.toDF("via", "to_zone_id", "onward_sec")
        joined = routes.withColumnRenamed("to_zone_id", "via").join(next_legs, "via")
        extended = joined.select(*_ROUTE_KEY, F.col("travel_sec") + F.col("onward_sec"))
        routes, previous_totals = prune_routes(routes.union(extended)), totals
    return routes


def min_cost_max_flow(routes: Sequence[Route]) -> list[int]:
    """Return the number of drivers to send on each route, using successive shortest paths."""
    supply = {origin: drivers for origin, _, _, drivers, _ in routes}
    demand = {target: requests for _, target, _, _, requests in routes}
    out_edges = defaultdict(list)
    in_edges = defaultdict(list)
    flows = [0] * len(routes)
    for edge, (origin, target, seconds, _, _) in enumerate(routes):
        out_edges[origin].append((edge, target, seconds))
        in_edges[target].append((edge, origin, seconds))

    def augment(path: list[int]) -> None:
        """Push flow along a path of alternating forward and reverse edges, listed target first."""
        target = routes[path[0]][1]
        origin = routes[path[-1]][0]
        bottleneck = min(
            demand[target], supply[origin], *(flows[edge] for edge in path[1::2])
        )
        demand[target] -= bottleneck
        supply[origin] -= bottleneck
        for index, edge in enumerate(path):
            flows[edge] += -bottleneck if index % 2 else bottleneck

    def find_augmenting_path() -> list[int] | None:
        origins = {origin: (0, []) for origin, drivers in supply.items() if drivers}
        targets, queue = {}, deque(origins)
        while queue:
            origin = queue.popleft()
            cost, path = origins[origin]
            for edge, target, seconds in out_edges[origin]:
                if cost + seconds < targets.get(target, (inf,))[0]:
                    targets[target] = (cost + seconds, [edge, *path])
                    for reverse_edge, next_origin, saved_sec in in_edges[target]:
                        if (
                            flows[reverse_edge]
                            and cost + seconds - saved_sec
                            < origins.get(next_origin, (inf,))[0]
                        ):
                            origins[next_origin] = (
                                cost + seconds - saved_sec,
                                [reverse_edge, edge, *path],
                            )
                            queue.append(next_origin)
        return min(
            (targets[zone] for zone in targets if demand[zone]), default=(inf, None)
        )[1]

    for edge, (_, _, seconds, _, _) in enumerate(routes):
        if not seconds:
            augment([edge])
    while path := find_augmenting_path():
        augment(path)
    return flows


def dispatch(
    requests: DataFrame,
    positions: DataFrame,
    travel_times: DataFrame,
    round_duration: timedelta = 5 * MINUTE,
    limit_sec: int = 600,
) -> DataFrame:
    """Return each request with its round and, if matched, the `driver_id` and `travel_sec`.

    Rounds last `round_duration` and are solved independently. A driver is available if their latest
    report in the round marks them as free, and may travel up to `limit_sec` from the reported zone.
    """
    bucketed_requests = requests.withColumn(
        "round_start", floor_time("request_ts", round_duration)
    )
    riders = deduplicate_requests(bucketed_requests, "round_start", "zone_id")
    latest_report = F.max_by(F.struct("zone_id", "state"), "report_ts")
    drivers = (
        positions.groupBy(
            "driver_id", floor_time("report_ts", round_duration).alias("round_start")
        )
        .agg(
            F.when(latest_report["state"] == FREE, latest_report["zone_id"]).alias(
                "zone_id"
            )
        )
        .dropna()
    )
    riders = _with_queue_position(riders, "request_id", "to_zone_id", "rider_place")
    drivers = _with_queue_position(drivers, "driver_id", "from_zone_id", "driver_place")

    def get_queue_offset(zone_col: str) -> Column:
        window = Window.partitionBy("round_start", zone_col).orderBy(_ROUTE_KEY)
        return F.sum("flow").over(window) - F.col("flow")

    offsets = {
        "driver_place": get_queue_offset("from_zone_id"),
        "rider_place": get_queue_offset("to_zone_id"),
    }
    assignments = (
        _solve_flows(riders, drivers, shortest_routes(travel_times, limit_sec))
        .withColumns(offsets)
        .withColumn("step", F.explode(F.sequence(F.lit(1), "flow")))
        .withColumns({name: F.col(name) + F.col("step") for name in offsets})
        .join(drivers, ["round_start", "from_zone_id", "driver_place"])
    )
    result = riders.join(
        assignments, ["round_start", "to_zone_id", "rider_place"], "left"
    )
    return result.select("request_id", "round_start", "driver_id", "travel_sec")


def _with_queue_position(
    df: DataFrame, id_col: str, zone_col: str, position_col: str
) -> DataFrame:
    """Add a 1-based row number within each round and zone, and materialize the result."""
    window = Window.partitionBy("round_start", "zone_id").orderBy(id_col)
    numbered = df.withColumn(position_col, F.row_number().over(window).cast("long"))
    return materialize(numbered.withColumnRenamed("zone_id", zone_col), "queue")


def _solve_flows(riders: DataFrame, drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the positive `flow` per round and route, solving each connected component separately."""
    ship_library(routes.sparkSession)

    @F.pandas_udf("array<long>")
    def solve(problems: pd.Series) -> pd.Series:
        return problems.map(
            lambda problem: min_cost_max_flow([route.tolist() for route in problem])
        )

    supply = drivers.groupBy("round_start", "from_zone_id").agg(
        F.count("*").alias("drivers")
    )
    demand = riders.groupBy("round_start", "to_zone_id").agg(
        F.count("*").alias("requests")
    )
    same_zone_routes = supply.withColumns(
        {"to_zone_id": F.col("from_zone_id"), "travel_sec": F.lit(0)}
    )
    areas = connected_components(routes.select(_ROUTE_KEY)).toDF("from_zone_id", "area")
    fields = [*_ROUTE_KEY, "travel_sec", "drivers", "requests"]
    return (
        same_zone_routes.unionByName(supply.join(routes, "from_zone_id"))
        .join(demand, ["round_start", "to_zone_id"])
        .join(areas, "from_zone_id", "left")
        .groupBy("round_start", F.coalesce("area", "from_zone_id"))
        .agg(F.sort_array(F.collect_list(F.array(*fields))).alias("route"))
        .withColumn("flow", solve("route"))
        .select("round_start", F.inline_outer(F.arrays_zip("route", "flow")))
        .where(F.col("flow") > 0)
        .select(
            "round_start",
            "flow",
            *(F.col("route")[i].alias(fields[i]) for i in range(3)),
        )
    )

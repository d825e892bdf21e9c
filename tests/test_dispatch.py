"""Tests for driver dispatch against an exhaustive search of assignments."""

from collections import defaultdict
from functools import cache
from itertools import product
from math import inf

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_dataset import generate_edge_case_tables, write_dataset
from tests.builders import (
    make_df,
    make_position,
    make_positions_df,
    make_request,
    make_requests_df,
    collect_sorted_rows,
)
from tripflow import schemas
from tripflow.models.dispatch import min_cost_max_flow, dispatch
from tripflow.plans.predictions import driver_dispatch
from tripflow.sources import dataset


def compute_optimal_assignment_cost(driver_zones, rider_zones, travel_times):
    """Return (-riders served, total travel time) for the minimum-cost maximum matching."""

    @cache
    def solve(rider_index, available):
        if rider_index == len(rider_zones):
            return 0, 0
        options = [solve(rider_index + 1, available)]
        for i, zone in enumerate(available):
            if (zone, rider_zones[rider_index]) in travel_times:
                neg_served, cost = solve(
                    rider_index + 1, available[:i] + available[i + 1 :]
                )
                options.append(
                    (
                        neg_served - 1,
                        cost + travel_times[zone, rider_zones[rider_index]],
                    )
                )
        return min(options)

    return solve(0, tuple(driver_zones))


ZONES = st.integers(0, 4)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(ZONES, max_size=7),
    st.lists(ZONES, max_size=7),
    st.dictionaries(st.tuples(ZONES, ZONES), st.integers(0, 9), min_size=8),
)
def test_min_cost_max_flow_matches_exhaustive_search(
    driver_zones, rider_zones, travel_times
):
    routes = [
        (a, b, time, driver_zones.count(a), rider_zones.count(b))
        for (a, b), time in travel_times.items()
    ]
    flows = min_cost_max_flow(routes)
    total_time = sum(flow * time for flow, time in zip(flows, travel_times.values()))
    assert min(flows) >= 0 and (
        -sum(flows),
        total_time,
    ) == compute_optimal_assignment_cost(driver_zones, rider_zones, travel_times)


def test_dispatch_prioritizes_riders_served_over_travel_time(spark):
    travel_time_rows = [
        dict(zip(schemas.TRAVEL_TIME_SCHEMA.names, row))
        for row in [(1, 2, 600), (2, 3, 1)]
    ]
    positions = [make_position(zone=1, driver=10), make_position(zone=2, driver=20)]
    positions += [
        make_position("00:01", 3, 30),
        make_position("00:04:59", 3, 30, "busy"),
    ]
    requests = [
        make_request(zone=2),
        make_request(zone=3),
        make_request("00:05", zone=2),
    ]
    result = dispatch(
        make_requests_df(spark, *requests),
        make_positions_df(spark, *positions),
        make_df(spark, schemas.TRAVEL_TIME_SCHEMA, travel_time_rows),
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        (10, 600),
        (20, 1),
        (None, None),
    ]


def test_every_dispatch_round_is_optimal_on_edge_case_tables(spark, tmp_path):
    tables, travel_times = generate_edge_case_tables(), {
        (zone, zone): 0 for zone in range(100)
    }
    for src, dst, time in (row.values() for row in tables[dataset.TRAVEL_TIMES_TABLE]):
        if time is not None and time >= 0:
            travel_times[src, dst] = min(time, travel_times.get((src, dst), inf))
    for via, src, dst in product(range(13), repeat=3):
        time_via = travel_times.get((src, via), inf) + travel_times.get((via, dst), inf)
        travel_times[src, dst] = min(time_via, travel_times.get((src, dst), inf))
    travel_times = {route: time for route, time in travel_times.items() if time <= 600}
    zones_by_round = defaultdict(dict)
    rounds = defaultdict(list)
    for report in sorted(
        tables[dataset.POSITIONS_TABLE], key=lambda report: report["report_ts"]
    ):
        zone = report["zone_id"] if report["state"] == "free" else None
        zones_by_round[report["report_ts"].timestamp() // 300][
            report["driver_id"]
        ] = zone
    requests = {row["request_id"]: row for row in tables[dataset.REQUESTS_TABLE]}

    result = collect_sorted_rows(
        driver_dispatch(spark, write_dataset(tmp_path, tables))
    )
    assert [row[0] for row in result] == sorted(requests)
    for request_id, start, driver, time in result:
        assert (
            start.timestamp() / 300
            == requests[request_id]["request_ts"].timestamp() // 300
        )
        rounds[start.timestamp() / 300].append(
            (requests[request_id]["zone_id"], driver, time)
        )
    for round_id, rows in rounds.items():
        matches, driver_zones = [
            row for row in rows if row[1] is not None
        ], zones_by_round[round_id]
        assert len({driver for _, driver, _ in matches}) == len(matches)
        assert all(
            travel_times[driver_zones[driver], zone] == time
            for zone, driver, time in matches
        )
        optimal_cost = compute_optimal_assignment_cost(
            driver_zones.values(), [row[0] for row in rows], travel_times
        )
        assert (-len(matches), sum(row[2] for row in matches)) == optimal_cost

"""A synthetic dataset that exercises edge cases in the queries.

Timestamps are coarse-grained, so ties and exact boundary values are common. City, driver, zone and
ride id are each skewed toward one hot key, every nullable column contains nulls, and each table is
a directory of several files. The malformed payloads are intentional.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    message,
    make_metric,
    make_position,
    make_quote,
    make_request,
    ride,
)
from tripflow import schemas
from tripflow.sources import dataset

CITY_VALUES = ["Aster"] * 5 + [
    "Aster ",
    "ASTER",
    "",
    "Tarnwick",
    "Drävmark",
    "Drävmark",
    "𝒵",
    "ｚ",
]
STATUS_VALUES = (
    ["completed"] * 5 + ["cancelled"] * 3 + ["active", "Completed", "", None]
)
DRIVER_IDS = [1] * 5 + [2, 3, 4, 5, 2**40, -6, None]
ZONE_IDS = [1] * 5 + [*range(2, 13), 99, None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{}",
    "[]",
    "{}",
    "ping",
    '{"city": "Aster", "fare": 1',
]


def _generate_ride(rng: Random, start: str, step: timedelta, num_steps: int) -> dict:
    event_time = at(start) + step * rng.randrange(num_steps)
    minutes = rng.choice([None, -5, 0, 0.005, 10, 10, 20, 30, 60, 120, 121, 3000])
    fare = round(3 + (minutes or 0) * 0.4 + rng.randrange(-300, 300) / 100, 2)
    return ride(
        event_time,
        pickup=rng.choice([event_time] * 9 + [None]),
        dropoff=None if minutes is None else event_time + timedelta(minutes=minutes),
        ride_id=rng.choice([5, None, rng.randrange(300)]),
        driver_id=rng.choice(DRIVER_IDS),
        city=rng.choice(CITY_VALUES),
        fare=rng.choice([fare] * 60 + [0.0, -fare, 900.0]),
        status=rng.choice(STATUS_VALUES),
        duration_sec=None if minutes is None else float(int(minutes * 60)),
    )


def _generate_archive(rng: Random) -> list[dict]:
    sparse_rides = [
        _generate_ride(rng, "2024-02-27T22:00", timedelta(minutes=30), 900)
        for _ in range(900)
    ]
    dense_rides = [
        _generate_ride(rng, "2024-03-09T23:00", timedelta(minutes=5), 24)
        for _ in range(500)
    ]
    return sparse_rides + dense_rides + sparse_rides[:30] + dense_rides[:1] * 400


def _messages(rng: Random) -> list[dict]:
    records, offsets = [], {0: 2**20 - 300, 1: 0}
    for tick in sorted(
        rng.choice([0, 540, 720]) + rng.randrange(150) for _ in range(1500)
    ):
        arrival_time = at("2024-03-17T23:00") + timedelta(seconds=5 * tick)
        lag = timedelta(
            seconds=rng.choice([0] * 9 + [0.1, -10, 30, 90, 900, 4000, 90000])
        )
        event = _generate_ride(rng, (arrival_time - lag).isoformat(), timedelta(0), 1)
        if rng.random() < 0.15:
            event[rng.choice(list(event))] = rng.choice([None, "12", True])
        partition = rng.choice([0, 0, 1])
        offsets[partition] += rng.choice([1] * 30 + [2, 2**21])
        payload = rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.1 else event
        metadata = {"topic_partition": partition, "msg_offset": offsets[partition]}
        records.append(message(payload, arrival_time, **metadata))
    return records + [{**record, "topic_partition": 2} for record in records[:400:7]]


def _generate_metric(rng: Random, start: str, span_minutes: int) -> dict:
    offset_seconds = 60 * rng.randrange(span_minutes) + rng.choice([0] * 9 + [30])
    measures = (rng.choice([None, -1.25, 0.1, 0.2, 0.3, 600.05]) for _ in range(3))
    return make_metric(
        at(start) + timedelta(seconds=offset_seconds),
        rng.choice(CITY_VALUES),
        rng.choice([None, 0, 1, 2, 10, 14, 20, 50]),
        *measures,
        minutes=rng.choice([1] * 6 + [5]),
        batch_id=rng.randrange(6),
    )


def _deduplicate(records: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {
            tuple(record[name] for name in key_columns): record for record in records
        }.values()
    )


def _generate_booking_time(rng: Random) -> datetime:
    day_offset = timedelta(days=rng.choice([0, 6, 7, 13, 14]))
    return (
        at("2024-03-03T22:00") + day_offset + timedelta(minutes=5 * rng.randrange(48))
    )


def _generate_positions(rng: Random) -> list[dict]:
    records = [
        make_position(
            _generate_booking_time(rng)
            + timedelta(seconds=rng.choice([0, 0, 299.999999])),
            rng.choice(ZONE_IDS),
            rng.choice(DRIVER_IDS[:-1]),
            rng.choice(["free"] * 5 + ["busy", "off", "Free", "", None]),
        )
        for _ in range(2500)
    ]
    unique_records = _deduplicate(records, "driver_id", "report_ts")
    return unique_records + unique_records[:60]


def _generate_quotes(rng: Random) -> list[dict]:
    multipliers = [None, 1.0, 1.3, 2.3]
    outcomes = [*STATUS_VALUES, "not_booked"]
    records = [
        make_quote(
            _generate_booking_time(rng),
            *map(rng.choice, (ZONE_IDS, multipliers, outcomes)),
        )
        for _ in range(900)
    ]
    return records + records[:40]


def _generate_requests(rng: Random) -> list[dict]:
    records = []
    for _ in range(1500):
        request_time = _generate_booking_time(rng)
        wait_seconds = rng.choice([None, -60, -0.5, 0, 59.999999, 60, 300, 4000])
        records.append(
            make_request(
                request_time,
                rng.choice(ZONE_IDS),
                rng.choice([None, 1.0, 1.0, 1.1, 1.4, 1.5, 2.5]),
                city=rng.choice(CITY_VALUES),
                driver_id=rng.choice(DRIVER_IDS),
                pickup_ts=(
                    None
                    if wait_seconds is None
                    else request_time + timedelta(seconds=wait_seconds)
                ),
                fare=rng.choice([None, 7.5, 20.01]),
                status=rng.choice(STATUS_VALUES),
                cancelled_by=rng.choice([None, "rider", "system", ""]),
            )
        )
    return records + records[:50] + records[:1] * 300


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    key_columns = ("window_start", "window_end", "city")
    metric_ranges = [
        ("2024-03-14T00:00", 4000, 40),
        ("2024-03-17T19:40", 50, 300),
        ("2024-03-17T23:20", 44, 500),
    ]
    stored_metrics = [
        _generate_metric(rng, start, span)
        for start, span, num_rows in metric_ranges
        for _ in range(num_rows)
    ]
    raw_updates = [_generate_metric(rng, "2024-03-17T23:55", 15) for _ in range(400)]
    updates = _deduplicate(raw_updates, *key_columns, "batch_id")
    adjacent_zones = [(zone, zone + 1) for zone in range(1, 8)]
    travel_times = [
        (origin, destination, 200) for origin, destination in adjacent_zones
    ]
    travel_times += [
        (1, 2, 900),
        (1, 3, 500),
        (2, 1, 0),
        (3, 3, 50),
        (5, 1, None),
        (6, 1, -5),
    ]
    questions = [
        None,
        "",
        "  ",
        "When were fares highest in aster?",
        *["the quietest minutes"] * 2,
    ]
    return {
        dataset.MESSAGES_TABLE: _deduplicate(
            _messages(rng), "topic_partition", "msg_offset"
        ),
        dataset.ARCHIVE_TABLE: _generate_archive(rng),
        dataset.MINUTE_METRICS_TABLE: _deduplicate(stored_metrics, *key_columns),
        dataset.METRIC_UPDATES_TABLE: updates + updates[:40],
        dataset.REQUESTS_TABLE: _generate_requests(rng),
        dataset.ZONES_TABLE: [
            {"zone_id": zone, "city": "Aster", "zone_name": rng.choice(["Dock", None])}
            for zone in range(1, 13)
        ],
        dataset.BORDERS_TABLE: [
            {"zone_id": zone, "neighbor_id": neighbor}
            for zone, neighbor in [
                *adjacent_zones,
                (2, 1),
                (1, 2),
                (3, 3),
                (9, 50),
                (10, 50),
            ]
        ],
        dataset.TRAVEL_TIMES_TABLE: [
            dict(zip(schemas.TRAVEL_TIME_SCHEMA.names, row)) for row in travel_times
        ],
        dataset.POSITIONS_TABLE: _generate_positions(rng),
        dataset.QUOTES_TABLE: _generate_quotes(rng),
        dataset.QUESTIONS_TABLE: [
            {"question_id": n, "question": q} for n, q in enumerate(questions)
        ],
    }


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as three Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in dataset.TABLE_SCHEMAS.items():
        path = Path(dataset.table_path(output_dir, name))
        path.mkdir(parents=True)
        for part in range(3):
            table = make_arrow_table(schema, tables.get(name, [])[part::3])
            tz_naive_fields = [
                (
                    field.name,
                    (
                        pa.timestamp("us")
                        if field.name.startswith("window_")
                        else field.type
                    ),
                )
                for field in table.schema
            ]
            pq.write_table(
                table.cast(pa.schema(tz_naive_fields)), path / f"part-{part}.parquet"
            )
    return str(output_dir)

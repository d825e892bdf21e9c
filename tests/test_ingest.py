"""Tests for parsing, validation and encoding. The corrupted payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    at,
    message,
    make_messages_df,
    ride,
    rides,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tripflow import schemas
from tripflow.jobs.quarantine import route_messages
from tripflow.operators import ingest, topic_audit
from tripflow.plans import storage
from tripflow.session import session_settings
from tripflow.sources.topic import JsonLinesTopic, KafkaTopic, normalize_kafka_records

NOON = at("12:00")

# Each case is (JSON key-value pair as text, target field, expected value).
JSON_FIELD_CASES = [
    ('"event_time": "2024-01-01T12:00:00+00:00"', "event_time", NOON),
    ('"event_time": "2024-01-01T12:00:00"', "event_time", NOON),
    ('"event_time": "2024-01-01T12:00+00:00"', "event_time", NOON),
    ('"event_time": "2024-01-01T12:00"', "event_time", NOON),
    ('"event_time": "2024-01-01T06:30:00-05:30"', "event_time", NOON),
    ('"event_time": "2024-01-01T14:00:00+0200"', "event_time", NOON),
    ('"event_time": "2024-01-01T12:00:00.250Z"', "event_time", at("12:00:00.25")),
    (
        '"event_time": "2024-03-10T02:30:00.000001"',
        "event_time",
        at("2024-03-10T02:30:00.000001"),
    ),
    ('"event_time": "20240101T120000Z"', "event_time", NOON),
    ('"event_time": "20240101T1400+0200"', "event_time", NOON),
    ('"event_time": "2024-01-01 12:00:00+00:00"', "event_time", NOON),
    ('"event_time": "2024-01-01T12:00:00,5Z"', "event_time", at("12:00:00.5")),
    ('"event_time": "2024-01-01T12:00:00,5+00:00"', "event_time", at("12:00:00.5")),
    ('"event_time": "2024-01+00:00 not a time +00:00"', "event_time", None),
    ('"event_time": "2024-01-01T12:00:00+02:00+00:00"', "event_time", None),
    ('"event_time": "2024-01-01T12:00:00.5Z+00:00"', "event_time", None),
    ('"event_time": "2024-02-30T12:00:00+00:00"', "event_time", None),
    ('"event_time": "12:00:00+00:00"', "event_time", None),
    ('"event_time": "12:00:00.0000+00:00"', "event_time", None),
    ('"event_time": "294247-01-10T04:00:54+00:00"', "event_time", None),
    ('"event_time": "2024"', "event_time", None),
    ('"event_time": "now"', "event_time", None),
    ('"event_time": 1704110400', "event_time", None),
    ('"pickup_ts": ""', "pickup_ts", None),
    ('"ride_id": -9223372036854775808', "ride_id", -(2**63)),
    ('"ride_id": 9223372036854775808', "ride_id", None),
    ('"ride_id": 41.0', "ride_id", None),
    ('"ride_id": 1e3', "ride_id", None),
    ('"ride_id": "41"', "ride_id", None),
    ('"ride_id": "x", "driver_id": 9007199254740993', "driver_id", 2**53 + 1),
    ('"ride_id": [1, {"fare": 2}], "fare": 0.1', "fare", 0.1),
    ('"fare": 15', "fare", 15.0),
    ('"fare": -1.5e1', "fare", -15.0),
    ('"fare": "10.0"', "fare", None),
    ('"fare": "NaN"', "fare", None),
    ('"fare": NaN', "fare", None),
    ('"fare": 1e999', "fare", None),
    ('"fare": true', "fare", None),
    ('"Fare": 9', "fare", None),
    ('"car": {"fare": 9}', "fare", None),
    ('"f\\u0061re": 9, "ride_id": "x"', "fare", 9.0),
    ('"fare": 1, "fare": 2', "fare", 2.0),
    ('"fare": "x", "fare": 2', "fare", 2.0),
    ('"fare": 1, "fare": "x"', "fare", None),
    ('"fare": 1, "fare": null', "fare", None),
    ('"city": ""', "city", ""),
    ('"city": " S\\u00e3o \\"V\\" \\\\", "fare": "x"', "city", ' São "V" \\'),
    ('"city": 12', "city", "12"),
    ('"city": {"a":[true]}', "city", '{"a":[true]}'),
]

NON_OBJECT_PAYLOADS = [
    " ",
    "null",
    "12",
    '"text"',
    "ping",
    '[{"status": "ok"}]',
    '{"status": "ok", "fare": 1',
    '{"status": "ok", "city": "A',
    '{"status": "ok", "city": "A\\x}',
    b'{"status": "ok", "city": "\xff"}',
]


def parse_payloads(spark, payloads):
    parsed_df = ingest.parse_events(make_messages_df(spark, *map(message, payloads)))
    return parsed_df.orderBy("msg_offset").toArrow().to_pylist()


@pytest.mark.parametrize("session_zone", ["UTC", "America/St_Johns"])
def test_unparseable_value_nulls_only_its_own_field(spark, session_zone):
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        events = parse_payloads(
            spark,
            [
                "{" + fragment + ', "status": "ok"}'
                for fragment, _, _ in JSON_FIELD_CASES
            ],
        )
    for event, (fragment, field, expected) in zip(
        events, JSON_FIELD_CASES, strict=True
    ):
        assert (event[field], event["status"]) == (expected, "ok"), fragment


def test_malformed_or_non_object_payload_nulls_all_fields(spark):
    for event in parse_payloads(spark, [None, b"", *NON_OBJECT_PAYLOADS]):
        assert not event["is_object"], event["payload"]
        assert {event[name] for name in schemas.EVENT_SCHEMA.names} == {None}, event[
            "payload"
        ]


def test_validation_checks_required_fields_but_not_ranges(spark):
    valid_rides = [
        ride(ride_id=1, city=""),
        ride(ride_id=2, fare=-5),
        ride(ride_id=2, fare=-5),
    ]
    invalid_rides = [ride(None), ride(city=None), ride(fare=None)]
    result_df = ingest.parse_valid_rides(
        make_messages_df(spark, *map(message, valid_rides + invalid_rides))
    )
    assert collect_sorted_rows(result_df, "ride_id") == [(1,), (2,), (2,)]


def test_duration_truncates_both_timestamps_to_seconds(spark):
    trips = [("00:00:00.9", "00:10:00.1"), ("00:01", "00:00"), ("00:01", None)]
    messages = [
        message(ride(pickup=pickup, dropoff=dropoff)) for pickup, dropoff in trips
    ]
    result_df = ingest.parse_valid_rides(make_messages_df(spark, *messages))
    assert collect_sorted_rows(result_df, "duration_sec") == [
        (None,),
        (-60.0,),
        (600.0,),
    ]


def test_every_message_is_accepted_or_quarantined_with_raw_payload(spark, tmp_path):
    payloads_by_reason = {
        "empty": [None, b""],
        "malformed": NON_OBJECT_PAYLOADS,
        "bad_event_time": ["{}", ride(None, city=None)],
        "no_city": [ride(city=None, fare="1")],
        "bad_fare": [ride(fare="1")],
    }
    rejects = [
        (message(payload), reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    valid_message = message(ride(ride_id="unreadable"))
    messages_df = make_messages_df(
        spark, valid_message, *(record for record, _ in rejects)
    )
    accepted_df, quarantined_df = route_messages(messages_df, str(tmp_path / "sorted"))
    assert collect_sorted_rows(accepted_df, "msg_offset", "ride_id") == [
        (valid_message["msg_offset"], None)
    ]
    assert collect_sorted_rows(quarantined_df, "msg_offset", "payload", "reason") == [
        (record["msg_offset"], record["payload"], reason) for record, reason in rejects
    ]


def test_field_drift_counts_last_value_of_duplicate_json_keys(spark):
    payloads = [
        '{"a": 1, "": null, "a": "1"}',
        '{"a": {"b": 1, "b": 2}, "A": false}',
        *NON_OBJECT_PAYLOADS,
    ]
    drift_df = topic_audit.field_drift(make_messages_df(spark, *map(message, payloads)))
    assert collect_sorted_rows(drift_df, "field_name", "json_type", "messages") == [
        ("", "null", 1),
        ("A", "boolean", 1),
        ("a", "object", 1),
        ("a", "string", 1),
    ]


_TIMES = st.datetimes(
    datetime(1700, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)
_IDS = st.none() | st.integers(-(2**63), 2**63 - 1)
_RIDES = st.builds(
    ride,
    _TIMES,
    st.none() | _TIMES,
    st.none() | _TIMES,
    ride_id=_IDS,
    driver_id=_IDS,
    city=st.text(),
    fare=st.floats(allow_nan=False, allow_infinity=False),
    status=st.none() | st.text(),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_RIDES, min_size=1, max_size=30))
def test_encode_parse_round_trip_preserves_events(spark, records):
    original_df = rides(spark, *records)
    parsed_df = ingest.parse_events(ingest.encode_events(original_df))
    assert collect_sorted_rows(
        parsed_df, *schemas.EVENT_SCHEMA.names
    ) == collect_sorted_rows(original_df, *schemas.EVENT_SCHEMA.names)


def test_republished_archive_uses_wire_format(spark, data_dir):
    result = storage.encode_events(spark, data_dir).toArrow()
    archive = run_sql("SELECT * EXCLUDE (duration_sec) FROM ride_archive", data_dir)
    assert_same_rows(result.drop_columns("payload"), archive)
    for row in result.to_pylist():
        payload_fields = json.loads(row.pop("payload"))
        assert list(payload_fields) == schemas.EVENT_SCHEMA.names
        assert payload_fields == {
            name: (
                value.isoformat("T", "microseconds")
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }


def test_json_lines_preserves_embedded_line_breaks(spark, tmp_path):
    topic = JsonLinesTopic(str(tmp_path / "lines"))
    city = "a\nb\r c"
    topic.publish(ingest.encode_events(rides(spark, ride(city=city))))
    assert collect_sorted_rows(ingest.parse_valid_rides(topic.read(spark)), "city") == [
        (city,)
    ]


@pytest.mark.parametrize(
    "limit, extra", [(None, {}), (500, {"maxOffsetsPerTrigger": "500"})]
)
def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(limit, extra):
    assert KafkaTopic(
        "broker:9092", "rides", limit, {"minPartitions": "64"}
    ).read_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "rides",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        **extra,
    }


def test_kafka_records_are_normalized_to_message_schema(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "rides", 3, 17, NOON)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert normalize_kafka_records(kafka_df).schema == schemas.MESSAGE_SCHEMA
    assert collect_sorted_rows(normalize_kafka_records(kafka_df)) == [
        (3, 17, NOON, b"{}")
    ]

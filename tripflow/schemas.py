"""Schema definitions for the topic, the archive, the serving table and the booking tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TIME = TimestampType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()


def build_schema(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parents`, followed by `columns` as nullable fields."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_ID_SCHEMA = build_schema(topic_partition=_INTEGER, msg_offset=_INTEGER)
MESSAGE_SCHEMA = build_schema(MESSAGE_ID_SCHEMA, broker_ts=_TIME, payload=BinaryType())

# Ride message fields, in the order producers write them.
EVENT_SCHEMA = build_schema(
    event_time=_TIME,
    ride_id=_INTEGER,
    driver_id=_INTEGER,
    city=_TEXT,
    pickup_ts=_TIME,
    dropoff_ts=_TIME,
    fare=_NUMBER,
    status=_TEXT,
)
RIDE_SCHEMA = build_schema(EVENT_SCHEMA, duration_sec=_NUMBER)
DATED_RIDE_SCHEMA = build_schema(RIDE_SCHEMA, event_date=DateType())

# Archived rides keep their source message ID so that no message is loaded twice.
ARCHIVED_RIDE_SCHEMA = build_schema(
    RIDE_SCHEMA, MESSAGE_ID_SCHEMA, event_date=DateType()
)

METRICS_KEY_COLUMNS = ("window_start", "window_end", "city")
METRICS_SCHEMA = build_schema(
    window_start=_TIME,
    window_end=_TIME,
    city=_TEXT,
    events=_INTEGER,
    avg_fare=_NUMBER,
    p95_fare=_NUMBER,
    avg_duration_sec=_NUMBER,
)
METRIC_UPDATE_SCHEMA = build_schema(METRICS_SCHEMA, batch_id=_INTEGER)

REQUEST_SCHEMA = build_schema(
    request_id=_INTEGER,
    request_ts=_TIME,
    city=_TEXT,
    zone_id=_INTEGER,
    driver_id=_INTEGER,
    pickup_ts=_TIME,
    surge_multiplier=_NUMBER,
    fare=_NUMBER,
    status=_TEXT,
    cancelled_by=_TEXT,
)
ZONE_SCHEMA = build_schema(zone_id=_INTEGER, city=_TEXT, zone_name=_TEXT)
BORDER_SCHEMA = build_schema(zone_id=_INTEGER, neighbor_id=_INTEGER)
TRAVEL_TIME_SCHEMA = build_schema(
    from_zone_id=_INTEGER, to_zone_id=_INTEGER, travel_sec=_INTEGER
)
POSITION_SCHEMA = build_schema(
    driver_id=_INTEGER, report_ts=_TIME, zone_id=_INTEGER, state=_TEXT
)
QUOTE_SCHEMA = build_schema(
    quote_id=_INTEGER,
    quote_ts=_TIME,
    zone_id=_INTEGER,
    base_fare=_NUMBER,
    surge_multiplier=_NUMBER,
    outcome=_TEXT,
)
QUESTION_SCHEMA = build_schema(question_id=_INTEGER, question=_TEXT)

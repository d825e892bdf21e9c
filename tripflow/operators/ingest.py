"""Parse, validate and serialize ride messages. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow import schemas
from tripflow.functions.amounts import finite_or_null
from tripflow.functions.json_text import (
    CORRUPT_RECORD_FIELD,
    STRING_MARKER,
    mark_strings,
    get_numeric_field,
    decode_payload,
    parse_json_object,
)
from tripflow.functions.rides import REQUIRED_FIELDS, is_valid_ride, ride_duration
from tripflow.functions.times import parse_iso_timestamp

_TIME_FIELDS = ("event_time", "pickup_ts", "dropoff_ts")
_NUMERIC_FIELDS = ("ride_id", "driver_id", "fare")

_WIRE_SCHEMA = schemas.build_schema(
    **{
        f.name: StringType() if f.name in _TIME_FIELDS else f.dataType
        for f in schemas.EVENT_SCHEMA
    }
)
_NUMBERS_AS_TEXT_SCHEMA = schemas.build_schema(
    **{STRING_MARKER + n: StringType() for n in _NUMERIC_FIELDS}
)

_WIRE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _with_fallback_parse(typed: Column) -> Column:
    """Pair the typed parse result with a string-typed fallback, which is null for valid payloads.

    The typed parser flags both malformed JSON and numeric type mismatches as corrupt records. Only
    those few payloads are parsed again, to distinguish the two cases.
    """
    fallback = parse_json_object(
        mark_strings(typed[CORRUPT_RECORD_FIELD]), _NUMBERS_AS_TEXT_SCHEMA
    )
    return F.struct(typed.alias("_typed"), fallback.alias("_reread"))


def _is_object() -> Column:
    return F.col("_typed").isNotNull() & F.col("_reread")[CORRUPT_RECORD_FIELD].isNull()


def _extract_field(name: str) -> Column:
    """Extract one `schemas.EVENT_SCHEMA` field from the typed or fallback parse result."""
    value = F.col("_typed")[name]
    fallback = F.col("_reread")
    if name in _TIME_FIELDS:
        value = parse_iso_timestamp(value)
    elif name in _NUMERIC_FIELDS:
        fallback_value = get_numeric_field(
            fallback, name, schemas.EVENT_SCHEMA[name].dataType
        )
        value = F.when(fallback.isNull(), value).otherwise(fallback_value)
    return F.when(
        _is_object(), finite_or_null(value) if name == "fare" else value
    ).alias(name)


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload`, adding the `schemas.EVENT_SCHEMA` fields and `is_object`.

    Unparseable fields are set to null individually. If the payload is not a complete JSON object,
    all fields are null. Invalid input never raises an error.
    """
    typed = parse_json_object(F.col("_text"), _WIRE_SCHEMA)
    parse_results = F.transform(F.array(typed), _with_fallback_parse)
    required = F.array(
        F.struct(_is_object().alias("is_object"), *map(_extract_field, REQUIRED_FIELDS))
    )
    fields = [
        name if name in REQUIRED_FIELDS else _extract_field(name)
        for name in schemas.EVENT_SCHEMA.names
    ]
    # Single-row generators block predicate pushdown. With a plain projection, each pushed-down
    # predicate would get its own copy of the parse expression.
    return (
        messages.withColumn("_text", decode_payload(F.col("payload")))
        .select("*", F.inline(parse_results))
        .select("*", F.inline(required))
        .select(*messages.columns, *fields, "is_object")
    )


def parse_valid_rides(messages: DataFrame) -> DataFrame:
    """Parse messages, keep rides with an event time, city and fare, and add their duration.

    No range checks or deduplication are applied. Other message columns are preserved.
    """
    rides = parse_events(messages).filter(is_valid_ride()).drop("payload", "is_object")
    return rides.withColumn("duration_sec", ride_duration())


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def reject_reason() -> Column:
    """Return the first validation failure for a `parse_events` row, or null if it is valid."""
    return (
        F.when(payload_bytes() == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(F.col("city").isNull(), "no_city")
        .when(F.col("fare").isNull(), "bad_fare")
    )


def encode_events(rides: DataFrame) -> DataFrame:
    """Serialize rides as single-line JSON `payload`s that round-trip through `parse_events`."""
    return rides.select(
        F.to_json(F.struct(*schemas.EVENT_SCHEMA.names), _WIRE_JSON_OPTIONS).alias(
            "payload"
        )
    )

"""Builders for synthetic test records and DataFrames, with defaults for omitted fields."""

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow import schemas
from tripflow.sources.topic import RecordedTopic

_id_counter = itertools.count(1)


def at(value: str | datetime | None) -> datetime | None:
    """Parse an ISO string as a UTC timestamp. The date defaults to Monday, 2024-01-01."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(
        value if "-" in value else f"2024-01-01T{value}"
    ).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(record.values()) for record in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def ride(time="00:00:10", pickup=None, dropoff=None, **overrides) -> dict:
    timestamps = {
        "event_time": at(time),
        "pickup_ts": at(pickup),
        "dropoff_ts": at(dropoff),
    }
    defaults = {
        "ride_id": 1,
        "driver_id": 7,
        "city": "Aster",
        "fare": 10.0,
        "status": "completed",
    }
    return {**timestamps, **defaults, **overrides}


def make_trip(pickup, dropoff, **overrides) -> dict:
    return ride(pickup, pickup, dropoff, **overrides)


def rides(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.RIDE_SCHEMA, records)


def message(
    content: dict | str | bytes | None, arrival_time="00:01:00", **overrides
) -> dict:
    if isinstance(content, dict):
        content = json.dumps(content, default=datetime.isoformat)
    payload = content.encode() if isinstance(content, str) else content
    metadata = {"topic_partition": 0, "msg_offset": next(_id_counter)}
    return {**metadata, "broker_ts": at(arrival_time), "payload": payload, **overrides}


def make_messages_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.MESSAGE_SCHEMA, records)


def make_metric(
    start, city="Aster", events=1, fare=None, p95=None, duration=None, **overrides
) -> dict:
    return {
        "window_start": at(start),
        "window_end": at(start) + timedelta(minutes=overrides.pop("minutes", 1)),
        "city": city,
        "events": events,
        "avg_fare": fare,
        "p95_fare": p95,
        "avg_duration_sec": duration,
        **overrides,
    }


def metrics(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.METRICS_SCHEMA, records)


def make_request(time="00:00:10", zone=1, multiplier=1.0, **overrides) -> dict:
    return {
        "request_id": next(_id_counter),
        "request_ts": at(time),
        "city": "Aster",
        "zone_id": zone,
        "driver_id": 7,
        "surge_multiplier": multiplier,
        "fare": 10.0,
        "status": "completed",
        **overrides,
    }


def make_requests_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.REQUEST_SCHEMA, records)


def make_position(time="00:00:05", zone=1, driver=7, state="free") -> dict:
    return {"driver_id": driver, "report_ts": at(time), "zone_id": zone, "state": state}


def make_positions_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.POSITION_SCHEMA, records)


def make_quote(time="00:00:10", zone=1, multiplier=1.0, outcome="completed") -> dict:
    quote_fields = {
        "quote_ts": at(time),
        "zone_id": zone,
        "surge_multiplier": multiplier,
    }
    return {
        "quote_id": next(_id_counter),
        **quote_fields,
        "base_fare": 10.0,
        "outcome": outcome,
    }


def make_borders_df(spark: SparkSession, *pairs: tuple[int, int]) -> DataFrame:
    return make_df(
        spark,
        schemas.BORDER_SCHEMA,
        ({"zone_id": a, "neighbor_id": b} for a, b in pairs),
    )


class AppendableTopic:
    """A recorded topic that tests can append messages to between job runs."""

    def __init__(self, topic_dir: Path):
        topic_dir.mkdir()
        self._folder = topic_dir
        self.topic = RecordedTopic(str(topic_dir))

    def send(self, *records: dict) -> None:
        """Append messages to the topic, wrapping any ride records in messages first."""
        messages = [
            record if "payload" in record else message(record) for record in records
        ]
        temp_path = self._folder / "_unfinished"
        pq.write_table(make_arrow_table(schemas.MESSAGE_SCHEMA, messages), temp_path)
        temp_path.rename(self._folder / f"{next(_id_counter)}.parquet")

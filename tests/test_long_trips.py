"""Tests for trips whose dropoff is months or years after pickup."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, ride
from tripflow import schemas
from tripflow.functions.times import HOUR, MINUTE, add_duration
from tripflow.operators.fleet import driver_utilization


@pytest.mark.parametrize("hours", [4095, 4096, 10_000])
def test_each_hour_of_a_very_long_trip_is_counted_once(spark, hours):
    pickup = add_duration("event_time", 30 * MINUTE)
    trip_df = make_df(spark, schemas.RIDE_SCHEMA, [ride("00:00")]).withColumns(
        {
            "driver_id": F.lit(1),
            "pickup_ts": pickup,
            "dropoff_ts": add_duration(pickup, hours * HOUR),
        }
    )
    hourly_rows = (
        driver_utilization(trip_df)
        .orderBy("slot_start")
        .select("utilization")
        .collect()
    )
    assert [utilization for (utilization,) in hourly_rows] == [
        0.5,
        *[1.0] * (hours - 1),
        0.5,
    ]

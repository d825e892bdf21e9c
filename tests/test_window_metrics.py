import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, ride, rides, collect_sorted_rows
from tripflow.operators.window_metrics import WindowedMetric, city_metrics


def test_windows_are_half_open_and_empty_windows_are_omitted(spark):
    rides_df = rides(
        spark,
        ride("00:00:00"),
        ride("00:00:59.999999"),
        ride("00:01"),
        ride("00:05:30"),
    )
    assert collect_sorted_rows(
        city_metrics().compute(rides_df), "window_start", "window_end", "events"
    ) == [
        (at("00:00"), at("00:01"), 2),
        (at("00:01"), at("00:02"), 1),
        (at("00:05"), at("00:06"), 1),
    ]


def test_avg_fare_matches_decimal_half_up_rounding(spark):
    rng = Random(1)
    fare_groups = [
        ["1.00", "1.01"],
        ["-1.00", "-1.01"],
        ["1.005"],
        ["2.675"],
        ["0.0049", "0.0051"],
    ]
    for _ in range(500):
        decimal_places = rng.choice([2, 2, 3, 6])
        size = rng.choice([1, 2, 2, 4, 10])
        fare_groups.append(
            [f"{rng.uniform(-50, 500):.{decimal_places}f}" for _ in range(size)]
        )
    records = [
        ride(city=f"{n:03}", fare=float(fare))
        for n, group in enumerate(fare_groups)
        for fare in group
    ]
    result = city_metrics().compute(rides(spark, *records).repartition(5))
    expected_means = (sum(map(Decimal, group)) / len(group) for group in fare_groups)
    assert [fare for _, fare in collect_sorted_rows(result, "city", "avg_fare")] == [
        float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in expected_means
    ]


def test_extreme_fare_does_not_fail_aggregation(spark):
    result = city_metrics().compute(rides(spark, ride(fare=1e300), ride(fare=1.0)))
    assert collect_sorted_rows(result, "avg_fare", "avg_duration_sec") == [
        (pytest.approx(5e299), None)
    ]


@pytest.mark.parametrize("size", [1, 20, 21, 4999, 5000, 9999, 14_000, 250_000])
def test_p95_is_observed_fare_within_rank_tolerance(spark, size):
    shuffled_df = (
        spark.range(1, size + 1)
        .repartition(7, "id")
        .sortWithinPartitions(F.xxhash64("id"))
    )
    rides_df = shuffled_df.withColumns(
        {
            "event_time": F.lit(at("00:00")),
            "city": F.lit("Aster"),
            "fare": F.col("id").cast("double"),
            "duration_sec": F.lit(60.0),
        }
    )
    [(p95,)] = collect_sorted_rows(city_metrics().compute(rides_df), "p95_fare")
    assert p95.is_integer()
    assert abs(p95 - math.ceil(size * 95 / 100)) <= size / 5000


def test_time_column_window_keys_and_measures_are_configurable(spark):
    metric = WindowedMetric(
        "pickup_ts", "1 hour", ["driver_id"], {"dearest": F.max("fare")}
    )
    rides_df = rides(
        spark,
        ride(pickup="01:10", fare=3.0),
        ride(pickup="01:59", fare=4.0),
        ride(pickup="01:00", fare=5.0, driver_id=None),
    )
    window_bounds = (at("01:00"), at("02:00"))
    assert collect_sorted_rows(metric.compute(rides_df)) == [
        (*window_bounds, None, 5.0),
        (*window_bounds, 7, 4.0),
    ]

"""Deduplication and data quality checks for validated rides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.amounts import sum_or_zero
from tripflow.functions.rides import STATUSES
from tripflow.functions.times import utc_date
from tripflow.operators.lookup import join_lookup


def deduplicate_rides(rides: DataFrame) -> DataFrame:
    """Return one row per distinct ride, with its occurrence count in `copies`.

    Producers generate `ride_id` randomly, so rows are duplicates only if every column matches.
    """
    return rides.groupBy(*schemas.RIDE_SCHEMA.names).agg(F.count("*").alias("copies"))


def with_id_collisions(rides: DataFrame) -> DataFrame:
    """Add `rides_with_id`, the number of rows sharing each `ride_id` (null for a null ID)."""
    has_id = F.col("ride_id").isNotNull()
    colliding_ids = (
        rides.filter(has_id)
        .groupBy("ride_id")
        .agg(F.count("*").alias("rides_with_id"))
        .filter(F.col("rides_with_id") > 1)
    )
    id_count = F.when(has_id, F.coalesce("rides_with_id", F.lit(1)))
    joined = join_lookup(
        rides, colliding_ids, "ride_id", weight="rides_with_id", how="left"
    )
    return joined.select(*rides.columns, id_count.alias("rides_with_id"))


def quality_profile(rides: DataFrame) -> DataFrame:
    """Count rows per day for each data quality issue that validation does not reject."""
    city, status = F.col("city"), F.col("status")
    issue_conditions = {
        "null_ride_ids": F.col("ride_id").isNull(),
        "null_driver_ids": F.col("driver_id").isNull(),
        "null_durations": F.col("duration_sec").isNull(),
        "negative_durations": F.col("duration_sec") < 0,
        "negative_fares": F.col("fare") < 0,
        "untidy_cities": (city == "") | city.startswith(" ") | city.endswith(" "),
        "unknown_statuses": status.isNull() | ~status.isin(*STATUSES),
    }

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("copies")))

    return (
        deduplicate_rides(rides)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.sum("copies").alias("rides"),
            *(
                count_rows_where(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )

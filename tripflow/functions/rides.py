"""Predicates and derived columns for rides, requests and metric rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.times import MINUTE, add_duration

# Statuses expected from producers. Other spellings are preserved but match none of these.
COMPLETED, CANCELLED, ACTIVE = STATUSES = ("completed", "cancelled", "active")

# Fields required by every metric.
REQUIRED_FIELDS = ("event_time", "city", "fare")


def has_status(status: str) -> Column:
    """Check whether the row's status is exactly `status`; false for null."""
    return F.col("status").eqNullSafe(status)


def completed_only(column: str) -> Column:
    """Return the column's value for completed rides and null otherwise."""
    return F.when(has_status(COMPLETED), F.col(column))


def is_valid_ride() -> Column:
    """Check whether all required fields of a parsed message are non-null."""
    return reduce(and_, map(F.isnotnull, REQUIRED_FIELDS))


def ride_duration() -> Column:
    """Return dropoff minus pickup, each truncated to whole seconds first. May be negative."""
    return (F.unix_seconds("dropoff_ts") - F.unix_seconds("pickup_ts")).cast("double")


def is_minute_window() -> Column:
    """Check whether a metric row's window is exactly one minute long."""
    return F.col("window_end") == add_duration("window_start", MINUTE)

"""Split messages into accepted rides and quarantined messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.rides import ride_duration
from tripflow.operators.ingest import parse_events, payload_bytes, reject_reason

OUTCOME_COLUMN = "outcome"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

_REJECT_COLUMNS = [*schemas.MESSAGE_SCHEMA.names, "reason", "payload_bytes"]


class ClassifiedMessages(NamedTuple):
    """Accepted rides, and quarantined messages with their raw payload and rejection `reason`."""

    accepted: DataFrame
    quarantined: DataFrame


def with_outcome(messages: DataFrame) -> DataFrame:
    """Validate batch or streaming messages and label each as accepted or quarantined.

    Accepted rides keep their parsed fields. Only quarantined messages keep the raw payload.
    """
    is_rejected = F.col("reason").isNotNull()
    return (
        parse_events(messages)
        .withColumns({"reason": reject_reason(), "payload_bytes": payload_bytes()})
        .withColumns(
            {
                "payload": F.when(is_rejected, F.col("payload")),
                "duration_sec": ride_duration(),
                OUTCOME_COLUMN: F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED),
            }
        )
        .select(*_REJECT_COLUMNS, *schemas.RIDE_SCHEMA.names, OUTCOME_COLUMN)
    )


def split_by_outcome(df: DataFrame) -> ClassifiedMessages:
    """Split the output of `with_outcome` by outcome, selecting the relevant columns for each."""
    outcome = F.col(OUTCOME_COLUMN)
    return ClassifiedMessages(
        df.filter(outcome == ACCEPTED).select(
            *schemas.MESSAGE_ID_SCHEMA.names, *schemas.RIDE_SCHEMA.names
        ),
        df.filter(outcome == QUARANTINED).select(*_REJECT_COLUMNS),
    )

"""Split a topic into accepted rides and quarantined messages, and store both."""

from pyspark.sql import DataFrame

from tripflow.operators import outcomes
from tripflow.sources.files import read_parquet_or_empty


def route_messages(
    messages_df: DataFrame, output_path: str
) -> outcomes.ClassifiedMessages:
    """Write messages to the new directory `output_path`, partitioned by outcome, and reload them.

    A single write ensures that each message is parsed once and lands in exactly one partition.
    """
    classified_df = outcomes.with_outcome(messages_df)
    classified_df.write.partitionBy(outcomes.OUTCOME_COLUMN).parquet(output_path)
    return outcomes.split_by_outcome(
        read_parquet_or_empty(
            messages_df.sparkSession, output_path, classified_df.schema
        )
    )

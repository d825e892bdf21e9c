"""The main streaming job: archive every valid ride and serve metrics per window and city."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.ingest import parse_valid_rides
from tripflow.operators.window_metrics import city_metrics
from tripflow.sources.archive import DATE_COLUMN, to_archive_schema, require_streamable
from tripflow.sources.keyed import HistoryTable, KeyedTable
from tripflow.sources.topic import Topic
from tripflow.streaming import sinks
from tripflow.streaming.monitor import await_all, reporting_batches, start_all
from tripflow.streaming.sinks import RunOptions


class WriteStrategy(StrEnum):
    """How metrics are written to the target table.

    UPSERT writes only changed windows and evicts state for closed ones, so its cost stays bounded.
    REFRESH overwrites the table with all windows seen so far. It never drops late rides, but its
    state and write volume grow without bound.
    HISTORY is like UPSERT, but keeps every update to a window instead of only the latest.
    """

    UPSERT = "upsert"
    REFRESH = "refresh"
    HISTORY = "history"


_METRIC_SINKS = {
    WriteStrategy.UPSERT: sinks.upsert_changes,
    WriteStrategy.REFRESH: sinks.replace_all,
    WriteStrategy.HISTORY: sinks.append_changes,
}


def start_archive_query(
    rides: DataFrame, path: str, checkpoint: str, run: RunOptions
) -> StreamingQuery:
    """Append a stream of rides, including all late arrivals, to the date-partitioned archive."""
    require_streamable(rides.sparkSession, path)
    archive_stream = to_archive_schema(rides).observe(
        "archive", F.count("*").alias("archived")
    )
    return sinks.append_to_folder(archive_stream, path, checkpoint, run, [DATE_COLUMN])


@dataclass(frozen=True)
class MetricsOutput:
    """The job's metrics sink. If `lateness` is None, window state is never evicted."""

    table: KeyedTable | HistoryTable
    strategy: WriteStrategy = WriteStrategy.UPSERT
    window: str = "1 minute"
    lateness: str | None = "30 seconds"

    def start(
        self, rides: DataFrame, checkpoint: str, run: RunOptions
    ) -> StreamingQuery:
        watermark_delay = (
            None if self.strategy == WriteStrategy.REFRESH else self.lateness
        )
        metrics = city_metrics(self.window).compute(rides, watermark_delay)
        return _METRIC_SINKS[self.strategy](metrics, self.table, checkpoint, run)


@dataclass(frozen=True)
class RideJob:
    """Writes one validated stream to the archive and metrics sinks.

    The two outputs are separate queries, each with its own checkpoint under `checkpoint_path`, so
    a slow database never blocks archiving. Restarting the job resumes both.
    """

    topic: Topic
    archive_path: str
    metrics: MetricsOutput
    checkpoint_path: str
    options: RunOptions = RunOptions()

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start both outputs and return their queries."""
        rides = parse_valid_rides(self.topic.stream(spark))
        checkpoint_root = self.checkpoint_path
        run = self.options
        return start_all(
            [
                lambda: start_archive_query(
                    rides, self.archive_path, f"{checkpoint_root}/archive", run
                ),
                lambda: self.metrics.start(rides, f"{checkpoint_root}/metrics", run),
            ]
        )

    def run(self, spark: SparkSession) -> None:
        """Run both queries to termination, logging progress. If one fails, stop both and raise."""
        with reporting_batches(spark):
            await_all(self.start(spark))

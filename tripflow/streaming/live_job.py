"""Streaming job for live tables outside `RideJob`, each with its own path, checkpoint and query."""

from collections.abc import Iterable
from enum import StrEnum, auto
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.ingest import parse_valid_rides
from tripflow.operators.outcomes import OUTCOME_COLUMN, with_outcome
from tripflow.operators.window_metrics import WindowedMetric
from tripflow.sources.topic import Topic
from tripflow.streaming import alerts, drivers, live_metrics
from tripflow.streaming.dedup import deduplicate_rides
from tripflow.streaming.live_tables import (
    AppendOnlyTable,
    UpsertTable,
    LiveTable,
    ChangelogTable,
)
from tripflow.streaming.monitor import start_all
from tripflow.streaming.sinks import RunOptions


class LiveOutput(StrEnum):
    """The output tables that a `LiveJob` can maintain."""

    INGEST_COUNTS = auto()
    RIDES_BY_STATUS = auto()
    SLIDING_RIDE_COUNTS = auto()
    ACTIVE_DRIVERS = auto()
    DRIVER_SESSIONS = auto()
    DRIVER_STATE = auto()
    DISTINCT_RIDES = auto()
    SORTED_MESSAGES = auto()
    VOLUME_ALERTS = auto()
    FARE_OUTLIERS = auto()


class LiveJob:
    """Maintains the selected `LiveOutput` tables under `output_path`.

    `lateness` is the watermark delay: state behind the watermark is evicted and rides that arrive
    too late are dropped. Without it, all rides are counted and state grows without bound.
    `history` holds the archived rides used to compute fare outlier thresholds. Volume alerts wait
    `partition_lag` for the slowest topic partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        output_path: str,
        checkpoint_path: str,
        lateness: str | None = None,
        history: DataFrame | None = None,
        partition_lag: str = "0 seconds",
    ):
        self._messages = topic.stream(spark)
        self._output_path = output_path
        self._checkpoint_path = checkpoint_path
        self._lateness = lateness
        self._history = history
        self._partition_lag = partition_lag
        self._tables: dict[LiveOutput, LiveTable] = {}

    def start(
        self, outputs: Iterable[LiveOutput], run: RunOptions
    ) -> list[StreamingQuery]:
        """Start one query per output, or resume it from its checkpoint."""
        return start_all(
            partial(self._table(output).start, f"{self._checkpoint_path}/{output}", run)
            for output in outputs
        )

    def read(self, output: LiveOutput) -> DataFrame:
        """Read an output table as of its last completed micro-batch."""
        df = self._table(output).read()
        return (
            drivers.merge_partial_sessions(df)
            if output == LiveOutput.DRIVER_SESSIONS
            else df
        )

    @cached_property
    def _rides(self) -> DataFrame:
        return parse_valid_rides(self._messages)

    def _table(self, output: LiveOutput) -> LiveTable:
        if output not in self._tables:
            self._tables[output] = self._define(
                LiveOutput(output), f"{self._output_path}/{output}"
            )
        return self._tables[output]

    def _define(self, output: LiveOutput, path: str) -> LiveTable:
        def build_metric_table(metric: WindowedMetric, stream: DataFrame) -> LiveTable:
            return UpsertTable(
                metric.compute(stream, self._lateness), path, metric.table_key
            )

        match output:
            case LiveOutput.INGEST_COUNTS:
                observed_messages = live_metrics.observe_messages(self._messages)
                return build_metric_table(
                    live_metrics.ingest_counts(), observed_messages
                )
            case LiveOutput.RIDES_BY_STATUS:
                return build_metric_table(live_metrics.rides_by_status(), self._rides)
            case LiveOutput.SLIDING_RIDE_COUNTS:
                return build_metric_table(
                    live_metrics.sliding_ride_counts(), self._rides
                )
            case LiveOutput.ACTIVE_DRIVERS:
                return build_metric_table(live_metrics.active_drivers(), self._rides)
            case LiveOutput.DRIVER_SESSIONS:
                return build_metric_table(
                    drivers.partial_sessions(),
                    drivers.filter_rides_with_driver(self._rides),
                )
            case LiveOutput.DRIVER_STATE:
                return UpsertTable(
                    drivers.get_latest_driver_state(self._rides), path, ("driver_id",)
                )
            case LiveOutput.DISTINCT_RIDES:
                return ChangelogTable(
                    deduplicate_rides(self._rides, self._lateness), path
                )
            case LiveOutput.SORTED_MESSAGES:
                return AppendOnlyTable(
                    with_outcome(self._messages), path, (OUTCOME_COLUMN,)
                )
            case LiveOutput.VOLUME_ALERTS:
                volume_drops = alerts.detect_volume_drops(
                    self._rides, partition_lag=self._partition_lag
                )
                return AppendOnlyTable(volume_drops, path)
            case LiveOutput.FARE_OUTLIERS:
                if self._history is None:
                    raise ValueError(
                        "Fare outliers need the archive to take their limits from"
                    )
                return AppendOnlyTable(
                    alerts.detect_fare_outliers(self._rides, self._history), path
                )

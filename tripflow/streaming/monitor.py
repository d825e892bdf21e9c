"""Streaming query monitoring: stop all queries when one fails, and log micro-batch progress."""

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 1
_FINAL_PROGRESS_TIMEOUT_SECONDS = 5


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def start_all(
    start_fns: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already started and re-raise."""
    queries = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
    except BaseException:
        stop_all(queries)
        raise
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        stop_all(queries)


class BatchProgressLogger(StreamingQueryListener):
    """Logs each micro-batch's input rows, state rows, watermark drops and observed metrics."""

    def __init__(self) -> None:
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        metrics = {"input_rows": progress.numInputRows}
        if state_operators := progress.stateOperators:
            metrics["state_rows"] = sum(op.numRowsTotal for op in state_operators)
            metrics["late_groups"] = sum(
                op.numRowsDroppedByWatermark for op in state_operators
            )
        for observation in progress.observedMetrics.values():
            metrics.update(observation.asDict())
        summary = ", ".join(f"{name}={value}" for name, value in metrics.items())
        log.info("%s batch %d: %s", progress.name, progress.batchId, summary)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def await_last_reports(self) -> None:
        """Wait for terminated queries' final progress events, which arrive on another thread."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _FINAL_PROGRESS_TIMEOUT_SECONDS
            )


@contextmanager
def reporting_batches(spark: SparkSession) -> Iterator[None]:
    """Log micro-batch progress for the queries that run inside the block."""
    listener = BatchProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
        listener.await_last_reports()
    finally:
        spark.streams.removeListener(listener)

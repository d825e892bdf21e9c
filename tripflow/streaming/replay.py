"""Replay a recorded topic in arrival order, with caller-defined micro-batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.scratch import create_scratch_dir
from tripflow.sources.files import StoragePath
from tripflow.sources.topic import RecordedTopic
from tripflow.streaming.monitor import stop_all

_SLICE_COLUMN = "slice"


class TopicReplay:
    """Partitions messages into numbered slices and publishes them to `topic` one at a time.

    Each slice is a partition directory whose files are written in parallel. It is published with
    a single rename, so a stream never sees a partial slice. This requires a scratch file system
    with atomic renames.
    """

    def __init__(self, messages: DataFrame, slice_id_expr: Column):
        spark = messages.sparkSession
        root = StoragePath(spark, create_scratch_dir(spark, "replay"))
        self._held = root.child("held")
        self._released = root.child("released")
        self._released.create()
        sliced_messages = messages.withColumn(_SLICE_COLUMN, slice_id_expr.cast("long"))
        sliced_messages.write.partitionBy(_SLICE_COLUMN).parquet(self._held.path)
        dir_name_parts = (name.partition("=") for name in self._held.names())
        self.slices = sorted(
            int(value) for column, _, value in dir_name_parts if column == _SLICE_COLUMN
        )
        self.topic = RecordedTopic(self._released.path)

    def release(self, slice_id: int) -> None:
        """Publish a slice to `topic`. This is a no-op for an empty slice."""
        if slice_id in self.slices:
            self._held.child(f"{_SLICE_COLUMN}={slice_id}").move_to(
                self._released.child(str(slice_id))
            )

    def play(self, queries: Sequence[StreamingQuery]) -> None:
        """Feed each slice to the running queries as one micro-batch, then stop them."""
        try:
            for slice_id in self.slices:
                self.release(slice_id)
                for query in queries:
                    query.processAllAvailable()
        finally:
            stop_all(queries)

"""Streaming file and table sinks. Each resumes from its checkpoint without writing duplicates."""

import logging
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.session import session_settings
from tripflow.sources.files import StoragePath
from tripflow.sources.keyed import HistoryTable, KeyedTable

log = logging.getLogger(__name__)

# Use RocksDB so that state can exceed executor memory.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# On a local disk, the default checkpoint file manager spawns several shell processes per file.
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_LOCAL_CHECKPOINT_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class RunOptions:
    """Execution options for a streaming query.

    trigger: the micro-batch interval, or None to process all available data and then stop.
    state_partitions: the number of state store partitions, by default the session's shuffle
        partitions. It is fixed in the checkpoint on the first run.
    idle_batches: whether no-data micro-batches may run to advance the watermark.
    """

    trigger: str | None = "5 seconds"
    state_partitions: int | None = None
    idle_batches: bool = True

    @classmethod
    def for_backlog(cls, spark: SparkSession, input_bytes: int) -> "RunOptions":
        """Return options that process a backlog of known size and then stop.

        Spark never coalesces state partitions, and each writes several files per micro-batch, so
        the partition count is scaled down for small inputs.
        """
        input_mib = input_bytes // 2**20
        target_partitions = max(
            2, min(input_mib, spark.sparkContext.defaultParallelism), input_mib // 32
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(None, min(target_partitions, shuffle_partitions))

    def settings(self) -> dict[str, object]:
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": self.idle_batches}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        return settings | _ROCKSDB_STATE_STORE_SETTINGS


def _query_name(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/').rpartition('/')[2]}-{zlib.crc32(checkpoint.encode()):08x}"


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str, run: RunOptions
) -> StreamingQuery:
    trigger = {"processingTime": run.trigger} if run.trigger else {"availableNow": True}
    spark = stream.sparkSession
    settings = run.settings()
    if StoragePath(spark, checkpoint).is_local():
        settings[_CHECKPOINT_MANAGER_KEY] = spark.conf.get(
            _CHECKPOINT_MANAGER_KEY, _LOCAL_CHECKPOINT_MANAGER_CLASS
        )
    # A query copies the session's settings when it starts, so they can be restored immediately.
    with session_settings(spark, settings):
        return writer.trigger(**trigger).start(
            queryName=_query_name(checkpoint), checkpointLocation=checkpoint
        )


def _start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], int],
    checkpoint: str,
    run: RunOptions,
) -> StreamingQuery:
    def write_and_log(batch: DataFrame, batch_id: int) -> None:
        rows_written = write_batch(batch, batch_id)
        log.info(
            "%s batch %d: %d rows written",
            _query_name(checkpoint),
            batch_id,
            rows_written,
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_and_log)
    return _start_query(stream, writer, checkpoint, run)


def append_to_folder(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    run: RunOptions,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append finalized rows to a Parquet directory with exactly-once semantics."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(stream, writer, checkpoint, run)


def upsert_changes(
    stream: DataFrame, table: KeyedTable, checkpoint: str, run: RunOptions
) -> StreamingQuery:
    """Upsert the rows changed by each micro-batch into a keyed table."""
    return _start_foreach_batch(
        stream, "update", lambda batch, _: table.upsert(batch), checkpoint, run
    )


def replace_all(
    stream: DataFrame, table: KeyedTable, checkpoint: str, run: RunOptions
) -> StreamingQuery:
    """Overwrite a keyed table with the full aggregate each micro-batch. State is never evicted."""
    return _start_foreach_batch(
        stream, "complete", lambda batch, _: table.refresh(batch), checkpoint, run
    )


def append_changes(
    stream: DataFrame, table: HistoryTable, checkpoint: str, run: RunOptions
) -> StreamingQuery:
    """Append the rows changed by each micro-batch to a history table."""
    return _start_foreach_batch(stream, "update", table.append_batch, checkpoint, run)

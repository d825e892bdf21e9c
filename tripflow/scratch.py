"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import is_local_mode, shared_settings
from tripflow.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_ITERATIVE_SETTINGS = {
    # Shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join to avoid sorting when AQE finds every partition on one side within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_PENDING_CLEANUP: ContextVar[list[StoragePath]] = ContextVar("folders to release")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty temporary directory that lasts until the application ends."""
    dir_name = f"tripflow-{label}-{uuid.uuid4().hex}"
    return StoragePath(spark, _get_checkpoint_dir(spark)).temporary_child(dir_name).path


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and providing size statistics."""
    scratch_dir = StoragePath(
        rows.sparkSession, create_scratch_dir(rows.sparkSession, label)
    )
    _PENDING_CLEANUP.get([]).append(scratch_dir)
    return _materialize_to_parquet(rows, f"{scratch_dir.path}/rows")


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the data this thread materialized inside the block."""
    scratch_dirs: list[StoragePath] = []
    token = _PENDING_CLEANUP.set(scratch_dirs)
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output is deleted on exit.

    Inside the block, Spark deletes each query's shuffle files as soon as the query ends. Use
    `materialize` for results that must outlive the block.
    """
    scratch_dir = StoragePath(spark, create_scratch_dir(spark, label))
    counter = count()
    try:
        with shared_settings(spark, _ITERATIVE_SETTINGS):
            yield lambda rows: _materialize_to_parquet(
                rows, f"{scratch_dir.path}/{next(counter)}"
            )
    finally:
        scratch_dir.remove()

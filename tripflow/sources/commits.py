"""Atomic Parquet writes.

Overwriting a directory in place exposes partial data to readers and loses the table if the job fails.
Instead, each write goes to a new subdirectory and is committed by creating an empty marker file.
"""

import time
import uuid
from collections import deque
from collections.abc import Iterable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripflow.schemas import build_schema
from tripflow.sources.files import StoragePath, create_empty_df

COMMIT_COLUMN = "commit"


class Commit(NamedTuple):
    """A single write, whose subdirectory is identified by `name`. Commits sort by number, then by kind."""

    number: int
    kind: str
    name: str

    @property
    def marker(self) -> str:
        return f"{self.number:012d}-{self.kind}-{self.name}"


def next_number(commits: Sequence[Commit]) -> int:
    return commits[-1].number + 1 if commits else 1


def starting_number() -> Column:
    """Extract the commit number originally assigned by `begin`, for rows from `CommitFolder.read`."""
    return F.substring_index(COMMIT_COLUMN, "_", 1).cast("long")


class CommitFolder:
    """A directory of atomically committed Parquet writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._markers = self._root.child("_commits")
        self._made_here: set[str] = set()
        self._retired: deque[tuple[float, Commit]] = deque()

    def finished(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        marker_parts = (
            marker.split("-") for marker in self._markers.names() if marker[0].isdigit()
        )
        return [Commit(int(number), kind, name) for number, kind, name in marker_parts]

    def begin(self, kind: str, number: int | None = None) -> Commit:
        """Start a commit with a unique subdirectory name, defaulting to the next commit number."""
        if number is None:
            number = next_number(self.finished())
        commit = Commit(number, kind, f"{number:012d}_{uuid.uuid4().hex[:12]}")
        self._made_here.add(commit.name)
        return commit

    def path_of(self, commit: Commit) -> str:
        return f"{self._root.path}/{COMMIT_COLUMN}={commit.name}"

    def write(
        self, commit: Commit, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Stage `df` without exposing it to readers, and return the row count from the Parquet footers."""
        df.write.partitionBy(*partition_by).parquet(self.path_of(commit))
        return self._spark.read.schema(df.schema).parquet(self.path_of(commit)).count()

    def finish(self, commit: Commit) -> None:
        """Write the marker file that makes a commit visible to readers."""
        self._markers.touch(commit.marker)

    def discard_own(self, commit: Commit) -> None:
        """Delete a commit if this instance created it. Commits from other runs are never deleted."""
        if commit.name in self._made_here:
            self._made_here.remove(commit.name)
            self._markers.child(commit.marker).remove()
            StoragePath(self._spark, self.path_of(commit)).remove()

    def retire(self, superseded: Iterable[Commit], grace_period: timedelta) -> None:
        """Queue superseded commits for cleanup, and call `discard_own` on those past the reader grace period."""
        now = time.monotonic()
        self._retired.extend((now, commit) for commit in superseded)
        while (
            self._retired and now - self._retired[0][0] >= grace_period.total_seconds()
        ):
            self.discard_own(self._retired.popleft()[1])

    def read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the rows under `paths`, with each row's commit name in `COMMIT_COLUMN`."""
        schema = build_schema(schema, **{COMMIT_COLUMN: StringType()})
        if not paths:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*paths).select(*schema.names)

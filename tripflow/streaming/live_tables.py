"""Live tables, each pairing a streaming DataFrame with its output directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.sources.files import read_parquet_or_empty
from tripflow.sources.folder_tables import HistoryFolderTable, KeyedFolder
from tripflow.sources.keyed import TableSpec
from tripflow.streaming.sinks import (
    RunOptions,
    append_changes,
    append_to_folder,
    upsert_changes,
)


@dataclass(frozen=True)
class UpsertTable:
    """Stores the latest row for each `key` of a streaming aggregation."""

    stream: DataFrame
    path: str
    key: tuple[str, ...]

    def start(self, checkpoint: str, run: RunOptions) -> StreamingQuery:
        return upsert_changes(self.stream, self._folder(), checkpoint, run)

    def read(self) -> DataFrame:
        return self._folder().read()

    def _folder(self) -> KeyedFolder:
        time_column = "window_start" if "window_start" in self.key else None
        spec = TableSpec(self.stream.schema, self.key, time=time_column)
        return KeyedFolder(self.stream.sparkSession, self.path, spec)


@dataclass(frozen=True)
class ChangelogTable:
    """Stores every row emitted by a streaming aggregation."""

    stream: DataFrame
    path: str

    def start(self, checkpoint: str, run: RunOptions) -> StreamingQuery:
        return append_changes(self.stream, self._folder(), checkpoint, run)

    def read(self) -> DataFrame:
        return self._folder().read().select(*self.stream.columns)

    def _folder(self) -> HistoryFolderTable:
        return HistoryFolderTable(
            self.stream.sparkSession, self.path, self.stream.schema
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """Stores an append-only stream as a plain Parquet directory."""

    stream: DataFrame
    path: str
    partition_by: tuple[str, ...] = ()

    def start(self, checkpoint: str, run: RunOptions) -> StreamingQuery:
        return append_to_folder(
            self.stream, self.path, checkpoint, run, self.partition_by
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.stream.sparkSession, self.path, self.stream.schema
        )


LiveTable = UpsertTable | ChangelogTable | AppendOnlyTable

"""Table specs and interfaces shared by file-backed and database-backed keyed tables."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow import schemas
from tripflow.operators.ranking import top_per_group


@dataclass(frozen=True)
class TableSpec:
    """The schema and primary key of a table.

    With a `version` column, a row replaces an existing one only if its version is at least as high,
    with null sorting lowest. Without one, the last write wins and keys must be unique within each
    write. `time` names the key column used for time-filtered reads and retention.
    """

    schema: StructType
    key: tuple[str, ...]
    version: str | None = None
    time: str | None = None

    def incoming(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema and, if versioned, keep the highest version per key."""
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.version is None:
            return df
        return top_per_group(df, self.key, [F.desc(self.version)])

    def apply_changes(
        self, target_df: DataFrame, changes_df: DataFrame, join_hint: str
    ) -> DataFrame:
        """Return `target_df` with `changes_df` upserted. Only the changed keys get `join_hint`."""
        # Struct comparisons are null-safe: null equals null and sorts before every value.
        key = F.struct(*self.key)
        version = F.struct(self.version or F.lit(0))
        keys_match = key == F.col("_key")
        target_is_newer = version > F.col("_version")
        changed_keys = changes_df.select(
            key.alias("_key"), version.alias("_version")
        ).hint(join_hint)
        if self.version:
            stale_keys = target_df.join(
                changed_keys, keys_match & target_is_newer
            ).select("_key")
            changes_df = changes_df.join(
                stale_keys.hint(join_hint), keys_match, "left_anti"
            )
        return target_df.join(
            changed_keys, keys_match & ~target_is_newer, "left_anti"
        ).unionByName(changes_df)


METRICS_SPEC = TableSpec(
    schemas.METRICS_SCHEMA, schemas.METRICS_KEY_COLUMNS, time="window_start"
)
VERSIONED_METRICS_SPEC = TableSpec(
    schemas.METRIC_UPDATE_SCHEMA,
    schemas.METRICS_KEY_COLUMNS,
    version="batch_id",
    time="window_start",
)
METRICS_HISTORY_SPEC = TableSpec(
    schemas.METRIC_UPDATE_SCHEMA,
    (*schemas.METRICS_KEY_COLUMNS, "batch_id"),
    time="window_start",
)


class KeyedTable(Protocol):
    """A table with one row per key. All writes are atomic and idempotent."""

    layout: TableSpec

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current rows, optionally only those with a timestamp at or after `since`."""

    def upsert(self, df: DataFrame) -> int:
        """Insert new keys and update existing ones. Return the number of rows written."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df`. Return the number of rows written."""

    def refresh(self, df: DataFrame) -> int:
        """Overwrite like `replace`, for data whose next write is a full refresh, not an upsert."""

    def delete(self, df: DataFrame) -> None:
        """Delete the rows that match a row of `df` on every column."""


class HistoryTable(Protocol):
    """An append-only table written in batches identified by `batch_id`."""

    def read(self) -> DataFrame:
        """Read all rows, including their `batch_id`."""

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        """Append a batch unless it was already written. Return the number of rows appended."""

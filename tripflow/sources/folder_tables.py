"""Parquet-backed tables: keyed, append-only history and date-partitioned."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tripflow.functions.times import EPOCH, HOUR, time_bucket_index
from tripflow.operators.lookup import MAX_BROADCAST_ROWS
from tripflow.operators.ranking import top_per_group
from tripflow.schemas import build_schema
from tripflow.sources.commits import (
    COMMIT_COLUMN,
    Commit,
    CommitFolder,
    next_number,
    starting_number,
)
from tripflow.sources.files import StoragePath
from tripflow.sources.keyed import TableSpec

# A base commit contains the full table; a buckets commit overwrites only its own buckets. Both sort
# before change commits with the same number, so another job's concurrent changes still apply.
_BASE = "base"
_BUCKETS = "buckets"
_CHANGES = "changes"
_BUCKET_COLUMN = "time_bucket"
_READER_GRACE_PERIOD = timedelta(minutes=10)


class _Snapshot(NamedTuple):
    """Table state: each bucket's current commit, uncompacted changes and all active commits."""

    buckets: dict[int, Commit]
    changes: list[Commit]
    needed: set[Commit]
    next_number: int


class KeyedFolder:
    """A merge-on-read `KeyedTable` stored as hourly time buckets plus later change commits.

    An upsert writes only the incoming rows. After `fold_after` upserts, the changes are compacted
    into the affected buckets, so reads stay fast and write cost does not grow with table history.
    Files that this instance wrote and later superseded are deleted after `reader_grace`, giving
    in-flight reads time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        fold_after: int = 30,
        reader_grace: timedelta = _READER_GRACE_PERIOD,
    ):
        self.layout = layout
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._fold_after = fold_after
        self._reader_grace = reader_grace
        self._listings: dict[Commit, list[int]] = {}

    def read(self, since: datetime | None = None) -> DataFrame:
        snapshot = self._snapshot()
        if since is None:
            return self._rows_of(snapshot, snapshot.buckets)
        min_bucket = (since.astimezone(UTC) - EPOCH) // HOUR
        recent_df = self._rows_of(
            snapshot, [b for b in snapshot.buckets if b >= min_bucket]
        )
        return recent_df.filter(F.col(self.layout.time) >= since)

    def upsert(self, df: DataFrame) -> int:
        commit = self._folder.begin(_CHANGES)
        row_count = self._folder.write(commit, self.layout.incoming(df))
        if not row_count:
            self._folder.discard_own(commit)
            return 0
        # Assign the commit number last, so a long backfill sorts after concurrent streaming writes.
        snapshot = self._snapshot()
        self._folder.finish(commit._replace(number=snapshot.next_number))
        if len(snapshot.changes) >= self._fold_after:
            self._fold()
        return row_count

    def replace(self, df: DataFrame) -> int:
        return self._write_buckets(_BASE, self.layout.incoming(df), self._snapshot())

    def refresh(self, df: DataFrame) -> int:
        """Overwrite without time buckets, whose shuffle and extra files only benefit upserts."""
        snapshot = self._snapshot()
        commit = self._folder.begin(_BASE, snapshot.next_number)
        row_count = self._folder.write(commit, self.layout.incoming(df))
        self._supersede(snapshot, commit)
        return row_count

    def delete(self, df: DataFrame) -> None:
        self._fold(df.select(self.layout.schema.names))

    def obsolete_paths(self) -> list[str]:
        """Return the superseded subdirectories, which new readers no longer need."""
        commits, paths = self._folder.finished(), []
        bucket_commits, changes, *_ = self._snapshot()
        active_commits = {*bucket_commits.values(), *changes}
        for commit in commits:
            if commit in active_commits:
                buckets = self._listings.get(commit, ())
                paths += (
                    self._bucket_path(commit, b)
                    for b in buckets
                    if bucket_commits[b] != commit
                )
            else:
                paths.append(self._folder.path_of(commit))
        return paths

    def _snapshot(self) -> _Snapshot:
        commits = self._folder.finished()
        buckets = {}
        changes = []
        base = []
        self._listings = {c: self._buckets_in(c) for c in commits if c.kind != _CHANGES}
        for commit in commits:
            if commit.kind == _CHANGES:
                changes.append(commit)
                continue
            if commit.kind == _BASE:
                buckets, base = {}, [commit]
            buckets = buckets | dict.fromkeys(self._listings[commit], commit)
            changes = []
            # Treat an unpartitioned base as changes, so the next compaction splits it into buckets.
            if not buckets:
                changes.append(commit)
        active_commits = {*base, *buckets.values(), *changes}
        return _Snapshot(buckets, changes, active_commits, next_number(commits))

    def _buckets_in(self, commit: Commit) -> list[int]:
        """List a commit's buckets. Finished commits are immutable, so listings are cached."""
        if commit in self._listings:
            return self._listings[commit]
        names = StoragePath(self._spark, self._folder.path_of(commit)).names()
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_BUCKET_COLUMN}=")
        ]

    def _bucket_path(self, commit: Commit, bucket: int) -> str:
        return f"{self._folder.path_of(commit)}/{_BUCKET_COLUMN}={bucket}"

    def _bucket(self) -> Column:
        """Return the hourly bucket expression. Rows without a timestamp go to bucket 0."""
        hour = [time_bucket_index(self.layout.time, HOUR)] if self.layout.time else []
        return F.coalesce(*hour, F.lit(0)).alias(_BUCKET_COLUMN)

    def _rows_of(self, snapshot: _Snapshot, buckets: Collection[int]) -> DataFrame:
        """Read `buckets` and apply all changes, broadcasting them if their row count is small."""
        paths = [
            self._bucket_path(snapshot.buckets[bucket], bucket) for bucket in buckets
        ]
        if not paths:
            return self._newest_of(snapshot.changes)
        target_df = self._folder.read(paths, self.layout.schema).drop(COMMIT_COLUMN)
        if not snapshot.changes:
            return target_df
        can_broadcast = self._scan(snapshot.changes).count() <= MAX_BROADCAST_ROWS
        changes_df = self._newest_of(snapshot.changes)
        return self.layout.apply_changes(
            target_df, changes_df, "broadcast" if can_broadcast else "merge"
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return self._folder.read(
            [*map(self._folder.path_of, commits)], self.layout.schema
        )

    def _newest_of(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1:
            commit_order = F.array_position(
                F.lit([c.name for c in commits]), F.col(COMMIT_COLUMN)
            )
            version_order = [F.desc(self.layout.version)] if self.layout.version else []
            df = top_per_group(
                df, self.layout.key, [*version_order, commit_order.desc()]
            )
        return df.drop(COMMIT_COLUMN)

    def _fold(self, deletes_df: DataFrame | None = None) -> None:
        """Compact the table by rewriting the buckets affected by changes or `deletes_df`."""
        snapshot = self._snapshot()
        buckets_df = self._scan(snapshot.changes).select(self._bucket())
        if deletes_df is not None:
            buckets_df = buckets_df.union(deletes_df.select(self._bucket()))
        affected_buckets = {bucket for (bucket,) in buckets_df.distinct().collect()}
        df = self._rows_of(snapshot, affected_buckets & snapshot.buckets.keys())
        if affected_buckets:
            df = df if deletes_df is None else df.exceptAll(deletes_df)
            self._write_buckets(_BUCKETS, df, snapshot, affected_buckets)

    def _write_buckets(
        self,
        kind: str,
        df: DataFrame,
        snapshot: _Snapshot,
        affected_buckets: Collection[int] = (),
    ) -> int:
        commit = self._folder.begin(kind, snapshot.next_number)
        bucketed_df = df.select("*", self._bucket()).hint("rebalance", _BUCKET_COLUMN)
        row_count = self._folder.write(commit, bucketed_df, [_BUCKET_COLUMN])
        # A bucket that is now empty still needs a directory to supersede its previous version.
        for bucket in affected_buckets:
            StoragePath(self._spark, self._bucket_path(commit, bucket)).create()
        self._supersede(snapshot, commit)
        return row_count

    def _supersede(self, previous: _Snapshot, commit: Commit) -> None:
        self._folder.finish(commit)
        self._folder.retire(
            sorted(previous.needed - self._snapshot().needed), self._reader_grace
        )


def _merge_level(commit: Commit) -> int:
    return 0 if commit.kind == "batch" else int(commit.kind.removeprefix("merge"))


class HistoryFolderTable:
    """A `HistoryTable` tied to one streaming checkpoint, whose batch IDs increase monotonically.

    Each batch is one commit. Once `merge_after` commits accumulate at one level, they are compacted
    into one commit at the next level, so the number of directories to read grows logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_after: int = 30,
        reader_grace: timedelta = _READER_GRACE_PERIOD,
    ):
        if merge_after < 2:
            raise ValueError("A merge needs at least two commits")
        self._folder = CommitFolder(spark, path)
        self._schema = schema
        self._merge_after = merge_after
        self._reader_grace = reader_grace

    def read(self) -> DataFrame:
        return self._rows_of(self._live_commits())

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        if any(commit.number >= batch_id for commit in self._folder.finished()):
            # A stateful query only commits its state when the whole batch is evaluated.
            df.write.format("noop").mode("append").save()
            return 0
        commit = self._folder.begin("batch", batch_id)
        row_count = self._folder.write(commit, df.select(self._schema.names))
        if row_count:
            self._folder.finish(commit)
            self._merge(level=0)
        else:
            self._folder.discard_own(commit)
        return row_count

    def _live_commits(self) -> list[Commit]:
        """Return the active commits. A merge supersedes all earlier commits at lower levels."""
        active: list[Commit] = []
        for commit in self._folder.finished():
            active = [c for c in active if _merge_level(c) >= _merge_level(commit)] + [
                commit
            ]
        return active

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        paths = [self._folder.path_of(commit) for commit in commits]
        df = self._folder.read(paths, build_schema(self._schema, batch_id=LongType()))
        batch_id = F.coalesce("batch_id", starting_number()).alias("batch_id")
        return df.select(*self._schema.names, batch_id)

    def _merge(self, level: int) -> None:
        candidates = [
            commit for commit in self._live_commits() if _merge_level(commit) == level
        ]
        if len(candidates) >= self._merge_after:
            commit = self._folder.begin(f"merge{level + 1:02d}", candidates[-1].number)
            self._folder.write(commit, self._rows_of(candidates))
            self._folder.finish(commit)
            self._folder.retire(candidates, self._reader_grace)
            self._merge(level + 1)


class DatePartitionedTable:
    """A date-partitioned table with dynamic partition overwrite semantics."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._schema = schema
        self._date_column = date_column

    def replace_days(
        self, df: DataFrame, source_versions: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite the date partitions present in `df`. Each task writes one file per date it has.

        `source_versions` optionally records which version of the source each partition came from.
        """
        commit = self._folder.begin("days")
        writer = df.select(self._schema.names).write.partitionBy(self._date_column)
        writer = writer.options(maxRecordsPerFile=0, compression="zstd")
        commit_dir = StoragePath(self._spark, self._folder.path_of(commit))
        writer.parquet(commit_dir.path)
        for day, version in (source_versions or {}).items():
            partition_dir = commit_dir.child(f"{self._date_column}={day}")
            if partition_dir.exists():
                partition_dir.touch(f"_stamp-{version}")
        self._folder.finish(commit)

    def days_stamped(self, source_versions: Mapping[str, int]) -> list[str]:
        """Return the partition dates whose recorded source version matches `source_versions`."""
        return sorted(
            day
            for day, paths in self._versions().items()
            if StoragePath(
                self._spark, f"{paths[-1]}/_stamp-{source_versions.get(day)}"
            ).exists()
        )

    def read(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read the latest version of the given date partitions, or of all partitions by default."""
        return self._scan(days).drop(COMMIT_COLUMN)

    def read_with_origin(self) -> DataFrame:
        """Read the current rows with lineage columns: the commit number (`run`) and `file`."""
        lineage_cols = {"run": starting_number(), "file": F.input_file_name()}
        return self._scan(None).withColumns(lineage_cols).drop(COMMIT_COLUMN)

    def days(self) -> list[str]:
        """Return the partition dates as sorted ISO strings."""
        return sorted(self._versions())

    def obsolete_paths(self) -> list[str]:
        """Return the superseded partition directories, which new readers no longer need."""
        return [
            path for versions in self._versions().values() for path in versions[:-1]
        ]

    def _versions(self) -> dict[str, list[str]]:
        """Map each date to its partition directories, oldest first."""
        versions = defaultdict(list)
        for commit in self._folder.finished():
            path = self._folder.path_of(commit)
            for name in StoragePath(self._spark, path).names():
                column, _, day = name.partition("=")
                if column == self._date_column:
                    versions[day].append(f"{path}/{name}")
        return versions

    def _scan(self, days: Collection[date | str] | None) -> DataFrame:
        versions = self._versions()
        selected_days = (
            versions.keys() if days is None else versions.keys() & set(map(str, days))
        )
        return self._folder.read(
            [versions[day][-1] for day in sorted(selected_days)], self._schema
        )

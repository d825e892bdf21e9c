"""Compact the small files that the stream writes to each date partition into a few large ones.

The landing directory is treated as read-only. The stream's file metadata log tracks its contents,
so replacing files there would break readers. Compacted partitions go to a separate directory.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.amounts import rounded_sum
from tripflow.functions.times import DAY
from tripflow.sources.archive import (
    DATE_COLUMN,
    event_date_string,
    event_date_in,
    read_archive,
    utc_today,
)
from tripflow.sources.files import StoragePath
from tripflow.sources.folder_tables import DatePartitionedTable


def _count_files_per_day(landing_df: DataFrame) -> Counter[str]:
    """Count files per date partition. Landing data is append-only, so the count detects changes."""
    return Counter(
        path.split("/")[-2].partition("=")[2] for path in landing_df.inputFiles()
    )


class CompactionJob:
    """Compacts date partitions of the archive at `landing_path` into `files` files each.

    Each file is written by one task, so increase `files` as partitions grow, to about one per
    gigabyte. `sort` orders each file by event time, which is slower but improves compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        compacted_path: str,
        files: int = 2,
        sort: bool = False,
    ):
        if files < 1:
            raise ValueError("A day needs at least one file")
        if StoragePath(spark, landing_path).overlaps(
            StoragePath(spark, compacted_path)
        ):
            raise ValueError(
                "The compacted folder must lie apart from the landing folder"
            )
        self._spark = spark
        self._landing_path = landing_path
        self._files = files
        self._sort = sort
        self.compacted = DatePartitionedTable(
            spark, compacted_path, schemas.ARCHIVED_RIDE_SCHEMA, DATE_COLUMN
        )

    def compact_day(self, day: date | None = None) -> date:
        """Compact one date partition (yesterday in UTC by default) and return its date."""
        day = day or utc_today() - DAY
        self._rewrite([day.isoformat()])
        return day

    def catch_up(self, today: date | None = None) -> list[str]:
        """Compact uncompacted or stale partitions before `today` and return their dates."""
        is_closed = F.col(DATE_COLUMN) < (today or utc_today())

        def count_rows_per_day(rides_df: DataFrame) -> DataFrame:
            return rides_df.filter(is_closed).groupBy(DATE_COLUMN).count()

        landing_counts_df = count_rows_per_day(
            read_archive(self._spark, self._landing_path)
        )
        stale_df = landing_counts_df.join(
            count_rows_per_day(self.compacted.read()),
            [DATE_COLUMN, "count"],
            "left_anti",
        )
        days = sorted(day for (day,) in stale_df.select(event_date_string()).collect())
        if days:
            self._rewrite(days)
        return days

    def read(self) -> DataFrame:
        """Read the full archive, using compacted partitions where they are up to date."""
        landing_df = read_archive(self._spark, self._landing_path)
        file_counts = _count_files_per_day(landing_df)
        compacted_only_days = [
            day for day in self.compacted.days() if day not in file_counts
        ]
        up_to_date_days = compacted_only_days + self.compacted.days_stamped(file_counts)
        return self.compacted.read(up_to_date_days).unionByName(
            landing_df.filter(~event_date_in(up_to_date_days))
        )

    def report(self) -> DataFrame:
        """Return source and output row counts, fare total, file count and run per compacted day."""
        landing_df = read_archive(self._spark, self._landing_path)
        source_counts_df = landing_df.groupBy(DATE_COLUMN).agg(
            F.count("*").alias("source_rows")
        )
        compacted_stats_df = (
            self.compacted.read_with_origin()
            .groupBy(DATE_COLUMN)
            .agg(
                F.count("*").alias("compacted_rows"),
                rounded_sum(F.col("fare")).alias("fare_total"),
                F.max("run").alias("compacted_in_run"),
                F.count_distinct("file").alias("files"),
            )
        )
        return source_counts_df.join(compacted_stats_df, DATE_COLUMN)

    def _rewrite(self, days: Sequence[str]) -> None:
        """Rewrite each day with `files` tasks. Hash partitioning keeps retries deterministic."""
        landing_df = read_archive(self._spark, self._landing_path)
        rides_df = landing_df.filter(event_date_in(days))
        file_counts = _count_files_per_day(landing_df)
        day_index = (
            F.array_position(F.lit(list(days)).cast("array<date>"), F.col(DATE_COLUMN))
            - 1
        )
        file_index = F.pmod(F.xxhash64(*rides_df.columns), F.lit(self._files))
        partition_id = (day_index * self._files + file_index).cast("int")
        repartitioned_df = rides_df.repartitionById(
            len(days) * self._files, partition_id
        )
        if self._sort:
            repartitioned_df = repartitioned_df.sortWithinPartitions(
                DATE_COLUMN, "event_time"
            )
        self.compacted.replace_days(
            repartitioned_df, {day: file_counts[day] for day in days}
        )

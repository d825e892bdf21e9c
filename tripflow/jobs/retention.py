"""Move metric rows older than the maximum dashboard lookback from hot to cold storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tripflow import schemas
from tripflow.functions.amounts import sum_or_zero
from tripflow.functions.times import MINUTE, utc_date
from tripflow.jobs.dashboard import LOOKBACK_MINUTES
from tripflow.scratch import workspace
from tripflow.sources.folder_tables import DatePartitionedTable
from tripflow.sources.keyed import KeyedTable

_DATE_COLUMN = "window_date"


class RetentionJob:
    """Moves serving table rows older than `retention_minutes` to date-partitioned cold storage."""

    def __init__(
        self,
        spark: SparkSession,
        hot_table: KeyedTable,
        cold_path: str,
        retention_minutes: int = max(LOOKBACK_MINUTES),
    ):
        schema = schemas.build_schema(
            hot_table.layout.schema, **{_DATE_COLUMN: DateType()}
        )
        self._hot = hot_table
        self._keep = retention_minutes * MINUTE
        self.cold = DatePartitionedTable(spark, cold_path, schema, _DATE_COLUMN)

    def run(self, now: datetime | None = None) -> list[str]:
        """Move expired rows to cold storage and return the affected dates.

        Only the exact rows written to cold storage are deleted from the serving table, so rows
        written concurrently remain for the next run. If the job fails between the write and the
        delete, the next run deduplicates the rows present in both tiers.
        """
        cutoff = (now or datetime.now(UTC)) - self._keep
        hot_df = self._hot_rows()
        with workspace(hot_df.sparkSession, "expired") as materialize:
            expired_df = materialize(hot_df.filter(F.col("window_start") < cutoff))
            days_df = expired_df.select(F.col(_DATE_COLUMN).cast("string")).distinct()
            days = sorted(day for (day,) in days_df.collect())
            if days:
                unchanged_df = self.cold.read(days).join(
                    expired_df, list(self._hot.layout.key), "left_anti"
                )
                self.cold.replace_days(
                    unchanged_df.unionByName(expired_df).hint("rebalance", _DATE_COLUMN)
                )
                self._hot.delete(expired_df)
        return days

    def report(self) -> DataFrame:
        """Return row and event counts for each storage tier by date and city."""
        tiers = ("hot", "cold")
        hot_df = self._hot_rows().withColumn("store", F.lit("hot"))
        cold_df = self.cold.read().withColumn("store", F.lit("cold"))
        tier, events = F.col("store"), F.col("events")
        return (
            hot_df.unionByName(cold_df)
            .groupBy(_DATE_COLUMN, "city")
            .agg(
                *(F.count_if(tier == name).alias(f"{name}_rows") for name in tiers),
                *(
                    sum_or_zero(F.when(tier == name, events)).alias(f"{name}_events")
                    for name in tiers
                ),
            )
        )

    def _hot_rows(self) -> DataFrame:
        return self._hot.read().withColumn(_DATE_COLUMN, utc_date("window_start"))

"""Compute, publish and read the dashboard panels."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import MINUTE
from tripflow.operators import panels
from tripflow.scratch import releasing_scratch
from tripflow.session import map_concurrently
from tripflow.sources.archive import utc_today
from tripflow.sources.commits import CommitFolder
from tripflow.sources.files import StoragePath

LOOKBACK_MINUTES = range(1, 241)
ROLLING_LENGTHS = range(1, 61)

_PARTITION_PREFIX = "published="


@dataclass(frozen=True)
class DashboardSettings:
    """User-configurable dashboard settings. An empty `cities` filter selects all cities."""

    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    lookback_minutes: int = 15
    rolling_length: int = 5
    cities: Collection[str] = ()

    def __post_init__(self) -> None:
        valid_ranges = {
            "lookback_minutes": LOOKBACK_MINUTES,
            "rolling_length": ROLLING_LENGTHS,
        }
        for name, values in valid_ranges.items():
            if getattr(self, name) not in values:
                raise ValueError(f"{name} must be between {values[0]} and {values[-1]}")

    @property
    def since(self) -> datetime:
        """The start of the lookback window."""
        return self.now - self.lookback_minutes * MINUTE


class Dashboard(NamedTuple):
    """The panel DataFrames produced by one dashboard refresh."""

    cities: DataFrame
    cards: DataFrame
    comparison: DataFrame
    series: DataFrame
    heatmap: DataFrame
    durations: DataFrame
    recent_rows: DataFrame

    def overview(self) -> DataFrame:
        """Return one row per selected city with its panel metrics and the overall KPI values."""
        latest_df = self.comparison.select(
            "city",
            *(
                F.col(name).alias(f"latest_{name}")
                for name in ("events", "avg_fare", "p95_fare")
            ),
        )
        smoothed_df = self.series.groupBy("city").agg(
            F.max_by("events_smoothed", "window_start").alias("events_smoothed")
        )
        kpi_cols = (F.col(name).alias(f"kpi_{name}") for name in panels.MEASURES)
        cards_subquery = self.cards.select(
            F.struct("total_events", "active_cities", *kpi_cols)
        ).scalar()
        cities_df = latest_df.join(smoothed_df, "city", "right").join(
            self.durations.drop("sort_position"), "city"
        )
        return cities_df.withColumn("cards", cards_subquery).select(
            *cities_df.columns, "cards.*"
        )


def refresh_dashboard(
    metrics_df: DataFrame, output_path: str, settings: DashboardSettings
) -> Dashboard:
    """Compute all panels and publish them in a single commit under `output_path`.

    The lookback window is read once and stored with the panels, giving them a consistent snapshot
    while the stream keeps writing. Pass `table.read(settings.since)` to push the filter down to a
    database. Output is partitioned by publish date to avoid listing all previous refreshes.
    """
    spark = metrics_df.sparkSession
    output = CommitFolder(spark, f"{output_path}/{_PARTITION_PREFIX}{utc_today()}")
    commit = output.begin("panels")

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        path = f"{output.path_of(commit)}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    lookback_df = write_and_reload(
        "lookback", panels.lookback(metrics_df, settings.lookback_minutes, settings.now)
    )
    filtered_df = panels.filter_cities(lookback_df, settings.cities)
    builders: dict[str, Callable[[], DataFrame]] = {
        "cities": lambda: panels.city_list(lookback_df),
        "cards": lambda: panels.with_card_labels(panels.latest_kpis(filtered_df)),
        "comparison": lambda: panels.latest_city_comparison(filtered_df),
        "series": lambda: panels.rolling_event_rate(
            filtered_df, settings.rolling_length
        ),
        "heatmap": lambda: panels.event_heatmap(filtered_df),
        "durations": lambda: panels.duration_by_city(filtered_df),
        "recent_rows": lambda: panels.recent_rows(filtered_df),
    }

    def write_panel(name: str) -> DataFrame:
        with releasing_scratch():
            return write_and_reload(name, builders[name]())

    panel_dfs = map_concurrently(spark, write_panel, Dashboard._fields)
    output.finish(commit)
    return Dashboard(*panel_dfs)


def read_dashboard(spark: SparkSession, output_path: str) -> Dashboard:
    """Read the latest committed dashboard refresh under `output_path`."""
    root = StoragePath(spark, output_path)
    partition_dirs = [
        root.child(name) for name in root.names() if name.startswith(_PARTITION_PREFIX)
    ]
    for folder in reversed([root, *partition_dirs]):
        output = CommitFolder(spark, folder.path)
        if commits := output.finished():
            path = output.path_of(commits[-1])
            return Dashboard(
                *(spark.read.parquet(f"{path}/{name}") for name in Dashboard._fields)
            )
    raise FileNotFoundError(f"No dashboard has been published under {output_path}")

"""Time window aggregations shared by batch and streaming queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.amounts import rounded_mean
from tripflow.operators.percentiles import SKETCH_ACCURACY

# More than 1,970 years, enough to shift any four-digit year past the Unix epoch.
_MIN_SHIFT_MICROS = 63 * 10**15


def _shift_timestamp(timestamp: Column | str, micros: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


@dataclass(frozen=True)
class WindowedMetric:
    """Named aggregates grouped by `keys` and by epoch-aligned, half-open windows of `time`.

    `window` and `slide` are durations such as "5 minutes". Windows overlap if `slide` is shorter
    than `window`, and empty windows produce no rows.
    """

    time: str
    window: str
    keys: Sequence[str]
    measures: Mapping[str, Column]
    slide: str | None = None

    @property
    def table_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a result row."""
        return ("window_start", "window_end", *self.keys)

    def compute(self, df: DataFrame, watermark_delay: str | None = None) -> DataFrame:
        """Aggregate a batch or streaming DataFrame.

        On a stream, a window closes once the maximum event time is `watermark_delay` past its end.
        Its state is then evicted and late rows are dropped. Without a delay, every row is included.
        """
        time_col, shift = self.time, F.lit(0)
        if watermark_delay is not None:
            time_col, shift = "_shifted_time", self._shift_past_epoch()
            df = df.withColumn(
                time_col, _shift_timestamp(self.time, shift)
            ).withWatermark(time_col, watermark_delay)
        window_bounds = {
            f"window_{bound}": _shift_timestamp(f"window.{bound}", -shift)
            for bound in ("start", "end")
        }
        return (
            df.groupBy(F.window(time_col, self.window, self.slide), *self.keys)
            .agg(*(measure.alias(name) for name, measure in self.measures.items()))
            .withColumns(window_bounds)
            .select(*self.table_key, *self.measures)
        )

    def _shift_past_epoch(self) -> Column:
        """Return a window-aligned shift, in microseconds, that moves timestamps past the epoch.

        The watermark starts at 1970 and would otherwise close any earlier windows.
        """
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        step_end = epoch + F.lit(self.slide or self.window).cast("interval")
        step_micros = F.timestamp_diff("MICROSECOND", epoch, step_end)
        return _MIN_SHIFT_MICROS - _MIN_SHIFT_MICROS % step_micros + step_micros


def city_metrics(
    window: str = "1 minute", accuracy: int = SKETCH_ACCURACY
) -> WindowedMetric:
    """Define the serving table's ride count, mean and p95 fare, and mean duration.

    Results are grouped by window and city. The p95 is an observed fare with a rank error of at most
    `events / accuracy`. It uses a mergeable sketch, so even the busiest city is partially
    aggregated before the shuffle.
    """
    return WindowedMetric(
        time="event_time",
        window=window,
        keys=["city"],
        measures={
            "events": F.count("*"),
            "avg_fare": rounded_mean(F.col("fare")),
            "p95_fare": F.round(F.percentile_approx("fare", 0.95, accuracy), 2),
            "avg_duration_sec": rounded_mean(F.col("duration_sec")),
        },
    )

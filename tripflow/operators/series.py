"""Window functions over long ordered series.

A window partitioned by key alone sends a key's whole series to one task. These helpers partition
each series into blocks and share only the boundary rows between neighbouring blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.times import DAY, EPOCH, add_duration, time_bucket_index

Measures = Callable[[WindowSpec], Mapping[str, Column]]


def over_trailing_rows(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    length: int,
    measures: Measures,
) -> DataFrame:
    """Add `measures` computed per key over the current row and the preceding `length - 1` rows.

    `order` must be unique within a key, and `block` must be non-decreasing in `order`. Only the
    first `length - 1` rows of a block depend on earlier blocks; they are computed in a second pass
    over just the first and last rows of each block.
    """
    num_preceding = length - 1
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    flagged = series.withColumn("_block", block).withColumns(
        {
            "_head": F.row_number().over(block_window) <= num_preceding,
            "_tail": F.lead("_block", num_preceding).over(block_window).isNull(),
        }
    )
    block_results = flagged.withColumns(
        dict(measures(block_window.rowsBetween(-num_preceding, 0)))
    )
    key_window = Window.partitionBy(*keys).orderBy(order).rowsBetween(-num_preceding, 0)
    boundary_results = flagged.filter(F.col("_head") | F.col("_tail")).withColumns(
        dict(measures(key_window))
    )
    return (
        block_results.filter(~F.col("_head"))
        .unionByName(boundary_results.filter("_head"))
        .drop("_block", "_head", "_tail")
    )


def over_trailing_time(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    measures: Measures,
    block: timedelta = DAY,
) -> DataFrame:
    """Add `measures` computed per key over each row's trailing range `(time - span, time]`.

    Rows within `span` of a later block are replicated into that block.
    """
    source_block = time_bucket_index(time, block)
    target_blocks = F.sequence(
        source_block, time_bucket_index(add_duration(time, span), block)
    )
    frame = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_micros")
        .rangeBetween(1 - span // timedelta(microseconds=1), 0)
    )
    return (
        series.withColumns(
            {"_block": F.explode(target_blocks), "_micros": F.unix_micros(time)}
        )
        .withColumns(dict(measures(frame)))
        .filter(F.col("_block") == source_block)
        .drop("_block", "_micros")
    )


def with_run_start(
    df: DataFrame, keys: Sequence[str], slot_col: str, output_col: str
) -> DataFrame:
    """Label each row with the first slot in its run of consecutive slots (gaps and islands).

    The input has one row per key and time slot, so the rows per key are bounded by the number of
    slots, regardless of event volume.
    """
    key_window = Window.partitionBy(*keys).orderBy(slot_col)
    is_consecutive = F.lag(slot_col).over(key_window).eqNullSafe(F.col(slot_col) - 1)
    run_starts = df.withColumn(output_col, F.when(~is_consecutive, F.col(slot_col)))
    return run_starts.withColumn(output_col, F.max(output_col).over(key_window))


def get_latest_time(df: DataFrame, time_col: str) -> datetime:
    """Collect the maximum of `time_col`. Unlike a subquery, a literal lets scans skip old files."""
    micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)

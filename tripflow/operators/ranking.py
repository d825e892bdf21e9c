"""Row numbering and top-N selection without a single-partition sort."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.scratch import materialize

Order = Mapping[str, Literal["ascending", "descending"]]


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "sort_position"
) -> DataFrame:
    """Add a global, 1-based row number sorted by `order`.

    Each task numbers its own range partition, and only per-partition statistics are collected. The
    sorted rows are materialized first, because recomputing the sort could change the partition
    boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    offset = F.get(F.lit(offsets), F.col("_range"))
    return sorted_df.select(*df.columns, (F.col("_serial") + offset).alias(output_col))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the top `limit` rows per group, with their rank in the `position` column if given.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("_place", row_number).filter(F.col("_place") <= limit)
    if position:
        top_rows = top_rows.withColumn(position, F.col("_place").cast("long"))
    return top_rows.drop("_place")


def top_of_few_groups(
    df: DataFrame, key: str, order: Order, limit: int, position: str | None = None
) -> DataFrame:
    """Return the top `limit` rows per group for a low-cardinality key with groups of any size.

    With `top_per_group` alone, each task sorts all its rows before applying the limit. Here each
    task buffers only a few batches and its running top rows, and only those top rows reach the
    final sort.
    """
    sort_columns = [
        F.asc(name) if direction == "ascending" else F.desc(name)
        for name, direction in order.items()
    ]
    return top_per_group(
        top_per_task(df, key, order, limit), [key], sort_columns, limit, position
    )


def top_per_task(df: DataFrame, key: str, order: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows per group within each partition, in a single pass."""

    def iter_sort_keys(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, str]]:
        """Yield (array, direction) pairs that reproduce Spark's sort order in Arrow.

        Spark ranks null below and NaN above every value, whereas Arrow puts both last.
        """
        for name, direction in order.items():
            if batch[name].null_count:
                yield batch[name].is_valid(), direction
            if pa.types.is_floating(batch[name].type):
                yield batch[name].is_nan(), direction
            yield batch[name], direction

    def select_top_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = batch[key].dictionary_encode(null_encoding="encode").indices
        arrays, directions = zip(
            (group_ids, "ascending"), *iter_sort_keys(batch), strict=True
        )
        sort_keys = {
            str(index): direction for index, direction in enumerate(directions)
        }
        sorted_indices = pc.sort_indices(
            pa.record_batch([*arrays], [*sort_keys]), [*sort_keys.items()]
        )
        sorted_groups = group_ids.take(sorted_indices).to_numpy()
        ranks = np.arange(len(sorted_groups)) - np.searchsorted(
            sorted_groups, sorted_groups
        )
        return batch.take(sorted_indices.filter(ranks < limit))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            # Wait until new rows outnumber retained rows to amortize the sort cost for any limit.
            if sum(map(len, buffer)) > 2 * len(buffer[0]):
                buffer = [select_top_rows(pa.concat_batches(buffer))]
        if buffer:
            yield select_top_rows(pa.concat_batches(buffer))

    return df.mapInArrow(reduce_partition, df.schema)

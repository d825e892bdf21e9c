"""Nearest-rank percentiles: the observed value at ascending rank ceil(n * percent / 100)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def approx_percentiles(
    value: Column, percents: Mapping[str, int], accuracy: int = SKETCH_ACCURACY
) -> list[Column]:
    """Build named percentile aggregates that share one mergeable sketch.

    The rank error is at most n / `accuracy`.
    """
    sketch = F.percentile_approx(
        value, [percent / 100 for percent in percents.values()], accuracy
    )
    return [sketch[index].alias(name) for index, name in enumerate(percents)]


def repartition_for_sketches(df: DataFrame) -> DataFrame:
    """Repartition narrow rows to a bounded partition count, without limiting scan parallelism.

    A single task merges a group's partial sketches, so the partition count should scale with the
    cluster size rather than the input size.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute each group's total count and named percentiles from its counts per distinct value.

    Intended for discrete values such as money. A group's histogram size is then bounded by the
    price range in cents, regardless of the number of source rows.
    """
    group_window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_rank": F.sum(count_col).over(group_window.orderBy(value_col)),
            "_size": F.sum(count_col).over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("_rank") * 100 >= F.col("_size") * percent, F.col(value_col))
        )

    return ranked.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percents.items()
        ),
    )

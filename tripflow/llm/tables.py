"""Readers for the corpus tables: `documents`, `labels`, `benchmark` and `pages`."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.dataset import get_table_size_bytes, table_path

# A scan assigns at least 4 MB to each task, so small tables leave cores idle.
_MIN_SCAN_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table for text processing, repartitioning only if it is too small to use all cores."""
    df = read_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_table_size_bytes(spark, data_dir, table) < parallelism * _MIN_SCAN_BYTES
    )
    return df.repartition(parallelism) if is_small else df

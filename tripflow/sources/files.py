"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class StoragePath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def temporary_child(self, name: str) -> StoragePath:
        """Create a new subdirectory that is deleted when the application exits."""
        child = self.child(name)
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        self._system.deleteOnExit(child._location)
        return child

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the paths are equal or one contains the other."""
        prefix = self._full_prefix()
        other_prefix = other._full_prefix()
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def _full_prefix(self) -> str:
        return self._system.makeQualified(self._location).toString().rstrip("/") + "/"

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._system.create(self._location.suffix(f"/{name}"), False).close()

    def write(self, name: str, content: bytes) -> None:
        """Write `content` to a new file in this directory."""
        stream = self._system.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            item.getPath().getName() for item in self._system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def move_to(self, target: StoragePath) -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._location, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or the existing and newly arriving files in a directory."""
    reader = spark.readStream.format(file_format).schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if StoragePath(spark, path).is_file():
        # The file source only accepts directories and globs, so express the file name as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.option("recursiveFileLookup", True).load(path)

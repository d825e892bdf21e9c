"""Distribute this package so tasks can import it on executors where it is not installed."""

import io
import uuid
import zipfile
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tripflow.scratch import create_scratch_dir
from tripflow.sources.files import StoragePath


def _add_modules(
    zip_file: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(zip_file, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to executors via shared storage, once per session."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        _add_modules(zip_file, files(__package__), __package__)
    scratch_dir = StoragePath(spark, create_scratch_dir(spark, "library"))
    zip_name = f"{__package__}-{uuid.uuid4().hex}.zip"
    scratch_dir.write(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.child(zip_name).path)

"""Keyed tables in a SQL database, accessed through JDBC.

Spark's JDBC writer can only append, and writes duplicates if a task is retried after committing.
Executors therefore load a staging table in parallel, and a single database transaction applies its
distinct rows. Readers see the table before or after a write, never an empty intermediate state.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripflow.functions.times import timestamp_to_ntz, ntz_to_timestamp
from tripflow.scratch import create_scratch_dir
from tripflow.session import is_local_mode
from tripflow.sources.keyed import TableSpec

SETTINGS_PREFIX = "spark.tripflow.database"

_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE PRECISION",
    "integer": "INTEGER",
    "long": "BIGINT",
    "string": "TEXT",
    "timestamp": "TIMESTAMP",
}

# SQLSTATE codes for "table already exists" in Derby and PostgreSQL.
_TABLE_EXISTS_SQLSTATES = {"X0Y32", "42P07"}

# Derby ignores trailing spaces in string comparisons. A terminator keeps such keys distinct.
_DERBY_TEXT_TERMINATOR = "|"
_DERBY_TEXT_TYPE = "VARCHAR(32672)"

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database. `connections` limits the number of concurrent JDBC tasks."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None
    connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def credentials(self) -> dict[str, str]:
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}

    def spark_options(self) -> dict[str, str]:
        return {
            **self.credentials(),
            **({"driver": self.driver_class} if self.driver_class else {}),
            "numPartitions": str(self.connections),
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
        }

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        jvm = spark._jvm
        if self.driver_class:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.driver_class)
        properties = jvm.java.util.Properties()
        for name, value in self.credentials().items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> list[int]:
        """Run statements in one transaction and return the affected row count for each."""
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                counts = [
                    connection.createStatement().executeLargeUpdate(s)
                    for s in statements
                ]
                connection.commit()
                return counts
            except BaseException:
                connection.rollback()
                raise


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's `spark.tripflow.database.*` settings.

    The settings are `url`, `user`, `password` and `driverClass`. Without a URL, local mode falls
    back to an embedded Derby database in a scratch directory. That database is only visible to its
    own process, so a cluster must configure an external one.
    """
    url, user, password, driver_class = (
        spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
        for name in ("url", "user", "password", "driverClass")
    )
    if url:
        return Database(url, user, password, driver_class)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}.url to a database that all executors can reach"
        )
    return _get_embedded_database(spark)


@cache
def _get_embedded_database(spark: SparkSession) -> Database:
    db_dir = urlparse(create_scratch_dir(spark, "database"))
    if db_dir.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}.url; an embedded database needs a local disk"
        )
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{db_dir.path}/derby.log")
    return Database(f"jdbc:derby:{db_dir.path}/data;create=true")


def _quote_identifiers(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)


def _timestamp_literal(naive_ts: datetime) -> str:
    return f"{{ts '{naive_ts.isoformat(' ', 'microseconds')}'}}"


def _to_naive_utc(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(tzinfo=None)


class DatabaseTable:
    """A JDBC-backed `KeyedTable` with a primary key. Timestamps are stored as naive UTC.

    It also implements `HistoryTable` when `batch_id` is part of the key.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, layout: TableSpec
    ):
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a plain table name: {name!r}")
        self.layout = layout
        self._spark = spark
        self._database = database
        self._name = name

    def create_if_missing(self) -> DatabaseTable:
        """Create the table with its primary key. An existing table is left unchanged."""
        definition = f"{self._column_definitions()}, PRIMARY KEY ({_quote_identifiers(self.layout.key)})"
        try:
            self._execute(f"CREATE TABLE {self._name} ({definition})")
        except Py4JJavaError as error:
            cause = error.java_exception
            if (
                "getSQLState" not in dir(cause)
                or cause.getSQLState() not in _TABLE_EXISTS_SQLSTATES
            ):
                raise
        return self

    def read(self, since: datetime | None = None) -> DataFrame:
        time_filter = "1 = 1"
        if since is not None:
            time_filter = (
                f'"{self.layout.time}" >= {_timestamp_literal(_to_naive_utc(since))}'
            )
        df = self._scan(
            self._name, [f"{time_filter} AND {p}" for p in self._ranges(time_filter)]
        )
        return df.select(*(self._from_stored(column) for column in self.layout.schema))

    def append(self, df: DataFrame) -> int:
        """Insert rows with new keys, leaving existing rows unchanged. Return the inserted count."""
        return self._apply(
            self.layout.incoming(df), lambda staging: [self._insert_new(staging)]
        )

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        return self.append(df.withColumn("batch_id", F.lit(batch_id)))

    def upsert(self, df: DataFrame) -> int:
        is_outdated = "1 = 1"
        if version_col := self.layout.version:
            target_version = f'{self._name}."{version_col}"'
            is_outdated = (
                f'({target_version} IS NULL OR {target_version} <= s."{version_col}")'
            )
        return self._apply(
            self.layout.incoming(df),
            lambda staging: [
                *self._delete_staged(staging, is_outdated),
                self._insert_new(staging),
            ],
        )

    def replace(self, df: DataFrame) -> int:
        with self._staged(self.layout.incoming(df)) as staging:
            return self._execute(
                f"TRUNCATE TABLE {self._name}", self._insert_all(staging)
            )[-1]

    def refresh(self, df: DataFrame) -> int:
        return self.replace(df)

    def delete(self, df: DataFrame) -> None:
        value_cols = (
            name for name in self.layout.schema.names if name not in self.layout.key
        )
        pairs = ((f'{self._name}."{name}"', f's."{name}"') for name in value_cols)
        values_match = " AND ".join(
            f"({a} = {b} OR {a} IS NULL AND {b} IS NULL)" for a, b in pairs
        )
        self._apply(
            df, lambda staging: self._delete_staged(staging, values_match or "1 = 1")
        )

    def _execute(self, *statements: str) -> list[int]:
        return self._database.execute(self._spark, statements)

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        options = self._database.spark_options()
        return self._spark.read.jdbc(
            self._database.url, source, predicates=predicates, properties=options
        )

    def _ranges(self, condition: str) -> list[str]:
        """Return time-range predicates, one for each JDBC read partition."""
        if self.layout.time is None or self._database.connections == 1:
            return ["1 = 1"]
        time_col = f'"{self.layout.time}"'
        num_partitions = self._database.connections
        query = f"SELECT MIN({time_col}) AS low, MAX({time_col}) AS high FROM {self._name} WHERE {condition}"
        low, high = self._scan(f"({query}) AS span").first()
        if low == high:
            return ["1 = 1"]
        bounds = [
            _timestamp_literal(low + (high - low) * i / num_partitions)
            for i in range(1, num_partitions)
        ]
        inner = [
            f"{time_col} >= {start} AND {time_col} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [f"{time_col} < {bounds[0]}", *inner, f"{time_col} >= {bounds[-1]}"]

    def _apply(
        self, df: DataFrame, build_statements: Callable[[str], list[str]]
    ) -> int:
        """Evaluate `df` once and, if non-empty, stage it and run the generated statements."""
        df = df.select("*").persist()
        try:
            if not df.count():
                return 0
            with self._staged(df) as staging:
                return self._execute(*build_statements(staging))[-1]
        finally:
            df.unpersist()

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging = f"{self._name}_stage_{uuid.uuid4().hex[:8]}"
        encoded_df = df.select(*map(self._to_stored, self.layout.schema))
        self._execute(f"CREATE TABLE {staging} ({self._column_definitions()})")
        try:
            encoded_df.write.jdbc(
                self._database.url, staging, "append", self._database.spark_options()
            )
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _same_key(self) -> str:
        return " AND ".join(
            f'{self._name}."{name}" = s."{name}"' for name in self.layout.key
        )

    def _insert_all(self, staging: str) -> str:
        columns = self.layout.schema.names
        return (
            f"INSERT INTO {self._name} ({_quote_identifiers(columns)})"
            f" SELECT DISTINCT {_quote_identifiers(columns, 's.')} FROM {staging} s"
        )

    def _insert_new(self, staging: str) -> str:
        is_new = f"NOT EXISTS (SELECT 1 FROM {self._name} WHERE {self._same_key()})"
        return f"{self._insert_all(staging)} WHERE {is_new}"

    def _delete_staged(self, staging: str, condition: str) -> list[str]:
        """Build the SQL to delete target rows that match a staged key and `condition`.

        The index and the key range filter avoid comparing a small batch with every target row.
        """
        leading_key = f'"{self.layout.key[0]}"'
        return [
            f"CREATE INDEX {staging.rpartition('.')[2]}_key ON {staging} ({_quote_identifiers(self.layout.key)})",
            f"DELETE FROM {self._name}"
            f" WHERE {leading_key} >= (SELECT MIN(s.{leading_key}) FROM {staging} s)"
            f" AND EXISTS (SELECT 1 FROM {staging} s WHERE {self._same_key()} AND {condition})",
        ]

    def _column_definitions(self) -> str:
        sql_types = dict(_SQL_TYPES)
        if self._database.is_derby:
            sql_types["string"] = _DERBY_TEXT_TYPE
        return ", ".join(
            f'"{column.name}" {sql_types[column.dataType.typeName()]}'
            + (" NOT NULL" if column.name in self.layout.key else "")
            for column in self.layout.schema
        )

    def _to_stored(self, column: StructField) -> Column:
        value = F.col(column.name)
        type_name = column.dataType.typeName()
        if type_name == "timestamp":
            value = timestamp_to_ntz(value)
        elif type_name == "string" and self._database.is_derby:
            # Spark cannot bind a null to Derby's VARCHAR, so a missing terminator encodes null.
            value = F.coalesce(
                F.concat(value, F.lit(_DERBY_TEXT_TERMINATOR)), F.lit("")
            )
        return value.alias(column.name)

    def _from_stored(self, column: StructField) -> Column:
        value = F.col(column.name)
        type_name = column.dataType.typeName()
        if type_name == "timestamp":
            value = ntz_to_timestamp(value)
        elif type_name == "string" and self._database.is_derby:
            value = F.when(
                value.endswith(_DERBY_TEXT_TERMINATOR),
                F.left(value, F.length(value) - 1),
            )
        return value.cast(column.dataType).alias(column.name, metadata={})

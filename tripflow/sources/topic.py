"""Sources and sinks for ride messages. All topics yield the columns of `schemas.MESSAGE_SCHEMA`."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.sources.files import stream_files


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires Spark's Kafka connector package.

    Offsets that the broker no longer retains are skipped instead of failing the job.
    `options` are passed through to the connector, e.g. security settings or `minPartitions`.
    """

    servers: str
    name: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return normalize_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return normalize_kafka_records(
            spark.read.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the `payload` column as unkeyed messages with at-least-once delivery."""
        values = messages.select(F.col("payload").cast("binary").alias("value"))
        values.write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class RecordedTopic:
    """A Parquet recording of a topic that preserves offsets and broker timestamps.

    Parsing is far more expensive than reading. If the recording has fewer row groups than there
    are cores, set `tasks` to repartition the messages into that many partitions first.
    """

    path: str
    max_bytes_per_batch: int | None = None
    tasks: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        max_bytes = self.max_bytes_per_batch
        return self._dealt_out(
            stream_files(spark, self.path, schemas.MESSAGE_SCHEMA, "parquet", max_bytes)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(schemas.MESSAGE_SCHEMA)
        return self._dealt_out(reader.parquet(self.path, recursiveFileLookup=True))

    def _dealt_out(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.tasks, "msg_offset") if self.tasks else messages
        )


@dataclass(frozen=True)
class JsonLinesTopic:
    """A directory of UTF-8 text files with one message per line.

    Partition and offset are null, and the file's modification time is used as `broker_ts`.
    """

    path: str
    max_bytes_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        lines = stream_files(
            spark, self.path, "value string", "text", self.max_bytes_per_batch
        )
        return self._messages(lines)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read.text(self.path, recursiveFileLookup=True))

    def publish(self, messages: DataFrame) -> None:
        """Append the `payload` column to the directory as text files."""
        messages.select(F.col("payload").cast("string")).write.mode("append").text(
            self.path
        )

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            *(
                F.lit(None).cast("long").alias(name)
                for name in schemas.MESSAGE_ID_SCHEMA.names
            ),
            F.col("_metadata.file_modification_time").alias("broker_ts"),
            F.col("value").cast("binary").alias("payload"),
        )


Topic = KafkaTopic | RecordedTopic | JsonLinesTopic

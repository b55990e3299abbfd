"""Topics of keyed messages, backed by Kafka or a directory of Parquet files. Both are read as `TOPIC_SCHEMA`."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, parse_url

from roadpulse.schemas import TOPIC_SCHEMA
from roadpulse.sources import storage

# A task that deduplicates or joins the topics needs a few hundred bytes per message.
MESSAGES_PER_TASK = 500_000

# Files are split across tasks only at row group boundaries, and a default-sized group would hold ten million messages.
MESSAGES_PER_ROW_GROUP = MESSAGES_PER_TASK // 4


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by the Parquet files at or under `path`, with one row per message.

    `options` are passed to Spark's file stream source, for example `maxFilesPerTrigger`.
    """

    path: str
    options: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(TOPIC_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List each file's `path` and `length` without reading its contents."""
        return spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(TOPIC_SCHEMA).options(
            recursiveFileLookup=True, **self.options
        )
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def read_stream_from_latest(
        self, spark: SparkSession, bookmark_path: str
    ) -> DataFrame:
        """Stream the topic, skipping files present at the first start. `bookmark_path` records them for restarts."""
        backlog_json = storage.read_text_file(spark, bookmark_path)
        if not backlog_json:
            backlog_json = json.dumps(
                [urlsplit(uri).path for uri in self.read(spark).inputFiles()]
            )
            storage.write_note(spark, bookmark_path, backlog_json)
        file_path = parse_url("_metadata.file_path", lit("PATH"))
        return self.read_stream(spark).filter(~file_path.isin(json.loads(backlog_json)))

    def write(self, messages_df: DataFrame, name: str) -> None:
        """Write messages to the subdirectory `name`, overwriting any previous write with the same name."""
        with storage.limit_row_group_size(
            messages_df.sparkSession, MESSAGES_PER_ROW_GROUP
        ):
            storage.write(messages_df, f"{self.path}/{name}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, `spark-sql-kafka-0-10`, on the classpath.

    `options`, such as broker security settings, are passed to both the reader and the writer.
    `read_options`, such as `maxOffsetsPerTrigger`, are passed to the reader only.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._subscribe(spark, "earliest")

    def read_stream_from_latest(
        self, spark: SparkSession, bookmark_path: str
    ) -> DataFrame:
        """Stream from the latest offsets on the first start. Restarts resume from the query's checkpoint."""
        return self._subscribe(spark, "latest")

    def write(self, messages_df: DataFrame, name: str) -> None:
        """Publish messages with at-least-once semantics, since Kafka cannot overwrite those of an earlier attempt."""
        to_kafka_records(messages_df).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def _subscribe(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        """Subscribe with `minPartitions` to split offset ranges, so partition count and skew do not limit decoding."""
        min_partitions = str(spark.sparkContext.defaultParallelism)
        options = self._options(
            subscribe=self.name,
            startingOffsets=starting_offsets,
            minPartitions=min_partitions,
        )
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**options | self.read_options)
            .load()
        )

    def _options(self, **base_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **base_options,
            **self.options,
        }


class ConsoleSink:
    """A debugging sink that prints the first messages of each write and persists nothing."""

    def write(self, messages_df: DataFrame, name: str) -> None:
        messages_df.select("msg_key", "payload").show(truncate=False)


Topic = FolderTopic | KafkaTopic
Sink = Topic | ConsoleSink


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to `TOPIC_SCHEMA`.

    Offsets are unique only within a partition, so `message_id` also encodes the partition in its low 16 bits.
    """
    return records_df.selectExpr(
        "shiftleft(offset, 16) + partition as message_id",
        "partition as shard",
        "string(key) as msg_key",
        "string(value) as payload",
        "timestamp as arrived_at",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka `key` and `value` columns.

    If `arrived_at` is present, each key is sent by a single task to preserve its arrival order.
    """
    if "arrived_at" in messages_df.columns:
        messages_df = messages_df.repartition("msg_key").sortWithinPartitions(
            "arrived_at"
        )
    return messages_df.selectExpr("msg_key as key", "payload as value")

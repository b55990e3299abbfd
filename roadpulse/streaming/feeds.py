"""Sources and triggers for streaming jobs: replay recorded topics to the end, or consume live topics until stopped."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.functions.clock import epoch_micros, to_interval_string
from roadpulse.schemas import SIGNALS
from roadpulse.session import temporary_settings
from roadpulse.sources import storage
from roadpulse.sources.tables import DataDir, table_path
from roadpulse.sources.topics import MESSAGES_PER_TASK, FolderTopic, Topic
from roadpulse.streaming.staging import Staging

# Defaults for settings that the session has not configured.
STREAM_DEFAULTS = {
    # RocksDB keeps state off-heap, and disabling row count tracking avoids a read on every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects stateful operators after an update-mode aggregation, which re-emits keys. The jobs deduplicate them.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# Each loaded state store partition holds its own buffers. With many partitions, snapshot and unload each on commit.
LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_PARTITION_CONFIG_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _get_partition_settings(spark: SparkSession, n_messages: int) -> dict[str, str]:
    """Return overrides that raise the scan and state partition counts if too low for a micro-batch of `n_messages`."""
    n_tasks = math.ceil(n_messages / MESSAGES_PER_TASK)
    n_cores = spark.sparkContext.defaultParallelism
    overrides = {
        key: str(n_tasks)
        for key in _PARTITION_CONFIG_KEYS
        if n_tasks > int(spark.conf.get(key, None) or n_cores)
    }
    return (
        overrides | _get_unset_defaults(spark, LARGE_STATE_DEFAULTS)
        if n_tasks > n_cores
        else overrides
    )


def run_queries(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others.

    State uses one partition per core unless the session overrides it. The checkpoint fixes that count on first start.
    """
    defaults = STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    active_queries = []
    try:
        with temporary_settings(spark, _get_unset_defaults(spark, defaults)):
            for writer in writers:
                active_queries.append(writer.start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _validate_checkpoint_feed(spark: SparkSession, folder: str, **feed) -> None:
    """Save the feed config on the first start and reject restarts with a different one.

    Checkpoints track files by path, so a different feed would cause old messages to be reprocessed as new.
    """
    current_config = json.dumps(feed)
    saved_config = storage.read_text_file(spark, f"{folder}/feed")
    if not saved_config:
        storage.write_note(spark, f"{folder}/feed", current_config)
    elif current_config != saved_config:
        raise ValueError(
            f"the job in {folder} began on the feed {saved_config} and cannot resume on {current_config}"
        )


def _subscribe(
    spark: SparkSession, topics: Mapping[str, Topic], folder: str, from_latest: bool
) -> dict[str, DataFrame]:
    if from_latest:
        return {
            name: topic.read_stream_from_latest(spark, f"{folder}/start/{name}")
            for name, topic in topics.items()
        }
    return {name: topic.read_stream(spark) for name, topic in topics.items()}


@dataclass(frozen=True)
class Recorded:
    """A feed that replays the recorded message tables in arrival order, one delivery per micro-batch.

    Messages are split by arrival time into `deliveries` batches of similar size, and also at each time in `cut_at`.
    Batch boundaries are fixed on the job's first start. On restart, it reads any newly added files.
    """

    deliveries: int = 1
    cut_at: Sequence[datetime] = ()

    def open(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        folder: str,
        names: Sequence[str] = SIGNALS,
    ) -> "Playback":
        boundaries = sorted(map(epoch_micros, self.cut_at))
        _validate_checkpoint_feed(
            spark, folder, deliveries=self.deliveries, cut_at=boundaries
        )
        topics = {
            name: FolderTopic(table_path(data_dir, f"{name}_messages"))
            for name in names
        }
        return Playback(
            spark,
            folder,
            Staging(spark, topics, f"{folder}/staging", self.deliveries, boundaries),
        )


@dataclass(frozen=True)
class Playback:
    """A bounded source that replays a recorded feed for one job."""

    spark: SparkSession
    folder: str
    staging: Staging

    has_end = True

    def streams(self, from_latest: bool = False) -> dict[str, DataFrame]:
        """Return one stream per topic. `from_latest` skips messages staged before the job first started."""
        streams = _subscribe(self.spark, self.staging.topics, self.folder, from_latest)
        return {
            name: stream_df.filter("message_id is not null")
            for name, stream_df in streams.items()
        }

    def run(self, *writers: DataStreamWriter, until: datetime | None = None) -> None:
        """Process the rest of the recording, or only what arrived before `until`, one of its cuts.

        Deliveries grow with the recording, so the number of tasks does too.
        """
        self.staging.stage(until)
        with temporary_settings(
            self.spark,
            _get_partition_settings(self.spark, self.staging.delivery_size()),
        ):
            run_queries(
                self.spark, [writer.trigger(availableNow=True) for writer in writers]
            )


@dataclass(frozen=True)
class LiveFeed:
    """A feed of topics written by external producers. The first start skips the backlog unless `from_latest` is False.

    A job runs until stopped or, with `until_caught_up`, until it has consumed the messages available at startup.
    Micro-batches run back to back unless `every` sets a trigger interval, which makes them larger and more efficient.
    """

    topics: Mapping[str, Topic]
    from_latest: bool = True
    until_caught_up: bool = False
    every: timedelta = timedelta(0)

    def open(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        folder: str,
        names: Sequence[str] = SIGNALS,
    ) -> "Subscription":
        topics = {name: self.topics[name] for name in names}
        _validate_checkpoint_feed(
            spark,
            folder,
            live=[topic.name for topic in topics.values()],
            from_latest=self.from_latest,
        )
        return Subscription(spark, folder, self, topics)


@dataclass(frozen=True)
class Subscription:
    """An unbounded source that consumes a live feed for one job."""

    spark: SparkSession
    folder: str
    feed: LiveFeed
    topics: Mapping[str, Topic]

    has_end = False

    def streams(self) -> dict[str, DataFrame]:
        return _subscribe(self.spark, self.topics, self.folder, self.feed.from_latest)

    def run(self, *writers: DataStreamWriter) -> None:
        trigger = (
            {"availableNow": True}
            if self.feed.until_caught_up
            else {"processingTime": to_interval_string(self.feed.every)}
        )
        run_queries(self.spark, [writer.trigger(**trigger) for writer in writers])


Feed = Recorded | LiveFeed
Source = Playback | Subscription

"""Stage unordered recorded topics as files that a stream reads in arrival order."""

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, unix_micros

from roadpulse.functions.clock import EPOCH
from roadpulse.functions.numbers import deterministic_random
from roadpulse.operators.unions import union_tagged
from roadpulse.schemas import TOPIC_SCHEMA
from roadpulse.sources import storage
from roadpulse.sources.topics import MESSAGES_PER_ROW_GROUP, FolderTopic

SAMPLES_PER_DELIVERY = 100

# By default, Spark skips files a week older than the newest, and truncates a micro-batch where its cached listing ends.
_READ_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "maxCachedFiles": 0}


class Staging:
    """Splits a recording into deliveries at arrival-time boundaries (`cuts`) and exposes them as streamable `topics`.

    Without boundaries, the recording is read in place. Otherwise, every delivery is written as the same number of
    files, and Spark reads that many per micro-batch, oldest first. Each file includes a padding row with a null
    `message_id`, so that even a small delivery has the full file count.

    A manifest in `staging_dir` tracks the boundaries and the deliveries staged from each source file, so staging is
    incremental across restarts. Any change to the recording other than appending later messages is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        recording: Mapping[str, FolderTopic],
        staging_dir: str,
        deliveries: int,
        cut_at: Sequence[int],
    ):
        self._spark = spark
        self._recording = recording
        self._folder = staging_dir
        self._deliveries = deliveries
        files = union_tagged(
            {name: topic.files(spark) for name, topic in recording.items()}, "topic"
        ).collect()
        current_files = {
            file.path: {"topic": file.topic, "bytes": file.length, "deliveries": 0}
            for file in files
        }
        self._note = self._last_note()
        if self._note:
            self._check_additions(current_files)
            self._note["files"] = current_files | self._note["files"]
        else:
            boundaries = sorted({*cut_at, *self._even_cuts(current_files, deliveries)})
            self._note = {
                "cuts": boundaries,
                "width": spark.sparkContext.defaultParallelism,
                "staged": 0,
                "files": current_files,
            }
        self._save_note()

    @property
    def cuts(self) -> list[datetime]:
        return [
            EPOCH + timedelta(microseconds=boundary) for boundary in self._note["cuts"]
        ]

    @property
    def topics(self) -> Mapping[str, FolderTopic]:
        if not self.cuts:
            return {
                name: FolderTopic(topic.path, _READ_ALL_FILES_OPTIONS)
                for name, topic in self._recording.items()
            }
        options = _READ_ALL_FILES_OPTIONS | {"maxFilesPerTrigger": self._note["width"]}
        return {
            name: FolderTopic(f"{self._folder}/delivery-*/topic={name}", options)
            for name in self._recording
        }

    def messages(self) -> DataFrame:
        """Return all recorded messages, tagged with their `topic`."""
        return self._read(self._note["files"])

    def delivery_size(self) -> int:
        """Estimate the maximum number of messages in a delivery."""
        return self.messages().count() // max(self._deliveries, 1)

    def stage(self, until: datetime | None = None) -> None:
        """Write the deliveries that end by `until` (all by default). Each filters its scan by arrival time."""
        for delivery_index, (start, end) in enumerate(
            pairwise([None, *self.cuts, None] if self.cuts else [])
        ):
            pending_files = {
                path: file
                for path, file in self._note["files"].items()
                if file["deliveries"] == delivery_index
            }
            if pending_files and (until is None or (end is not None and end <= until)):
                messages_df = self._read(pending_files)
                arrived_at = col("arrived_at")
                messages_df = (
                    messages_df.filter(arrived_at >= start) if start else messages_df
                )
                self._write_delivery(
                    messages_df.filter(arrived_at < end) if end else messages_df
                )
                for file in pending_files.values():
                    file["deliveries"] += 1
                self._note["staged"] += 1
                self._save_note()

    def _write_delivery(self, messages_df: DataFrame) -> None:
        n_files = self._note["width"]
        bucketed_df = messages_df.withColumn(
            "file", pmod(F.hash("message_id"), lit(n_files))
        )
        padding_df = self._spark.range(n_files, numPartitions=1).select(
            col("id").cast("int").alias("file"),
            explode(lit(list(self._recording))).alias("topic"),
        )
        partitioned_df = (
            bucketed_df.unionByName(padding_df, allowMissingColumns=True)
            .repartitionById(n_files, "file")
            .drop("file")
        )
        with storage.limit_row_group_size(self._spark, MESSAGES_PER_ROW_GROUP):
            storage.write(
                partitioned_df,
                f"{self._folder}/delivery-{self._note['staged']:06d}",
                "topic",
            )

    def _read(self, files: Mapping[str, dict]) -> DataFrame:
        paths_by_topic = {
            name: [path for path, file in files.items() if file["topic"] == name]
            for name in self._recording
        }
        reader = self._spark.read.schema(TOPIC_SCHEMA)
        return union_tagged(
            {name: reader.parquet(*paths_by_topic[name]) for name in paths_by_topic},
            "topic",
        )

    def _even_cuts(self, files: Mapping[str, dict], deliveries: int) -> list[int]:
        """Return arrival-time quantiles of a hash-based sample, which, unlike a sketch, is partition-independent."""
        if deliveries == 1:
            return []
        messages_df = self._read(files)
        is_sampled = (
            deterministic_random("topic", "message_id") * messages_df.count()
            <= SAMPLES_PER_DELIVERY * deliveries
        )
        arrival_times = sorted(
            micros
            for (micros,) in messages_df.filter(is_sampled)
            .select(unix_micros("arrived_at"))
            .collect()
        )
        return [
            arrival_times[i * len(arrival_times) // deliveries]
            for i in range(1, deliveries)
            if arrival_times
        ]

    def _check_additions(self, current_files: Mapping[str, dict]) -> None:
        tracked_files = self._note["files"]
        for path, file in tracked_files.items():
            if (
                path not in current_files
                or current_files[path]["bytes"] != file["bytes"]
            ):
                raise ValueError(
                    f"{path} was changed or removed after the job had begun; start it in a new folder"
                )
        if new_files := {
            path: file
            for path, file in current_files.items()
            if path not in tracked_files
        }:
            (min_new_arrival,) = (
                self._read(new_files).agg(F.min(unix_micros("arrived_at"))).first()
            )
            (max_tracked_arrival,) = (
                self._read(tracked_files).agg(F.max(unix_micros("arrived_at"))).first()
            )
            if (
                None not in (min_new_arrival, max_tracked_arrival)
                and min_new_arrival < max_tracked_arrival
            ):
                raise ValueError(
                    "added messages arrived before others that the job has; start it in a new folder"
                )

    def _last_note(self) -> dict | None:
        """Load the latest valid manifest. Versions are never overwritten, so a crash mid-write leaves the previous one."""
        for name in sorted(
            storage.list_names(self._spark, f"{self._folder}/notes"), reverse=True
        ):
            with suppress(json.JSONDecodeError):
                return json.loads(
                    storage.read_text_file(self._spark, f"{self._folder}/notes/{name}")
                )
        return None

    def _save_note(self) -> None:
        version = len(storage.list_names(self._spark, f"{self._folder}/notes"))
        storage.write_note(
            self._spark, f"{self._folder}/notes/{version:06d}", json.dumps(self._note)
        )

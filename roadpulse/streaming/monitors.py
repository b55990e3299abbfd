"""Streaming jobs that monitor topic health and road traffic metrics."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadpulse.functions.clock import (
    HOUR,
    to_interval_string,
    to_micros,
    shift_timestamp,
)
from roadpulse.operators.messages import (
    MAX_LATENESS,
    decode,
    is_valid,
    decode_valid_messages,
)
from roadpulse.operators.ranking import get_max_timestamp
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.sources.tables import DataDir, read_node_registry
from roadpulse.streaming.feeds import Feed, Recorded, Source
from roadpulse.streaming.pairing import (
    SHARD_SKEW,
    completed_events,
    filter_usable_messages,
)
from roadpulse.streaming.sinks import (
    BatchTable,
    build_foreach_batch_writer,
    job_folder,
    union_pending_rows,
)
from roadpulse.streaming.state import (
    micros_to_timestamps,
    read_state,
    to_sorted_arrays,
    with_keyed_state,
)

# A HyperLogLog sketch with 2^14 buckets has a relative error of about 0.8%.
_SKETCH_BITS = 14


def _materialize_latest_aggregates(
    source: Source, aggregates: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Write the aggregates updated by each micro-batch, and return the latest row per key."""
    changelog = BatchTable(
        aggregates.sparkSession, f"{folder}/changes", aggregates.schema
    )
    source.run(
        build_foreach_batch_writer(aggregates, folder, changelog.write, "update")
    )
    return changelog.read_newest(keys)


def stream_active_nodes(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_disorder: timedelta | None = None,
) -> DataFrame:
    """Count valid messages and estimate distinct nodes per topic and arrival hour, with one HLL sketch per group.

    If `max_disorder` is set, an hour's state is evicted once both topics have advanced that far past it.
    """
    folder = job_folder(spark, work_dir, "active_nodes")
    source = feed.open(spark, data_dir, folder)
    topics = source.streams()
    if max_disorder is not None:
        topics = {
            name: stream.withWatermark("arrived_at", to_interval_string(max_disorder))
            for name, stream in topics.items()
        }
    hourly_groups = decode_valid_messages(topics).groupBy(
        "topic", window("arrived_at", to_interval_string(HOUR))
    )
    activity = hourly_groups.agg(
        count("*").alias("n_messages"),
        hll_sketch_estimate(hll_sketch_agg("node_id", _SKETCH_BITS)).alias(
            "approx_nodes"
        ),
    )
    report = activity.selectExpr(
        "topic", "window.start as arrival_hour", "n_messages", "approx_nodes"
    )
    return _materialize_latest_aggregates(
        source, report, folder, ["topic", "arrival_hour"]
    )


def stream_join_fanout(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Find slots where duplicates would make a naive join of the topics fan out, without materializing the pairs."""
    folder = job_folder(spark, work_dir, "join_fanout")
    source = feed.open(spark, data_dir, folder)
    speed = when(col("topic") == "speed", col("reading"))
    n_speed = count(speed)
    n_volume = count("*") - count(speed)
    slots = (
        filter_usable_messages(source.streams(), max_lateness)
        .groupBy(*SLOT_KEY)
        .agg(
            n_speed.alias("n_speed"),
            n_volume.alias("n_volume"),
            (n_speed * n_volume).alias("n_pairs"),
            F.min(speed).alias("min_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    return _materialize_latest_aggregates(
        source, slots.where("n_pairs > 1"), folder, SLOT_KEY
    )


def stream_region_speed_windows(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Compute mean speed and total volume of on-time events per region, in one-hour windows sliding by 15 minutes.

    Each micro-batch writes partial sums per window to `window_sums`, so open windows are also up to date.
    """
    folder = job_folder(spark, work_dir, "region_windows")
    source = feed.open(spark, data_dir, folder)
    regions = read_node_registry(spark, data_dir).where("region_id is not null")

    def sum_by_window(events: DataFrame) -> DataFrame:
        windows = events.groupBy(
            "region_id", window("slot_ts", "60 minutes", "15 minutes")
        )
        return windows.agg(
            count("*").alias("n"),
            F.sum("speed").alias("speed"),
            F.sum("volume").alias("volume"),
        )

    events = completed_events(source.streams(), max_lateness).join(regions, "node_id")
    partial_sums = BatchTable(
        spark, f"{folder}/window_sums", sum_by_window(events).schema
    )
    source.run(
        build_foreach_batch_writer(
            events,
            folder,
            lambda batch, batch_id: partial_sums.write(sum_by_window(batch), batch_id),
            "update",
        )
    )
    return (
        partial_sums.read()
        .groupBy("region_id", col("window.start").alias("window_start"))
        .agg(
            expr("sum(n) as n_events"),
            expr("sum(speed) / sum(n) as mean_speed"),
            expr("sum(volume) as total_volume"),
        )
    )


class _InactivityAlertProcessor(StatefulProcessor):
    """Track each node's last arrival time. A timer raises an alert, and the node's next message resolves it."""

    variable, fields = "last_heard", "last_heard_at bigint"
    schema = "node_id bigint, last_heard_at timestamp, resumed_at timestamp"

    def __init__(self, max_silence: timedelta):
        self._max_silence = to_micros(max_silence)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._last_heard = handle, handle.getValueState(
            self.variable, self.fields
        )

    def _deadline_ms(self, last_heard_at: int) -> int:
        return (last_heard_at + self._max_silence) // 1000 + 1

    def handleInputRows(
        self, key, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        intervals = to_sorted_arrays(rows, ["first_at"])
        state = self._last_heard.get()
        if state:
            self._handle.deleteTimer(self._deadline_ms(state[0]))
        last_seen = np.maximum.accumulate(
            np.append(state or intervals["first_at"][0], intervals["last_at"])
        )
        self._last_heard.update((int(last_seen[-1]),))
        self._handle.registerTimer(self._deadline_ms(int(last_seen[-1])))
        gap_idx = np.flatnonzero(
            intervals["first_at"] - last_seen[:-1] > self._max_silence
        )
        if len(gap_idx):
            gaps = {
                "last_heard_at": last_seen[gap_idx],
                "resumed_at": intervals["first_at"][gap_idx],
            }
            yield pd.DataFrame({"node_id": key[0], **gaps})

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(
            [
                {
                    "node_id": key[0],
                    "last_heard_at": self._last_heard.get()[0],
                    "resumed_at": None,
                }
            ]
        )


def stream_silent_nodes(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_silence: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return the start and end of each gap longer than `max_silence` in a node's valid speed messages.

    A row is written to `alerts` when the arrival-time watermark, which invalid messages also advance, passes a node's
    timeout, and another with `resumed_at` as soon as the node resumes. Messages are pre-aggregated to each node's first
    and last arrival per tumbling window of `max_silence`, since no reportable gap fits inside one window.
    """
    folder = job_folder(spark, work_dir, "silent_nodes")
    source = feed.open(spark, data_dir, folder, ["speed"])
    watermarked = decode(source.streams()).withWatermark(
        "arrived_at", to_interval_string(SHARD_SKEW)
    )
    # Reference the watermark column so that Spark does not push the filter below the watermark.
    valid_messages = watermarked.where(
        col("arrived_at").eqNullSafe(when(is_valid(), col("arrived_at")))
    )
    intervals = valid_messages.groupBy(
        "node_id", window("arrived_at", to_interval_string(max_silence))
    ).agg(F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
    alert_updates = with_keyed_state(
        intervals.drop("window"),
        ["node_id"],
        _InactivityAlertProcessor(max_silence),
        _InactivityAlertProcessor.schema,
        True,
    )
    table = BatchTable(spark, f"{folder}/alerts", alert_updates.schema)
    source.run(build_foreach_batch_writer(alert_updates, folder, table.write, "update"))

    alerts = table.read()
    if source.has_end:
        nodes = read_state(
            spark,
            folder,
            "node_id bigint",
            _InactivityAlertProcessor.fields,
            variable=_InactivityAlertProcessor.variable,
        )
        nodes = micros_to_timestamps(
            nodes.withColumn("resumed_at", lit(None).cast("bigint")),
            _InactivityAlertProcessor.schema,
        )
        is_inactive = shift_timestamp("last_heard_at", max_silence) < get_max_timestamp(
            source.staging.messages(), "arrived_at"
        )
        alerts = union_pending_rows(alerts, nodes.where(is_inactive), folder)
    return alerts.groupBy("node_id", "last_heard_at").agg(
        F.min("resumed_at").alias("resumed_at")
    )

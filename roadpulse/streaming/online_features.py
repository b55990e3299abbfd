"""Streaming jobs that compute the model's online features."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.enrich import enrich
from roadpulse.operators.messages import MAX_LATENESS, select_complete_events
from roadpulse.schemas import FEATURES, HISTORY_ROWS
from roadpulse.sources.tables import DataDir, read_node_registry
from roadpulse.streaming.feeds import Feed, Recorded
from roadpulse.streaming.histories import (
    CompletionOrderProcessor,
    SlotOrderProcessor,
    SessionizedSlotOrderProcessor,
    read_pending_rows,
    read_histories,
    apply_history_processor,
)
from roadpulse.streaming.pairing import closed_slots, completed_events
from roadpulse.streaming.sinks import (
    AppendTable,
    BatchTable,
    get_checkpoint_path,
    build_foreach_batch_writer,
    job_folder,
    union_pending_rows,
)


def _build_feature_rows(
    history_features: DataFrame, registry: DataFrame, *extra_columns: str
) -> DataFrame:
    return enrich(history_features, registry, "slot_ts").selectExpr(
        "node_id", "slot_ts as event_ts", *extra_columns, *FEATURES
    )


def stream_online_features(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=2),
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Append a feature row as soon as an event is complete. A late event is treated as its node's most recent."""
    folder = job_folder(spark, work_dir, "online_features")
    source = feed.open(spark, data_dir, folder)
    history_features = apply_history_processor(
        completed_events(source.streams(), max_lateness), CompletionOrderProcessor()
    )
    features = _build_feature_rows(
        history_features, read_node_registry(spark, data_dir)
    )
    table = BatchTable(spark, f"{folder}/features", features.schema)
    source.run(build_foreach_batch_writer(features, folder, table.write, "update"))
    return table.read()


def _build_closed_slot_features(
    spark: SparkSession,
    data_dir: DataDir,
    folder: str,
    feed: Feed,
    max_lateness: timedelta,
    processor: SlotOrderProcessor,
    *extra_columns: str,
) -> DataFrame:
    source = feed.open(spark, data_dir, folder)
    registry = read_node_registry(spark, data_dir)
    history_features = apply_history_processor(
        select_complete_events(closed_slots(source.streams(), max_lateness)), processor
    )
    table = AppendTable(
        _build_feature_rows(history_features, registry, *extra_columns), folder
    )
    source.run(table.writer())
    if not source.has_end:
        return table.read()
    pending_features = _build_feature_rows(
        read_pending_rows(spark, folder, processor), registry, *extra_columns
    )
    return union_pending_rows(table.read(), pending_features, folder)


def stream_features_time_ordered(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=3),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Append feature rows in event-time order, each once the watermark has passed its slot."""
    folder = job_folder(spark, work_dir, "time_ordered_features")
    return _build_closed_slot_features(
        spark, data_dir, folder, feed, max_lateness, SlotOrderProcessor()
    )


def stream_features_idle_reset(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=2),
    max_lateness: timedelta = MAX_LATENESS,
    max_gap: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Compute features in event-time order. A node idle for longer than `max_gap` is reset and must warm up again."""
    folder = job_folder(spark, work_dir, "idle_reset_features")
    return _build_closed_slot_features(
        spark,
        data_dir,
        folder,
        feed,
        max_lateness,
        SessionizedSlotOrderProcessor(max_gap),
        "run_start",
    )


def export_node_state(histories: DataFrame) -> DataFrame:
    """Convert the output of `read_histories` to a human-readable form, with speeds ordered newest first."""
    return histories.selectExpr(
        "node_id",
        "n_events",
        "timestamp_micros(last_slot) as last_event_ts",
        "reverse(speeds) as last_speeds",
        f"size(speeds) >= {HISTORY_ROWS} as is_warm",
    )


def stream_node_state(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Run the history processor over the topics, and export the per-node state from the checkpoint."""
    folder = job_folder(spark, work_dir, "node_state")
    source = feed.open(spark, data_dir, folder)
    history_features = apply_history_processor(
        completed_events(source.streams(), max_lateness), CompletionOrderProcessor()
    )
    source.run(
        history_features.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", get_checkpoint_path(folder))
    )
    return export_node_state(read_histories(spark, folder))

"""Streaming jobs that ingest, deduplicate and join the speed and volume topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from roadpulse.functions.clock import HOUR, floor_time
from roadpulse.operators.enrich import enrich
from roadpulse.operators.messages import (
    MAX_LATENESS,
    decode,
    is_complete_event,
    is_valid,
    select_rejected_messages,
    extract_rejected_messages,
)
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.schemas import EVENT_SCHEMA
from roadpulse.session import cached
from roadpulse.sources.tables import DataDir, read_node_registry
from roadpulse.streaming.feeds import Feed, Recorded
from roadpulse.streaming.pairing import (
    closed_slots,
    completed_events,
    deduplicate_messages,
    read_open_slots,
)
from roadpulse.streaming.sinks import (
    AppendTable,
    BatchTable,
    build_foreach_batch_writer,
    job_folder,
    build_dead_letter_writer,
    union_pending_rows,
)


def _select_valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(is_valid()).drop("payload", "status")


def stream_ingest_quarantine(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
) -> DataFrame:
    """Write valid messages to `landed` and the rest to `quarantine`, and count by topic, arrival hour and status."""
    folder = job_folder(spark, work_dir, "ingest")
    source = feed.open(spark, data_dir, folder)
    decoded = decode(source.streams()).drop("msg_key", "slot_ts")
    decoded = decoded.withColumn("payload", when(~is_valid(), col("payload")))
    landed = BatchTable(
        spark, f"{folder}/landed", _select_valid_messages(decoded).schema
    )
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", select_rejected_messages(decoded).schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            landed.write(_select_valid_messages(messages), batch_id)
            quarantine.write(select_rejected_messages(messages), batch_id)

    source.run(build_foreach_batch_writer(decoded, folder, write_batch))
    all_messages = (
        landed.read()
        .withColumn("status", lit("ok"))
        .unionByName(quarantine.read(), allowMissingColumns=True)
    )
    hourly_groups = all_messages.groupBy(
        "topic", floor_time("arrived_at", HOUR).alias("arrival_hour"), "status"
    )
    return hourly_groups.agg(count("*").alias("n_messages"))


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Keep the first valid message per topic, node and slot, dropping duplicates however late they arrive."""
    folder = job_folder(spark, work_dir, "first_messages")
    source = feed.open(spark, data_dir, folder)
    deduplicated = deduplicate_messages(source.streams(), max_lateness)
    table = BatchTable(spark, f"{folder}/rows", deduplicated.schema)
    source.run(build_foreach_batch_writer(deduplicated, folder, table.write, "update"))
    return table.read()


def stream_enriched_events(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Join speed and volume on node and slot, and add attributes and calendar fields. Unregistered nodes are kept."""
    folder = job_folder(spark, work_dir, "enriched_events")
    source = feed.open(spark, data_dir, folder)
    events = completed_events(source.streams(), max_lateness).withColumnRenamed(
        "slot_ts", "event_ts"
    )
    enriched = enrich(
        events, read_node_registry(spark, data_dir), "event_ts", "left"
    ).to(StructType.fromDDL(EVENT_SCHEMA))
    table = BatchTable(spark, f"{folder}/rows", enriched.schema)
    source.run(build_foreach_batch_writer(enriched, folder, table.write, "update"))
    return table.read()


def stream_join_bounded_wait(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=2),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Join on-time speed and volume messages with bounded state, and dead-letter late and future-dated ones."""
    folder = job_folder(spark, work_dir, "on_time_events")
    source = feed.open(spark, data_dir, folder)
    topics = source.streams()
    events = completed_events(topics, max_lateness).withColumnRenamed(
        "slot_ts", "event_ts"
    )
    table = BatchTable(spark, f"{folder}/rows", events.schema)
    events_writer = build_foreach_batch_writer(events, folder, table.write, "update")
    source.run(
        events_writer,
        build_dead_letter_writer(
            extract_rejected_messages(topics, max_lateness), folder
        ),
    )
    return table.read()


def _select_unpaired_messages(slots: DataFrame) -> DataFrame:
    return slots.filter(~is_complete_event()).selectExpr(
        *SLOT_KEY,
        "if(speed is null, 'volume', 'speed') as topic",
        "coalesce(speed_id, volume_id) as message_id",
        "coalesce(speed, volume) as reading",
    )


def stream_unpaired_messages(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Return on-time messages that have no on-time match in the other topic."""
    folder = job_folder(spark, work_dir, "unpaired_messages")
    source = feed.open(spark, data_dir, folder)
    table = AppendTable(
        _select_unpaired_messages(closed_slots(source.streams(), max_lateness)), folder
    )
    source.run(table.writer())
    if not source.has_end:
        return table.read()
    return union_pending_rows(
        table.read(),
        _select_unpaired_messages(read_open_slots(spark, folder, operator=0)),
        folder,
    )

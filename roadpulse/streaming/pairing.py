"""Deduplicate and pair the topics using Spark's built-in stateful operators, keyed by node and slot.

Without a lateness limit, state is retained indefinitely because a duplicate or a match may still arrive. With a
limit, messages that exceed it are dropped, and a watermark evicts slots that can no longer receive messages.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, min_by, struct, when

from roadpulse.functions.clock import to_interval_string, floor_to_slot
from roadpulse.operators.messages import (
    Topics,
    decode,
    select_complete_events,
    first_messages_per_slot,
    flag_late_or_future,
    is_valid,
    decode_valid_messages,
    with_arrival_order,
)
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.operators.unions import union_all
from roadpulse.schemas import SIGNALS, SLOT_DURATION
from roadpulse.streaming.state import read_state

# Extra watermark delay on top of the allowed lateness, since a topic's shards are not consumed exactly in sync.
SHARD_SKEW = timedelta(minutes=1)

_FIRST_MESSAGE_FIELDS = {
    "arrived_at": "timestamp",
    "message_id": "bigint",
    "topic": "string",
    "reading": "double",
}


def get_watermark_delay(max_lateness: timedelta) -> timedelta:
    """Return how far a slot must lag the latest on-time slot before it can no longer receive on-time messages.

    An on-time message's event time is at most `max_lateness` ahead of broker time, and its slot starts less than
    `max_lateness` plus one slot behind broker time.
    """
    return 2 * max_lateness + SLOT_DURATION + SHARD_SKEW


def _filter_on_time_messages(topics: Topics, max_lateness: timedelta) -> DataFrame:
    """Return valid messages within `max_lateness`, with a watermark on `slot_ts` that tracks the slower topic.

    Rejected messages use their arrival time to keep the watermark advancing, and are dropped downstream of it.
    """
    watermarked = []
    for name, stream in topics.items():
        messages = flag_late_or_future(decode({name: stream}), max_lateness)
        valid_slot = when(is_valid(), col("slot_ts"))
        # Spark pushes a filter below the watermark unless it references `slot_ts`, as the final filter here does.
        # Making `node_id` non-nullable stops downstream joins from inferring a null check that would be pushed down.
        columns = {
            "own_slot": valid_slot,
            "slot_ts": coalesce(valid_slot, floor_to_slot("arrived_at")),
            "node_id": coalesce("node_id", lit(0)),
        }
        watermarked.append(
            messages.withColumns(columns).withWatermark(
                "slot_ts", to_interval_string(get_watermark_delay(max_lateness))
            )
        )
    return union_all(watermarked).filter("slot_ts <=> own_slot")


def filter_usable_messages(topics: Topics, max_lateness: timedelta | None) -> DataFrame:
    """Return valid messages. With `max_lateness`, keep only on-time ones and add a watermark to expire slot state."""
    return (
        decode_valid_messages(topics)
        if max_lateness is None
        else _filter_on_time_messages(topics, max_lateness)
    )


def _deduplicate_updates(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row per key, since an aggregation re-emits a key for every retried message.

    The keys are reversed to force a shuffle, since Spark 4.1 cannot open another state store in an aggregation's task.
    """
    return aggregates.dropDuplicates(keys[::-1])


def deduplicate_messages(
    topics: Topics, max_lateness: timedelta | None = None
) -> DataFrame:
    """Emit the first message per topic, node and slot in the micro-batch where it arrives. Runs in update mode."""
    keys = ["topic", *SLOT_KEY]
    first_messages = (
        with_arrival_order(filter_usable_messages(topics, max_lateness))
        .groupBy(*keys)
        .agg(
            min_by("message_id", "arrival_order").alias("message_id"),
            F.min("arrived_at").alias("arrived_at"),
            min_by("event_ts", "arrival_order").alias("event_ts"),
            min_by("reading", "arrival_order").alias("reading"),
        )
    )
    return _deduplicate_updates(first_messages, keys)


def completed_events(
    topics: Topics, max_lateness: timedelta | None = None
) -> DataFrame:
    """Emit each event once, in the micro-batch that completes its speed and volume pair. Runs in update mode."""
    return _deduplicate_updates(
        select_complete_events(
            first_messages_per_slot(filter_usable_messages(topics, max_lateness))
        ),
        SLOT_KEY,
    )


def _pivot_first_messages(slots: DataFrame) -> DataFrame:
    """Pivot `firsts`, an unordered array of each topic's first message, to the `first_messages_per_slot` schema."""
    columns = []
    for topic in SIGNALS:
        first_message = f"get(firsts, int(array_position(firsts.topic, '{topic}')) - 1)"
        columns += [
            f"{first_message}.reading as {topic}",
            f"{first_message}.message_id as {topic}_id",
        ]
    return slots.selectExpr(
        *SLOT_KEY, *columns, "array_max(firsts.arrived_at) as completed_at"
    )


def closed_slots(topics: Topics, max_lateness: timedelta) -> DataFrame:
    """Emit `first_messages_per_slot` of the on-time messages as the watermark passes each slot. Runs in append mode.

    Every slot emitted by a micro-batch is later than all slots emitted by previous micro-batches.
    """
    first_messages = (
        F.min(when(col("topic") == topic, struct(*_FIRST_MESSAGE_FIELDS)))
        for topic in SIGNALS
    )
    return _pivot_first_messages(
        _filter_on_time_messages(topics, max_lateness)
        .groupBy(*SLOT_KEY)
        .agg(array(*first_messages).alias("firsts"))
    )


def read_open_slots(spark: SparkSession, folder: str, operator: int) -> DataFrame:
    """Read the slots still buffered by `closed_slots` in the job in `folder`, given its stateful `operator` ID."""
    message_type = f"struct<{', '.join(f'{name} {data_type}' for name, data_type in _FIRST_MESSAGE_FIELDS.items())}>"
    state = read_state(
        spark,
        folder,
        "node_id bigint, slot_ts timestamp",
        f"one {message_type}, other {message_type}",
        operator,
    )
    return _pivot_first_messages(state.withColumn("firsts", array("one", "other")))

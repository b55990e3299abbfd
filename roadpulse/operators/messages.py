"""Decode and pair topic messages. Every transformation supports batch and streaming DataFrames."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull, when

from roadpulse.functions.clock import (
    to_micros,
    micros_between,
    floor_to_slot,
    time_id_sort_key,
)
from roadpulse.functions.payloads import (
    is_canonical_payload,
    parse_payload,
    extract_parsed_fields,
    extract_canonical_fields,
)
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.operators.unions import union_tagged
from roadpulse.schemas import SIGNALS

# Raw messages keyed by topic name.
Topics = Mapping[str, DataFrame]

# Maximum difference between arrival time and event time, in either direction, for jobs that limit lateness.
MAX_LATENESS = timedelta(minutes=30)

# An event is a node and slot with both a speed and a volume.
EVENT_COLUMNS = (*SLOT_KEY, *SIGNALS, "completed_at")


def decode(topics: Topics) -> DataFrame:
    """Decode every message, adding `topic`, `event_ts`, `slot_ts`, `node_id`, `reading` and `status`.

    The three payload fields are decoded independently and are null if invalid. `status` is 'ok', or the first
    failed check: 'bad_json', 'bad_timestamp', 'bad_node' or 'bad_value'. Malformed payloads never raise.
    """
    parsed = when(~is_canonical_payload("payload"), parse_payload("payload"))
    fields = when(isnull("parsed"), extract_canonical_fields("payload")).otherwise(
        extract_parsed_fields("payload", "parsed")
    )
    messages = union_tagged(topics, "topic").withColumn("parsed", parsed)
    # Expand the fields with a generator. With a projection, every downstream filter would recompute them.
    typed = messages.withColumn("fields", fields).selectExpr(
        "*", "inline_outer(array(fields))"
    )
    status = expr("""case when not is_object then 'bad_json'
                when event_ts is null then 'bad_timestamp'
                when node_id is null then 'bad_node'
                when reading is null then 'bad_value'
                else 'ok' end""")
    return typed.withColumns(
        {"slot_ts": floor_to_slot("event_ts"), "status": status}
    ).drop("parsed", "fields", "is_object")


def is_valid() -> Column:
    return col("status") == "ok"


def decode_valid_messages(topics: Topics) -> DataFrame:
    return decode(topics).filter(is_valid())


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection reason."""
    return decoded.filter(~is_valid()).select(
        "topic", "message_id", "arrived_at", "payload", "status"
    )


def flag_late_or_future(decoded: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Flag valid messages as 'late' or 'future' if arrival and event time differ by more than `max_lateness`.

    The check uses only the message itself, so it is independent of micro-batch boundaries, and one producer's
    clock skew cannot make other messages look late.
    """
    delay = micros_between("event_ts", "arrived_at")
    limit = to_micros(max_lateness)
    status = (
        when(~is_valid(), col("status"))
        .when(delay > limit, "late")
        .when(delay < -limit, "future")
    )
    return decoded.withColumn("status", status.otherwise("ok"))


def extract_rejected_messages(
    topics: Topics, max_lateness: timedelta | None = None
) -> DataFrame:
    """Return the topics' rejected messages. Without a lateness limit, canonical payloads need not be decoded."""
    if max_lateness is not None:
        return select_rejected_messages(
            flag_late_or_future(decode(topics), max_lateness)
        )
    return select_rejected_messages(
        decode(
            {
                name: messages.filter(~is_canonical_payload("payload"))
                for name, messages in topics.items()
            }
        )
    )


def with_arrival_order(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "arrival_order", time_id_sort_key("arrived_at", "message_id")
    )


def first_messages_per_slot(valid_messages: DataFrame) -> DataFrame:
    """Return the value and id of each topic's first message per node and slot.

    The columns are `speed`, `speed_id`, `volume`, `volume_id` and `completed_at`, the later of the two arrival times.
    A single aggregation deduplicates and pairs the topics. Unlike a join it cannot fan out on duplicates, and
    partial aggregation reduces a hot node's messages before the shuffle.
    """
    first_message_aggs, arrival_aggs = [], []
    for topic in SIGNALS:
        topic_filter = f"filter (where topic = '{topic}')"
        first_message_aggs.append(
            expr(f"min_by(reading, arrival_order) {topic_filter} as {topic}")
        )
        first_message_aggs.append(
            expr(f"min_by(message_id, arrival_order) {topic_filter} as {topic}_id")
        )
        arrival_aggs.append(expr(f"min(arrived_at) {topic_filter}"))
    return (
        with_arrival_order(valid_messages)
        .groupBy(*SLOT_KEY)
        .agg(*first_message_aggs, greatest(*arrival_aggs).alias("completed_at"))
    )


def is_complete_event() -> Column:
    """Check whether a row from `first_messages_per_slot` has both a speed and a volume."""
    return expr("speed is not null and volume is not null")


def select_complete_events(slots: DataFrame) -> DataFrame:
    return slots.filter(is_complete_event()).select(*EVENT_COLUMNS)


def build_recorded_events(topics: Topics) -> DataFrame:
    """Build complete events from recorded topics, with no lateness limit."""
    return select_complete_events(
        first_messages_per_slot(decode_valid_messages(topics))
    )

"""Build events and history features from every message, including duplicates.

Each message is paired with the other topic's first message in its slot, so a slot with k speeds and m volumes yields
k + m - 1 events, not k * m. Events per node are not bounded by the slot grid here, so pairing is keyed by period and
node bucket. To handle skew, a hot period sends only its first 12 and last 12 events to the node's history. All of its
events also go to a separate block, in another task, which computes features from the 13th on without prior state.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadpulse.functions.clock import floor_time, to_micros
from roadpulse.operators.blocks import MIN_BLOCK_ROWS
from roadpulse.operators.messages import Topics
from roadpulse.schemas import HISTORY_ROWS, SIGNALS
from roadpulse.streaming.histories import HistoryState, SlotOrderProcessor
from roadpulse.streaming.pairing import filter_usable_messages
from roadpulse.streaming.state import ColumnArrays, to_sorted_arrays, with_keyed_state

PERIOD = timedelta(hours=1)

# Bucket nodes because each state key costs milliseconds per micro-batch, far more than a node's few messages in a period.
NODE_BUCKETS = 64

# Sentinel ID for the block that holds the node's history. Other block IDs are period start times, which are never -1.
_NODE_BLOCK = -1

# Binary layout of messages serialized to the state store.
_MESSAGE_DTYPE = np.dtype(
    [
        ("node_id", "<i8"),
        ("slot_ts", "<i8"),
        ("arrived_at", "<i8"),
        ("message_id", "<i8"),
        ("reading", "<f8"),
        ("is_volume", "?"),
    ]
)
_EVENT_ORDER = ("slot_ts", "completed_at", "speed_id", "volume_id")
_EVENT_FIELDS = (
    "slot_ts bigint, completed_at bigint, speed_id bigint, volume_id bigint, speed double, volume double, "
    "node_id bigint, block bigint, is_copy boolean"
)


def _find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each row's run of equal keys."""
    change_idx = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    bounds = np.concatenate([[0], change_idx, [len(keys[0])]])
    return np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(
        bounds[1:], np.diff(bounds)
    )


def _pair(
    buffered: np.ndarray, incoming: np.ndarray
) -> tuple[ColumnArrays, np.ndarray]:
    """Merge arrival-ordered `incoming` messages with `buffered`, and return the new events and messages to retain."""
    messages = np.concatenate([buffered, incoming])
    sort_idx = np.lexsort(
        [messages[name] for name in ("is_volume", "slot_ts", "node_id")]
    )
    messages, is_new, row_idx = (
        messages[sort_idx],
        sort_idx >= len(buffered),
        np.arange(len(messages)),
    )
    is_volume = messages["is_volume"]
    first_speed, stop = _find_run_bounds(messages["node_id"], messages["slot_ts"])
    n_speeds_before = np.append(0, np.cumsum(~is_volume))
    first_volume = first_speed + n_speeds_before[stop] - n_speeds_before[first_speed]
    is_complete = (first_speed < first_volume) & (first_volume < stop)

    # Skip each slot's first volume, since the first speed already produces that pair.
    pairs = np.where(is_volume, [first_speed, row_idx], [row_idx, first_volume])[
        :, is_complete & (row_idx != first_volume)
    ]
    speeds, volumes = messages[pairs[:, is_new[pairs].any(axis=0)]]
    events = {
        "node_id": speeds["node_id"],
        "slot_ts": speeds["slot_ts"],
        "completed_at": np.maximum(speeds["arrived_at"], volumes["arrived_at"]),
        "speed_id": speeds["message_id"],
        "volume_id": volumes["message_id"],
        "speed": speeds["reading"],
        "volume": volumes["reading"],
    }
    return (
        events,
        messages[~is_complete | (row_idx == first_speed) | (row_idx == first_volume)],
    )


def _route_events_to_blocks(events: ColumnArrays, period: int) -> pd.DataFrame:
    """Assign a period's events to blocks, returning one row per event and target `block`."""
    sort_idx = np.lexsort(
        [events[name] for name in reversed(("node_id", *_EVENT_ORDER, *SIGNALS))]
    )
    (start, stop), row_idx = _find_run_bounds(events["node_id"][sort_idx]), np.arange(
        len(sort_idx)
    )
    is_hot_key = stop - start > HISTORY_ROWS + MIN_BLOCK_ROWS
    routes = [
        (~is_hot_key | (row_idx < start + HISTORY_ROWS), _NODE_BLOCK, False),
        (is_hot_key & (row_idx >= stop - HISTORY_ROWS), _NODE_BLOCK, True),
        (is_hot_key, period, False),
    ]
    masks, blocks, copy_flags = map(np.array, zip(*routes, strict=True))
    route_idx, event_idx = np.nonzero(masks)
    routed = {
        name: events[name][sort_idx[event_idx]]
        for name in (*_EVENT_ORDER, *SIGNALS, "node_id")
    }
    return pd.DataFrame(
        routed | {"block": blocks[route_idx], "is_copy": copy_flags[route_idx]}
    )


class _MessagePairingProcessor(StatefulProcessor):
    """Pair messages per bucket and period. State holds each complete slot's first pair and all unmatched messages."""

    def __init__(self, expire_state: bool):
        self._expires = expire_state

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._kept = handle, handle.getValueState(
            "messages", "messages binary"
        )

    def handleInputRows(
        self, key, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        _, period = key
        (state_bytes,), incoming = self._kept.get() or (b"",), to_sorted_arrays(
            rows, ["arrived_at", "message_id"]
        )
        records = np.rec.fromarrays(
            [incoming[name] for name in _MESSAGE_DTYPE.names], dtype=_MESSAGE_DTYPE
        )
        events, retained_messages = _pair(
            np.frombuffer(state_bytes, _MESSAGE_DTYPE), records
        )
        self._kept.update((retained_messages.tobytes(),))
        if self._expires and not state_bytes:
            self._handle.registerTimer((period + to_micros(PERIOD)) // 1000)
        if len(events["node_id"]):
            yield _route_events_to_blocks(events, period)

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        self._kept.clear()
        return iter(())


class _BatchSlotOrderProcessor(SlotOrderProcessor):
    """Process events by micro-batch, then by slot. Rows flagged `is_copy` update the history but are not emitted."""

    order = _EVENT_ORDER

    def handleInputRows(
        self, key, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        node_id, block = key
        old_state = HistoryState(*self._state.get() or ())
        events = to_sorted_arrays(rows, self.order)
        new_state, features = self.advance(old_state, events)
        if block == _NODE_BLOCK:
            self._save(old_state, new_state)
        feature_rows = pd.DataFrame({"node_id": node_id, **features})
        yield feature_rows[
            ~events["is_copy"][len(events["is_copy"]) - len(feature_rows) :]
        ]


def build_per_message_features(
    topics: Topics, max_lateness: timedelta | None = None
) -> DataFrame:
    """Emit history features for every message once its slot is complete, starting at each node's 13th event."""
    messages = filter_usable_messages(topics, max_lateness).withColumn(
        "is_volume", col("topic") == "volume"
    )
    bucket = pmod(xxhash64("node_id"), lit(NODE_BUCKETS)).alias("bucket")
    keyed_messages = messages.select(
        bucket, floor_time("slot_ts", PERIOD).alias("period"), *_MESSAGE_DTYPE.names
    )
    expire_state = max_lateness is not None
    processor = _BatchSlotOrderProcessor()
    events = with_keyed_state(
        keyed_messages,
        ["bucket", "period"],
        _MessagePairingProcessor(expire_state),
        _EVENT_FIELDS,
        expire_state,
    )
    return with_keyed_state(events, ["node_id", "block"], processor, processor.schema)

"""Compute lag and rolling mean features from keyed state that holds each node's most recent speeds.

Input events are already paired, one per node and slot, so even a hot node contributes at most 288 per day.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadpulse.functions.clock import to_micros
from roadpulse.operators.messages import select_complete_events
from roadpulse.schemas import (
    HISTORY_FEATURES,
    HISTORY_ROWS,
    LAGS,
    SIGNALS,
    SLOT_DURATION,
    ROLLING_MEAN,
    label_name,
)
from roadpulse.session import get_shuffle_parallelism
from roadpulse.streaming.pairing import read_open_slots
from roadpulse.streaming.state import (
    ColumnArrays,
    to_micros_schema,
    micros_to_timestamps,
    read_state,
    to_sorted_arrays,
    timestamps_to_micros,
    with_keyed_state,
)

HISTORY_FEATURE_SCHEMA = ", ".join(
    [
        "node_id bigint",
        "slot_ts timestamp",
        *(f"{name} double" for name in (*SIGNALS, *HISTORY_FEATURES)),
    ]
)

_NODES_PER_SLICE = 256
_STATE_VARIABLE = "history"
_HISTORY_STATE_SCHEMA = "speeds array<double>, n_events bigint, last_slot bigint, last_volume double, run_start bigint"


class HistoryState(NamedTuple):
    """Per-node state. `speeds` holds the most recent speeds, oldest first."""

    speeds: Sequence[float] = ()
    n_events: int = 0
    last_slot: int = 0
    last_volume: float = 0.0
    run_start: int = 0


def compute_history_features(series: ColumnArrays, indices: np.ndarray) -> ColumnArrays:
    """Return a node's events at `indices` with lags and a rolling mean. Each needs at least 12 preceding events."""
    prior_speeds = series["speed"][indices[:, None] + np.arange(-HISTORY_ROWS, 0)]
    event_columns = {name: series[name][indices] for name in ("slot_ts", *SIGNALS)}
    lags = {name: prior_speeds[:, -offset] for name, offset in LAGS.items()}
    return event_columns | lags | {ROLLING_MEAN: prior_speeds.mean(axis=1)}


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `node_id` and its `HistoryState` from the job in `folder`. Usable as another job's initial state."""
    return read_state(
        spark, folder, "node_id bigint", _HISTORY_STATE_SCHEMA, variable=_STATE_VARIABLE
    )


def build_initial_state(recent_slots: DataFrame) -> DataFrame:
    """Build the initial state from `recent_slots`, which must have at most 12 slots per node."""
    nodes = recent_slots.groupBy("node_id").agg(
        sort_array(collect_list(struct("slot_ts", "speed"))).alias("slots")
    )
    last_slot = "unix_micros(element_at(slots, -1).slot_ts) as last_slot"
    return nodes.selectExpr(
        "node_id", "slots.speed as speeds", "size(slots) as n_events", last_slot
    )


class SlotOrderProcessor(StatefulProcessor):
    """Compute history features in slot order. Slots must be later than those of all previous micro-batches."""

    order = ("slot_ts",)
    depth = HISTORY_ROWS
    schema = HISTORY_FEATURE_SCHEMA
    uses_timers = False

    def advance(
        self, history: HistoryState, events: ColumnArrays
    ) -> tuple[HistoryState, ColumnArrays]:
        """Apply a node's new events and return the updated state and the feature rows to emit."""
        series = self._series(history, events)
        n_buffered = len(history.speeds)
        features = compute_history_features(
            series, np.arange(max(n_buffered, HISTORY_ROWS), len(series["speed"]))
        )
        return self._remember(history, series), features

    def _series(self, history: HistoryState, events: ColumnArrays) -> ColumnArrays:
        """Append new events to the buffered ones. Only the last buffered event has its actual slot and volume."""
        n_buffered = len(history.speeds)
        return {
            "slot_ts": np.append(
                np.full(n_buffered, history.last_slot), events["slot_ts"]
            ),
            "speed": np.append(history.speeds, events["speed"]),
            "volume": np.append(
                np.full(n_buffered, history.last_volume), events["volume"]
            ),
        }

    def _remember(self, history: HistoryState, series: ColumnArrays) -> HistoryState:
        return history._replace(
            speeds=series["speed"][-self.depth :].tolist(),
            n_events=history.n_events + len(series["speed"]) - len(history.speeds),
            last_slot=int(series["slot_ts"][-1]),
            last_volume=float(series["volume"][-1]),
        )

    def _save(self, old_state: HistoryState, new_state: HistoryState) -> None:
        self._state.update(tuple(new_state))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            _STATE_VARIABLE, _HISTORY_STATE_SCHEMA
        )

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for record in initialState.drop(columns="node_id").to_dict("records"):
            self._save(
                HistoryState(),
                HistoryState(**record | {"speeds": record["speeds"].tolist()}),
            )

    def handleInputRows(
        self, key, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        old_state = HistoryState(*self._state.get() or ())
        new_state, features = self.advance(
            old_state, to_sorted_arrays(rows, self.order)
        )
        self._save(old_state, new_state)
        yield pd.DataFrame({"node_id": key[0], **features})


class CompletionOrderProcessor(SlotOrderProcessor):
    """Compute history features in completion order, even when slots complete out of order."""

    order = ("completed_at", "slot_ts")


class LabelledSlotOrderProcessor(SlotOrderProcessor):
    """Compute features in slot order, emitting a row with `label_5` only once the event five minutes later arrives.

    A node's latest event has no label yet, so it stays in state along with the 12 preceding events.
    """

    depth = HISTORY_ROWS + 1
    schema = f"{HISTORY_FEATURE_SCHEMA}, {label_name(1)} double"

    def advance(
        self, history: HistoryState, events: ColumnArrays
    ) -> tuple[HistoryState, ColumnArrays]:
        series = self._series(history, events)
        labelled_idx = HISTORY_ROWS + np.flatnonzero(
            np.diff(series["slot_ts"][HISTORY_ROWS:]) == to_micros(SLOT_DURATION)
        )
        features = compute_history_features(series, labelled_idx) | {
            label_name(1): series["speed"][labelled_idx + 1]
        }
        return self._remember(history, series), features


class SessionizedSlotOrderProcessor(SlotOrderProcessor):
    """Compute features in slot order per session. A gap over `max_gap` resets the history and sets `run_start`.

    A timer evicts a node once the watermark is `max_gap` past its last slot, since its next event would start a new
    session anyway.
    """

    schema = f"{HISTORY_FEATURE_SCHEMA}, run_start timestamp"
    uses_timers = True

    def __init__(self, max_gap: timedelta):
        self._max_gap = to_micros(max_gap)

    def advance(
        self, history: HistoryState, events: ColumnArrays
    ) -> tuple[HistoryState, ColumnArrays]:
        series = self._series(history, events)
        n_buffered = len(history.speeds)
        slots = series["slot_ts"]
        indices = np.arange(len(series["speed"]))
        start_idx = np.maximum.accumulate(
            indices * (np.diff(slots, prepend=slots[0]) > self._max_gap)
        )
        run_start = np.where(
            start_idx < n_buffered, history.run_start, slots[start_idx]
        )
        output_idx = indices[
            (indices >= n_buffered) & (indices - start_idx >= HISTORY_ROWS)
        ]
        new_state = self._remember(history, series)
        new_state = new_state._replace(
            speeds=new_state.speeds[start_idx[-1] - len(slots) :],
            run_start=int(run_start[-1]),
        )
        return new_state, compute_history_features(series, output_idx) | {
            "run_start": run_start[output_idx]
        }

    def _save(self, old_state: HistoryState, new_state: HistoryState) -> None:
        super()._save(old_state, new_state)
        if old_state.speeds:
            self._handle.deleteTimer((old_state.last_slot + self._max_gap) // 1000)
        self._handle.registerTimer((new_state.last_slot + self._max_gap) // 1000)

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        self._state.clear()
        return iter(())


def apply_history_processor(
    events: DataFrame,
    processor: SlotOrderProcessor,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return feature rows for events with a full history. Checkpointed state takes precedence over `initial_state`."""
    inputs = events.select("node_id", *processor.order, *SIGNALS)
    return with_keyed_state(
        inputs,
        ["node_id"],
        processor,
        processor.schema,
        processor.uses_timers,
        initial_state,
    )


def read_pending_rows(
    spark: SparkSession, folder: str, processor: SlotOrderProcessor
) -> DataFrame:
    """Return the rows the job in `folder`, running `processor` over `closed_slots`, would emit if all slots closed.

    Each node's pending events are collected into one row with its history; the lateness limit keeps that row small.
    The partition count is explicit because Spark would otherwise coalesce such a small input into a single task.
    """
    micros_schema = to_micros_schema(processor.schema)
    input_columns = (*processor.order, *SIGNALS)

    def compute_node_features(node: dict) -> ColumnArrays:
        _, features = processor.advance(
            HistoryState(**node["history"] or {}),
            {name: np.array(node[name]) for name in input_columns},
        )
        return {
            "node_id": np.full(len(features["slot_ts"]), node["node_id"]),
            **features,
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODES_PER_SLICE):
                parts = [
                    compute_node_features(node)
                    for node in batch.slice(start, _NODES_PER_SLICE).to_pylist()
                ]
                columns = (
                    np.concatenate([part[name] for part in parts])
                    for name in micros_schema.names
                )
                yield pa.record_batch(
                    [pa.array(values, from_pandas=True) for values in columns],
                    micros_schema.names,
                )

    events = timestamps_to_micros(
        select_complete_events(read_open_slots(spark, folder, operator=1))
    )
    sorted_events = sort_array(collect_list(struct(*input_columns))).alias("events")
    nodes = (
        events.repartition(get_shuffle_parallelism(spark), "node_id")
        .groupBy("node_id")
        .agg(sorted_events)
    )
    histories = read_histories(spark, folder).select(
        "node_id", struct(*HistoryState._fields).alias("history")
    )
    joined = nodes.join(histories.hint("merge"), "node_id", "left")
    joined = joined.select(
        "node_id", "history", *(f"events.{name}" for name in input_columns)
    )
    return micros_to_timestamps(
        joined.mapInArrow(process_batches, micros_schema), processor.schema
    )

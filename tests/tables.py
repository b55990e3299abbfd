"""Helpers for building small input tables. All rows are synthetic test data."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadpulse.schemas import ATTRIBUTES, HORIZONS, SIGNALS, SLOT_DURATION
from roadpulse.sources.models import COEFFICIENTS
from roadpulse.sources.topics import FolderTopic
from roadpulse.streaming.feeds import LiveFeed

MINUTE = timedelta(minutes=1)
MONDAY = datetime(2025, 11, 3)

_ID = pa.int64()
_TIME = pa.timestamp("us")
_NUMBER = pa.float64()
_TEXT = pa.string()
_MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": _ID,
        "shard": pa.int32(),
        "msg_key": _TEXT,
        "payload": _TEXT,
        "arrived_at": _TIME,
    }
)


def wide_schema(node_offsets: Iterable[int]) -> pa.Schema:
    return pa.schema(
        {
            "first_node": _ID,
            "ts": _TIME,
            **{f"node_{offset}": _NUMBER for offset in node_offsets},
        }
    )


SCHEMAS = {
    "road_nodes": pa.schema({"node_id": _ID, **dict.fromkeys(ATTRIBUTES, _NUMBER)}),
    "speed_wide": wide_schema(range(2)),
    "volume_wide": wide_schema(range(2)),
    "node_readings": pa.schema(
        {
            "reading_id": _ID,
            "node_id": _ID,
            "ts": _TIME,
            "speed": _NUMBER,
            "volume": _NUMBER,
            "received_at": _TIME,
        }
    ),
    "speed_messages": _MESSAGE_SCHEMA,
    "volume_messages": _MESSAGE_SCHEMA,
    "saved_models": pa.schema({"horizon": _ID, **dict.fromkeys(COEFFICIENTS, _NUMBER)}),
}

SAVED_MODELS = [
    (
        h,
        1.5 * h,
        0.7 - 0.05 * h,
        -0.01,
        0.1,
        0.02 * h,
        0.15,
        0.03,
        1e-4,
        -0.2,
        0.05,
        -0.03,
        0.1 / h,
    )
    for h in HORIZONS
]

# For speeds below 100, the digits of each prediction encode the history features: lag 1, lag 6, then the rolling mean.
HISTORY_PROBE_MODELS = [
    (h, 0.0, 0.0, 0.0, 10_000.0, 100.0, 1.0, *[0.0] * 6) for h in HORIZONS
]

SINGLE_ROAD_NODE = [(1, 50.0, 120.0, 2.0, 7.0)]


def slot(number: float) -> datetime:
    return MONDAY + number * SLOT_DURATION


def to_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    data_dir: Path, files: int = 1, **tables: Sequence[Sequence] | pa.Table
) -> str:
    """Write every input table to `data_dir`, split into `files` Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table = rows if isinstance(rows, pa.Table) else to_table(rows, schema)
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        rows_per_file = len(table) // files + 1
        for part in range(files):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def payload(node_id: int, ts: datetime, value: float) -> str:
    return json.dumps(
        {"timestamp": ts.isoformat(), "node_id": f"node_{node_id}", "value": value}
    )


def message_rows(
    messages: Iterable[tuple[str | None, datetime]], ids: Iterable[int]
) -> list[tuple]:
    """Build message table rows from (payload, arrival time) pairs."""
    return [
        (msg_id, msg_id % 3, None, text, arrived_at)
        for (text, arrived_at), msg_id in zip(messages, ids)
    ]


class Producer:
    """Publishes test messages to the folder topics in a data directory for a streaming job to consume."""

    def __init__(self, data_dir: str):
        self._paths = {
            signal: f"{data_dir}/{signal}_messages.parquet" for signal in SIGNALS
        }
        self._ids = count(1)

    def feed(self, from_latest: bool = False) -> LiveFeed:
        topics = {signal: FolderTopic(path) for signal, path in self._paths.items()}
        return LiveFeed(topics, from_latest, until_caught_up=True)

    def send(self, topic: str, *messages: tuple[str | None, datetime]) -> None:
        """Append one file to the topic, using an atomic rename so that Spark never reads a partial file."""
        temp_path = Path(self._paths[topic], ".sending")
        pq.write_table(
            to_table(message_rows(messages, self._ids), _MESSAGE_SCHEMA), temp_path
        )
        temp_path.rename(temp_path.with_name(f"sent-{next(self._ids)}.parquet"))

    def report(
        self,
        slots: Iterable[int],
        node_id: int = 1,
        topics: Sequence[str] = SIGNALS,
        at: datetime | None = None,
    ) -> None:
        """Send one message per slot to each topic, with the slot number as its value.

        The arrival time is `at` if given, otherwise one minute after the slot starts.
        """
        messages = [
            (payload(node_id, slot(number), number), at or slot(number) + MINUTE)
            for number in slots
        ]
        for topic in topics:
            self.send(topic, *messages)

"""A small synthetic road network whose tables cover every data quality issue that the jobs are expected to handle."""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa

from roadpulse.schemas import SIGNALS, SLOT_DURATION
from tests.tables import (
    MINUTE,
    SAVED_MODELS,
    message_rows,
    payload,
    slot,
    to_table,
    wide_schema,
    write_tables,
)

SECOND = timedelta(seconds=1)
EPOCH = datetime(1970, 1, 1)

BUSY_NODE = 1
UNLISTED_NODE = 5
HUGE_NODE = 2**62 + 1

ROAD_NODES = [
    (-3, 70.0, 410.0, 3.0, 1.0),
    (0, 50.0, 120.0, 2.0, 1.0),
    (BUSY_NODE, 30.0, 80.5, 1.0, 1.0),
    (2, 100.0, 900.0, 6.0, 2.0),
    (3, 0.0, 15.0, 1.0, 2.0),
    (4, 50.0, None, 2.0, 2.0),
    (6, math.inf, 60.0, 1.0, math.nan),
    (7, 80.0, 640.0, 4.0, 3.0),
    (100, 60.0, 300.0, 5.0, 3.0),
    (HUGE_NODE, 120.0, 2500.0, 9.0, 3.0),
]

# Deliberately malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "not json",
    "[]",
    "{}",
    '{"timestamp": "2025-11-03T12:00:00", "node_id": "node_0", "val',
    '{"timestamp": "2025-02-30T12:00:00", "node_id": "node_0", "value": 1}',
    '{"timestamp": "2025-11-03T12:00:00", "node_id": "north", "value": 1}',
    '{"timestamp": "2025-11-03T12:00:00", "node_id": "node_99999999999999999999", "value": 1}',
    '{"timestamp": "2025-11-03T12:00:00", "node_id": "node_0", "value": NaN}',
    '{"timestamp": "2025-11-03T12:00:00", "node_id": "node_0", "value": "31.4"}',
]


def _generate_measurement(
    rng: Random, node_id: int, ts: datetime, invalid_rate: float = 0.0
) -> float | None:
    if rng.random() < invalid_rate:
        return rng.choice([None, None, math.nan, math.inf, -math.inf, -1.0, 255.0])
    return round(
        35
        + 4 * (node_id % 7)
        + 15 * math.sin((ts - EPOCH) / SLOT_DURATION / 9 + node_id % 7)
        + rng.gauss(0, 2),
        1,
    )


def _wide(rng: Random) -> pa.Table:
    """Generate four node blocks with shuffled columns: long, short, too short to warm up, and unique to this table."""
    node_offsets = rng.sample(range(6), 6)
    start = datetime(2025, 10, 3, 20)
    rows = []
    for first_node, n_slots in [
        (0, 900),
        (HUGE_NODE - 1, 60),
        (100, 12),
        (rng.randrange(200, 9000), 15),
    ]:
        timestamps = [
            start + slot_index * SLOT_DURATION
            for slot_index in range(n_slots)
            if rng.random() > 0.02
        ]
        if n_slots > 20:
            timestamps += [
                start + slot_index * SLOT_DURATION + 17.25 * SECOND
                for slot_index in (20, 21, 26)
            ] + [EPOCH - SLOT_DURATION]
        for ts in timestamps:
            in_outage = 200 < (ts - start) / SLOT_DURATION < 800
            values = (
                (
                    None
                    if offset == 3 or (offset == 2 and in_outage)
                    else _generate_measurement(rng, first_node + offset, ts, 0.03)
                )
                for offset in node_offsets
            )
            rows.append((first_node, ts, *values))
    rows += rng.choices(rows, k=30) + [rows[40]] * 300
    rng.shuffle(rows)
    return to_table(rows, wide_schema(node_offsets))


def _generate_reading_times(rng: Random, node_id: int) -> Iterator[datetime]:
    """Yield a few hours of timestamps around the jobs' midnight cutoffs and around the end of daylight saving time."""
    for midnight in (
        datetime(2025, 10, 26) + timedelta(days=days) for days in (0, 1, 5, 7, 8)
    ):
        for slot_index in range(-20, 28):
            if rng.random() > 0.04:
                for _ in range(4 if node_id == BUSY_NODE else 1):
                    yield midnight + slot_index * SLOT_DURATION + rng.choice(
                        [0, 17.5, 299.999]
                    ) * SECOND
    yield from (EPOCH - 0.5 * SECOND, EPOCH + 301 * SECOND)


def _generate_readings(rng: Random) -> list[tuple]:
    reading_keys = [
        (node_id, ts)
        for node_id in (-3, 0, BUSY_NODE, 2, 4, UNLISTED_NODE, 6, HUGE_NODE)
        for ts in _generate_reading_times(rng, node_id)
    ]
    reading_keys += [(3, slot(slot_index)) for slot_index in range(-13, 0)] + [
        (100, slot(slot_index)) for slot_index in range(-5, 0)
    ]
    reading_keys += [(BUSY_NODE, slot(-3))] * 400 + [
        (None, slot(0)),
        (0, None),
        (None, None),
    ]
    reading_keys += rng.sample(reading_keys, 200)
    rows = []
    for reading_id, (node_id, ts) in zip(
        rng.sample(range(-9000, 9000), len(reading_keys)), reading_keys
    ):
        measured_at = max(ts or slot(0), datetime(2025, 10, 20))
        received_at = (
            measured_at.replace(second=0, microsecond=0)
            + rng.choice([6] * 12 + [-20, 90, 3000]) * MINUTE
        )
        measurements = (
            _generate_measurement(rng, node_id or 0, measured_at, 0.03) for _ in SIGNALS
        )
        rows.append((reading_id, node_id, ts, *measurements, received_at))
    # A detector that is stuck at a constant speed, then reports null speeds for more than an hour.
    rows += [
        (
            10_000 + n,
            7,
            slot(n - 90),
            42.1 if n < 70 else None,
            float(n % 5),
            slot(n - 89),
        )
        for n in range(85)
    ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def _messages(rng: Random) -> list[tuple]:
    """Generate messages around noon and midnight, with arrival delays on both sides of the 30-minute limit."""
    delay_minutes = [1] * 40 + [7, 12, 25, 30, 30.001, -30, -30.001, 45, 200, 700]
    messages = []
    for node_id in (0, BUSY_NODE, 2, 4, UNLISTED_NODE, 6, 100, HUGE_NODE):
        gap_slots = range(290, {0: 301, 2: 302}.get(node_id, 290))
        for slot_index in (*range(125, 170), *range(265, 320)):
            if slot_index in gap_slots or rng.random() < 0.02:
                continue
            for _ in range(4 if node_id == BUSY_NODE else rng.choice([1] * 9 + [2])):
                ts = slot(slot_index) + rng.choice([0, 0, 0, 60, 299.5]) * SECOND
                raw_payload = payload(
                    node_id, ts, _generate_measurement(rng, node_id, ts)
                )
                messages.append((raw_payload, ts + rng.choice(delay_minutes) * MINUTE))
    nonstandard_payload = '{"value": 14, "extra": {"value": 0}, "node_id": "N-0007", "timestamp": "2025-11-03 14:00:00+02:00"}'
    messages += [
        (payload(0, EPOCH - SECOND, 11.0), slot(150)),
        (payload(2, datetime(2031, 1, 1), 12.0), slot(140)),
        (payload(3, slot(130), 13.0), slot(130)),
        (nonstandard_payload, slot(144)),
        *(
            (raw_payload, slot(rng.randrange(125, 320)))
            for raw_payload in MALFORMED_PAYLOADS
        ),
        (None, slot(480)),
    ]
    rng.shuffle(messages)
    return message_rows(messages, rng.sample(range(-9000, 9000), len(messages)))


def write_dirty_network(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    tables = {
        "road_nodes": ROAD_NODES,
        "saved_models": SAVED_MODELS,
        "node_readings": _generate_readings(rng),
    }
    for signal in SIGNALS:
        tables |= {f"{signal}_wide": _wide(rng), f"{signal}_messages": _messages(rng)}
    return write_tables(output_dir, files=3, **tables)

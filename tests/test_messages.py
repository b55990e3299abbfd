"""Tests for payload decoding. All payloads are synthetic, and many are intentionally malformed."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import timestamp_seconds

from roadpulse.functions.payloads import is_canonical_payload
from roadpulse.operators.messages import decode, extract_rejected_messages
from roadpulse.sources.local import create_local_df
from roadpulse.sources.topics import from_kafka_records, to_kafka_records
from tests.compare import to_arrow

NOON = datetime(2025, 11, 3, 12)


def text(
    timestamp='"2025-11-03T12:00:00"', node_id='"node_17"', value="31.4", rest=""
) -> str:
    return f'{{"timestamp": {timestamp}, "node_id": {node_id}, "value": {value}{rest}}}'


GOOD = (NOON, 17, 31.4, "ok")
BAD_JSON = (None, None, None, "bad_json")
BAD_TIME = (None, 17, 31.4, "bad_timestamp")
BAD_NODE = (NOON, None, 31.4, "bad_node")
BAD_VALUE = (NOON, 17, None, "bad_value")

CASES = {
    text(): GOOD,
    f" \n{text()}\t": GOOD,
    text(rest=', "extra": {"value": 1, "node_id": "node_2"}, "more": [NaN]'): GOOD,
    text(rest=f', "note": "{"x" * 100_000}"'): GOOD,
    '{"value": 31.4, "node_id": "node_17", "timestamp": "2025-11-03 12:00:00"}': GOOD,
    text(timestamp='"2025-11-03T12:00:00Z"'): GOOD,
    text(timestamp='"2025-11-03T17:45:00+05:45"'): GOOD,
    text(timestamp='"2025-11-03T08:30:00.000-03:30"'): GOOD,
    text(timestamp='"1969-12-31T23:59:59.25"'): (
        datetime(1969, 12, 31, 23, 59, 59, 250_000),
        17,
        31.4,
        "ok",
    ),
    text(timestamp='"2024-02-29T00:00:00"'): (datetime(2024, 2, 29), 17, 31.4, "ok"),
    text(node_id='"N-000000000000000000000017/b9"'): GOOD,
    text(node_id='"node_\\u0031\\u0037"'): GOOD,
    text(node_id="17"): GOOD,
    text(node_id=f'"node_{2**63 - 1}"'): (NOON, 2**63 - 1, 31.4, "ok"),
    text(value="3.14e1"): GOOD,
    text(value="-1"): (NOON, 17, -1.0, "ok"),
    None: BAD_JSON,
    "": BAD_JSON,
    "null": BAD_JSON,
    "17": BAD_JSON,
    '"text"': BAD_JSON,
    text()[:-1]: BAD_JSON,
    text(value='"fast"')[:-1]: BAD_JSON,
    f"[{text()}]": BAD_JSON,
    f"{text()} trailing": BAD_JSON,
    f"{text()}{text()}": BAD_JSON,
    f"{text()},{text()}": BAD_JSON,
    f"{text()}]": BAD_JSON,
    f"{text()},null]": BAD_JSON,
    text().replace('"', "'"): BAD_JSON,
    text(rest=","): BAD_JSON,
    "{}": (None, None, None, "bad_timestamp"),
    text().replace("timestamp", "Timestamp"): BAD_TIME,
    text(timestamp='"2025-02-29T12:00:00"'): BAD_TIME,
    text(timestamp='"2025-11-03T24:00:00"'): BAD_TIME,
    text(timestamp='"2025-11-03T12:00:60"'): BAD_TIME,
    text(timestamp='"2025-11-03"'): BAD_TIME,
    text(timestamp='"2025-11-03T12:00"'): BAD_TIME,
    text(timestamp='"2025-11-03T12:00:00\\n"'): BAD_TIME,
    text(timestamp='"2025-11-03T12:00:00 Europe/Berlin"'): BAD_TIME,
    text(timestamp='"now"'): BAD_TIME,
    text(timestamp="1762171200"): BAD_TIME,
    text(node_id='"north"'): BAD_NODE,
    text(node_id='"node_١٧"'): BAD_NODE,
    text(node_id=f'"node_{2**63}"'): BAD_NODE,
    text(node_id="null"): BAD_NODE,
    text(value='"31.4"'): BAD_VALUE,
    text(value="NaN"): BAD_VALUE,
    text(value="-Infinity"): BAD_VALUE,
    text(value="1e999"): BAD_VALUE,
    text(value="true"): BAD_VALUE,
    text(value="[31.4]"): BAD_VALUE,
    '{"value": {"value": 1}, "node_id": "node_17", "timestamp": "2025-11-03T12:00:00"}': BAD_VALUE,
}


def as_topic(spark, payloads):
    df = create_local_df(
        spark, enumerate(payloads), "message_id bigint, payload string"
    )
    return {"speed": df.withColumn("arrived_at", timestamp_seconds("message_id"))}


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    table = to_arrow(
        decode(as_topic(spark, CASES)).select(
            "payload", "event_ts", "node_id", "reading", "status"
        )
    )
    return {row.pop("payload"): tuple(row.values()) for row in table.to_pylist()}


@pytest.mark.parametrize("payload", CASES, ids=lambda payload: str(payload)[:100])
def test_decoding(decoded, payload):
    assert decoded[payload] == CASES[payload]


def test_rejects_exactly_the_invalid_messages(spark):
    rejected = {
        row.payload: row.status
        for row in extract_rejected_messages(as_topic(spark, CASES)).collect()
    }
    assert rejected == {
        payload: status for payload, (*_, status) in CASES.items() if status != "ok"
    }


def test_canonical_payload_check_rejects_invalid_dates(spark):
    dates = product((1582, 1900, 2024, 2025), range(14), range(33))
    payloads = [
        text(timestamp=f'"{year}-{month:02d}-{day:02d}T23:59:59"')
        for year, month, day in dates
    ]
    canonical_df = decode(as_topic(spark, payloads)).filter(
        is_canonical_payload("payload")
    )
    assert dict(canonical_df.groupBy("status").count().collect()) == {"ok": 4 * 365}


def test_fast_path_matches_json_parser_on_canonical_payloads(spark):
    timestamps = (
        '"1000-01-01T00:00:00"',
        '"1969-12-31T23:59:59.9"',
        '"9999-12-31T23:59:59.000001"',
    )
    values = ("0", "-0.5", "0.30000000000000004", "9" * 21, f"{'9' * 21}.{'9' * 20}")
    payloads = [
        text(*fields)
        for fields in product(timestamps, ('"node_007"', f'"node_{"9" * 18}"'), values)
    ]
    payloads += [payload.replace(" ", "") for payload in payloads]
    fast_path_df, parser_df = (
        decode(as_topic(spark, [padding + payload for payload in payloads]))
        for padding in ("", " ")
    )
    assert (
        fast_path_df.filter(is_canonical_payload("payload")).count()
        == parser_df.filter(~is_canonical_payload("payload")).count()
        == len(payloads)
    )
    assert to_arrow(fast_path_df.drop("payload")).equals(
        to_arrow(parser_df.drop("payload"))
    )


def test_kafka_records_decode_like_recorded_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    rows = [
        (None, text().encode(), 0, 5, NOON),
        (b"node_17", b"\xff\xfe", 1, 5, NOON),
        (None, None, 0, 6, NOON),
    ]
    messages = (
        decode({"speed": from_kafka_records(create_local_df(spark, rows, schema))})
        .orderBy("message_id")
        .collect()
    )
    assert [message.status for message in messages] == ["ok", "bad_json", "bad_json"]
    assert len({message.message_id for message in messages}) == 3


def test_kafka_records_preserve_arrival_order_per_key(spark):
    messages = spark.range(60, 0, -1).selectExpr(
        "string(id % 4) as msg_key",
        "string(id) as payload",
        "timestamp_seconds(id) as arrived_at",
    )
    records = to_kafka_records(messages).collect()
    assert [int(record.value) for record in records if record.key == "1"] == list(
        range(1, 61, 4)
    )

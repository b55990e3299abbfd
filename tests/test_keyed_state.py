"""Tests for keyed state updates per micro-batch and the output that live jobs publish from that state."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from roadpulse import examples
from roadpulse.sources import topics
from roadpulse.streaming import (
    feedback,
    feeds,
    ingest,
    ingest_sql,
    monitors,
    online_features,
    publishing_sql,
)
from roadpulse.streaming.feeds import Recorded
from roadpulse.streaming.histories import LabelledSlotOrderProcessor, read_pending_rows
from tests.compare import assert_same_rows, run_sql, to_arrow
from tests.tables import MINUTE, payload, slot

SLOTS_PER_DAY = 288


@pytest.fixture
def started(monkeypatch) -> list:
    """Capture the streaming queries started during the test."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture)
    return queries


def test_single_event_updates_state_for_only_one_node(
    spark, data, producer, work, started
):
    for topic in ("speed", "volume"):
        producer.send(
            topic, *((payload(node_id, slot(0), 1), slot(1)) for node_id in range(1000))
        )
    online_features.stream_node_state(spark, data, work)
    producer.report([1])
    assert online_features.stream_node_state(spark, data, work).count() == 1000
    assert [
        operator.numRowsUpdated for operator in started[-1].lastProgress.stateOperators
    ] == [1, 1, 1]


def test_revisions_match_batch_run_after_each_delivery(spark, dirty_data):
    revisions = to_arrow(examples.stream_forecast_revisions(spark, dirty_data))
    assert_same_rows(
        revisions.drop_columns("payload"),
        run_sql(dirty_data, publishing_sql.FORECAST_REVISIONS),
    )
    assert max(revisions["revision_no"].to_pylist()) > 1
    assert all(
        json.loads(row["payload"])["pred_speed_5m"] == row["pred_speed_5m"]
        for row in revisions.to_pylist()
    )


def test_inactivity_alert_is_raised_then_cleared_when_node_resumes(
    spark, data, producer, work
):
    def collect_alerts() -> list[tuple]:
        alerts = to_arrow(
            monitors.stream_silent_nodes(spark, data, work, producer.feed())
        )
        return [tuple(row.values()) for row in alerts.to_pylist()]

    producer.report([0, 6])
    producer.send("speed", ("not json", slot(14)))
    assert collect_alerts() == [(1, slot(6) + MINUTE, None)]
    producer.report(range(15, 60))
    assert collect_alerts() == [(1, slot(6) + MINUTE, slot(15) + MINUTE)]


def test_expired_activity_windows_are_evicted_from_state(spark, data, producer, work):
    producer.report(range(120))
    activity = monitors.stream_active_nodes(
        spark, data, work, Recorded(deliveries=2), max_disorder=5 * MINUTE
    )
    assert activity.groupBy("n_messages", "approx_nodes").count().collect() == [
        (12, 1, 20)
    ]
    assert (
        spark.read.format("statestore").load(f"{work}/active_nodes/checkpoint").count()
        == 2
    )


def test_missing_state_files_fail_the_query(spark, data, producer, work):
    producer.report(range(13))
    online_features.stream_node_state(spark, data, work)
    for file in Path(work, "node_state", "checkpoint", "state", "0").glob(
        "[0-9]*/[0-9]*"
    ):
        file.unlink()
    # Unload the state from memory, as a real restart would.
    spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()
    producer.report([13])
    with pytest.raises(StreamingQueryException):
        online_features.stream_node_state(spark, data, work)


def test_state_partition_count_scales_with_input_and_persists_across_restarts(
    spark, data, producer, work, started, monkeypatch
):
    monkeypatch.setattr(feeds, "MESSAGES_PER_TASK", 20)
    original_conf = spark.conf.getAll
    for slots, arrived_at in ((range(60), slot(60)), (range(50, 90), slot(90))):
        producer.report(slots, at=arrived_at)
        assert_same_rows(
            ingest.stream_dedupe_messages(spark, data, work),
            run_sql(data, ingest_sql.FIRST_MESSAGES),
        )
        assert [
            operator.numShufflePartitions
            for operator in started[-1].lastProgress.stateOperators
        ] == [6, 6]
    assert spark.conf.getAll == original_conf


def test_pending_slots_are_flushed_across_all_tasks_with_or_without_history(
    spark, data, producer, work
):
    first_slots = {node_id: 17 * (node_id % 2) for node_id in range(20)}
    for node_id, first in first_slots.items():
        producer.report(range(first, 31), node_id)
    assert (
        feedback.stream_ridge_refit(spark, data, work, Recorded()).first().n_pairs == 1
    )
    pending = read_pending_rows(
        spark, f"{work}/online_model", LabelledSlotOrderProcessor()
    )
    actual = pending.selectExpr(
        "node_id", "speed", "lag6_speed", "label_5", "spark_partition_id() as task"
    ).collect()
    expected_keys = [
        (node_id, n)
        for node_id, first in first_slots.items()
        for n in range(max(first + 12, 16), 30)
    ]
    assert sorted(row[:4] for row in actual) == [
        (node_id, n, n - 6, n + 1) for node_id, n in expected_keys
    ]
    assert {row.task for row in actual} == {0, 1, 2}

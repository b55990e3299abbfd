"""Tests for streaming state across micro-batches and restarts. Each call to a job starts a new run."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from roadpulse import examples
from roadpulse.operators.messages import MAX_LATENESS
from roadpulse.plans import steps_sql as steps
from roadpulse.sources.models import COEFFICIENTS, coefficients, load_models
from roadpulse.streaming import (
    feedback,
    ingest,
    monitors,
    monitors_sql,
    online_features,
    scoring,
)
from roadpulse.streaming.feeds import Recorded
from roadpulse.streaming.histories import read_histories
from tests.brute_force import all_pairs, assert_close, predict, ridge, select
from tests.compare import assert_same_rows, run_sql, to_arrow, to_pandas
from tests.streams import predictions_by_slot, expected_probe_prediction
from tests.tables import (
    SINGLE_ROAD_NODE,
    SAVED_MODELS,
    HISTORY_PROBE_MODELS,
    Producer,
    payload,
    slot,
    write_tables,
)


def test_histories_and_buffered_messages_survive_restart(spark, data, producer, work):
    producer.report(range(13))
    producer.report([13], topics=["speed"])
    assert list(
        predictions_by_slot(
            scoring.stream_forecast_restart(spark, data, work, producer.feed())
        )
    ) == [slot(12)]

    producer.send(
        "speed",
        (payload(1, slot(12), 99), slot(14)),
        (payload(1, slot(13), 99), slot(14)),
    )
    producer.report([13], topics=["volume"], at=slot(14))
    producer.report([14])
    forecasts = predictions_by_slot(
        scoring.stream_forecast_restart(spark, data, work, producer.feed())
    )

    assert forecasts == {
        slot(n): expected_probe_prediction(list(range(n))) for n in (12, 13, 14)
    }
    assert read_histories(spark, f"{work}/resumed_scoring").first().speeds == list(
        range(3, 15)
    )


def test_only_first_start_skips_backlog(spark, data, producer, work):
    producer.report(range(20))
    assert scoring.stream_forecast_restart(
        spark, data, work, producer.feed(from_latest=True)
    ).isEmpty()
    producer.report(range(20, 33))
    forecasts = scoring.stream_forecast_restart(
        spark, data, work, producer.feed(from_latest=True)
    )
    assert predictions_by_slot(forecasts) == {
        slot(32): expected_probe_prediction(list(range(32)))
    }


def test_live_job_scores_incoming_messages_until_stopped(spark, data, producer, work):
    feed = replace(producer.feed(), until_caught_up=False)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(scoring.stream_forecast_restart, spark, data, work, feed)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            producer.report(range(13))
            # The first call can return early if a directory listing started before the files were written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
        assert predictions_by_slot(future.result()) == {
            slot(12): expected_probe_prediction(list(range(12)))
        }


def test_histories_can_be_migrated_to_new_checkpoint(
    spark, data, producer, work, tmp_path
):
    producer.report(range(15))
    online_features.stream_node_state(spark, data, work, producer.feed())
    histories = read_histories(spark, f"{work}/node_state")

    new_data = write_tables(
        tmp_path / "later",
        road_nodes=SINGLE_ROAD_NODE,
        saved_models=HISTORY_PROBE_MODELS,
    )
    Producer(new_data).report([15])
    forecasts = scoring.stream_forecast_restart(
        spark, new_data, work, Recorded(), seed=histories
    )
    assert predictions_by_slot(forecasts) == {
        slot(15): expected_probe_prediction(list(range(15)))
    }


def test_upsert_does_not_overwrite_newer_forecast(spark, data, producer, work):
    producer.report(range(1, 14))
    latest_forecasts = to_arrow(
        scoring.stream_latest_forecast_upsert(spark, data, work, producer.feed())
    )
    producer.report([0], at=slot(20))
    assert latest_forecasts["ts_now"].to_pylist() == [slot(13)]
    assert_same_rows(
        scoring.stream_latest_forecast_upsert(spark, data, work, producer.feed()),
        latest_forecasts,
    )


def test_max_lateness_bounds_state_and_dead_letters_late_and_future_messages(
    spark, data, producer, work
):
    producer.report(range(100))
    producer.send(
        "speed",
        (payload(1, slot(100_000), 1), slot(99)),
        (payload(2, slot(0), 1), slot(99)),
    )
    ingest.stream_join_bounded_wait(spark, data, work, producer.feed())
    producer.report([94], node_id=2, at=slot(94) + MAX_LATENESS)
    events = ingest.stream_join_bounded_wait(spark, data, work, producer.feed())

    query_dir = f"{work}/on_time_events"
    assert dict(events.groupBy("node_id").count().collect()) == {1: 100, 2: 1}
    assert sorted(
        row.status
        for row in spark.read.parquet(f"{query_dir}/set_aside/rows").collect()
    ) == ["future", "late"]
    for operator_id in (0, 1):
        assert (
            spark.read.format("statestore")
            .load(f"{query_dir}/checkpoint", operatorId=operator_id)
            .count()
            <= 15
        )


def test_join_fanout_with_max_lateness_counts_only_on_time_messages(spark, dirty_data):
    fanout = monitors.stream_join_fanout(
        spark, dirty_data, feed=Recorded(deliveries=3), max_lateness=MAX_LATENESS
    )
    on_time_sql = monitors_sql.JOIN_FANOUT.replace(
        "FROM valid", f"FROM valid WHERE {steps.IS_ON_TIME}"
    )
    assert_same_rows(fanout, run_sql(dirty_data, on_time_sql))


def test_idle_nodes_are_evicted_from_state(spark, data, producer, work):
    producer.report(range(20), node_id=2)
    producer.report(range(60))
    online_features.stream_features_idle_reset(spark, data, work, producer.feed())
    histories = read_histories(spark, f"{work}/idle_reset_features")
    assert {row.node_id: len(row.speeds) for row in histories.collect()} == {1: 12}


def test_rollout_switches_model_and_preserves_histories(spark, dirty_data):
    forecasts = to_pandas(
        examples.stream_restart_with_new_model(spark, dirty_data), "node_id", "ts_now"
    )
    features = select(
        dirty_data,
        steps.COMPLETION_ORDER_FEATURES,
        "FROM features ORDER BY node_id, ts",
    )
    models = {
        1: SAVED_MODELS[0][1:],
        2: ridge(all_pairs(dirty_data).query("horizon == 1")),
    }
    run_numbers = 1 + (features.completed_at >= "2025-11-04").to_numpy()
    assert list(forecasts.index) == list(zip(features.node_id, features.ts))
    assert list(forecasts.run_no) == list(run_numbers) and set(run_numbers) == {1, 2}
    for run_no, model in models.items():
        assert_close(
            forecasts.pred_speed_5m[run_numbers == run_no],
            predict(model, features[run_numbers == run_no]),
        )


def test_online_model_matches_batch_fit(spark, dirty_data, work):
    (fit,) = feedback.stream_ridge_refit(
        spark, dirty_data, work, Recorded(deliveries=3)
    ).collect()
    pairs = all_pairs(dirty_data, steps.ON_TIME_FEATURES).query("horizon == 1")
    assert (fit.horizon, fit.n_pairs) == (1, len(pairs))
    assert_close([fit[name] for name in COEFFICIENTS], ridge(pairs))
    assert_close(
        coefficients(load_models(spark, f"{work}/online_model/model")[1]), ridge(pairs)
    )


def test_jobs_restore_session_config_and_stop_queries(spark, dirty_data):
    original_conf = spark.conf.getAll
    online_features.stream_node_state(spark, dirty_data)
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []

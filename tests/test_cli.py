"""Tests for the CLI entry point and its run modes."""

from pathlib import Path

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel

from roadpulse import cli
from roadpulse.plans import steps_sql as steps
from roadpulse.sources.models import coefficients, load_models
from roadpulse.sources.topics import FolderTopic
from tests.brute_force import assert_close, predict, select
from tests.compare import to_pandas
from tests.tables import SINGLE_ROAD_NODE, SAVED_MODELS, Producer, write_tables


def test_round_trip_over_folder_topics(spark, dirty_data):
    report = to_pandas(cli.broker_round_trip(spark, dirty_data))
    n_messages = select(
        dirty_data, steps.MESSAGES, "SELECT count(*) AS n FROM decoded"
    ).n[0]
    assert (
        report.is_intact.all()
        and report.n_sent.sum() == report.n_received.sum() == n_messages
    )


def test_round_trip_skips_backlog_and_detects_corruption(spark, data, producer):
    class TruncatingTopic(FolderTopic):
        def write(self, messages, name):
            super().write(
                messages.withColumn("payload", messages.payload.substr(1, 20)), name
            )

    producer.report(range(3))
    broker_dir = write_tables(Path(data).with_name("broker"))
    Producer(broker_dir).report(range(5))
    paths = {
        name: topic.path for name, topic in Producer(broker_dir).feed().topics.items()
    }
    topics = {
        "speed": FolderTopic(paths["speed"]),
        "volume": TruncatingTopic(paths["volume"]),
    }
    report = cli.broker_round_trip(spark, data, topics=topics)
    assert sorted(report.collect()) == [
        ("speed", None, 3, 3, True),
        ("volume", None, 3, 3, False),
    ]


def test_batch_and_streaming_modes_share_spark_ml_model(
    spark, dirty_data, data, producer, work
):
    producer.report(range(13))
    cli.run(
        spark, cli.parse_arguments(["--data", dirty_data, "--work", work, "--spark-ml"])
    )
    forecast = cli.run(
        spark, cli.parse_arguments(["streaming", "--data", data, "--work", work])
    ).first()
    features = Vectors.dense(12, 12, 11, 6, 5.5, *SINGLE_ROAD_NODE[0][1:], 1, 2)
    assert forecast.pred_speed_5m == pytest.approx(
        LinearRegressionModel.load(f"{work}/models").predict(features)
    )


def test_streaming_mode_scores_with_batch_trained_model(spark, dirty_data, work):
    forecasts = to_pandas(
        cli.train_then_serve(spark, dirty_data, work), "node_id", "ts_now"
    )
    features = select(
        dirty_data, steps.SLOT_ORDER_FEATURES, "FROM features ORDER BY node_id, ts"
    )
    assert list(forecasts.index) == list(zip(features.node_id, features.ts))
    assert_close(
        forecasts.pred_speed_5m,
        predict(coefficients(load_models(spark, f"{work}/models")[1]), features),
    )


def test_console_flag_prints_forecasts(spark, tmp_path, work, capsys):
    data = write_tables(
        tmp_path / "data", road_nodes=SINGLE_ROAD_NODE, saved_models=SAVED_MODELS
    )
    Producer(data).report(range(13))
    argv = [
        "streaming",
        "--console",
        "--data",
        data,
        "--work",
        work,
        "--model",
        f"{data}/saved_models.parquet",
    ]
    cli.run(spark, cli.parse_arguments(argv))
    assert '{"node_id":1,"ts_now":"2025-11-03T01:00:00.000Z"' in capsys.readouterr().out

"""Tests for the batch forecast job, its output file and its evaluation metrics."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from roadpulse.learning.pairs import is_held_out
from roadpulse.plans import evaluation, forecasts
from roadpulse.plans import steps_sql as steps
from roadpulse.schemas import HORIZONS, PREDICTIONS, prediction_name
from roadpulse.session import temporary_settings
from roadpulse.sources.forecast_file import write_forecast_file
from roadpulse.sources.models import coefficients, load_models
from tests.brute_force import (
    all_pairs,
    assert_close,
    compute_errors,
    predict,
    ridge,
    rms,
    select,
)
from tests.compare import to_pandas
from tests.tables import SAVED_MODELS


@pytest.fixture(scope="module")
def latest(dirty_data) -> pd.DataFrame:
    return select(
        dirty_data,
        f"{steps.WIDE_FEATURES}, {steps.LATEST_FEATURES}",
        "FROM latest ORDER BY node_id",
    )


@pytest.fixture(scope="module")
def splits(spark, dirty_data) -> dict[int, tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the (train, holdout) split of the feature-label pairs for each horizon."""
    by_horizon = {}
    for horizon, pairs in all_pairs(dirty_data, steps.WIDE_FEATURES).groupby("horizon"):
        keys = spark.createDataFrame(
            pairs.assign(ts=pairs.ts.dt.tz_localize("UTC"))[["node_id", "ts"]]
        )
        holdout_mask = np.array(
            [row[0] for row in keys.select(is_held_out("ts")).collect()]
        )
        by_horizon[horizon] = pairs[~holdout_mask], pairs[holdout_mask]
    return by_horizon


def read_part_files(output_dir: str) -> list[list[str]]:
    return [
        path.read_text().splitlines()
        for path in sorted(Path(output_dir).glob("part-*"))
    ]


def parse_line(line: str) -> list[float]:
    return [float(field or "nan") for field in line.split(",")]


def test_batch_job_trains_on_80_percent_and_forecasts_every_node(
    spark, dirty_data, latest, splits, work
):
    forecast = to_pandas(
        forecasts.batch_forecast_job(spark, dirty_data, work), "node_id"
    )
    assert list(forecast.index) == list(latest.node_id)
    assert list(forecast.ts) == list(latest.ts)
    for horizon, (train, test) in splits.items():
        assert abs(len(test) / (len(train) + len(test)) - 0.2) < 0.03
        assert_close(forecast[prediction_name(horizon)], predict(ridge(train), latest))
    assert_close(
        coefficients(load_models(spark, f"{work}/models")[1]), ridge(splits[1][0])
    )
    (lines,) = read_part_files(f"{work}/forecast.txt")
    assert_close(list(map(parse_line, lines)), forecast[list(PREDICTIONS)])


def test_batch_job_on_empty_tables(spark, empty_data):
    assert forecasts.batch_forecast_job(spark, empty_data).collect() == []


def test_spark_ml_model_matches_reference_ridge(
    spark, dirty_data, latest, splits, work
):
    forecast = to_pandas(
        forecasts.spark_ml_forecast(spark, dirty_data, work), "node_id"
    )
    expected = ridge(splits[1][0])
    assert_close(
        coefficients(load_models(spark, f"{work}/spark_ml_model")[1]), expected
    )
    assert_close(forecast.pred_5, predict(expected, latest))


def test_holdout_metrics_exclude_training_pairs(spark, dirty_data, splits):
    metrics = to_pandas(evaluation.ridge_holdout_metrics(spark, dirty_data), "horizon")
    for horizon, (train, test) in splits.items():
        errors = compute_errors(ridge(train), test)
        expected_metrics = [
            rms(errors),
            np.abs(errors).mean(),
            1 - rms(errors) ** 2 / test.label.var(ddof=0),
        ]
        assert_close(
            metrics.loc[horizon], [len(train) + len(test), len(test), *expected_metrics]
        )


def test_holdout_r2_exceeds_threshold_on_sample_data(spark, sample_data):
    metrics = to_pandas(evaluation.ridge_holdout_metrics(spark, sample_data), "horizon")
    assert list(metrics.index) == list(HORIZONS)
    assert (metrics.r2 > 0.5).all()


def test_forecast_from_saved_models_overwrites_file_and_table(
    spark, dirty_data, latest, work
):
    stale_df = spark.range(50).select(
        col("id").alias("node_id"), *(lit(1.0).alias(name) for name in PREDICTIONS)
    )
    stale_df.write.parquet(f"{work}/forecast")
    write_forecast_file(stale_df, f"{work}/forecast.txt")

    forecast = to_pandas(
        forecasts.forecast_file_from_saved_models(spark, dirty_data, work), "node_id"
    )

    expected = np.column_stack([predict(model[1:], latest) for model in SAVED_MODELS])
    assert_close(forecast[list(PREDICTIONS)], expected)
    assert_close(list(map(parse_line, forecast.predictions_csv)), expected)
    assert list(forecast.line_no) == list(range(len(latest)))
    assert read_part_files(f"{work}/forecast.txt") == [list(forecast.predictions_csv)]
    assert ",,,,," in list(forecast.predictions_csv)
    assert spark.read.parquet(f"{work}/forecast").count() == len(latest)


def test_part_files_preserve_node_order(spark, work):
    forecast = spark.range(300).selectExpr(
        "299 - id as node_id", *(f"299d - id as {name}" for name in PREDICTIONS)
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_forecast_file(forecast, work, single_file=False)
    files = read_part_files(work)
    assert len(files) > 1
    assert [parse_line(line)[0] for lines in files for line in lines] == list(
        range(300)
    )


def test_forecast_file_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    forecast = spark.range(1).selectExpr(
        "id as node_id", *(f"1d as {name}" for name in PREDICTIONS)
    )
    with pytest.raises(FileExistsError):
        write_forecast_file(forecast, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_missing_prediction_table_error_includes_horizon(spark, tmp_path):
    paths = {
        horizon: str(tmp_path / ("absent" if horizon == 4 else ""))
        for horizon in HORIZONS
    }
    with pytest.raises(FileNotFoundError, match="horizon 4$"):
        forecasts.combine_prediction_tables(spark, paths)

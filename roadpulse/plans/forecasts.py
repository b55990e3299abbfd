"""Batch forecasting jobs using newly trained or saved models."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide

from roadpulse.functions.clock import calendar_features, shift_timestamp
from roadpulse.functions.history import history_features
from roadpulse.learning.linear import (
    fit_ridge,
    five_minute_forecast,
    prediction_column,
    prediction_columns,
)
from roadpulse.learning.moments import pair_moments
from roadpulse.learning.pairs import SPLIT_SEED, has_all_features, is_held_out, to_pairs
from roadpulse.learning.spark_ml import fit_regression
from roadpulse.operators.blocks import with_row_index
from roadpulse.operators.features import latest_feature_rows
from roadpulse.operators.ranking import top_n_per_group
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.plans.archive import labelled_features, read_slots, slot_features
from roadpulse.plans.wide import read_wide_tables
from roadpulse.schemas import (
    FEATURES,
    HISTORY_ROWS,
    HORIZONS,
    SLOT_DURATION,
    label_name,
    prediction_name,
)
from roadpulse.session import cached
from roadpulse.sources.forecast_file import format_forecast_line, write_forecast_file
from roadpulse.sources.models import (
    load_models,
    read_saved_models,
    save_models,
    save_regression,
)
from roadpulse.sources.storage import exists, materialize, resolve_work_dir, write
from roadpulse.sources.tables import DataDir, read_node_registry


def batch_forecast_job(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    model_path: str | None = None,
    seed: int = SPLIT_SEED,
    single_file: bool = True,
    as_spark_ml: bool = False,
) -> DataFrame:
    """Fit six models on the wide tables and forecast 5 to 30 minutes ahead of each node's latest row.

    Fits one model per horizon across all nodes, holding out 20% of the pairs. Overwrites the models at `model_path`
    (default: `models`), the `forecast` table and `forecast.txt`. With `as_spark_ml`, saves only the 5-minute model,
    in Spark ML format, and raises ValueError if that model has no training pairs.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    model_path = model_path or f"{work_dir}/models"
    wide_tables = read_wide_tables(spark, data_dir)
    registry = read_node_registry(spark, data_dir)
    train_moments = pair_moments(
        wide_tables.feature_rows(registry, HORIZONS).filter(~is_held_out("ts", seed)),
        HORIZONS,
    )
    models = {horizon: fit_ridge(moments) for horizon, moments in train_moments.items()}
    if not as_spark_ml:
        save_models(spark, dict.fromkeys(HORIZONS) | models, model_path)
    elif 1 in models:
        save_regression(spark, models[1], model_path)
    else:
        raise ValueError("the wide tables hold no pair to fit the 5-minute model on")
    latest = wide_tables.latest_feature_rows(registry)
    forecast = materialize(
        latest.select("node_id", "ts", *prediction_columns(models)),
        f"{work_dir}/forecast",
    )
    write_forecast_file(forecast, f"{work_dir}/forecast.txt", single_file)
    return forecast


def spark_ml_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit the batch job's 5-minute model with Spark ML, save and reload it, then score each node's latest row.

    The model is saved to `spark_ml_model` in Spark ML format for tools that require it. The streaming jobs can
    also load it. If there are no training pairs, nothing is saved and the predictions are null.
    """
    model_path = f"{resolve_work_dir(spark, work_dir)}/spark_ml_model"
    wide_tables = read_wide_tables(spark, data_dir)
    registry = read_node_registry(spark, data_dir)
    train_pairs = to_pairs(wide_tables.feature_rows(registry, [1]), [1]).filter(
        ~is_held_out("ts", seed)
    )
    model = None
    with cached(train_pairs.select(*FEATURES, "label")) as pairs:
        if not pairs.isEmpty():
            save_regression(spark, fit_regression(pairs), model_path)
            model = load_models(spark, model_path)[1]
    return wide_tables.latest_feature_rows(registry).select(
        "node_id", "ts", prediction_column(model).alias(prediction_name(1))
    )


def forecast_file_from_saved_models(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Refresh the `forecast` table and `forecast.txt` from the saved models, without retraining.

    The result includes each node's output line and line number, since the text file contains no node IDs.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    latest = read_wide_tables(spark, data_dir).latest_feature_rows(
        read_node_registry(spark, data_dir)
    )
    scored = latest.select(
        "node_id", "ts", *prediction_columns(read_saved_models(spark, data_dir))
    )
    forecast = materialize(scored, f"{work_dir}/forecast")
    write_forecast_file(forecast, f"{work_dir}/forecast.txt", single_file)
    return with_row_index(forecast, ["node_id"], "line_no").withColumn(
        "predictions_csv", format_forecast_line()
    )


def forecast_congestion_ranking(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Return the nodes in each region with the lowest ratio of 30-minute forecast speed to speed limit."""
    latest = read_wide_tables(spark, data_dir).latest_feature_rows(
        read_node_registry(spark, data_dir)
    )
    scored = (
        latest.filter(has_all_features() & (col("speed_limit") > 0))
        .withColumn("pred_30", prediction_column(read_saved_models(spark, data_dir)[6]))
        .withColumn("speed_ratio", try_divide("pred_30", "speed_limit"))
    )
    ranked = top_n_per_group(
        scored, ["region_id"], [F.round("speed_ratio", 9), "node_id"], top
    )
    return ranked.select(
        "region_id", "rank_no", "node_id", "ts", "pred_30", "speed_ratio"
    )


def score_archive(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Score the archive with the saved 5-minute model and write predictions and actuals to `forecast_history`."""
    forecast_cols = five_minute_forecast(
        read_saved_models(spark, data_dir)[1], "slot_ts"
    )
    history = labelled_features(spark, data_dir).select(
        *forecast_cols, col(label_name(1)).alias("actual_speed")
    )
    return materialize(history, f"{resolve_work_dir(spark, work_dir)}/forecast_history")


def combine_prediction_tables(
    spark: SparkSession, paths: Mapping[int, str]
) -> DataFrame:
    """Inner join the prediction tables for all horizons on node and slot."""
    missing = [
        horizon
        for horizon in HORIZONS
        if horizon not in paths or not exists(spark, paths[horizon])
    ]
    if missing:
        raise FileNotFoundError(
            f"no prediction table for horizon {', '.join(map(str, missing))}"
        )
    tables = (
        spark.read.schema(
            f"node_id bigint, slot_ts timestamp, {prediction_name(h)} double"
        ).parquet(paths[h])
        for h in HORIZONS
    )
    return reduce(lambda combined, table: combined.join(table, SLOT_KEY), tables)


def combine_horizon_forecasts(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Write the archive's predictions to one table per horizon under `predictions`, then join the tables."""
    output_dir = f"{resolve_work_dir(spark, work_dir)}/predictions"
    complete_rows = slot_features(spark, data_dir).filter(has_all_features())
    paths = {
        horizon: f"{output_dir}/{prediction_name(horizon)}" for horizon in HORIZONS
    }
    with cached(
        complete_rows.select(
            *SLOT_KEY, *prediction_columns(read_saved_models(spark, data_dir))
        )
    ) as scored:
        for horizon, path in paths.items():
            write(scored.select(*SLOT_KEY, prediction_name(horizon)), path)
    return combine_prediction_tables(spark, paths)


def recursive_forecast(
    spark: SparkSession, data_dir: DataDir, steps: int = 6
) -> DataFrame:
    """Apply the saved 5-minute model recursively from each node's latest row, using each prediction as the next speed.

    Volume is held constant; lags, the rolling mean and calendar features are updated at each step.
    """
    model = read_saved_models(spark, data_dir)[1]
    df = latest_feature_rows(
        read_slots(spark, data_dir), read_node_registry(spark, data_dir)
    )
    df = df.withColumns({"speed_0": col("speed"), "start": col("slot_ts")})
    lag_exprs = [f"earlier_speeds[{index}]" for index in range(HISTORY_ROWS)]
    step_forecasts = []
    for step in range(1, steps + 1):
        target_ts = shift_timestamp("start", step * SLOT_DURATION)
        lag_exprs.insert(0, f"speed_{step - 1}")
        df = df.withColumn(f"speed_{step}", prediction_column(model))
        df = df.withColumns(
            {
                "speed": col(f"speed_{step}"),
                **history_features(lag_exprs),
                **calendar_features(target_ts),
            }
        )
        step_forecasts.append(
            struct(
                lit(step).alias("step"),
                target_ts.alias("target_ts"),
                col(f"speed_{step}").alias("pred_speed"),
            )
        )
    return df.select("node_id", inline(array(*step_forecasts)))

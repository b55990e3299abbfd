"""Forecast evaluation metrics and error analysis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from roadpulse.functions.numbers import approx_quantiles
from roadpulse.learning.linear import fit_ridge, prediction_column
from roadpulse.learning.metrics import metric_aggregates
from roadpulse.learning.moments import pair_moments
from roadpulse.learning.pairs import (
    SPLIT_SEED,
    is_held_out,
    is_label_known_before,
    to_pairs,
)
from roadpulse.operators.node_sets import broadcast_if_small
from roadpulse.operators.ranking import top_n_per_group
from roadpulse.plans.archive import labelled_features
from roadpulse.plans.wide import read_wide_tables
from roadpulse.schemas import HORIZONS, ROLLING_MEAN
from roadpulse.sources.models import read_saved_models
from roadpulse.sources.storage import materialize, resolve_work_dir
from roadpulse.sources.tables import DataDir, read_node_registry


def scored_pairs(
    spark: SparkSession, data_dir: DataDir, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Score the archive's feature-label pairs with the saved models, adding `forecast` and `error` columns."""
    models = read_saved_models(spark, data_dir)
    pairs = to_pairs(
        labelled_features(spark, data_dir),
        horizons,
        forecast=lambda h: prediction_column(models[h]),
    )
    return pairs.withColumn("error", expr("forecast - label"))


def ridge_holdout_metrics(
    spark: SparkSession, data_dir: DataDir, seed: int = SPLIT_SEED, min_pairs: int = 100
) -> DataFrame:
    """Fit the batch job's ridge models and evaluate them on its 20% holdout set."""
    labelled = read_wide_tables(spark, data_dir).feature_rows(
        read_node_registry(spark, data_dir), HORIZONS
    )
    train_moments = pair_moments(labelled.filter(~is_held_out("ts", seed)), HORIZONS)
    models = {horizon: fit_ridge(moments) for horizon, moments in train_moments.items()}
    test_pairs = to_pairs(
        labelled.filter(is_held_out("ts", seed)),
        HORIZONS,
        forecast=lambda h: prediction_column(models.get(h)),
        n_train=lambda h: lit(train_moments[h].count if h in train_moments else 0).cast(
            "bigint"
        ),
    )
    errors = test_pairs.withColumn("error", expr("forecast - label"))
    metrics = errors.groupBy("horizon", "n_train").agg(
        count("*").alias("n_test"), *metric_aggregates("rmse", "mae", "r2")
    )
    report = metrics.selectExpr(
        "horizon", "n_train + n_test as n_pairs", "n_test", "rmse", "mae", "r2"
    )
    return report.filter(col("n_pairs") >= min_pairs)


def forecast_vs_baselines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the saved models with the persistence (current speed) and trailing mean baselines."""
    forecasts = scored_pairs(spark, data_dir).selectExpr(
        "horizon",
        "label",
        "forecast as model",
        "speed as persistence",
        f"{ROLLING_MEAN} as trailing_mean",
    )
    errors = forecasts.unpivot(
        ["horizon", "label"], None, "forecaster", "forecast"
    ).withColumn("error", expr("forecast - label"))
    return errors.groupBy("horizon", "forecaster").agg(
        *metric_aggregates("n_pairs", "rmse", "mae", "r2")
    )


def forecast_errors_by_region_hour(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the saved models' error metrics by horizon, region and UTC hour of the forecast origin."""
    grouped = scored_pairs(spark, data_dir).groupBy(
        "horizon", "region_id", "hour_of_day"
    )
    return grouped.agg(*metric_aggregates("n_pairs", "bias", "mae", "rmse"))


def worst_forecast_nodes(
    spark: SparkSession, data_dir: DataDir, top: int = 10, min_pairs: int = 12
) -> DataFrame:
    """Return the nodes in each region with the highest RMSE for the saved 5-minute model."""
    metrics = (
        scored_pairs(spark, data_dir, [1])
        .groupBy("node_id", "region_id")
        .agg(*metric_aggregates("n_pairs", "rmse", "bias"))
    )
    order_by = [F.round("rmse", 6).desc(), "node_id"]
    ranked = top_n_per_group(
        metrics.filter(col("n_pairs") >= min_pairs), ["region_id"], order_by, top
    )
    return ranked.select("region_id", "rank_no", "node_id", "n_pairs", "rmse", "bias")


def forecast_error_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate p5, p50 and p95 errors by horizon and speed limit, for building 90% prediction intervals."""
    grouped = scored_pairs(spark, data_dir).groupBy("horizon", "speed_limit")
    return grouped.agg(
        *metric_aggregates("n_pairs"), *approx_quantiles("error", [5, 50, 95], "error")
    )


def forecast_interval_coverage(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    *,
    test_from: datetime,
) -> DataFrame:
    """Calibrate 90% prediction intervals on errors known before `test_from` and measure coverage from then on.

    The error quantiles by horizon and speed limit are written to `intervals` for use with live forecasts.
    """
    pairs = scored_pairs(spark, data_dir)
    group_cols = ["horizon", "speed_limit"]
    calibration = pairs.filter(
        is_label_known_before(test_from, col("horizon"))
    ).groupBy(*group_cols)
    bounds = calibration.agg(
        count("*").alias("n_calibration"), *approx_quantiles("error", [5, 95], "error")
    )
    intervals = materialize(bounds, f"{resolve_work_dir(spark, work_dir)}/intervals")
    test_pairs = pairs.filter(col("slot_ts") >= test_from).join(
        broadcast_if_small(intervals), group_cols
    )
    counts = test_pairs.groupBy(*intervals.columns).agg(
        count("*").alias("n_test"),
        expr("count_if(error > p95_error) as n_below"),
        expr("count_if(error between p05_error and p95_error) as n_covered"),
        expr("count_if(error < p05_error) as n_above"),
    )
    metric_cols = (
        "n_calibration",
        "n_test",
        "p05_error",
        "p95_error",
        "n_below",
        "n_covered",
        "n_above",
    )
    return counts.selectExpr(
        *group_cols, *metric_cols, "n_covered / n_test as coverage"
    )

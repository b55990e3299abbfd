"""Model lifecycle jobs: retraining on live data, and export and import for use with other applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from roadpulse.learning.linear import fit_ridge, prediction_column, prediction_columns
from roadpulse.learning.moments import pair_moments
from roadpulse.learning.pairs import has_all_features
from roadpulse.learning.spark_ml import with_feature_vector
from roadpulse.operators.features import feature_rows, latest_feature_rows
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.plans.maintenance import merge_topics_into_archive
from roadpulse.plans.wide import read_wide_tables
from roadpulse.schemas import HORIZONS, SIGNALS, prediction_name
from roadpulse.sources.models import (
    load_models,
    load_regression,
    read_saved_models,
    save_models,
    save_regression,
)
from roadpulse.sources.storage import resolve_work_dir
from roadpulse.sources.tables import DataDir, read_node_registry

# Absolute tolerance within which two predictions are considered equal.
EXCHANGE_TOLERANCE = 1e-6


def retrain(slots: DataFrame, registry: DataFrame, model_path: str) -> DataFrame:
    """Fit one model per horizon on all pairs in `slots`, overwrite `model_path`, then reload and forecast."""
    spark = slots.sparkSession
    slots = slots.select(*SLOT_KEY, *SIGNALS)
    moments = pair_moments(feature_rows(slots, registry, HORIZONS), HORIZONS)
    save_models(
        spark,
        {h: fit_ridge(moments[h]) if h in moments else None for h in HORIZONS},
        model_path,
    )
    return latest_feature_rows(slots, registry).select(
        *SLOT_KEY, *prediction_columns(load_models(spark, model_path))
    )


def retrain_on_merged_archive(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Run the full retraining cycle: merge the topics into the archive, refit `models`, and forecast each node."""
    work_dir = resolve_work_dir(spark, work_dir)
    archive = merge_topics_into_archive(spark, data_dir, work_dir)
    return retrain(archive, read_node_registry(spark, data_dir), f"{work_dir}/models")


def model_exchange(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Export the saved models to `exported/horizon-<h>` in Spark ML format, then reimport and validate them.

    Spark ML scores the wide tables' complete feature rows with all six models in a single pass. `n_different`
    counts the rows where its prediction differs from the one computed from the saved weights.
    """
    export_dir = f"{resolve_work_dir(spark, work_dir)}/exported"
    features = read_wide_tables(spark, data_dir).feature_rows(
        read_node_registry(spark, data_dir)
    )
    scored = with_feature_vector(features.filter(has_all_features()))
    reports = []
    for horizon, saved_model in read_saved_models(spark, data_dir).items():
        path = f"{export_dir}/horizon-{horizon}"
        pred_col = prediction_name(horizon)
        save_regression(spark, saved_model, path)
        imported_model = load_regression(spark, path)
        scored = (
            imported_model.setFeaturesCol("features")
            .setPredictionCol(pred_col)
            .transform(scored)
        )
        report = struct(
            lit(horizon).alias("horizon"),
            lit(imported_model.intercept).alias("intercept"),
            lit(imported_model.coefficients.toArray().tolist()).alias("weights"),
            count("*").alias("n_scored"),
            F.min(pred_col).alias("min_pred"),
            avg(pred_col).alias("mean_pred"),
            F.max(pred_col).alias("max_pred"),
            count_if(
                F.abs(col(pred_col) - prediction_column(saved_model))
                > EXCHANGE_TOLERANCE
            ).alias("n_different"),
        )
        reports.append(report)
    return scored.agg(array(*reports).alias("reports")).select(inline("reports"))

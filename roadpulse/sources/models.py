"""Save and load models as a Parquet table with one row per horizon and a weight column named after each feature.

A model can also be saved in Spark ML format for use by other Spark applications.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from roadpulse.learning.linear import LinearModel
from roadpulse.learning.spark_ml import REGRESSION_CLASS, from_regression, to_regression
from roadpulse.schemas import FEATURES, HORIZONS, weight_name
from roadpulse.sources import storage
from roadpulse.sources.local import create_local_df
from roadpulse.sources.tables import DataDir, read_parquet, table_path

COEFFICIENTS = ("intercept", *map(weight_name, FEATURES))
COEFFICIENT_FIELDS = ", ".join(f"{name} double" for name in COEFFICIENTS)


def coefficients(model: LinearModel) -> list[float]:
    """Return the model's intercept and weights in `COEFFICIENTS` order."""
    return [model.intercept, *(model.weights[name] for name in FEATURES)]


def _validate_model_overwrite(spark: SparkSession, path: str) -> None:
    file_names = storage.list_visible_names(spark, path)
    is_parquet_table = all(
        name.startswith("part-") and name.endswith(".parquet") for name in file_names
    )
    if file_names and not (
        is_parquet_table and set(COEFFICIENTS) <= set(spark.read.parquet(path).columns)
    ):
        raise FileExistsError(
            f"{path} holds something other than saved models, and is not replaced"
        )


def save_models(
    spark: SparkSession, models: Mapping[int, LinearModel | None], path: str
) -> None:
    """Save the models and their feature order, overwriting any at `path`. Raise `FileExistsError` on other content.

    A horizon whose model is None (no training data) is saved as a row with null coefficients.
    """
    _validate_model_overwrite(spark, path)
    null_coefs = [None] * len(COEFFICIENTS)
    rows = [
        (horizon, *(coefficients(model) if model else null_coefs), FEATURES)
        for horizon, model in models.items()
    ]
    models_df = create_local_df(
        spark,
        rows,
        f"horizon bigint, {COEFFICIENT_FIELDS}, feature_order array<string>",
    )
    models_df.coalesce(1).write.mode("overwrite").parquet(path)


def _is_empty_or_regression_model(spark: SparkSession, path: str) -> bool:
    """Check the class in the metadata, since other model types and some table formats also use `metadata` and `data`."""
    names = set(storage.list_visible_names(spark, path))
    metadata_files = storage.list_visible_names(spark, f"{path}/metadata")
    if not metadata_files:
        return names <= {"metadata"}
    return names <= {"metadata", "data"} and all(
        name.startswith("part-")
        and REGRESSION_CLASS in storage.read_text_file(spark, f"{path}/metadata/{name}")
        for name in metadata_files
    )


def save_regression(
    spark: SparkSession, model: LinearModel | LinearRegressionModel, path: str
) -> None:
    """Save a model in Spark ML format, overwriting the one at `path`. Raise `FileExistsError` on other content."""
    if not _is_empty_or_regression_model(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a linear regression, and is not replaced"
        )
    spark_model = to_regression(model) if isinstance(model, LinearModel) else model
    spark_model.write().overwrite().save(path)


def load_regression(spark: SparkSession, path: str) -> LinearRegressionModel:
    """Load a linear regression model saved by any Spark application and validate that it has eleven features."""
    if not storage.exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"{path} holds no Spark ML model")
    model = LinearRegressionModel.load(path)
    if model.numFeatures != len(FEATURES):
        raise ValueError(
            f"the model at {path} has {model.numFeatures} weights, not {len(FEATURES)}"
        )
    return model


def _load_model_entries(
    spark: SparkSession, path: str, horizons: Sequence[int]
) -> dict[int, LinearModel | None]:
    if storage.exists(spark, f"{path}/metadata"):
        return {1: from_regression(load_regression(spark, path))}
    models_df = read_parquet(spark, path, ["horizon", *COEFFICIENTS]).filter(
        col("horizon").isin(list(horizons))
    )
    models = {}
    for row in models_df.collect():
        weights = {name: row[weight_name(name)] for name in FEATURES}
        models[row.horizon] = (
            None if row.intercept is None else LinearModel(row.intercept, weights)
        )
    return models


def load_models(
    spark: SparkSession, path: str, horizons: Sequence[int] = HORIZONS
) -> dict[int, LinearModel]:
    """Load the fitted models available for `horizons`. A Spark ML model is treated as the 5-minute model."""
    return {
        horizon: model
        for horizon, model in _load_model_entries(spark, path, horizons).items()
        if model
    }


def load_five_minute_model(spark: SparkSession, path: str) -> LinearModel | None:
    """Load the model for horizon 1. Return None only if it was saved unfitted because there was no training data."""
    models = _load_model_entries(spark, path, [1])
    if not models:
        raise ValueError(f"{path} holds no model for horizon 1")
    return models[1]


def read_saved_models(spark: SparkSession, data_dir: DataDir) -> dict[int, LinearModel]:
    """Read the `saved_models` input table, which must contain a model for every horizon."""
    path = table_path(data_dir, "saved_models")
    models = load_models(spark, path)
    if missing_horizons := [
        str(horizon) for horizon in HORIZONS if horizon not in models
    ]:
        raise ValueError(
            f"{path} holds no model for horizon {', '.join(missing_horizons)}"
        )
    return models

"""Interoperability with tools that read or write Spark ML vectors and models."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

from roadpulse.learning.linear import DEFAULT_REG_PARAM, LinearModel
from roadpulse.schemas import FEATURES

REGRESSION_CLASS = "org.apache.spark.ml.regression.LinearRegressionModel"


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a `features` vector column in the feature order shared by training and scoring. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
    ).transform(df)


def fit_regression(
    pairs_df: DataFrame, penalty: float = DEFAULT_REG_PARAM
) -> LinearRegressionModel:
    """Fit a Spark ML ridge model on one horizon's pairs. Equivalent to `fit_ridge`, but scans the pairs directly."""
    return LinearRegression(regParam=penalty, solver="normal").fit(
        with_feature_vector(pairs_df)
    )


def fit_forest(pairs_df: DataFrame, seed: int) -> RandomForestRegressionModel:
    """Fit a random forest on one horizon's pairs, with feature subsampling and no bootstrapping.

    The trees are trained in parallel, so the number of passes over the data is roughly the tree depth.
    """
    forest = RandomForestRegressor(
        numTrees=20,
        maxDepth=10,
        maxBins=64,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        bootstrap=False,
        seed=seed,
    )
    return forest.fit(with_feature_vector(pairs_df))


def from_regression(model: LinearRegressionModel) -> LinearModel:
    return LinearModel(
        model.intercept,
        dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    )


def to_regression(model: LinearModel) -> LinearRegressionModel:
    """Convert to a Spark ML model. PySpark can only create one by fitting, so this calls the JVM constructor."""
    weights = Vectors.dense([model.weights[name] for name in FEATURES])
    java_model = JavaWrapper._new_java_obj(
        REGRESSION_CLASS, "speed_model", weights, model.intercept
    )
    return LinearRegressionModel._from_java(java_model)

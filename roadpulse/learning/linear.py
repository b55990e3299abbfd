"""Ridge and lasso models, fitted from moments and scored with native column expressions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from roadpulse.functions.clock import shift_timestamp
from roadpulse.learning.moments import Moments
from roadpulse.schemas import FEATURES, HORIZONS, SLOT_DURATION, prediction_name

# Default regularisation strength.
DEFAULT_REG_PARAM = 0.1

# A standard deviation this small relative to the mean is floating-point noise, e.g. rolling means of a constant speed.
_NOISE_TOLERANCE = 1e-13

_LASSO_TOLERANCE = 1e-12
_LASSO_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature, on the original feature scale."""

    intercept: float
    weights: Mapping[str, float]

    def rmse(self, moments: Moments) -> float:
        """Compute the root mean squared error on the pairs summarised by `moments`."""
        error_coefs = np.array([*self.weights.values(), -1.0])
        bias = self.intercept + error_coefs @ moments.mean
        return float(
            np.sqrt(
                max(error_coefs @ moments.scatter @ error_coefs, 0.0) / moments.count
                + bias**2
            )
        )


def prediction_column(model: LinearModel | None) -> Column:
    """Build the prediction expression, which is null if any feature is null or `model` is None."""
    if model is None:
        return lit(None).cast("double")
    terms = (f"double('{weight!r}') * {name}" for name, weight in model.weights.items())
    return expr(" + ".join([f"double('{model.intercept!r}')", *terms]))


def prediction_columns(models: Mapping[int, LinearModel]) -> list[Column]:
    """Return one prediction column per horizon, `pred_5` to `pred_30`."""
    return [
        prediction_column(models.get(horizon)).alias(prediction_name(horizon))
        for horizon in HORIZONS
    ]


def five_minute_forecast(model: LinearModel | None, ts_col: str) -> list[Column]:
    """Return `node_id`, `ts_now`, `ts_plus_5m` and `pred_speed_5m`, using `ts_col` as the slot timestamp."""
    return [
        col("node_id"),
        col(ts_col).alias("ts_now"),
        shift_timestamp(ts_col, SLOT_DURATION).alias("ts_plus_5m"),
        prediction_column(model).alias("pred_speed_5m"),
    ]


def _fit_standardised(
    moments: Moments,
    features: Sequence[str],
    solver: Callable[[np.ndarray, np.ndarray, float], np.ndarray],
) -> LinearModel:
    """Fit on standardised features. Constant features get weight 0, and all weights are 0 if the label is constant.

    `solver` receives the feature correlation matrix, the feature-label covariances and the label's standard deviation.
    """
    covariance = moments.scatter / moments.count
    sd = np.sqrt(np.diag(covariance))
    has_variance = sd > _NOISE_TOLERANCE * np.abs(moments.mean)
    active_idx = np.flatnonzero(has_variance[:-1] & has_variance[-1])
    weights = np.zeros(len(features))
    if active_idx.size:
        correlation = covariance[np.ix_(active_idx, active_idx)] / np.outer(
            sd[active_idx], sd[active_idx]
        )
        weights[active_idx] = (
            solver(correlation, covariance[active_idx, -1] / sd[active_idx], sd[-1])
            / sd[active_idx]
        )
    intercept = moments.mean[-1] - weights @ moments.mean[:-1]
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))


def fit_ridge(
    moments: Moments,
    penalty: float = DEFAULT_REG_PARAM,
    features: Sequence[str] = FEATURES,
) -> LinearModel:
    """Minimise mean squared error + penalty / sd(label) * sum((sd(feature) * weight)^2).

    This is the objective of Spark ML's `LinearRegression(regParam=penalty)`.
    """

    def solve(
        correlation: np.ndarray, label_cov: np.ndarray, label_sd: float
    ) -> np.ndarray:
        return np.linalg.solve(
            correlation + penalty / label_sd * np.eye(len(label_cov)), label_cov
        )

    return _fit_standardised(moments, features, solve)


def fit_lasso(moments: Moments, penalty: float = DEFAULT_REG_PARAM) -> LinearModel:
    """Minimise `lasso_objective` by coordinate descent. Unselected features get a weight of exactly 0."""

    def solve(
        correlation: np.ndarray, label_cov: np.ndarray, label_sd: float
    ) -> np.ndarray:
        weights = np.zeros(len(label_cov))
        for _ in range(_LASSO_MAX_SWEEPS):
            prev_weights = weights.copy()
            for index, row in enumerate(correlation):
                unpenalised_weight = weights[index] + label_cov[index] - row @ weights
                weights[index] = unpenalised_weight - min(
                    max(unpenalised_weight, -penalty), penalty
                )
            if np.abs(weights - prev_weights).max() <= _LASSO_TOLERANCE * label_sd:
                return weights
        raise ArithmeticError(
            f"the lasso fit did not converge in {_LASSO_MAX_SWEEPS} sweeps"
        )

    return _fit_standardised(moments, FEATURES, solve)


def lasso_objective(
    model: LinearModel, moments: Moments, penalty: float = DEFAULT_REG_PARAM
) -> float:
    """Compute mean squared error / 2 + penalty * sum(|sd(feature) * weight|)."""
    sd = np.sqrt(np.diag(moments.scatter)[:-1] / moments.count)
    return model.rmse(moments) ** 2 / 2 + penalty * float(
        sd @ np.abs(list(model.weights.values()))
    )

"""Brute-force reference implementations of the model fits and statistics, on training pairs built with DuckDB."""

import numpy as np
import pandas as pd

from roadpulse.plans import steps_sql as steps
from roadpulse.schemas import FEATURES
from tests.compare import run_sql


def select(data_dir: str, ctes: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {ctes} {query}").to_pandas()


def all_pairs(
    data_dir: str, feature_ctes: str = steps.ARCHIVE_FEATURES
) -> pd.DataFrame:
    return select(data_dir, f"{feature_ctes}, {steps.PAIRS}", "FROM pairs")


def feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy(dtype=float)


def ridge(pairs: pd.DataFrame, penalty: float = 0.1) -> np.ndarray:
    """Return the ridge intercept and weights, solved by least squares with one extra row per penalised weight."""
    x = feature_matrix(pairs)
    y = pairs.label.to_numpy()
    active_indices = np.flatnonzero((np.ptp(x, axis=0) > 1e-9) & (np.ptp(y) > 0))
    penalty_matrix = np.diag(x[:, active_indices].std(axis=0)) * np.sqrt(
        len(y) * penalty / (y.std() or 1)
    )
    design_matrix = np.block(
        [
            [np.ones((len(y), 1)), x[:, active_indices]],
            [np.zeros((len(active_indices), 1)), penalty_matrix],
        ]
    )
    coefficients = np.zeros(1 + len(FEATURES))
    coefficients[[0, *(active_indices + 1)]] = np.linalg.lstsq(
        design_matrix, np.pad(y, (0, len(active_indices)))
    )[0]
    return coefficients


def predict(coefficients, pdf: pd.DataFrame) -> np.ndarray:
    intercept, *weights = coefficients
    return intercept + (feature_matrix(pdf) * np.array(weights, dtype=float)).sum(
        axis=1
    )


def compute_errors(coefficients, pairs: pd.DataFrame) -> np.ndarray:
    return predict(coefficients, pairs) - pairs.label.to_numpy()


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_close(actual, expected) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float),
        np.asarray(expected, dtype=float),
        rtol=1e-7,
        atol=1e-8,
    )


def assert_is_quantile(value: float, q: float, values) -> None:
    """Assert that `value` occurs in `values` with a rank error for quantile `q` of at most 0.2% plus one position."""
    values = np.asarray(values)
    min_rank = (values < value - 1e-6).sum() + 1
    max_rank = (values <= value + 1e-6).sum()
    tolerance = 0.002 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= q * len(values) <= max_rank + tolerance

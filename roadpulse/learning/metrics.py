"""Aggregate metrics for forecast errors. The `error` column is the forecast minus `label`."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_METRICS = {
    "n_pairs": "count(*)",
    "bias": "avg(error)",
    "mae": "avg(abs(error))",
    "rmse": "sqrt(avg(error * error))",
    "r2": "if(min(label) = max(label), null, 1 - try_divide(avg(error * error), var_pop(label)))",
}


def metric_aggregates(*names: str) -> list[Column]:
    """Return aggregates for any of `n_pairs`, `bias`, `mae`, `rmse` and `r2`. `r2` is null for constant labels."""
    return [expr(_METRICS[name]).alias(name) for name in names]

"""Lag and rolling mean features for rows that already contain their previous speeds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadpulse.schemas import HISTORY_ROWS, LAGS, ROLLING_MEAN


def history_features(lag_exprs: Sequence[str]) -> dict[str, Column]:
    """Build lag and rolling mean columns from SQL expressions for the previous speeds, ordered newest first.

    A lag is null if its speed is null. The mean ignores nulls and is null only if all speeds are null.
    """
    oldest_first = lag_exprs[:HISTORY_ROWS][::-1]
    sum_sql = " + ".join(f"coalesce({speed}, 0d)" for speed in oldest_first)
    count_sql = " + ".join(f"int({speed} is not null)" for speed in oldest_first)
    lags = {name: expr(lag_exprs[offset - 1]) for name, offset in LAGS.items()}
    return {**lags, ROLLING_MEAN: expr(f"try_divide({sum_sql}, {count_sql})")}

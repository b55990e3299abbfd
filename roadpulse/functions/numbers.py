"""Numeric expressions that follow the library's rules for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx, xxhash64


def finite_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinities in `value` with null. Spark orders NaN above infinity."""
    return f"if(abs({value}) < double('inf'), double({value}), null)"


def finite(name: str) -> Column:
    """Return the named column with NaN and infinities replaced by null."""
    return expr(finite_sql(name)).alias(name)


def deterministic_random(*key_cols: Column | str) -> Column:
    """Hash `key_cols` to a pseudo-random number between 0 and 1, independent of row order and partitioning."""
    return xxhash64(*key_cols) / 2.0**64 + 0.5


def population_stddev(name: str) -> Column:
    """Return a population standard deviation aggregate that is exactly 0 if all values are equal."""
    return expr(f"if(min({name}) = max({name}), 0d, stddev_pop({name}))")


def approx_quantiles(
    value: Column | str, percentiles: list[int], suffix: str
) -> list[Column]:
    """Return approximate percentile aggregates named `p<percent>_<suffix>`.

    Each result is an actual value from the group, with a rank error of at most 0.05%. The aggregates share one
    bounded-size sketch that is merged across tasks, which avoids a full sort of any group.
    """
    quantiles = percentile_approx(
        value, [percent / 100 for percent in percentiles], 2000
    )
    return [
        quantiles[index].alias(f"p{percent:02d}_{suffix}")
        for index, percent in enumerate(percentiles)
    ]

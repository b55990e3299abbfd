"""Top-N rows per group, and the minimum and maximum timestamp of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_no`.

    Spark applies the limit in every task before the shuffle, so a hot key sends only `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def latest_n_per_group(
    df: DataFrame, keys: Sequence[str], time_col: str, n: int = 1
) -> DataFrame:
    """Return the latest `n` rows of each group by `time_col`."""
    return top_n_per_group(df, keys, [desc(time_col)], n).drop("rank_no")


def _collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    (epoch_micros,) = df.agg(unix_micros(aggregate)).first()
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def get_max_timestamp(df: DataFrame, time_col: str) -> Column:
    """Eagerly compute the maximum of `time_col` and return it as a literal, which is null if `df` is empty."""
    return _collect_timestamp_literal(df, F.max(time_col))


def get_min_timestamp(df: DataFrame, time_col: str) -> Column:
    return _collect_timestamp_literal(df, F.min(time_col))

"""Union DataFrames that have the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, recording each row's source name in `tag_col`."""
    return union_all(df.withColumn(tag_col, lit(name)) for name, df in dfs.items())

"""Helpers for Spark's keyed state: run a stateful processor and read a checkpoint's state store.

Processors receive timestamps as epoch microseconds, because pandas timestamps overflow in the year 2262.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from roadpulse.sources import storage
from roadpulse.sources.local import create_local_df
from roadpulse.streaming.sinks import get_checkpoint_path

# One NumPy array per column. For the few rows of a single key, this is several times faster than a pandas DataFrame.
ColumnArrays = dict[str, np.ndarray]


def to_sorted_arrays(
    chunks: Iterable[pd.DataFrame], sort_cols: Sequence[str]
) -> ColumnArrays:
    chunks = list(chunks)
    arrays = {
        name: np.concatenate([chunk[name].to_numpy() for chunk in chunks])
        for name in chunks[0]
    }
    sort_indices = np.lexsort([arrays[name] for name in reversed(sort_cols)])
    return {name: values[sort_indices] for name, values in arrays.items()}


def timestamps_to_micros(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: unix_micros(name) for name, dtype in df.dtypes if dtype == "timestamp"}
    )


def to_micros_schema(schema: str) -> StructType:
    fields = StructType.fromDDL(schema)
    return StructType(
        [
            StructField(f.name, LongType()) if f.dataType == TimestampType() else f
            for f in fields
        ]
    )


def micros_to_timestamps(df: DataFrame, schema: str) -> DataFrame:
    timestamp_cols = (
        field.name
        for field in StructType.fromDDL(schema)
        if field.dataType == TimestampType()
    )
    return df.withColumns({name: timestamp_micros(name) for name in timestamp_cols})


def with_keyed_state(
    df: DataFrame,
    key_cols: Sequence[str],
    processor: StatefulProcessor,
    output_schema: str,
    uses_timers: bool = False,
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `processor` per key and return its output. A micro-batch reads and writes only the state of its own keys.

    Timers are driven by the watermark. `initial_state_df` is passed to the processor before a checkpoint's first batch.
    """
    output_df = (
        timestamps_to_micros(df)
        .groupBy(*key_cols)
        .transformWithStateInPandas(
            processor,
            to_micros_schema(output_schema),
            outputMode="append",
            timeMode="eventTime" if uses_timers else "none",
            initialState=(
                None
                if initial_state_df is None
                else timestamps_to_micros(initial_state_df).groupBy(*key_cols)
            ),
        )
    )
    return micros_to_timestamps(output_df, output_schema)


def read_state(
    spark: SparkSession,
    job_dir: str,
    key_schema: str,
    value_schema: str,
    operator_id: int = 0,
    variable: str | None = None,
) -> DataFrame:
    """Read the checkpointed state of the job in `job_dir`, cast by position to `key_schema` and `value_schema`.

    Spark assigns stateful operator IDs from the sink backwards. For a processor, `variable` must name a state variable.
    """
    if not storage.exists(spark, f"{get_checkpoint_path(job_dir)}/state"):
        return create_local_df(spark, [], f"{key_schema}, {value_schema}")
    options = {"operatorId": operator_id} | (
        {"stateVarName": variable} if variable else {}
    )
    state_df = (
        spark.read.format("statestore")
        .options(**options)
        .load(get_checkpoint_path(job_dir))
    )
    typed_df = state_df.select(
        col("key").cast(f"struct<{key_schema}>"),
        col("value").cast(f"struct<{value_schema}>"),
    )
    return typed_df.select("key.*", "value.*")

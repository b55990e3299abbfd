"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)

from roadpulse.sources import storage

# Salting distributes the rows of one key across up to this many tasks.
N_SALTS = 1024

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1


def materialise(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Truncate lineage by writing a new table under `parent_dir` (default: the session's shared checkpoint folder)."""
    return storage.materialize(
        df, storage.create_unique_folder(df.sparkSession, parent_dir)
    )


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Hint that the next join with `df` should be a sort-merge join, so that neither side is broadcast.

    Spark estimates each side's size from its compressed files, ignoring rows added by a generator or Python UDF.
    """
    return df.hint("merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use the built-in `lower`, which is equivalent and much faster."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, letters.upper(), letters)
    )


def hash_128(value: Column | str) -> Column:
    """Return a 128-bit hash. A 64-bit hash would start to collide in a corpus with billions of values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def document_key(null_id: int) -> Column:
    """Build a key that identifies an (id, text) pair and sorts by `doc_id`, substituting `null_id` for null ids."""
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(null_id)).alias("id"),
        xxhash64(isnull("doc_id"), "text").alias("version"),
    )


def salt(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(N_SALTS)).cast("smallint")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each group's row once per `salt` in its `salts` array. Single-row groups are not replicated."""
    return groups_df.withColumn("salt", explode("salts")).drop("salts")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without shuffling a group into one task.

    Each task computes partial aggregates first, and the group results are joined back with a join key salted by
    `salt_by`. Rows with a null key are dropped.
    """
    salted_df = df.withColumn("salt", salt(salt_by))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups_df = salted_df.groupBy(*keys).agg(
        collect_set("salt").alias("salts"), *agg_exprs
    )
    return salted_df.join(
        with_merge_join_hint(explode_salts(groups_df)), [*keys, "salt"]
    ).drop("salt")


def sum_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum `count_fn(batch)`, an array of `size` integers, over all batches. Only the total reaches the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count_fn(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero_indices, "n": total[nonzero_indices]})

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts


class _PickleByValue:
    """Wrapper that serialises a value together with its class definition and unpickles as the original value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model once per Python worker. Executors need neither the model files nor this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))

"""Input table readers that apply the library's conventions: timestamps are UTC instants, non-finite numbers are null."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from roadpulse.functions.numbers import finite
from roadpulse.operators.blocks import with_row_index
from roadpulse.schemas import ATTRIBUTES, SIGNALS

TABLE_NAMES = (
    "road_nodes",
    "speed_wide",
    "volume_wide",
    "node_readings",
    "speed_messages",
    "volume_messages",
    "saved_models",
)

# Input location: a directory containing `<table>.parquet`, or a mapping from table name to path.
DataDir = str | Mapping[str, str]

# A registry of this size takes about 20 MB as a broadcast, which a streaming query rebuilds for every micro-batch.
MAX_BROADCAST_REGISTRY_ROWS = 200_000


def table_path(data_dir: DataDir, name: str) -> str:
    return (
        data_dir[name]
        if isinstance(data_dir, Mapping)
        else f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def read_parquet(
    spark: SparkSession, path: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table, validating required columns and treating timezone-naive timestamps as UTC.

    Declaring them as `TimestampType` in the read schema, rather than casting them, makes the result independent
    of the session time zone and preserves predicate pushdown.
    """
    file_schema = spark.read.parquet(path).schema
    missing_cols = [name for name in required_cols if name not in file_schema.names]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in file_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_node_registry(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read `node_id` and the four node attributes. If the file has no `node_id` column, use the row index.

    A large registry gets a sort-merge join hint to prevent broadcasting. Spark would otherwise estimate its size
    from the files, which are a tenth of its in-memory size.
    """
    registry_df = read_parquet(spark, table_path(data_dir, "road_nodes"), ATTRIBUTES)
    exceeds_broadcast_limit = registry_df.count() > MAX_BROADCAST_REGISTRY_ROWS
    if "node_id" not in registry_df.columns:
        with_metadata_df = registry_df.select(
            *ATTRIBUTES, "_metadata.file_path", "_metadata.row_index"
        )
        registry_df = with_row_index(
            with_metadata_df, ["file_path", "row_index"], "node_id"
        )
    registry_df = registry_df.select(
        col("node_id").cast("bigint"), *map(finite, ATTRIBUTES)
    )
    return registry_df.hint("merge") if exceeds_broadcast_limit else registry_df


def read_wide(spark: SparkSession, data_dir: DataDir, signal: str) -> DataFrame:
    """Read a wide-format table with `first_node`, `ts`, and a column `node_i` for each node `first_node` + i.

    A single-sheet export may omit `first_node`, which defaults to 0, and may use `timestamp` instead of `ts`.
    """
    path = table_path(data_dir, f"{signal}_wide")
    wide_df = read_parquet(spark, path).withColumnRenamed("timestamp", "ts")
    if "ts" not in wide_df.columns:
        raise ValueError(f"{path} lacks a time column, ts or timestamp")
    return (
        wide_df
        if "first_node" in wide_df.columns
        else wide_df.withColumn("first_node", lit(0).cast("bigint"))
    )


def read_readings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the raw readings archive, excluding its large diagnostic text."""
    id_cols = ["reading_id", "node_id", "ts", "received_at"]
    readings_df = read_parquet(
        spark, table_path(data_dir, "node_readings"), [*id_cols, *SIGNALS]
    )
    return readings_df.select(*id_cols, *map(finite, SIGNALS))


def read_messages(
    spark: SparkSession, data_dir: DataDir, topics: Iterable[str] = SIGNALS
) -> dict[str, DataFrame]:
    """Read the recorded messages into one DataFrame per topic."""
    columns = ["message_id", "shard", "msg_key", "payload", "arrived_at"]
    return {
        topic: read_parquet(
            spark, table_path(data_dir, f"{topic}_messages"), columns
        ).select(*columns)
        for topic in topics
    }

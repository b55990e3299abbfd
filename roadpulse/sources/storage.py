"""Shared storage utilities. Paths use the Hadoop FileSystem API, so any URI that Spark can read is supported."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpulse.session import temporary_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's immediate children, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory, excluding the marker and checksum files that Spark readers ignore."""
    return [name for name in list_names(spark, path) if not name.startswith(("_", "."))]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file, for example to record a position to resume from."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_note`, or return an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
    return sc.getCheckpointDir()


def create_unique_folder(spark: SparkSession, parent: str | None = None) -> str:
    """Create a uniquely named directory under `parent`, which defaults to the session's shared checkpoint directory."""
    path = f"{(parent or _get_checkpoint_root(spark)).rstrip('/')}/roadpulse-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return the job's output directory: `work_dir` if provided, otherwise a newly created one."""
    return work_dir or create_unique_folder(spark)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and retained for recovery on failure."""
    path = create_unique_folder(spark, parent)
    yield path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def limit_row_group_size(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily cap the rows per Parquet row group, the unit a writer buffers and the smallest split a task reads."""
    return temporary_settings(spark, {"parquet.block.row.count.limit": str(n_rows)})


def write(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write `rows` as Parquet to `path`, overwriting any existing table."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def materialize(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` and read them back. Jobs also use this to truncate lineage, as the table survives executor loss."""
    write(rows, path, *partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if nothing has been written yet."""
    make_folder(spark, path)
    return spark.read.schema(schema).parquet(path)

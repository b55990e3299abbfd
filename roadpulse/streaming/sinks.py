"""Checkpointed sinks for streaming jobs. Each stores every micro-batch exactly once, even across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadpulse.operators.ranking import latest_n_per_group
from roadpulse.sources import storage

# Called with a micro-batch and its batch ID. After a failure, the last micro-batch is replayed with the same ID.
BatchHandler = Callable[[DataFrame, int], None]


def job_folder(spark: SparkSession, work_dir: str | None, job_name: str) -> str:
    return f"{storage.resolve_work_dir(spark, work_dir)}/{job_name}"


def get_checkpoint_path(job_dir: str) -> str:
    return f"{job_dir}/checkpoint"


def batch_name(batch_id: int) -> str:
    return f"batch={batch_id}"


def build_foreach_batch_writer(
    rows: DataFrame, job_dir: str, handler: BatchHandler, output_mode: str = "append"
) -> DataStreamWriter:
    """Build a checkpointed writer in the given output mode that calls `handler` for every micro-batch."""
    return (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", get_checkpoint_path(job_dir))
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table at `folder`/rows, written from a stream by Spark's file sink."""

    rows: DataFrame
    folder: str

    def writer(self) -> DataStreamWriter:
        options = {
            "path": f"{self.folder}/rows",
            "checkpointLocation": get_checkpoint_path(self.folder),
        }
        return self.rows.writeStream.format("parquet").options(**options)

    def read(self) -> DataFrame:
        return storage.read_or_empty(
            self.rows.sparkSession, f"{self.folder}/rows", self.rows.schema
        )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch. Writes are idempotent: a replayed batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> None:
        storage.write(rows, f"{self.path}/{batch_name(batch_id)}")

    def read(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self.path, self.schema).drop("batch")

    def read_versions(self) -> DataFrame:
        """Return all rows, with their batch ID in the `batch` column."""
        return storage.read_or_empty(
            self.spark, self.path, f"{self.schema.toDDL()}, batch bigint"
        )

    def read_newest(self, key_cols: Sequence[str]) -> DataFrame:
        """Return each key's row from the latest micro-batch that contains the key."""
        if len(storage.list_names(self.spark, self.path)) <= 1:
            return self.read()
        return latest_n_per_group(self.read_versions(), key_cols, "batch").drop("batch")


def union_pending_rows(
    committed_df: DataFrame, pending_df: DataFrame, job_dir: str
) -> DataFrame:
    """Union a job's committed rows with the pending rows it would emit if no more messages arrived.

    Pending rows are materialized separately in the `held_back` table, which the job's next run overwrites. The
    checkpointed state keeps waiting for the watermark, so a recording can be extended and the job resumed.
    """
    return committed_df.unionByName(
        storage.materialize(pending_df, f"{job_dir}/held_back")
    )


def build_dead_letter_writer(rejected_df: DataFrame, job_dir: str) -> DataStreamWriter:
    """Build a writer that appends the messages a job cannot process to a dead-letter table in `job_dir`/set_aside."""
    return AppendTable(rejected_df, f"{job_dir}/set_aside").writer()

"""Upserts into plain Parquet tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date
from pyspark.sql.types import StructType

from roadpulse.functions.clock import utc_date
from roadpulse.sources import storage

# Part of the on-disk table layout: changing it would assign nodes to different partitions.
NODE_BUCKETS = 32


@dataclass(frozen=True)
class Partitioning:
    """A partition column spec: `value` computes the column, and `number` maps it to an integer partition ID."""

    name: str
    kind: str
    value: Column
    number: Callable[[Column], Column]


def partition_by_day(timestamp_col: str) -> Partitioning:
    return Partitioning("day", "date", utc_date(timestamp_col), unix_date)


def partition_by_node_bucket() -> Partitioning:
    return Partitioning(
        "bucket",
        "int",
        pmod(F.hash("node_id"), lit(NODE_BUCKETS)),
        lambda bucket: bucket,
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table stored in `path`/rows. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning

    def read(self, predicate: Callable[[Column], Column] | None = None) -> DataFrame:
        """Read the table, optionally filtered by a `predicate` on the partition ID. Empty before the first write."""
        storage.make_folder(self.spark, self._rows)
        df = self._scan(self._rows)
        partition_col = self.partitioning.name
        return (
            df.filter(predicate(self.partitioning.number(col(partition_col))))
            if predicate
            else df
        ).drop(partition_col)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition IDs of `rows`. The result is bounded by the number of days or buckets."""
        return [
            row[0]
            for row in rows.select(self.partitioning.number(self.partitioning.value))
            .distinct()
            .collect()
        ]

    def read_partitions(self, partition_ids: Iterable[int]) -> DataFrame:
        return self.read(lambda partition_id: partition_id.isin(list(partition_ids)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._publish_pending()
        self._write(self._laid_out(rows), self._rows, "static")

    def replace_day(self, day: date, rows: DataFrame) -> None:
        """Overwrite one day's partition with `rows`, even if `rows` is empty. Other partitions are left untouched."""
        self._publish_pending()
        self._conformed(rows).write.mode("overwrite").parquet(
            f"{self._rows}/day={day.isoformat()}"
        )

    def read_day(self, day: date) -> DataFrame:
        return self.read(lambda partition_id: partition_id == unix_date(lit(day)))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert `updates_df` by overwriting the affected partitions with `merge_fn(existing_df, updates_df)`.

        Overwriting Parquet directories is not atomic, so the new partitions are first written to a staging
        directory, whose path is recorded in a marker file until they are published. If publishing is interrupted,
        the next write retries it, so no existing rows are lost.
        """
        self._publish_pending()
        if self.is_empty():
            self.replace(merge_fn(self.read(), updates_df))
            return
        existing_df = self.read_partitions(self.partitions_of(updates_df))
        with storage.scratch_folder(self.spark, self.path) as staging_dir:
            self._write(
                self._laid_out(merge_fn(existing_df, updates_df)), staging_dir, "static"
            )
            storage.write_note(self.spark, self._pending, staging_dir)
            self._publish_pending()

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def _pending(self) -> str:
        return f"{self.path}/pending"

    def is_empty(self) -> bool:
        return not storage.list_visible_names(self.spark, self._rows)

    def _publish_pending(self) -> None:
        if staging_dir := storage.read_text_file(self.spark, self._pending):
            self._write(self._scan(staging_dir), self._rows, "dynamic")
            storage.write_note(self.spark, self._pending, "")

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, {self.partitioning.name} {self.partitioning.kind}"
        ).parquet(path)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, merging small partitions and splitting large ones for even file sizes."""
        partition_col = self.partitioning.name
        return (
            self._conformed(rows)
            .withColumn(partition_col, self.partitioning.value)
            .hint("rebalance", partition_col)
        )

    def _write(self, rows: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.partitioning.name).parquet(path)

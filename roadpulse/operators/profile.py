"""Per-node statistics of the wide tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from roadpulse.operators.blocks import SeriesCuts
from roadpulse.operators.sheets import (
    BLOCK_KEY,
    node_columns,
    pack_cells,
    row_positions,
    partition_count_for_cells,
    unpack_cells,
)
from roadpulse.operators.unions import union_all, union_tagged

_PROFILE_KEY = ["signal_name", "node_id"]


def _number_cells(wide_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per distinct cell, with its sheet's `block` and a one-based `row_no` within that block."""
    positions = union_all(map(row_positions, wide_tables.values()))
    n_rows = positions.count()
    boundaries = SeriesCuts.find(positions, n_rows)
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("instant")
    cells_by_signal = {}
    for signal, wide in wide_tables.items():
        columns = node_columns(wide)
        packed = (
            pack_cells(wide, columns)
            .dropDuplicates(["instant", "first_node"])
            .withColumn("block", boundaries.block())
        )
        partitioned = packed.repartition(
            partition_count_for_cells(wide.sparkSession, n_rows * len(columns)),
            *BLOCK_KEY
        )
        numbered = partitioned.withColumn("row_no", row_number().over(block_window))
        cells_by_signal[signal] = unpack_cells(numbered, columns, "block", "row_no")
    return union_tagged(cells_by_signal, "signal_name")


def _longest_runs_within_blocks(cells: DataFrame) -> DataFrame:
    """Find the longest run of nulls within any one block, per signal and node.

    Uses gaps and islands: the row number minus the running null count is constant within a run.
    """
    null_rank = row_number().over(
        Window.partitionBy("node_id", "signal_name", "block").orderBy("row_no")
    )
    runs = cells.filter("reading is null").withColumn("run", col("row_no") - null_rank)
    return (
        runs.groupBy(*_PROFILE_KEY, "block", "run")
        .count()
        .groupBy(*_PROFILE_KEY)
        .agg(F.max("count").alias("run_within"))
    )


def profile_nodes(wide_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the timestamp count, null count, longest run of nulls, min, max and mean per signal and node.

    Long sheets are aggregated block by block. A run that spans blocks is measured from one block's last non-null
    cell to a later block's first, so only the null cells ever have to be sorted.
    """
    cells = _number_cells(wide_tables)
    non_null_row_no = when(isnotnull("reading"), col("row_no"))
    block_stats = cells.groupBy(*_PROFILE_KEY, "block").agg(
        count("*").alias("n_times"),
        count("reading").alias("n_filled"),
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
        F.sum("reading").alias("total"),
        F.min(non_null_row_no).alias("first_filled"),
        F.max(non_null_row_no).alias("last_filled"),
    )
    preceding_blocks = (
        Window.partitionBy(*_PROFILE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_offset = coalesce(F.sum("n_times").over(preceding_blocks), lit(0))
    block_stats = block_stats.withColumns(
        {name: col(name) + row_offset for name in ("first_filled", "last_filled")}
    )
    previous_non_null = coalesce(F.max("last_filled").over(preceding_blocks), lit(0))
    node_stats = (
        block_stats.withColumn(
            "run_before", col("first_filled") - previous_non_null - 1
        )
        .groupBy(*_PROFILE_KEY)
        .agg(
            F.sum("n_times").alias("n_times"),
            (F.sum("n_times") - F.sum("n_filled")).alias("n_missing"),
            F.max("run_before").alias("run_before"),
            (F.sum("n_times") - zeroifnull(F.max("last_filled"))).alias("run_at_end"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            try_divide(F.sum("total"), F.sum("n_filled")).alias("mean_value"),
        )
    )
    longest_run = greatest("run_before", "run_within", "run_at_end").alias(
        "longest_missing_run"
    )
    return node_stats.join(
        _longest_runs_within_blocks(cells), _PROFILE_KEY, "left"
    ).select(
        *_PROFILE_KEY,
        "n_times",
        "n_missing",
        longest_run,
        "min_value",
        "max_value",
        "mean_value"
    )

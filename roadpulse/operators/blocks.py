"""Range partitioning for order-dependent operations on series that are too large for one task.

A window over a whole table, or over a series that makes up much of it, runs in one task. This module instead picks
range boundaries from a bounded sample, and a row's block is the number of boundaries at or before it. Blocks
preserve order and are roughly equal in size regardless of skew. The boundaries are literals in the plan, so a
retried task assigns every row to the same block. Sampling only sets the boundaries; every row is processed.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    expr,
    from_json,
    lag,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from roadpulse.functions.numbers import deterministic_random
from roadpulse.schemas import HISTORY_ROWS
from roadpulse.session import get_shuffle_parallelism

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 128
MIN_BLOCK_ROWS = 256


def _sample_block_boundaries(
    positions: DataFrame, n_rows: int, *series_key: str
) -> list[Row]:
    """Return up to about `MAX_BLOCKS` sorted rows, each a `cut` and a `lead_in` at least `HISTORY_ROWS` rows earlier.

    The sample has `SAMPLES_PER_BLOCK` positions per block. It is hash-based, so Spark applies it at the scan.
    """
    if n_rows < 2 * MIN_BLOCK_ROWS:
        return []
    n_blocks = min(
        MAX_BLOCKS, BLOCKS_PER_TASK * get_shuffle_parallelism(positions.sparkSession)
    )
    rows_per_block = max(MIN_BLOCK_ROWS, n_rows // n_blocks)
    sample = positions.filter(
        deterministic_random(*positions.columns) < SAMPLES_PER_BLOCK / rows_per_block
    ).distinct()
    window = Window.partitionBy(*series_key).orderBy(*positions.columns)
    position = struct(*positions.columns)
    numbered = sample.select(
        position.alias("cut"),
        lag(position, HISTORY_ROWS).over(window).alias("lead_in"),
        row_number().over(window).alias("sample_no"),
    )
    return sorted(numbered.filter(col("sample_no") % SAMPLES_PER_BLOCK == 0).collect())


def _literal_array(values: list, element_type: DataType) -> Column:
    """Build an array as a single plan literal; `F.array` would add an expression node for every element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def _bisect_right(
    boundaries: Sequence[Row], schema: StructType, position: Column
) -> Column:
    """Count the sorted `boundaries` at or before the struct `position`, using binary search."""
    boundary_array = _literal_array(
        [boundary.asDict() for boundary in boundaries], schema
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(len(boundaries), 1).bit_length()))
    )

    def advance(count: Column, stride: Column) -> Column:
        probe_index = count + stride
        return when(
            try_element_at(boundary_array, probe_index) <= position, probe_index
        ).otherwise(count)

    return aggregate(expr(f"array({strides})"), lit(0), advance)


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based global row index, ordered by the given integer or string columns.

    `df` is scanned several times, so pass a materialised table rather than an expensive plan.
    """
    positions = df.select(*order_by)
    boundaries = [
        boundary.cut for boundary in _sample_block_boundaries(positions, df.count())
    ]
    with_blocks = df.withColumn(
        "block", _bisect_right(boundaries, positions.schema, struct(*order_by))
    )
    block_sizes = dict(with_blocks.groupBy("block").count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(len(boundaries))), initial=0
        )
    )
    row_in_block = row_number().over(Window.partitionBy("block").orderBy(*order_by))
    return with_blocks.withColumn(
        index_col, _literal_array(offsets, LongType())[col("block")] + row_in_block - 1
    ).drop("block")


@dataclass(frozen=True)
class SeriesCuts:
    """Block boundaries for the long series in a table. Shorter series are not split and stay in block 0.

    A position is a series key followed by the series' sort columns. `marks` alternates lead-ins and boundaries:
    rows between a lead-in and its boundary are replicated to the next block as lookback for its first rows.
    """

    layout: StructType
    marks: Sequence[Row]

    @classmethod
    def find(cls, positions: DataFrame, n_rows: int) -> "SeriesCuts":
        """Sample block boundaries from the rows' integer positions. `n_rows` is an approximate row count."""
        boundaries = _sample_block_boundaries(positions, n_rows, positions.columns[0])
        return cls(
            positions.schema,
            [
                mark
                for boundary in boundaries
                for mark in (boundary.lead_in, boundary.cut)
            ],
        )

    def position(self, **overrides: str) -> Column:
        """Return a row's position struct, replacing any columns named in `overrides` with those SQL expressions."""
        return expr(
            f"struct({', '.join(f'{overrides.get(name, name)} as {name}' for name in self.layout.names)})"
        )

    def block(self) -> Column:
        """Return the block that a row belongs to."""
        return self._block_at(self.position())

    def spread(
        self, df: DataFrame, extra_positions: Sequence[Column] = ()
    ) -> DataFrame:
        """Add `block` and `is_copy`, replicating each row to every other block that needs it.

        A row is replicated to the next block if it is in that block's lead-in, and to the blocks of `extra_positions`.
        """
        blocks = expr(
            "array(shiftright(marks_passed, 1), shiftright(marks_passed + 1, 1))"
        )
        if extra_positions:
            blocks = concat(blocks, transform(array(*extra_positions), self._block_at))
        marked = df.withColumn("marks_passed", self._marks_passed(self.position()))
        replicated = marked.select(
            *df.columns, posexplode(array_distinct(blocks)).alias("copy_no", "block")
        )
        return replicated.withColumn("is_copy", col("copy_no") > 0).drop("copy_no")

    def _block_at(self, position: Column) -> Column:
        return shiftright(self._marks_passed(position), 1)

    def _marks_passed(self, position: Column) -> Column:
        if not self.marks:
            return lit(0)
        split_keys = ", ".join(map(str, sorted({mark[0] for mark in self.marks})))
        is_split = expr(f"{self.layout.names[0]} in ({split_keys})")
        return when(
            is_split, _bisect_right(self.marks, self.layout, position)
        ).otherwise(0)

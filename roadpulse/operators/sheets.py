"""Wide-table operations. A sheet is a range of nodes that share the same rows, with one column per node.

All nodes in a sheet have the same timestamps, so the preceding rows and the row five minutes ahead are resolved
once per sheet. Deduplication, the join and the windows therefore operate on whole rows, with the cells packed in
an array. Cells are exploded only in the last step and are never shuffled individually.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr

from roadpulse.functions.clock import calendar_features, to_micros
from roadpulse.functions.history import history_features
from roadpulse.functions.numbers import finite_sql
from roadpulse.operators.blocks import SeriesCuts
from roadpulse.operators.enrich import enrich
from roadpulse.operators.features import with_history_features
from roadpulse.operators.ranking import latest_n_per_group, get_min_timestamp
from roadpulse.operators.unions import union_tagged
from roadpulse.schemas import (
    ATTRIBUTES,
    CALENDAR_FEATURES,
    FEATURES,
    HISTORY_ROWS,
    SIGNALS,
    SLOT_DURATION,
    label_name,
)
from roadpulse.session import get_shuffle_parallelism
from roadpulse.sources.storage import create_unique_folder, materialize

ROW_KEY = ["first_node", "ts"]
BLOCK_KEY = ["first_node", "block"]
CELLS_PER_TASK = 1_000_000

_NODE_COLUMN_PATTERN = re.compile(r"node_([0-9]+)")
_POSITION_EXPRS = ("first_node", "unix_micros(ts) as instant")
_LAG_COLUMNS = tuple(f"earlier_{offset}" for offset in range(1, HISTORY_ROWS + 1))


def node_columns(wide: DataFrame) -> dict[str, int]:
    """Map each node column to its node's offset from `first_node`, sorted by offset."""
    offsets = {
        name: int(match[1])
        for name in wide.columns
        if (match := _NODE_COLUMN_PATTERN.fullmatch(name))
    }
    if not offsets:
        raise ValueError("the wide table has no column named node_<number>")
    return dict(sorted(offsets.items(), key=lambda item: item[1]))


def pack_cells(wide: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Return the `row_positions` with `columns` packed in order into a `cells` array. Non-finite values become null."""
    return wide.selectExpr(
        *_POSITION_EXPRS, f"array({', '.join(map(finite_sql, columns))}) as cells"
    )


def unpack_cells(
    packed: DataFrame, columns: Mapping[str, int], *passthrough_cols: str
) -> DataFrame:
    """Explode `cells` into one row per cell, with its `node_id` and `reading`."""
    cells = packed.selectExpr(
        "first_node", *passthrough_cols, "posexplode(cells) as (cell, reading)"
    )
    return cells.select(_cell_node_id(columns), *passthrough_cols, "reading")


def row_positions(wide: DataFrame) -> DataFrame:
    """Select each row's sheet and timestamp as the integers `first_node` and `instant`, without scanning any cells."""
    return wide.selectExpr(*_POSITION_EXPRS)


def partition_count_for_cells(spark: SparkSession, n_cells: int) -> int:
    """Return the shuffle partition count for wide rows. Spark's own sizing ignores the fan-out from exploding them."""
    return min(
        get_shuffle_parallelism(spark),
        max(spark.sparkContext.defaultParallelism, n_cells // CELLS_PER_TASK),
    )


def _cell_node_id(columns: Mapping[str, int]) -> Column:
    return expr(
        f"bigint(first_node) + array({', '.join(map(str, columns.values()))})[cell] as node_id"
    )


class Sheets:
    """The speed and volume tables, deduplicated and inner-joined on sheet and exact timestamp."""

    def __init__(self, speed_wide: DataFrame, volume_wide: DataFrame):
        self.columns = node_columns(speed_wide)
        missing_cols = sorted(
            self.columns.keys() - set(volume_wide.columns), key=self.columns.get
        )
        if missing_cols:
            raise ValueError(
                f"speed columns without a volume column: {', '.join(missing_cols)}"
            )
        self.speed_positions = row_positions(speed_wide)
        self._wides = {"speed": speed_wide, "volume": volume_wide}

    @cached_property
    def rows(self) -> DataFrame:
        """The `row_positions` present in both tables, with `ts` and the cell arrays `speed` and `volume`."""
        return self._joined(self._wides)

    def _joined(self, wide_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Deduplicate and join the tables in one aggregation. Node columns are pruned unless the arrays are used."""
        unioned = union_tagged(
            {
                signal: pack_cells(wide, self.columns)
                for signal, wide in wide_tables.items()
            },
            "signal",
        )
        signal_aggs = (
            expr(f"first(cells) filter (where signal = '{signal}') as {signal}")
            for signal in SIGNALS
        )
        is_joined = expr(
            "bool_or(signal = 'speed') and bool_or(signal = 'volume') as is_joined"
        )
        joined = (
            unioned.groupBy("instant", "first_node")
            .agg(*signal_aggs, is_joined)
            .filter("is_joined")
        )
        return joined.selectExpr(
            "first_node", "instant", "timestamp_micros(instant) as ts", *SIGNALS
        )

    def nodes(
        self, registry: DataFrame, boundaries: SeriesCuts | None = None
    ) -> DataFrame:
        """Build the `node` array of each column's `node_id`, whether it is `listed` in the registry, and its attributes.

        There is one row per sheet or, if `boundaries` is given, per sheet and `block`.
        """
        block_cols = [boundaries.block().alias("block")] if boundaries else []
        group_keys = self.speed_positions.select("first_node", *block_cols).distinct()
        cells = group_keys.selectExpr(
            "*", f"explode(sequence(0, {len(self.columns) - 1})) as cell"
        )
        registered = registry.selectExpr("*", "true as listed")
        enriched = cells.select("*", _cell_node_id(self.columns)).join(
            registered, "node_id", "left"
        )
        sorted_nodes_expr = f"sort_array(collect_list(struct(cell, node_id, listed, {', '.join(ATTRIBUTES)}))) as node"
        return enriched.groupBy(*group_keys.columns).agg(expr(sorted_nodes_expr))

    def to_long(self, registry: DataFrame) -> DataFrame:
        """Unpivot to one row per registered node and timestamp, with both signals and the node's attributes."""
        partitioned = self._by_block(self.rows.withColumn("block", self._cuts.block()))
        return _explode_registered_cells(
            partitioned, self.nodes(registry, self._cuts), ["ts"], SIGNALS
        )

    def feature_rows(
        self, registry: DataFrame, horizons: Sequence[int] = ()
    ) -> DataFrame:
        """Return `node_id`, `ts`, the features and a label for each of `horizons`. Long sheets are split into blocks."""
        labelled_positions = [
            self._cuts.position(instant=f"instant - {to_micros(h * SLOT_DURATION)}")
            for h in horizons
        ]
        partitioned = self._by_block(self._cuts.spread(self.rows, labelled_positions))
        with_history = (
            _with_lags_and_leads(partitioned, horizons)
            .filter("not is_copy")
            .withColumns(calendar_features("ts"))
        )
        labels = [label_name(horizon) for horizon in horizons]
        array_cols = [*SIGNALS, *_LAG_COLUMNS, *labels]
        cells = _explode_registered_cells(
            with_history,
            self.nodes(registry, self._cuts),
            ["ts", *CALENDAR_FEATURES],
            array_cols,
        )
        return cells.withColumns(history_features(_LAG_COLUMNS)).selectExpr(
            "node_id", "ts", *FEATURES, *labels
        )

    def recent_rows(self) -> DataFrame:
        """Return the latest 13 `rows` of each sheet, finding their keys first and using those to filter the scans.

        Materialising the keys gives them a known size, so Spark broadcasts them while they are under its threshold.
        """
        latest = latest_n_per_group(
            self.rows.select(*ROW_KEY), ["first_node"], "ts", HISTORY_ROWS + 1
        )
        recent_keys = materialize(latest, create_unique_folder(latest.sparkSession))
        is_recent = col("ts") >= get_min_timestamp(recent_keys, "ts")
        recent = {
            name: wide.filter(is_recent).join(recent_keys, ROW_KEY, "left_semi")
            for name, wide in self._wides.items()
        }
        return self._joined(recent)

    def latest_feature_rows(self, registry: DataFrame) -> DataFrame:
        """Return each node's latest feature row. Only the cells of `recent_rows` are exploded and shuffled."""
        recent = self.recent_rows()
        cells = recent.selectExpr(
            *ROW_KEY,
            f"posexplode(arrays_zip({', '.join(SIGNALS)})) as (cell, measures)",
        )
        series = cells.select(*ROW_KEY, _cell_node_id(self.columns), "measures.*")
        latest = with_history_features(
            series, Window.partitionBy("node_id", "first_node").orderBy("ts")
        ).filter("is_warm")
        return enrich(latest, registry, "ts").select("node_id", "ts", *FEATURES)

    @cached_property
    def _n_rows(self) -> int:
        return self.speed_positions.count()

    @cached_property
    def _cuts(self) -> SeriesCuts:
        return SeriesCuts.find(self.rows.select("first_node", "instant"), self._n_rows)

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            partition_count_for_cells(
                df.sparkSession, self._n_rows * len(self.columns)
            ),
            *BLOCK_KEY,
        )


def _with_lags_and_leads(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add the speeds of the previous 12 rows and of the rows exactly h slots later. Drop rows without a full history."""
    window_sql = "partition by first_node, block order by instant"
    lag_exprs = [
        f"lag(speed, {offset}) over ({window_sql}) as {name}"
        for offset, name in enumerate(_LAG_COLUMNS, 1)
    ]
    lead_exprs = []
    for horizon in horizons:
        frame_bound = f"{to_micros(horizon * SLOT_DURATION)} following"
        speeds = f"first(speed) over ({window_sql} range between {frame_bound} and {frame_bound})"
        lead_exprs.append(f"coalesce({speeds}, array()) as {label_name(horizon)}")
    return df.selectExpr("*", *lag_exprs, *lead_exprs).filter(
        f"{_LAG_COLUMNS[-1]} is not null"
    )


def _explode_registered_cells(
    df: DataFrame,
    nodes: DataFrame,
    passthrough_cols: Sequence[str],
    array_cols: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per registered node, with its attributes and its element of each of `array_cols`.

    Spark's size estimates ignore array length, so a sort-merge join is forced to prevent an automatic broadcast.
    """
    joined = df.join(nodes.hint("merge"), BLOCK_KEY)
    cells = joined.selectExpr(
        *passthrough_cols, f"inline(arrays_zip(node, {', '.join(array_cols)}))"
    ).filter("node.listed")
    return cells.selectExpr(
        "node.node_id",
        *passthrough_cols,
        *array_cols,
        *(f"node.{name}" for name in ATTRIBUTES),
    )

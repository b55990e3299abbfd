"""Jobs that load and validate the wide tables and the node registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.types import StructType

from roadpulse.functions.clock import floor_to_slot
from roadpulse.learning.pairs import has_all_features
from roadpulse.operators.blocks import with_row_index
from roadpulse.operators.profile import profile_nodes
from roadpulse.operators.sheets import ROW_KEY, Sheets
from roadpulse.operators.unions import union_all, union_tagged
from roadpulse.schemas import ATTRIBUTES, FEATURE_FIELDS, HORIZONS, SIGNALS, label_name
from roadpulse.sources.storage import materialize, resolve_work_dir
from roadpulse.sources.tables import DataDir, read_node_registry, read_wide


def read_wide_tables(spark: SparkSession, data_dir: DataDir) -> Sheets:
    return Sheets(
        read_wide(spark, data_dir, "speed"), read_wide(spark, data_dir, "volume")
    )


def wide_to_long(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide tables and write `long`: one row per registered node and timestamp present in both tables."""
    long_df = read_wide_tables(spark, data_dir).to_long(
        read_node_registry(spark, data_dir)
    )
    return materialize(long_df, f"{resolve_work_dir(spark, work_dir)}/long")


def wide_feature_table(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Write the `wide_features` table: model features for every registered node, starting at its 13th timestamp."""
    features = read_wide_tables(spark, data_dir).feature_rows(
        read_node_registry(spark, data_dir)
    )
    schema = StructType.fromDDL(f"node_id bigint, ts timestamp, {FEATURE_FIELDS}")
    return materialize(
        features.to(schema), f"{resolve_work_dir(spark, work_dir)}/wide_features"
    )


def wide_row_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find row keys that are missing from a wide table, duplicated or not slot-aligned. Reads only key columns."""
    row_keys = union_tagged(
        {
            signal: read_wide(spark, data_dir, signal).select(*ROW_KEY)
            for signal in SIGNALS
        },
        "signal",
    )
    counts = (
        count_if(col("signal") == signal).alias(f"{signal}_rows") for signal in SIGNALS
    )
    key_stats = (
        row_keys.groupBy(*ROW_KEY)
        .agg(*counts)
        .withColumn("off_grid", col("ts") != floor_to_slot("ts"))
    )
    return key_stats.filter("speed_rows != 1 or volume_rows != 1 or off_grid")


def wide_node_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile each node's completeness and value range per wide table, to find offline or intermittent detectors."""
    profiles = profile_nodes(
        {signal: read_wide(spark, data_dir, signal) for signal in SIGNALS}
    )
    registry = read_node_registry(spark, data_dir).select(
        "node_id", lit(True).alias("listed")
    )
    return profiles.join(registry, "node_id", "left").select(
        *profiles.columns, isnotnull("listed").alias("listed")
    )


def node_row_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Add a zero-based row index to the registry in node order, to align it with attribute files that have no IDs."""
    indexed = with_row_index(
        read_node_registry(spark, data_dir), ["node_id"], "row_index"
    )
    return indexed.select("row_index", "node_id", *ATTRIBUTES)


def training_row_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows remaining after each join and filter between the wide tables and the training sets."""
    sheets = read_wide_tables(spark, data_dir)
    registry = read_node_registry(spark, data_dir)
    n_node_cols = len(sheets.columns)
    ts_counts = sheets.rows.groupBy("first_node").agg(count("*").alias("n_times"))
    node_counts = sheets.nodes(registry).selectExpr(
        "first_node", "size(array_compact(node.listed)) as n_listed"
    )
    pair_counts = (
        count_if(has_all_features() & isnotnull(label_name(h))).alias(f"pairs_{h}")
        for h in HORIZONS
    )
    totals = [
        sheets.speed_positions.distinct().selectExpr(
            f"count(*) * {n_node_cols} as speed_cells"
        ),
        ts_counts.join(node_counts, "first_node").selectExpr(
            f"zeroifnull(sum(n_times)) * {n_node_cols} as joined",
            "zeroifnull(sum(n_times * n_listed)) as listed",
        ),
        sheets.feature_rows(registry, HORIZONS).agg(
            count("*").alias("warm"),
            count_if(has_all_features()).alias("complete"),
            *pair_counts,
        ),
    ]
    return union_all(
        total.unpivot([], total.columns, "stage", "n_rows") for total in totals
    )

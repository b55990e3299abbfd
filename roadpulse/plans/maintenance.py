"""Incremental table maintenance for late, duplicate and corrected data. All updates are idempotent."""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    unix_micros,
)

from roadpulse.functions.clock import DAY, steps_since_epoch
from roadpulse.operators.features import affected_feature_rows, feature_rows
from roadpulse.operators.messages import (
    Topics,
    build_recorded_events,
    extract_rejected_messages,
)
from roadpulse.operators.node_sets import broadcast_if_small, can_broadcast
from roadpulse.operators.ranking import latest_n_per_group, top_n_per_group
from roadpulse.operators.slots import (
    SLOT_KEY,
    has_node_and_timestamp,
    latest_reading_per_slot,
    to_slots,
    with_slot,
)
from roadpulse.operators.unions import union_all
from roadpulse.plans.archive import read_slots
from roadpulse.schemas import FEATURE_FIELDS, FEATURES, HISTORY_ROWS, SIGNALS
from roadpulse.session import cached
from roadpulse.sources.storage import (
    scratch_folder,
    materialize,
    resolve_work_dir,
    write,
)
from roadpulse.sources.stored_table import PartitionedTable, partition_by_day
from roadpulse.sources.tables import (
    DataDir,
    read_messages,
    read_readings,
    read_node_registry,
)

_KEY_FIELDS = "node_id bigint, slot_ts timestamp"


def slot_table(spark: SparkSession, work_dir: str) -> PartitionedTable:
    """Return the `slots` table: the latest reading per slot, with the loads that inserted and last updated it."""
    fields = "reading_id bigint, received_at timestamp, speed double, volume double, first_load int, last_load int"
    return PartitionedTable(
        spark,
        f"{work_dir}/slots",
        f"{_KEY_FIELDS}, {fields}",
        partition_by_day("slot_ts"),
    )


def feature_table(spark: SparkSession, work_dir: str) -> PartitionedTable:
    """Return the `features` table. `first_load` is the load that inserted the row, or null for backfilled rows."""
    fields = f"{FEATURE_FIELDS}, first_load int"
    return PartitionedTable(
        spark,
        f"{work_dir}/features",
        f"{_KEY_FIELDS}, {fields}",
        partition_by_day("slot_ts"),
    )


def archive_table(spark: SparkSession, work_dir: str) -> PartitionedTable:
    """Return the `archive` table: each slot's measurements and their origin (readings, topics or both)."""
    fields = "speed double, volume double, origin string"
    return PartitionedTable(
        spark,
        f"{work_dir}/archive",
        f"{_KEY_FIELDS}, {fields}",
        partition_by_day("slot_ts"),
    )


def _split_into_loads(
    readings: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split the readings at the given `received_at` cutoffs and yield the loads, numbered from 1."""
    for load_no, (start, end) in enumerate(pairwise([None, *cutoffs, None]), 1):
        load = readings.filter(col("received_at") >= start) if start else readings
        yield load_no, load.filter(col("received_at") < end) if end else load


def merge_load(slots: PartitionedTable, readings: DataFrame, load_no: int) -> None:
    """Upsert a load of raw readings into the slot table. Rows with no node or timestamp are written to `unplaced`."""

    def keep_latest(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return latest_reading_per_slot(
            target_df.unionByName(source_df.select(*target_df.columns)),
            first_load=F.min("first_load"),
            last_load=max_by(
                "last_load", struct("received_at", "reading_id", -col("last_load"))
            ),
        )

    write(
        readings.filter(~has_node_and_timestamp()),
        f"{slots.path}/unplaced/load={load_no}",
    )
    slots.merge(
        with_slot(readings).withColumns(
            {"first_load": lit(load_no), "last_load": lit(load_no)}
        ),
        keep_latest,
    )


def slot_table_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    *,
    load_cuts: Sequence[datetime],
) -> DataFrame:
    """Upsert the archive into the slot table one load at a time, inserting new slots and applying corrections."""
    slots = slot_table(spark, resolve_work_dir(spark, work_dir))
    for load_no, load in _split_into_loads(read_readings(spark, data_dir), load_cuts):
        merge_load(slots, load, load_no)
    return slots.read()


def read_surrounding_slots(
    slots: PartitionedTable, changed: DataFrame, scratch_dir: str
) -> DataFrame:
    """Read the `changed` slots plus at least 12 preceding and 12 following rows for each, where available.

    The changed and adjacent day partitions are read first. Other partitions are scanned only if a node still has
    too few rows, and only in that direction. They contribute at most 12 rows per node, changed day and direction.
    """
    day = steps_since_epoch("slot_ts", DAY)
    span_key = ["node_id", "changed_day"]
    bounds = (
        F.min("slot_ts").alias("first_change"),
        F.max("slot_ts").alias("last_change"),
    )
    spans = materialize(
        changed.groupBy("node_id", day.alias("changed_day")).agg(*bounds),
        f"{scratch_dir}/spans",
    )
    node_days = broadcast_if_small(
        spans.withColumn(
            "day", expr("explode(sequence(changed_day - 1, changed_day + 1))")
        )
    )
    nearby_days = {
        epoch_day + offset
        for epoch_day in slots.partitions_of(changed)
        for offset in (-1, 0, 1)
    }
    nearby_slots = slots.read_partitions(nearby_days).select(
        *SLOT_KEY, *SIGNALS, day.alias("day")
    )
    dfs = [
        materialize(
            nearby_slots.join(node_days, ["node_id", "day"]), f"{scratch_dir}/near"
        )
    ]
    for direction, is_outside_span in (
        (-1, expr("slot_ts < first_change")),
        (1, expr("slot_ts > last_change")),
    ):
        counts = (
            dfs[0].groupBy(*span_key).agg(count_if(is_outside_span).alias("n_rows"))
        )
        incomplete = counts.filter(col("n_rows") < HISTORY_ROWS).withColumn(
            "reach", direction * col("changed_day") + 1
        )
        (scan_bound,) = incomplete.agg(F.min("reach")).first()
        if scan_bound is not None:
            candidates = slots.read(
                lambda epoch_day: direction * epoch_day > scan_bound
            ).join(broadcast_if_small(incomplete), "node_id")
            nearest_first = [direction * unix_micros("slot_ts")]
            dfs.append(
                top_n_per_group(
                    candidates.filter(direction * day > col("reach")),
                    span_key,
                    nearest_first,
                    HISTORY_ROWS,
                )
            )
    return union_all(df.select(*SLOT_KEY, *SIGNALS) for df in dfs).dropDuplicates(
        SLOT_KEY
    )


def update_features(
    features: PartitionedTable,
    slots: PartitionedTable,
    readings: DataFrame,
    registry: DataFrame,
    load_no: int,
) -> None:
    """Upsert the feature rows affected by a load of `readings`, which must already be merged into the slot table."""

    def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        merged = target_df.alias("stored").join(
            source_df.withColumn("is_fresh", lit(True)).alias("fresh"), SLOT_KEY, "full"
        )
        exprs = (
            f"if(is_fresh, fresh.{name}, stored.{name}) as {name}" for name in FEATURES
        )
        return merged.selectExpr(
            *SLOT_KEY,
            *exprs,
            f"if(stored.slot_ts is null, {load_no}, first_load) as first_load",
        )

    with scratch_folder(features.spark) as scratch_dir:
        changed = materialize(
            with_slot(readings).select(*SLOT_KEY).distinct(), f"{scratch_dir}/changed"
        )
        affected = affected_feature_rows(
            read_surrounding_slots(slots, changed, scratch_dir), changed, registry
        )
        features.merge(materialize(affected, f"{scratch_dir}/affected"), upsert)


def feature_table_incremental(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    *,
    load_cuts: Sequence[datetime],
) -> DataFrame:
    """Build the feature table from the first load and update it incrementally with each later load.

    Each update recomputes only the rows whose history it affects, but the result matches a full rebuild.
    `is_new` flags the rows inserted by the last load.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    slots = slot_table(spark, work_dir)
    features = feature_table(spark, work_dir)
    registry = read_node_registry(spark, data_dir)
    for load_no, load in _split_into_loads(read_readings(spark, data_dir), load_cuts):
        merge_load(slots, load, load_no)
        if features.is_empty():
            initial_features = feature_rows(
                slots.read().select(*SLOT_KEY, *SIGNALS), registry
            )
            features.replace(initial_features.withColumn("first_load", lit(load_no)))
        else:
            update_features(features, slots, load, registry, load_no)
    is_new = col("first_load").eqNullSafe(len(load_cuts) + 1)
    return features.read().withColumn("is_new", is_new).drop("first_load")


def _build_slots_for_nodes(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build slots for `nodes`. Filter first if they can be broadcast; otherwise deduplicate first to limit skew."""
    if can_broadcast(nodes):
        return to_slots(readings.join(broadcast(nodes), "node_id", "left_semi"))
    return to_slots(readings).join(nodes, "node_id")


def feature_day_backfill(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None, *, day: date
) -> DataFrame:
    """Recompute and return one UTC day of the feature table, leaving all other days unchanged.

    The previous day provides enough history for most nodes. Only the rest use older readings, with no lookback limit.
    """
    start = datetime.combine(day, time(), UTC)
    readings = read_readings(spark, data_dir)
    is_earlier = col("slot_ts") < start
    features = feature_table(spark, resolve_work_dir(spark, work_dir))
    recent_readings = readings.filter(
        (col("ts") >= start - DAY) & (col("ts") < start + DAY)
    )
    with cached(to_slots(recent_readings)) as recent_slots:
        history_counts = recent_slots.groupBy("node_id").agg(
            count_if(is_earlier).alias("n_earlier")
        )
        short_history_nodes = history_counts.filter(
            col("n_earlier") < HISTORY_ROWS
        ).select("node_id")
        older_slots = _build_slots_for_nodes(
            readings.filter(col("ts") < start - DAY), short_history_nodes
        )
        slots = recent_slots.unionByName(
            latest_n_per_group(older_slots, ["node_id"], "slot_ts", HISTORY_ROWS)
        )
        day_features = feature_rows(slots, read_node_registry(spark, data_dir)).filter(
            ~is_earlier
        )
        features.replace_day(
            day, day_features.withColumn("first_load", lit(None).cast("int"))
        )
    return features.read_day(day).drop("first_load")


def merge_messages(archive: PartitionedTable, topics: Topics) -> None:
    """Fill missing archive rows and values from topic events, and overwrite `rejected` with the invalid messages."""

    def fill_missing(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        merged = target_df.alias("stored").join(
            source_df.alias("event"), SLOT_KEY, "full"
        )
        origin = """case when origin is null then 'topics'
                         when origin = 'archive' and completed_at is not null then 'both'
                         else origin end as origin"""
        signal_exprs = (
            f"coalesce(stored.{signal}, event.{signal}) as {signal}"
            for signal in SIGNALS
        )
        return merged.selectExpr(*SLOT_KEY, *signal_exprs, origin)

    write(extract_rejected_messages(topics), f"{archive.path}/rejected")
    with scratch_folder(archive.spark) as scratch_dir:
        archive.merge(
            materialize(build_recorded_events(topics), scratch_dir), fill_missing
        )


def merge_topics_into_archive(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Write the slot-aligned archive and merge the topics into it, so the next training run includes live data.

    Archive measurements are never overwritten; the topics only fill in missing data.
    """
    archive = archive_table(spark, resolve_work_dir(spark, work_dir))
    archive.replace(read_slots(spark, data_dir).withColumn("origin", lit("archive")))
    merge_messages(archive, read_messages(spark, data_dir))
    return archive.read()

"""Deduplicate raw readings to one row per node and slot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from roadpulse.functions.clock import floor_to_slot
from roadpulse.schemas import SIGNALS

SLOT_KEY = ["node_id", "slot_ts"]


def has_node_and_timestamp() -> Column:
    """Check whether a reading has a non-null `node_id` and `ts`."""
    return col("node_id").isNotNull() & col("ts").isNotNull()


def with_slot(readings: DataFrame) -> DataFrame:
    """Drop readings without a node or timestamp, and add `slot_ts`."""
    return readings.filter(has_node_and_timestamp()).withColumn(
        "slot_ts", floor_to_slot("ts")
    )


def latest_reading_per_slot(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the last-received reading per node and slot, so corrections take precedence, plus any `extra_aggs`.

    Readings are partially aggregated before the shuffle. However often a node reports, the output has at most
    288 rows per node per day, so downstream steps can safely partition by node.
    """
    latest = F.max(struct("received_at", "reading_id", *SIGNALS)).alias("last")
    grouped = readings.groupBy("slot_ts", "node_id").agg(
        latest, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return grouped.select(*SLOT_KEY, "last.*", *extra_aggs)


def to_slots(readings: DataFrame) -> DataFrame:
    """Return `node_id`, `slot_ts`, `speed` and `volume`, with one row per node and slot."""
    return latest_reading_per_slot(with_slot(readings)).select(*SLOT_KEY, *SIGNALS)

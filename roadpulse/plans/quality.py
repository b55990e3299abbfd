"""Data quality checks to run on the archive before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    row_number,
    struct,
    when,
)

from roadpulse.functions.clock import HOUR, to_micros, micros_between
from roadpulse.operators.features import node_window
from roadpulse.operators.slots import latest_reading_per_slot, with_slot
from roadpulse.plans.archive import read_slots
from roadpulse.schemas import SLOT_DURATION
from roadpulse.sources.tables import DataDir, read_readings


def detector_health(
    spark: SparkSession, data_dir: DataDir, max_speed: float = 200.0
) -> DataFrame:
    """Report detector fault indicators per node: missing, out-of-range and stuck speed values.

    Training accepts any finite speed, so error codes such as -1 and stuck values would bias the models.
    `longest_flat_run` is the longest run of consecutive slots with the same speed, or 0 if all speeds are null.
    A missing slot ends a run, as it does in jam detection.
    """
    window = node_window()
    is_next_slot = micros_between(lag("slot_ts").over(window), "slot_ts") == to_micros(
        SLOT_DURATION
    )
    numbered = read_slots(spark, data_dir).withColumns(
        {
            "row_no": row_number().over(window),
            "previous": when(is_next_slot, lag("speed").over(window)),
        }
    )
    run_start = F.max(expr("if(speed = previous, null, row_no)")).over(window)
    runs = numbered.withColumn(
        "flat_run", when(isnotnull("speed"), col("row_no") - run_start + 1).otherwise(0)
    )
    return runs.groupBy("node_id").agg(
        count("*").alias("n_slots"),
        count_if(isnull("speed")).alias("n_missing"),
        count_if(~col("speed").between(0, max_speed)).alias("n_impossible"),
        F.max("flat_run").cast("bigint").alias("longest_flat_run"),
        F.max("slot_ts").alias("last_slot_ts"),
    )


def archive_settling_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group slots by the whole hours from slot start to final reading, and report how much the speed was revised.

    Use this to choose the backfill lookback window and how long training should wait before treating a label as final.
    """
    first_reading = F.min(struct("received_at", "reading_id", "speed"))
    slots = latest_reading_per_slot(
        with_slot(read_readings(spark, data_dir)), first_speed=first_reading["speed"]
    )
    delay_hours = floor(micros_between("slot_ts", "received_at") / to_micros(HOUR))
    return slots.groupBy(delay_hours.alias("hours_after")).agg(
        count("*").alias("n_slots"),
        expr("count_if(speed is distinct from first_speed) as n_changed"),
        expr(
            "avg(abs(speed - first_speed)) filter (where speed != first_speed) as mean_change"
        ),
    )

"""Detect congestion episodes and evaluate how well the models predict congestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from roadpulse.functions.clock import shift_timestamp, steps_since_epoch
from roadpulse.operators.features import node_window
from roadpulse.plans.archive import read_slots
from roadpulse.plans.evaluation import scored_pairs
from roadpulse.schemas import SLOT_DURATION
from roadpulse.sources.tables import DataDir, read_node_registry

# A node is congested when its speed is below this fraction of its speed limit.
CONGESTION_SPEED_RATIO = 0.5


def _is_congested(speed_col: str, share: float) -> Column:
    return col(speed_col) < col("speed_limit") * share


def congestion_episodes(
    spark: SparkSession, data_dir: DataDir, share: float = CONGESTION_SPEED_RATIO
) -> DataFrame:
    """Group each node's consecutive congested slots into episodes from `jam_start` to `jam_end` (exclusive).

    A missing speed ends the episode, as does a negative speed, which is an error code rather than congestion.
    """
    slots = read_slots(spark, data_dir).join(
        read_node_registry(spark, data_dir), "node_id"
    )
    congested = slots.filter(_is_congested("speed", share)).filter("speed >= 0")
    # Gaps and islands: slot index minus row number is constant across consecutive slots.
    episode_id = steps_since_epoch("slot_ts", SLOT_DURATION) - row_number().over(
        node_window()
    )
    episodes = congested.withColumn("episode", episode_id).groupBy("node_id", "episode")
    return episodes.agg(
        F.min("slot_ts").alias("jam_start"),
        shift_timestamp(F.max("slot_ts"), SLOT_DURATION).alias("jam_end"),
        count("*").alias("n_slots"),
        F.min("speed").alias("min_speed"),
        F.sum("volume").alias("n_vehicles"),
    ).drop("episode")


def congestion_warning_skill(
    spark: SparkSession, data_dir: DataDir, share: float = CONGESTION_SPEED_RATIO
) -> DataFrame:
    """Evaluate how well each saved model predicts congestion at currently uncongested nodes.

    A model that repeats the current speed can have low error yet miss every congestion onset. `hit_rate` is the
    recall, and `false_alarm_share` is the fraction of warnings that were false positives (1 - precision).
    """
    uncongested = (
        scored_pairs(spark, data_dir)
        .filter(~_is_congested("speed", share))
        .filter("label >= 0")
    )
    actual_congestion = _is_congested("label", share)
    predicted_congestion = _is_congested("forecast", share)
    counts = uncongested.groupBy("horizon").agg(
        count("*").alias("n_pairs"),
        count_if(actual_congestion).alias("n_jams"),
        count_if(predicted_congestion).alias("n_warnings"),
        count_if(actual_congestion & predicted_congestion).alias("n_hits"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_hits, n_jams) as hit_rate",
        "1 - try_divide(n_hits, n_warnings) as false_alarm_share",
    )

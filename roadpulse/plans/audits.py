"""Data quality audits of the recorded topics: message contents, arrival delay and drift from the training data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from roadpulse.functions.clock import SECOND, to_micros, micros_between
from roadpulse.functions.numbers import population_stddev, approx_quantiles
from roadpulse.operators.features import (
    feature_rows,
    node_window,
    with_history_features,
)
from roadpulse.operators.messages import (
    MAX_LATENESS,
    decode,
    build_recorded_events,
    decode_valid_messages,
)
from roadpulse.plans.wide import read_wide_tables
from roadpulse.schemas import ATTRIBUTES, FEATURES, HISTORY_FEATURES
from roadpulse.sources.tables import (
    DataDir,
    read_messages,
    read_readings,
    read_node_registry,
)


def decode_messages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode every recorded message into a typed row, with the rejection reason in `status` if it is invalid."""
    decoded = decode(read_messages(spark, data_dir))
    return decoded.select(
        "topic", "message_id", "event_ts", "node_id", "reading", "status"
    )


def message_delay_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the event-to-arrival delay of valid messages by topic and shard, for tuning allowed lateness."""
    delay = micros_between("event_ts", "arrived_at") / to_micros(SECOND)
    return (
        decode_valid_messages(read_messages(spark, data_dir))
        .groupBy("topic", "shard")
        .agg(
            count("*").alias("n_messages"),
            count_if(delay > MAX_LATENESS.total_seconds()).alias("n_late"),
            count_if(delay < 0).alias("n_early"),
            *approx_quantiles(delay, [50, 95, 99], "seconds"),
        )
    )


def nodes_without_attributes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find nodes that send data but cannot be forecast because they are 'unlisted' or 'incomplete' in the registry."""
    readings = read_readings(spark, data_dir).filter("node_id is not null")
    reading_counts = readings.groupBy("node_id").agg(
        count_distinct("reading_id").alias("n_readings")
    )
    message_counts = (
        decode_valid_messages(read_messages(spark, data_dir))
        .groupBy("node_id")
        .agg(count("*").alias("n_messages"))
    )
    lacks_attribute = expr(" or ".join(f"{name} is null" for name in ATTRIBUTES))
    registry = read_node_registry(spark, data_dir).select(
        "node_id", lacks_attribute.alias("lacks_attribute")
    )
    nodes = reading_counts.join(message_counts, "node_id", "full").join(
        registry, "node_id", "left"
    )
    problem = when(isnull("lacks_attribute"), "unlisted").when(
        col("lacks_attribute"), "incomplete"
    )
    report = nodes.select(
        "node_id", problem.alias("problem"), "n_readings", "n_messages"
    )
    return report.filter("problem is not null").fillna(0, ["n_readings", "n_messages"])


def batch_stream_parity(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 1e-6
) -> DataFrame:
    """Compare history features computed in slot order (batch) and completion order (online) per registered node."""
    completion_window = Window.partitionBy("node_id").orderBy("completed_at", "slot_ts")
    events = with_history_features(
        build_recorded_events(read_messages(spark, data_dir)), node_window()
    )
    events = with_history_features(events, completion_window, prefix="online_")
    in_both = col("is_warm") & col("online_is_warm")
    max_abs_diff = greatest(
        *(F.abs(col(name) - col(f"online_{name}")) for name in HISTORY_FEATURES)
    )
    node_counts = events.groupBy("node_id").agg(
        count("*").alias("n_events"),
        count_if(in_both).alias("n_both"),
        count_if(col("is_warm") & ~in_both).alias("n_batch_only"),
        count_if(in_both & (max_abs_diff > tolerance)).alias("n_different"),
    )
    return node_counts.join(read_node_registry(spark, data_dir), "node_id", "left_semi")


def _describe_features(df: DataFrame, suffix: str) -> DataFrame:
    """Compute count, mean and standard deviation in one pass. Returns one row per feature, even for empty input."""
    summaries = (
        struct(
            lit(name).alias("feature"),
            count(name).alias(f"n_{suffix}"),
            avg(name).alias(f"mean_{suffix}"),
            population_stddev(name).alias(f"sd_{suffix}"),
        )
        for name in FEATURES
    )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def feature_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure each feature's mean shift from training data to the recorded topics, in training standard deviations."""
    registry = read_node_registry(spark, data_dir)
    train_stats = _describe_features(
        read_wide_tables(spark, data_dir).feature_rows(registry), "train"
    )
    live_stats = _describe_features(
        feature_rows(build_recorded_events(read_messages(spark, data_dir)), registry),
        "live",
    )
    stat_cols = (
        f"{stat}_{suffix}"
        for stat in ("n", "mean", "sd")
        for suffix in ("train", "live")
    )
    shift = expr("try_divide(mean_live - mean_train, sd_train)")
    return train_stats.join(live_stats, "feature").select(
        "feature", *stat_cols, shift.alias("shift")
    )

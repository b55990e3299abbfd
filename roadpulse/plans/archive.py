"""Time series, feature and label jobs over the raw readings archive."""

from datetime import timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from roadpulse.functions.clock import (
    calendar_features,
    to_micros,
    micros_between,
    shift_timestamp,
)
from roadpulse.functions.numbers import approx_quantiles
from roadpulse.learning.pairs import has_all_features
from roadpulse.learning.spark_ml import with_feature_vector
from roadpulse.operators.enrich import enrich
from roadpulse.operators.features import (
    feature_rows,
    latest_feature_rows,
    node_window,
    with_time_based_history,
    with_history_in_blocks,
)
from roadpulse.operators.slots import (
    SLOT_KEY,
    has_node_and_timestamp,
    latest_reading_per_slot,
    to_slots,
    with_slot,
)
from roadpulse.schemas import (
    ATTRIBUTES,
    CALENDAR_FEATURES,
    HORIZONS,
    LAGS,
    SIGNALS,
    SLOT_DURATION,
    ROLLING_MEAN,
    label_name,
)
from roadpulse.sources.tables import DataDir, read_readings, read_node_registry


def read_slots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return to_slots(read_readings(spark, data_dir))


def labelled_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the archive's feature rows with all six labels. Spark prunes unused label columns."""
    return feature_rows(
        read_slots(spark, data_dir), read_node_registry(spark, data_dir), HORIZONS
    )


def slot_series(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resample the archive to 5-minute slots, returning each slot's last received reading and reading count."""
    deduplicated = with_slot(read_readings(spark, data_dir)).dropDuplicates(
        ["reading_id"]
    )
    return latest_reading_per_slot(deduplicated, n_readings=count("*")).drop(
        "received_at"
    )


def enrich_readings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate readings and add node attributes and UTC calendar features, keeping unregistered nodes.

    No downstream step depends on the join's partitioning, so if the registry is too large to broadcast,
    adaptive query execution can split skewed partitions.
    """
    readings = read_readings(spark, data_dir).dropDuplicates(["reading_id"])
    registry = read_node_registry(spark, data_dir).withColumn("listed", lit(True))
    return enrich(readings, registry, "ts", "left").select(
        "reading_id",
        "node_id",
        unix_seconds("ts").alias("ts_long"),
        *SIGNALS,
        isnotnull("listed").alias("listed"),
        *ATTRIBUTES,
        *CALENDAR_FEATURES,
    )


def slot_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the eleven model features for each registered node, starting at its 13th slot."""
    return feature_rows(
        read_slots(spark, data_dir), read_node_registry(spark, data_dir)
    )


def horizon_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the labels for each feature row: the speed measured exactly at each horizon, 5 to 30 minutes ahead."""
    return labelled_features(spark, data_dir).select(
        *SLOT_KEY, "speed", *map(label_name, HORIZONS)
    )


def raw_lag_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute lags and the trailing mean over raw readings, without resampling.

    To handle skew, a large node's series is split across tasks, even if all its timestamps are identical.
    """
    archive = read_readings(spark, data_dir)
    sort_key = ["node_id", "instant", "reading_id"]
    readings = (
        archive.filter(has_node_and_timestamp())
        .withColumn("instant", unix_micros("ts"))
        .dropDuplicates(sort_key)
    )
    features = with_history_in_blocks(readings, sort_key, archive.count()).filter(
        "is_warm"
    )
    return features.select(
        "reading_id",
        "node_id",
        "ts",
        "speed",
        *LAGS,
        col(ROLLING_MEAN).alias("trailing_mean_speed"),
    )


def clock_lag_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute time-based lags and the 1-hour rolling mean, so stale pre-outage speeds never count as recent."""
    return with_time_based_history(read_slots(spark, data_dir).drop("volume"))


def latest_feature_vectors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each node's latest features as an array in model input order, with NaN for missing values."""
    latest = latest_feature_rows(
        read_slots(spark, data_dir), read_node_registry(spark, data_dir)
    )
    return with_feature_vector(latest).select(
        *SLOT_KEY,
        vector_to_array("features").alias("features"),
        has_all_features().alias("is_complete"),
    )


def series_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find runs of missing slots within each node's series. These gaps cause stale lags and missing labels."""
    slots = with_slot(read_readings(spark, data_dir)).select(*SLOT_KEY).distinct()
    elapsed_slots = (
        micros_between("previous", "slot_ts") / to_micros(SLOT_DURATION)
    ).cast("bigint")
    gaps = slots.withColumn("previous", lag("slot_ts").over(node_window())).filter(
        elapsed_slots > 1
    )
    return gaps.select(
        "node_id",
        shift_timestamp("previous", SLOT_DURATION).alias("gap_start"),
        shift_timestamp("slot_ts", -SLOT_DURATION).alias("gap_end"),
        (elapsed_slots - 1).alias("n_missing"),
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: DataDir, max_age: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Forward-fill each signal for up to `max_age` and report the age of each value in minutes.

    Never uses future values or extends a series past its last slot. Each slot is exploded into the missing slots that
    follow it within `max_age`, flagged `is_added`, so the cost per gap is bounded regardless of its length.
    """
    window = node_window()
    window_cols = {}
    fill_cols = {}
    for signal in SIGNALS:
        window_cols[signal] = last(signal, ignorenulls=True).over(window)
        window_cols[f"{signal}_at"] = F.max(
            when(isnotnull(signal), col("slot_ts"))
        ).over(window)
        age = micros_between(f"{signal}_at", "slot_ts")
        fill_cols[signal] = when(age <= to_micros(max_age), col(signal))
        fill_cols[f"{signal}_age_min"] = when(
            age <= to_micros(max_age), age / to_micros(timedelta(minutes=1))
        ).cast("int")
    n_missing = coalesce(
        micros_between("slot_ts", lead("slot_ts").over(window))
        / to_micros(SLOT_DURATION)
        - 1,
        lit(0),
    )
    window_cols["n_added"] = least(n_missing, lit(max_age // SLOT_DURATION)).cast(
        "bigint"
    )
    slots = (
        read_slots(spark, data_dir)
        .withColumns(window_cols)
        .withColumn("step", expr("explode(sequence(0, n_added))"))
    )
    shifted = slots.withColumn(
        "slot_ts",
        timestamp_micros(
            unix_micros("slot_ts") + col("step") * to_micros(SLOT_DURATION)
        ),
    )
    filled = shifted.withColumns(fill_cols).filter(
        "step = 0 or speed is not null or volume is not null"
    )
    return filled.selectExpr(
        *SLOT_KEY, *SIGNALS, "speed_age_min", "volume_age_min", "step > 0 as is_added"
    )


def weekly_profile_local_time(
    spark: SparkSession, data_dir: DataDir, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Compute each node's mean speed and volume by day of week and hour in time zone `zone`."""
    localized_slots = read_slots(spark, data_dir).withColumns(
        calendar_features("slot_ts", zone)
    )
    return localized_slots.groupBy("node_id", "day_of_week", "hour_of_day").agg(
        count("*").alias("n_slots"),
        avg("speed").alias("mean_speed"),
        avg("volume").alias("mean_volume"),
    )


def speed_quantiles_by_region_hour(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate p15, p50 and p85 speeds by region and UTC hour, counting each node once per slot."""
    slots = enrich(
        read_slots(spark, data_dir), read_node_registry(spark, data_dir), "slot_ts"
    )
    grouped = slots.filter("speed is not null and region_id is not null").groupBy(
        "region_id", "hour_of_day"
    )
    return grouped.agg(
        count("*").alias("n_slots"), *approx_quantiles("speed", [15, 50, 85], "speed")
    )

"""Example runs of jobs that take a date, using an archive starting 20 October 2025 and topics starting 3 November.

Each example runs in a new directory, so it cannot overwrite a day of data in a production table.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans import evaluation, maintenance, training
from roadpulse.sources.tables import DataDir
from roadpulse.streaming import publishing, scoring

SECOND_LOAD_START = datetime(2025, 10, 27, tzinfo=UTC)
HOLDOUT_START = datetime(2025, 10, 31, tzinfo=UTC)
LAST_LOAD_START = datetime(2025, 11, 2, tzinfo=UTC)
BACKFILL_DAY = date(2025, 11, 2)
TOPICS_START = datetime(2025, 11, 3, tzinfo=UTC)
FIRST_START = datetime(2025, 11, 3, 12, tzinfo=UTC)
ROLLOUT_TIME = datetime(2025, 11, 4, tzinfo=UTC)
DELIVERY_CUTOFFS = tuple(
    datetime(2025, 11, day, hour, tzinfo=UTC) for day in (3, 4) for hour in (6, 17, 18)
)


def slot_table_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert three loads into the slot table and return the table."""
    return maintenance.slot_table_upsert(
        spark, data_dir, load_cuts=(SECOND_LOAD_START, LAST_LOAD_START)
    )


def feature_table_incremental(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Incrementally update the feature table with the last day's load and return the table."""
    return maintenance.feature_table_incremental(
        spark, data_dir, load_cuts=(LAST_LOAD_START,)
    )


def feature_day_backfill(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill features for the archive's last complete day."""
    return maintenance.feature_day_backfill(spark, data_dir, day=BACKFILL_DAY)


def ridge_penalty_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare ridge penalties on the archive's last three days."""
    return training.ridge_penalty_search(spark, data_dir, validate_from=HOLDOUT_START)


def model_promotion(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the retrained and saved models on the archive's last three days."""
    return training.model_promotion(spark, data_dir, validate_from=HOLDOUT_START)


def tree_ensemble_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare a random forest with the ridge model on the archive's last three days."""
    return training.tree_ensemble_forecast(spark, data_dir, test_from=HOLDOUT_START)


def forecast_interval_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the coverage of 90% prediction intervals on the archive's last three days."""
    return evaluation.forecast_interval_coverage(
        spark, data_dir, test_from=HOLDOUT_START
    )


def stream_restart_with_new_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Restart the stream with a new model after the first day of messages."""
    return scoring.stream_restart_with_new_model(
        spark, data_dir, switch_at=ROLLOUT_TIME
    )


def stream_start_from_latest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Start scoring from the latest offsets of topics that have half a day of backlog."""
    return scoring.stream_start_from_latest(spark, data_dir, first_start=FIRST_START)


def stream_warm_start(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score the stream with state seeded from data archived before the topics started."""
    return scoring.stream_warm_start(spark, data_dir, seed_before=TOPICS_START)


def stream_forecast_revisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the forecast revisions across seven micro-batches."""
    return publishing.stream_forecast_revisions(spark, data_dir, cuts=DELIVERY_CUTOFFS)

"""Streaming jobs that label each feature row with the next slot's speed to evaluate or refit the model."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from roadpulse.functions.clock import HOUR, floor_time, shift_timestamp
from roadpulse.learning.linear import fit_ridge, prediction_column
from roadpulse.learning.moments import Moments, pair_moments
from roadpulse.learning.pairs import has_all_features
from roadpulse.operators.enrich import enrich
from roadpulse.operators.messages import MAX_LATENESS, select_complete_events
from roadpulse.schemas import SLOT_DURATION, label_name
from roadpulse.sources import storage
from roadpulse.sources.local import create_local_df
from roadpulse.sources.models import (
    COEFFICIENT_FIELDS,
    coefficients,
    read_saved_models,
    save_models,
)
from roadpulse.sources.tables import DataDir, read_node_registry
from roadpulse.streaming.feeds import Feed, Recorded, Source
from roadpulse.streaming.histories import (
    LabelledSlotOrderProcessor,
    read_pending_rows,
    apply_history_processor,
)
from roadpulse.streaming.pairing import closed_slots
from roadpulse.streaming.sinks import (
    BatchTable,
    build_foreach_batch_writer,
    job_folder,
    union_pending_rows,
)


def _build_training_pairs(labelled_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    return enrich(labelled_df, registry_df, "slot_ts").filter(has_all_features())


def _stream_training_pairs(
    source: Source, registry_df: DataFrame, max_lateness: timedelta
) -> DataFrame:
    """Emit each complete feature row in the micro-batch in which its label arrives."""
    events_df = select_complete_events(closed_slots(source.streams(), max_lateness))
    return _build_training_pairs(
        apply_history_processor(events_df, LabelledSlotOrderProcessor()), registry_df
    )


def _read_pending_pairs(source: Source, registry_df: DataFrame) -> DataFrame:
    return _build_training_pairs(
        read_pending_rows(source.spark, source.folder, LabelledSlotOrderProcessor()),
        registry_df,
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Compute error metrics for the live 5-minute model, grouped by the hour of the target slot.

    Each micro-batch writes hourly partial sums to `error_sums`, which are then aggregated into the final metrics.
    """
    job_dir = job_folder(spark, work_dir, "forecast_errors")
    source = feed.open(spark, data_dir, job_dir)
    registry_df = read_node_registry(spark, data_dir)
    error = prediction_column(read_saved_models(spark, data_dir)[1]) - col(
        label_name(1)
    )

    def sum_errors_by_hour(pairs_df: DataFrame) -> DataFrame:
        return pairs_df.groupBy(
            floor_time(shift_timestamp("slot_ts", SLOT_DURATION), HOUR).alias(
                "target_hour"
            )
        ).agg(
            count("*").alias("n"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )

    pairs_df = _stream_training_pairs(source, registry_df, max_lateness)
    table = BatchTable(
        spark, f"{job_dir}/error_sums", sum_errors_by_hour(pairs_df).schema
    )
    source.run(
        build_foreach_batch_writer(
            pairs_df,
            job_dir,
            lambda df, batch_id: table.write(sum_errors_by_hour(df), batch_id),
        )
    )
    sums_df = table.read()
    if source.has_end:
        sums_df = union_pending_rows(
            sums_df,
            sum_errors_by_hour(_read_pending_pairs(source, registry_df)),
            job_dir,
        )
    return sums_df.groupBy("target_hour").agg(
        F.sum("n").alias("n_forecasts"),
        expr("sum(signed) / sum(n)").alias("bias"),
        expr("sum(absolute) / sum(n)").alias("mae"),
        expr("sqrt(sum(squared) / sum(n))").alias("rmse"),
    )


class OnlineRidge:
    """A 5-minute ridge model trained incrementally on micro-batches and persisted in `job_dir`.

    Cumulative moments are stored by batch ID and computed from those of the previous batch. Updates are
    therefore idempotent: a retried micro-batch overwrites its own totals instead of double-counting.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        self._totals = f"{job_dir}/moments"
        self.model_path = f"{job_dir}/model"

    def moments(self) -> Moments | None:
        """Return the cumulative moments of all training pairs processed so far, or None if there were none."""
        return self._after(
            max(map(int, storage.list_names(self._spark, self._totals)), default=0)
        )

    def learn(self, labelled_df: DataFrame, batch_id: int) -> None:
        """Update the moments with a micro-batch of labelled feature rows and save the refitted model."""
        if total_moments := self.refit(self._after(batch_id - 1), labelled_df):
            storage.write_note(
                self._spark,
                f"{self._totals}/{batch_id}",
                json.dumps(total_moments.to_record()),
            )

    def refit(
        self, prior_moments: Moments | None, labelled_df: DataFrame
    ) -> Moments | None:
        """Fit and save the model on `prior_moments` plus the pairs in `labelled_df`. Return the combined moments."""
        new_moments = pair_moments(labelled_df, [1]).get(1)
        if total_moments := (
            prior_moments + new_moments
            if prior_moments and new_moments
            else prior_moments or new_moments
        ):
            save_models(self._spark, {1: fit_ridge(total_moments)}, self.model_path)
        return total_moments

    def _after(self, batch_id: int) -> Moments | None:
        moments_json = storage.read_text_file(self._spark, f"{self._totals}/{batch_id}")
        return Moments.from_record(json.loads(moments_json)) if moments_json else None


def stream_ridge_refit(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=2),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Refit and save the 5-minute model after every micro-batch. It always matches a batch fit on all pairs so far."""
    job_dir = job_folder(spark, work_dir, "online_model")
    source = feed.open(spark, data_dir, job_dir)
    registry_df = read_node_registry(spark, data_dir)
    learner = OnlineRidge(spark, job_dir)
    source.run(
        build_foreach_batch_writer(
            _stream_training_pairs(source, registry_df, max_lateness),
            job_dir,
            learner.learn,
        )
    )
    moments = learner.moments()
    if source.has_end:
        moments = learner.refit(moments, _read_pending_pairs(source, registry_df))
    rows = [(1, moments.count, *coefficients(fit_ridge(moments)))] if moments else []
    return create_local_df(
        spark, rows, f"horizon int, n_pairs bigint, {COEFFICIENT_FIELDS}"
    )

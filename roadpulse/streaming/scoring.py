"""Streaming jobs that persist forecasts. Each event is scored as soon as it is complete and is never rescored."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadpulse.learning.linear import (
    LinearModel,
    fit_ridge,
    five_minute_forecast,
    prediction_columns,
)
from roadpulse.learning.moments import pair_moments
from roadpulse.operators.enrich import enrich
from roadpulse.operators.ranking import latest_n_per_group
from roadpulse.plans.archive import labelled_features, read_slots
from roadpulse.schemas import FORECAST_SCHEMA, HISTORY_ROWS, PREDICTION_FIELDS
from roadpulse.session import cached
from roadpulse.sources.models import (
    load_five_minute_model,
    read_saved_models,
    save_models,
)
from roadpulse.sources.storage import exists, materialize, write_note
from roadpulse.sources.stored_table import PartitionedTable, partition_by_node_bucket
from roadpulse.sources.tables import DataDir, read_node_registry
from roadpulse.streaming.feeds import Feed, Recorded
from roadpulse.streaming.histories import (
    CompletionOrderProcessor,
    build_initial_state,
    apply_history_processor,
)
from roadpulse.streaming.pairing import completed_events
from roadpulse.streaming.sinks import BatchTable, build_foreach_batch_writer, job_folder


class StoredForecasts:
    """The `forecasts` table of the job in `job_dir`. The optional `seed` is the initial state of the node histories."""

    def __init__(
        self, registry_df: DataFrame, job_dir: str, seed: DataFrame | None = None
    ):
        self._register = registry_df
        self._folder = job_dir
        self._seed = seed
        schema = StructType.fromDDL(f"{FORECAST_SCHEMA}, run_no int")
        self._table = BatchTable(
            registry_df.sparkSession, f"{job_dir}/forecasts", schema
        )

    def writer(
        self, events_df: DataFrame, model: LinearModel | None, run_no: int = 1
    ) -> DataStreamWriter:
        """Build a writer that scores `completed_events`. Forecasts are tagged with `run_no` to distinguish rollouts."""
        features_df = enrich(
            apply_history_processor(events_df, CompletionOrderProcessor(), self._seed),
            self._register,
            "slot_ts",
        )
        forecasts_df = features_df.select(
            *five_minute_forecast(model, "slot_ts"), lit(run_no).alias("run_no")
        )
        return build_foreach_batch_writer(
            forecasts_df, self._folder, self._table.write, "update"
        )

    def read(self, with_run_no: bool = False) -> DataFrame:
        return self._table.read() if with_run_no else self._table.read().drop("run_no")


def stream_forecast_restart(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=2),
    max_lateness: timedelta | None = None,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Write 5-minute forecasts across a restart. On a recorded feed, the query restarts at the first delivery boundary.

    The checkpoint holds the source offsets, node histories and unmatched messages, so no message is reprocessed,
    no node repeats its warm-up, and each forecast is stored exactly once. To migrate to a new checkpoint, pass
    `read_histories` of the old one as `seed`.
    """
    job_dir = job_folder(spark, work_dir, "resumed_scoring")
    source = feed.open(spark, data_dir, job_dir)
    forecast_table = StoredForecasts(read_node_registry(spark, data_dir), job_dir, seed)
    writer = forecast_table.writer(
        completed_events(source.streams(), max_lateness),
        read_saved_models(spark, data_dir)[1],
    )
    if source.has_end and source.staging.cuts:
        source.run(writer, until=source.staging.cuts[0])
    source.run(writer)
    return forecast_table.read()


def stream_restart_with_new_model(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Recorded = Recorded(),
    *,
    switch_at: datetime,
) -> DataFrame:
    """Roll out a retrained model: stop at `switch_at`, refit on the archive, and resume with the history state intact.

    Both runs load the model from the job's `model` directory. `run_no` identifies the run that produced a forecast.
    """
    job_dir = job_folder(spark, work_dir, "model_rollout")
    source = replace(feed, cut_at=(*feed.cut_at, switch_at)).open(
        spark, data_dir, job_dir
    )
    forecast_table = StoredForecasts(read_node_registry(spark, data_dir), job_dir)
    events_df = completed_events(source.streams())
    model_path = f"{job_dir}/model"

    if not exists(spark, f"{job_dir}/rolled_out"):
        save_models(spark, {1: read_saved_models(spark, data_dir)[1]}, model_path)
        source.run(
            forecast_table.writer(
                events_df, load_five_minute_model(spark, model_path), run_no=1
            ),
            until=switch_at,
        )
        if moments := pair_moments(labelled_features(spark, data_dir), [1]):
            save_models(spark, {1: fit_ridge(moments[1])}, model_path)
        write_note(spark, f"{job_dir}/rolled_out", switch_at.isoformat())
    source.run(
        forecast_table.writer(
            events_df, load_five_minute_model(spark, model_path), run_no=2
        )
    )
    return forecast_table.read(with_run_no=True)


def stream_start_from_latest(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Recorded = Recorded(deliveries=2),
    *,
    first_start: datetime,
) -> DataFrame:
    """Start scoring at `first_start` on topics with an existing backlog, and restart at the next delivery boundary.

    Only the first start skips the backlog. Restarts resume from the checkpoint and read the messages that arrived
    while the job was down. This is the default for every job on live topics, unless its feed overrides it.
    """
    job_dir = job_folder(spark, work_dir, "scoring_from_latest")
    source = replace(feed, cut_at=(*feed.cut_at, first_start)).open(
        spark, data_dir, job_dir
    )
    source.staging.stage(until=first_start)
    forecast_table = StoredForecasts(read_node_registry(spark, data_dir), job_dir)
    events_df = completed_events(source.streams(from_latest=True))
    writer = forecast_table.writer(events_df, read_saved_models(spark, data_dir)[1])
    if later_boundaries := [
        boundary for boundary in source.staging.cuts if boundary > first_start
    ]:
        source.run(writer, until=later_boundaries[0])
    source.run(writer)
    return forecast_table.read()


def stream_warm_start(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(),
    max_lateness: timedelta | None = None,
    *,
    seed_before: datetime,
) -> DataFrame:
    """Seed each node's history with its last 12 archived speeds, so that even its first event gets a forecast."""
    job_dir = job_folder(spark, work_dir, "warm_scoring")
    source = feed.open(spark, data_dir, job_dir)
    archived_df = read_slots(spark, data_dir).filter(
        (col("slot_ts") < seed_before) & isnotnull("speed")
    )
    seed_df = materialize(
        build_initial_state(
            latest_n_per_group(archived_df, ["node_id"], "slot_ts", HISTORY_ROWS)
        ),
        f"{job_dir}/seed",
    )
    forecast_table = StoredForecasts(
        read_node_registry(spark, data_dir), job_dir, seed_df
    )
    events_df = completed_events(source.streams(), max_lateness)
    source.run(forecast_table.writer(events_df, read_saved_models(spark, data_dir)[1]))
    return forecast_table.read()


def upsert_latest_forecasts(
    serving_table: PartitionedTable, forecasts_df: DataFrame
) -> None:
    """Upsert the forecast for each node's latest slot. Stale and duplicate forecasts have no effect."""
    serving_table.merge(
        forecasts_df,
        lambda existing_df, updates_df: latest_n_per_group(
            existing_df.unionByName(updates_df), ["node_id"], "ts_now"
        ),
    )


def stream_latest_forecast_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    feed: Feed = Recorded(deliveries=2),
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain the `serving` table, which holds each node's latest forecast for all six horizons.

    The table is partitioned by node bucket, and a micro-batch rewrites only the partitions it has forecasts for.
    """
    job_dir = job_folder(spark, work_dir, "latest_forecasts")
    source = feed.open(spark, data_dir, job_dir)
    schema = f"node_id bigint, ts_now timestamp, {PREDICTION_FIELDS}"
    serving_table = PartitionedTable(
        spark, f"{job_dir}/serving", schema, partition_by_node_bucket()
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            upsert_latest_forecasts(serving_table, updates_df)

    history_df = apply_history_processor(
        completed_events(source.streams(), max_lateness), CompletionOrderProcessor()
    )
    features_df = enrich(
        history_df, read_node_registry(spark, data_dir), "slot_ts"
    ).withColumnRenamed("slot_ts", "ts_now")
    forecasts_df = features_df.select(
        "node_id", "ts_now", *prediction_columns(read_saved_models(spark, data_dir))
    )
    source.run(
        build_foreach_batch_writer(forecasts_df, job_dir, upsert_batch, "update")
    )
    return serving_table.read()

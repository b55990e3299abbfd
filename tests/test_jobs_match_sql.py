"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from roadpulse import examples
from roadpulse.plans import (
    archive,
    archive_sql,
    audits,
    audits_sql,
    congestion,
    congestion_sql,
    evaluation,
    evaluation_sql,
    forecasts,
    forecasts_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    training,
    training_sql,
    wide,
    wide_sql,
)
from roadpulse.streaming import (
    feedback,
    feedback_sql,
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
    online_features,
    online_features_sql,
    scoring,
    scoring_sql,
)
from roadpulse.streaming.feeds import Recorded
from tests.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    wide.wide_to_long: wide_sql.WIDE_TO_LONG,
    wide.wide_feature_table: wide_sql.WIDE_FEATURE_TABLE,
    wide.wide_row_check: wide_sql.WIDE_ROW_CHECK,
    wide.wide_node_profile: wide_sql.WIDE_NODE_PROFILE,
    wide.node_row_index: wide_sql.NODE_ROW_INDEX,
    wide.training_row_funnel: wide_sql.TRAINING_ROW_FUNNEL,
    archive.slot_series: archive_sql.SLOT_SERIES,
    archive.enrich_readings: archive_sql.ENRICHED_READINGS,
    archive.slot_features: archive_sql.SLOT_FEATURES,
    archive.horizon_labels: archive_sql.HORIZON_LABELS,
    archive.raw_lag_features: archive_sql.RAW_LAG_FEATURES,
    archive.clock_lag_features: archive_sql.CLOCK_LAG_FEATURES,
    archive.latest_feature_vectors: archive_sql.LATEST_FEATURE_VECTORS,
    archive.series_gaps: archive_sql.SERIES_GAPS,
    archive.fill_short_gaps: archive_sql.FILLED_SERIES,
    archive.weekly_profile_local_time: archive_sql.WEEKLY_PROFILE_LOCAL_TIME,
    quality.detector_health: quality_sql.DETECTOR_HEALTH,
    quality.archive_settling_times: quality_sql.ARCHIVE_SETTLING_TIMES,
    examples.slot_table_upsert: maintenance_sql.UPSERTED_SLOT_TABLE,
    examples.feature_table_incremental: maintenance_sql.UPDATED_FEATURE_TABLE,
    examples.feature_day_backfill: maintenance_sql.BACKFILLED_FEATURE_DAY,
    maintenance.merge_topics_into_archive: maintenance_sql.MERGED_ARCHIVE,
    training.training_moments: training_sql.TRAINING_MOMENTS,
    forecasts.forecast_congestion_ranking: forecasts_sql.FORECAST_CONGESTION_RANKING,
    forecasts.score_archive: forecasts_sql.FORECAST_HISTORY,
    forecasts.combine_horizon_forecasts: forecasts_sql.COMBINED_HORIZON_FORECASTS,
    forecasts.recursive_forecast: forecasts_sql.RECURSIVE_FORECAST,
    evaluation.forecast_vs_baselines: evaluation_sql.FORECAST_VS_BASELINES,
    evaluation.forecast_errors_by_region_hour: evaluation_sql.FORECAST_ERRORS_BY_REGION_HOUR,
    evaluation.worst_forecast_nodes: evaluation_sql.WORST_FORECAST_NODES,
    congestion.congestion_episodes: congestion_sql.CONGESTION_EPISODES,
    congestion.congestion_warning_skill: congestion_sql.CONGESTION_WARNING_SKILL,
    audits.decode_messages: audits_sql.DECODED_MESSAGES,
    audits.nodes_without_attributes: audits_sql.NODES_WITHOUT_ATTRIBUTES,
    audits.batch_stream_parity: audits_sql.BATCH_STREAM_PARITY,
    audits.feature_drift: audits_sql.FEATURE_DRIFT,
    ingest.stream_ingest_quarantine: ingest_sql.MESSAGES_BY_HOUR_AND_STATUS,
    ingest.stream_dedupe_messages: ingest_sql.FIRST_MESSAGES,
    ingest.stream_enriched_events: ingest_sql.ENRICHED_EVENTS,
    ingest.stream_join_bounded_wait: ingest_sql.ON_TIME_EVENTS,
    ingest.stream_unpaired_messages: ingest_sql.UNPAIRED_MESSAGES,
    monitors.stream_join_fanout: monitors_sql.JOIN_FANOUT,
    monitors.stream_region_speed_windows: monitors_sql.REGION_SPEED_WINDOWS,
    monitors.stream_silent_nodes: monitors_sql.INACTIVITY_GAPS,
    online_features.stream_online_features: online_features_sql.COMPLETION_ORDER_FEATURES,
    online_features.stream_features_time_ordered: online_features_sql.TIME_ORDERED_FEATURES,
    online_features.stream_features_idle_reset: online_features_sql.SESSIONIZED_FEATURES,
    online_features.stream_node_state: online_features_sql.NODE_HISTORIES,
    scoring.stream_forecast_restart: scoring_sql.COMPLETION_ORDER_FORECASTS,
    examples.stream_start_from_latest: scoring_sql.FORECASTS_WITHOUT_BACKLOG,
    examples.stream_warm_start: scoring_sql.SEEDED_FORECASTS,
    scoring.stream_latest_forecast_upsert: scoring_sql.LATEST_FORECASTS,
    feedback.stream_forecast_errors: feedback_sql.FORECAST_ERRORS_BY_HOUR,
}


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_matches_sql_on_dirty_tables(spark, dirty_data, job):
    expected = run_sql(dirty_data, SQL_BY_JOB[job])
    assert len(expected) > 0
    assert_same_rows(job(spark, dirty_data), expected)


@pytest.mark.parametrize(
    "job",
    [
        wide.wide_feature_table,
        archive.slot_features,
        audits.decode_messages,
        examples.stream_warm_start,
    ],
    ids=name_of,
)
def test_matches_sql_on_sample_tables(spark, sample_data, job):
    assert_same_rows(job(spark, sample_data), run_sql(sample_data, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        wide.training_row_funnel,
        wide.node_row_index,
        archive.raw_lag_features,
        audits.feature_drift,
        examples.feature_table_incremental,
        training.training_moments,
        monitors.stream_silent_nodes,
        online_features.stream_features_time_ordered,
        examples.stream_start_from_latest,
    ],
    ids=name_of,
)
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_same_rows(job(spark, empty_data), run_sql(empty_data, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_dedupe_messages,
        ingest.stream_unpaired_messages,
        monitors.stream_join_fanout,
        monitors.stream_region_speed_windows,
        monitors.stream_silent_nodes,
        online_features.stream_features_idle_reset,
        online_features.stream_node_state,
        feedback.stream_forecast_errors,
    ],
    ids=name_of,
)
def test_matches_sql_regardless_of_micro_batch_boundaries(spark, dirty_data, job):
    assert_same_rows(
        job(spark, dirty_data, feed=Recorded(deliveries=4)),
        run_sql(dirty_data, SQL_BY_JOB[job]),
    )

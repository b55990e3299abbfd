"""Edge-case tests for each job, using small inputs and hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from roadpulse.plans import archive, audits, congestion, forecasts, quality, wide
from roadpulse.schemas import FEATURES, HORIZONS
from roadpulse.streaming import monitors, online_features
from roadpulse.streaming.feeds import Recorded
from tests.compare import to_arrow
from tests.tables import SINGLE_ROAD_NODE, payload, slot, write_tables

TICK = timedelta(microseconds=1)


def collect_sorted_rows(df) -> list[tuple]:
    return [
        tuple(row.values()) for row in to_arrow(df.orderBy(*df.columns)).to_pylist()
    ]


def make_model_rows(intercept: float = 0.0, **weights: float) -> list[tuple]:
    return [
        (horizon, intercept, *(weights.get(name, 0.0) for name in FEATURES))
        for horizon in HORIZONS
    ]


@pytest.fixture
def archive_of(tmp_path):
    """Return a factory that writes single-node tables from speeds keyed by slot number or timestamp. Volume is always 2."""

    def write_archive(speeds: dict, **tables) -> str:
        speeds_by_ts = {
            slot_or_ts if isinstance(slot_or_ts, datetime) else slot(slot_or_ts): speed
            for slot_or_ts, speed in speeds.items()
        }
        readings = [
            (n, 1, ts, speed, 2.0, ts)
            for n, (ts, speed) in enumerate(speeds_by_ts.items())
        ]
        return write_tables(
            tmp_path / "archive",
            node_readings=readings,
            road_nodes=SINGLE_ROAD_NODE,
            **tables
        )

    return write_archive


def test_clock_lag_features_look_back_exactly_one_hour(spark, archive_of):
    assert collect_sorted_rows(
        archive.clock_lag_features(
            spark, archive_of({0: 10, 6: 20, 12: 60, 13: None, 14: 5})
        )
    ) == [
        (1, slot(0), 10, None, None, 0, None),
        (1, slot(6), 20, None, 10, 1, 10),
        (1, slot(12), 60, None, 20, 2, 15),
        (1, slot(13), None, 60, None, 2, 40),
        (1, slot(14), 5, None, None, 2, 40),
    ]


def test_repeated_berlin_dst_hour_is_aggregated_as_one_hour(spark, archive_of):
    speeds = {
        datetime(2025, 10, 25, 21, 55): 1,
        **{datetime(2025, 10, 26, hour, 30): 10 * hour for hour in (0, 1, 2)},
    }
    assert collect_sorted_rows(
        archive.weekly_profile_local_time(spark, archive_of(speeds))
    ) == [
        (1, 1, 2, 2, 5, 2),
        (1, 1, 3, 1, 20, 2),
        (1, 7, 23, 1, 1, 2),
    ]


def test_forward_fill_covers_start_of_gap_using_only_measured_values(spark, archive_of):
    filled = archive.fill_short_gaps(
        spark, archive_of({0: 10, 1: None, 900: 30}), timedelta(minutes=10)
    )
    assert collect_sorted_rows(filled) == [
        (1, slot(0), 10, 2, 0, 0, False),
        (1, slot(1), 10, 2, 5, 0, False),
        (1, slot(2), 10, 2, 10, 5, True),
        (1, slot(3), None, 2, None, 10, True),
        (1, slot(900), 30, 2, 0, 0, False),
    ]


def test_recursive_forecast_advances_lags_and_hour_over_six_steps(spark, archive_of):
    """The latest slot is 01:45 with speed 12. Each step predicts speed - lag1_speed + lag6_speed + 100 * hour_of_day."""
    model_rows = make_model_rows(speed=1, lag1_speed=-1, lag6_speed=1, hour_of_day=100)
    steps = collect_sorted_rows(
        forecasts.recursive_forecast(
            spark, archive_of({9 + n: n for n in range(13)}, saved_models=model_rows)
        )
    )
    assert steps == [
        (1, n, slot(21 + n), speed)
        for n, speed in enumerate([107, 202, 203, 210, 217, 218], 1)
    ]


def test_gap_or_null_speed_ends_constant_speed_run(spark, archive_of):
    speeds = {0: 7, 1: 7, 3: 7, 4: 7, 5: 7, 6: None, 7: 7, 8: -1, 9: 200, 10: 255}
    assert collect_sorted_rows(quality.detector_health(spark, archive_of(speeds))) == [
        (1, 10, 1, 2, 3, slot(10))
    ]


def test_settling_time_uses_last_reading_per_slot(spark, tmp_path):
    readings = [
        (1, 1, slot(0), 10.0, 1.0, slot(1)),
        (2, 1, slot(0), 16.0, 1.0, slot(24)),
        (3, 1, slot(1), 10.0, 1.0, slot(25)),
        (4, 1, slot(2), 10.0, 1.0, slot(26) - TICK),
    ]
    data = write_tables(tmp_path, node_readings=readings)
    assert collect_sorted_rows(quality.archive_settling_times(spark, data)) == [
        (1, 1, 0, None),
        (2, 2, 1, 6),
    ]


def test_congestion_episode_spans_consecutive_slots_below_half_speed_limit(
    spark, archive_of
):
    speeds = {0: 25, 1: 24, 2: 0, 4: 20, 5: -1, 6: 10}
    assert collect_sorted_rows(
        congestion.congestion_episodes(spark, archive_of(speeds))
    ) == [
        (1, slot(1), slot(3), 2, 0, 4),
        (1, slot(4), slot(5), 1, 20, 2),
        (1, slot(6), slot(7), 1, 10, 2),
    ]


def test_warnings_are_evaluated_only_at_uncongested_nodes(spark, archive_of):
    """The model predicts a 10 km/h drop, so it warns at 30 but not at 40. Speeds below 25 count as congestion."""
    speeds = dict(enumerate([50] * 12 + [30, 20, 30, 30, 40, 20]))
    skill_scores = congestion.congestion_warning_skill(
        spark, archive_of(speeds, saved_models=make_model_rows(-10, speed=1))
    )
    assert collect_sorted_rows(skill_scores)[0] == (
        1,
        4,
        2,
        3,
        1,
        0.5,
        pytest.approx(2 / 3),
    )


def test_wide_profile_measures_missing_runs_in_rows_and_ignores_duplicates(
    spark, tmp_path
):
    rows = [
        (1, slot(number), speed, None)
        for number, speed in {0: 4.0, 1: None, 900: float("nan"), 901: 8.0}.items()
    ]
    data = write_tables(
        tmp_path, speed_wide=[*rows, *rows[:2]], road_nodes=SINGLE_ROAD_NODE
    )
    assert collect_sorted_rows(wide.wide_node_profile(spark, data)) == [
        ("speed", 1, 4, 2, 2, 4, 8, 6, True),
        ("speed", 2, 4, 4, 4, None, None, None, False),
    ]


def test_late_event_causes_batch_stream_feature_mismatch(spark, data, producer):
    producer.report(n for n in range(15) if n != 3)
    producer.report([3], at=slot(20))
    assert collect_sorted_rows(audits.batch_stream_parity(spark, data)) == [
        (1, 15, 2, 1, 2)
    ]


def test_gap_of_exactly_thirty_minutes_does_not_flag_node_as_silent(
    spark, data, producer
):
    arrivals_by_node = {
        1: [slot(0), slot(6), slot(12) + TICK],
        2: [slot(6) + TICK],
        3: [slot(6)],
    }
    producer.send(
        "speed",
        *(
            (payload(node_id, slot(0), 1), arrival_ts)
            for node_id, arrivals in arrivals_by_node.items()
            for arrival_ts in arrivals
        )
    )
    assert collect_sorted_rows(monitors.stream_silent_nodes(spark, data)) == [
        (1, slot(6), slot(12) + TICK),
        (3, slot(6), None),
    ]


def test_gap_of_exactly_one_hour_does_not_reset_history(spark, data, producer):
    producer.report([*range(12), 23, *range(36, 49)])
    features = online_features.stream_features_idle_reset(
        spark, data, feed=Recorded(deliveries=3)
    )
    assert collect_sorted_rows(
        features.select("event_ts", "run_start", "lag1_speed", "rolling_mean_1h_speed")
    ) == [
        (slot(23), slot(0), 11, 5.5),
        (slot(48), slot(36), 47, 41.5),
    ]


def test_event_up_to_thirty_minutes_late_is_assigned_to_four_sliding_windows(
    spark, data, producer
):
    producer.report([2])
    producer.report([3], at=slot(9))
    producer.report([4], at=slot(10) + TICK)
    assert collect_sorted_rows(monitors.stream_region_speed_windows(spark, data)) == [
        (7, slot(-9), 1, 2, 2),
        *((7, slot(start), 2, 2.5, 5) for start in (-6, -3, 0)),
        (7, slot(3), 1, 3, 3),
    ]

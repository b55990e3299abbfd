"""Compare sketch-based approximations with exact counts and ranks."""

import pytest

from roadpulse.plans import archive, audits, evaluation
from roadpulse.plans import steps_sql as steps
from roadpulse.streaming import monitors
from roadpulse.streaming.feeds import Recorded
from tests.brute_force import all_pairs, assert_is_quantile, compute_errors, select
from tests.compare import to_pandas
from tests.tables import SAVED_MODELS, message_rows, payload, slot, write_tables


@pytest.fixture(scope="module")
def many_messages(tmp_path_factory) -> str:
    """Write a dataset with enough distinct nodes and delays that the sketches become approximate."""
    messages = [
        (payload(n % 25_000, slot(-(n * n % 9973) / 100), 1.0), slot(n // 4000))
        for n in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        3,
        speed_messages=message_rows(messages, range(60_000)),
    )


@pytest.fixture(params=["dirty_data", "many_messages"])
def topics_data(request) -> str:
    return request.getfixturevalue(request.param)


def test_speed_quantiles(spark, dirty_data):
    result = to_pandas(
        archive.speed_quantiles_by_region_hour(spark, dirty_data),
        "region_id",
        "hour_of_day",
    )
    slots = select(
        dirty_data,
        f"{steps.NODE_REGISTRY}, {steps.SLOTS}",
        "FROM slots JOIN register USING (node_id)",
    )
    slots = slots.dropna(subset=["speed", "region_id"])
    groups = slots.groupby(["region_id", slots.ts.dt.hour]).speed
    assert result.n_slots.to_dict() == groups.size().to_dict()
    for key, speeds in groups:
        for percentile in (15, 50, 85):
            assert_is_quantile(
                result.loc[key, f"p{percentile}_speed"], percentile / 100, speeds
            )


def test_error_quantiles(spark, dirty_data):
    result = to_pandas(
        evaluation.forecast_error_quantiles(spark, dirty_data), "horizon", "speed_limit"
    )
    groups = all_pairs(dirty_data).groupby(["horizon", "speed_limit"])
    assert result.n_pairs.to_dict() == groups.size().to_dict()
    for (horizon, limit), pairs in groups:
        errors = compute_errors(SAVED_MODELS[horizon - 1][1:], pairs)
        for percentile in (5, 50, 95):
            assert_is_quantile(
                result.loc[(horizon, limit), f"p{percentile:02d}_error"],
                percentile / 100,
                errors,
            )


def test_delay_quantiles(spark, topics_data):
    result = to_pandas(
        audits.message_delay_quantiles(spark, topics_data), "topic", "shard"
    )
    valid = select(topics_data, steps.MESSAGES, "FROM valid")
    groups = (
        (valid.arrived_at - valid.event_ts)
        .dt.total_seconds()
        .groupby([valid.topic, valid.shard])
    )
    assert result.n_messages.to_dict() == groups.size().to_dict()
    for key, delays in groups:
        row = result.loc[key]
        assert (row.n_late, row.n_early) == ((delays > 1800).sum(), (delays < 0).sum())
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}_seconds"], percentile / 100, delays)


def test_active_nodes(spark, topics_data):
    activity = monitors.stream_active_nodes(
        spark, topics_data, feed=Recorded(deliveries=2)
    )
    result = to_pandas(activity, "topic", "arrival_hour")
    valid = select(topics_data, steps.MESSAGES, "FROM valid")
    groups = valid.groupby(["topic", valid.arrived_at.dt.floor("h")]).node_id
    assert result.n_messages.to_dict() == groups.size().to_dict()
    for key, exact_count in groups.nunique().items():
        assert abs(result.approx_nodes[key] - exact_count) <= max(2, 0.05 * exact_count)

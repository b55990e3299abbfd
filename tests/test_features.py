"""Tests for features and labels, using series small enough to verify by hand."""

from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from roadpulse.functions.clock import (
    calendar_features,
    format_iso_timestamp,
    floor_to_slot,
)
from roadpulse.plans import archive, wide
from roadpulse.schemas import ATTRIBUTES, FEATURES
from roadpulse.session import temporary_settings
from roadpulse.sources.local import create_local_df
from tests.compare import assert_same_rows, to_arrow, to_pandas
from tests.tables import SINGLE_ROAD_NODE, slot, to_table, wide_schema, write_tables


def write_archive(data_dir, speeds: dict[int, float | None]) -> str:
    readings = [
        (number, 1, slot(number), speed, 9.0, slot(number + 1))
        for number, speed in speeds.items()
    ]
    return write_tables(data_dir, road_nodes=SINGLE_ROAD_NODE, node_readings=readings)


def test_features_require_twelve_preceding_rows(spark, tmp_path):
    (row,) = archive.slot_features(
        spark, write_archive(tmp_path, {n: n for n in range(1, 14)})
    ).collect()
    assert [row[name] for name in FEATURES] == [13, 9, 12, 7, 6.5, 50, 120, 2, 7, 1, 2]


def test_lag_features_span_gaps_but_labels_do_not(spark, tmp_path):
    data = write_archive(tmp_path, {n: n for n in (*range(1, 14), 15)})
    before_gap, after_gap = (
        archive.labelled_features(spark, data).orderBy("slot_ts").collect()
    )
    assert (before_gap.label_5, before_gap.label_10, before_gap.label_15) == (
        None,
        15,
        None,
    )
    assert (after_gap.lag1_speed, after_gap.lag6_speed) == (13, 8)


def test_missing_speed_counts_toward_lags_but_is_excluded_from_mean(spark, tmp_path):
    speeds = {n: n for n in range(1, 14)} | {12: float("nan")}
    (row,) = archive.slot_features(spark, write_archive(tmp_path, speeds)).collect()
    assert (row.lag1_speed, row.lag6_speed, row.rolling_mean_1h_speed) == (None, 7, 6)


@pytest.mark.parametrize(
    "job", [archive.horizon_labels, archive.raw_lag_features, wide.wide_feature_table]
)
def test_results_do_not_depend_on_partitioning_or_join_strategy(spark, dirty_data, job):
    settings = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    baseline = to_arrow(job(spark, dirty_data))
    with temporary_settings(spark, settings):
        assert_same_rows(job(spark, dirty_data), baseline)


def test_clock_functions_match_python_datetime(spark):
    epoch = datetime(1970, 1, 1)
    step = timedelta(minutes=5)
    timestamps = [
        epoch + timedelta(seconds=seconds)
        for seconds in (-300, -0.000001, 0, 299.999999, 1762127999.5, 4e9)
    ]
    result_df = create_local_df(spark, zip(timestamps), "ts timestamp").select(
        floor_to_slot("ts").alias("slot"),
        format_iso_timestamp("ts").alias("text"),
        array(*calendar_features("ts").values()).alias("calendar"),
    )
    assert to_arrow(result_df).to_pylist() == [
        {
            "slot": ts - (ts - epoch) % step,
            "text": ts.isoformat(),
            "calendar": [ts.hour, ts.isoweekday() % 7 + 1],
        }
        for ts in timestamps
    ]


def test_error_lists_missing_volume_columns(spark, tmp_path):
    data = write_tables(tmp_path, speed_wide=to_table([], wide_schema([0, 1, 12, 7])))
    with pytest.raises(ValueError, match="without a volume column: node_7, node_12"):
        wide.wide_to_long(spark, data)


def test_wide_to_long_without_first_node_or_node_id_columns(spark, tmp_path):
    data = write_tables(
        tmp_path,
        files=2,
        road_nodes=pa.table(
            {name: [10.0, 11.0, 12.0, 13.0, 14.0] for name in ATTRIBUTES}
        ),
        speed_wide=pa.table(
            {"timestamp": [slot(0)], "node_4": [44.0], "node_1": [41.0]}
        ),
        volume_wide=pa.table(
            {"node_1": [1], "node_4": [4], "node_2": [2], "timestamp": [slot(0)]}
        ),
    )
    result = to_pandas(wide.wide_to_long(spark, data), "node_id")
    assert result[["speed", "volume", "length"]].T.to_dict("list") == {
        1: [41, 1, 11],
        4: [44, 4, 14],
    }

"""Check that table updates are idempotent, recover from interruptions and access only the required day partitions."""

from datetime import date, datetime
from pathlib import Path

import pytest

from roadpulse import examples
from roadpulse.operators import node_sets
from roadpulse.plans import maintenance, maintenance_sql
from roadpulse.sources import storage
from roadpulse.sources.stored_table import PartitionedTable
from roadpulse.sources.tables import read_messages, read_readings, read_node_registry
from tests.compare import assert_same_rows, run_sql, to_arrow
from tests.dirty_network import MALFORMED_PAYLOADS
from tests.tables import SINGLE_ROAD_NODE, slot, write_tables

SLOTS_PER_DAY = 288


def list_partition_files(table: PartitionedTable, day: str) -> set[Path]:
    return set(Path(table.path, "rows", f"day={day}").glob("*.parquet"))


def make_readings_df(spark, data_dir: Path, *readings: tuple):
    return read_readings(spark, write_tables(data_dir, node_readings=readings))


@pytest.fixture
def two_days(spark, tmp_path, work) -> PartitionedTable:
    slots = maintenance.slot_table(spark, work)
    readings = [
        (n, 1, slot(n), 10.0, 1.0, slot(n + 1))
        for n in (0, SLOTS_PER_DAY, SLOTS_PER_DAY + 1)
    ]
    maintenance.merge_load(
        slots, make_readings_df(spark, tmp_path / "first", *readings), 1
    )
    return slots


@pytest.fixture
def correction(spark, tmp_path):
    corrected = (900, 1, slot(SLOTS_PER_DAY), None, 2.0, slot(400))
    null_keyed = (901, None, None, 1.0, 1.0, slot(400))
    return make_readings_df(spark, tmp_path / "second", corrected, null_keyed)


def assert_correction_applied(slots: PartitionedTable) -> None:
    rows = (
        slots.read()
        .orderBy("slot_ts")
        .select("reading_id", "speed", "first_load", "last_load")
        .collect()
    )
    assert rows == [(0, 10.0, 1, 1), (900, None, 1, 2), (SLOTS_PER_DAY + 1, 10.0, 1, 1)]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, two_days, correction
):
    original_files = list_partition_files(two_days, "2025-11-03")
    for _ in range(2):
        maintenance.merge_load(two_days, correction, 2)
        assert_correction_applied(two_days)
    assert (
        original_files
        and list_partition_files(two_days, "2025-11-03") == original_files
    )
    assert [
        row.reading_id
        for row in spark.read.parquet(f"{two_days.path}/unplaced").collect()
    ] == [901]


def test_merge_recovers_from_interrupted_partition_overwrite(
    two_days, correction, monkeypatch
):
    original_write = PartitionedTable._write

    def fail_during_overwrite(table, rows, path, overwrite):
        if overwrite == "dynamic":
            for file in list_partition_files(table, "2025-11-04"):
                file.unlink()
            raise InterruptedError
        original_write(table, rows, path, overwrite)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", fail_during_overwrite)
        maintenance.merge_load(two_days, correction, 2)
    maintenance.merge_load(two_days, correction, 2)
    assert_correction_applied(two_days)


def test_merge_handles_extreme_timestamps(spark, tmp_path, work):
    slots = maintenance.slot_table(spark, work)
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
    for node_id in (1, 2):
        readings = [
            (10 * node_id + n, node_id, ts, 10.0, 1.0, slot(0))
            for n, ts in enumerate(timestamps)
        ]
        maintenance.merge_load(
            slots, make_readings_df(spark, tmp_path / str(node_id), *readings), node_id
        )
    assert (
        to_arrow(slots.read().orderBy("node_id", "slot_ts"))["slot_ts"].to_pylist()
        == timestamps * 2
    )


def test_feature_update_is_idempotent(spark, dirty_data, work):
    maintenance.feature_table_incremental(
        spark, dirty_data, work, load_cuts=[examples.LAST_LOAD_START]
    )
    features = maintenance.feature_table(spark, work)
    slots = maintenance.slot_table(spark, work)
    before = to_arrow(features.read())
    last_load = read_readings(spark, dirty_data).filter(
        "received_at >= '2025-11-02 00:00:00Z'"
    )
    maintenance.update_features(
        features, slots, last_load, read_node_registry(spark, dirty_data), 2
    )
    assert_same_rows(features.read(), before)


def test_dense_series_update_reads_only_adjacent_partitions(spark, tmp_path, work):
    readings = [
        (n, 1, slot(n), 10.0, 1.0, slot(0)) for n in range(0, 5 * SLOTS_PER_DAY, 12)
    ]
    data = write_tables(
        tmp_path / "data", node_readings=readings, road_nodes=SINGLE_ROAD_NODE
    )
    maintenance.feature_table_incremental(spark, data, work, load_cuts=[])
    features = maintenance.feature_table(spark, work)
    slots = maintenance.slot_table(spark, work)
    for file in list_partition_files(slots, "2025-11-03") | list_partition_files(
        slots, "2025-11-07"
    ):
        file.write_text("deliberately unreadable")

    load = make_readings_df(
        spark,
        tmp_path / "load",
        (9000, 1, slot(3 * SLOTS_PER_DAY - 12), 22.0, 1.0, slot(9000)),
    )
    maintenance.merge_load(slots, load, 2)
    maintenance.update_features(
        features, slots, load, read_node_registry(spark, data), 2
    )
    updated_rows = to_arrow(
        features.read().filter("rolling_mean_1h_speed = 11").orderBy("slot_ts")
    )
    assert updated_rows["slot_ts"].to_pylist() == [
        slot(3 * SLOTS_PER_DAY + 12 * n) for n in range(12)
    ]


def test_epoch_timestamp_reads_only_twelve_following_rows(spark, tmp_path, work):
    slots = maintenance.slot_table(spark, work)
    epoch = datetime(1970, 1, 1)
    readings = [
        (n, 1, ts, 10.0, 1.0, slot(0))
        for n, ts in enumerate([epoch, *map(slot, range(400))])
    ]
    maintenance.merge_load(
        slots, make_readings_df(spark, tmp_path / "data", *readings), 1
    )
    surrounding_df = maintenance.read_surrounding_slots(
        slots, slots.read().filter("reading_id = 0"), f"{work}/scratch"
    )
    assert sorted(to_arrow(surrounding_df)["slot_ts"].to_pylist()) == [
        epoch,
        *map(slot, range(12)),
    ]


def test_backfill_overwrites_only_target_partition(spark, dirty_data, empty_data, work):
    features = maintenance.feature_table(spark, work)
    n_other_rows = maintenance.feature_day_backfill(
        spark, dirty_data, work, day=date(2025, 11, 1)
    ).count()
    original_files = list_partition_files(features, "2025-11-01")
    for _ in range(2):
        backfilled_df = maintenance.feature_day_backfill(
            spark, dirty_data, work, day=examples.BACKFILL_DAY
        )
        assert_same_rows(
            backfilled_df, run_sql(dirty_data, maintenance_sql.BACKFILLED_FEATURE_DAY)
        )
    assert maintenance.feature_day_backfill(
        spark, empty_data, work, day=examples.BACKFILL_DAY
    ).isEmpty()
    assert features.read().count() == n_other_rows > 0
    assert list_partition_files(features, "2025-11-01") == original_files


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_backfill_handles_long_lookback(spark, dirty_data, monkeypatch, max_broadcast):
    monkeypatch.setattr(node_sets, "MAX_BROADCAST_NODES", max_broadcast)
    expected = run_sql(
        dirty_data,
        maintenance_sql.BACKFILLED_FEATURE_DAY.replace("2025-11-02", "2025-10-30"),
    )
    assert len(expected) > 0
    assert_same_rows(
        maintenance.feature_day_backfill(spark, dirty_data, day=date(2025, 10, 30)),
        expected,
    )


def test_message_merge_is_idempotent(spark, dirty_data, work):
    before = to_arrow(maintenance.merge_topics_into_archive(spark, dirty_data, work))
    archive = maintenance.archive_table(spark, work)
    maintenance.merge_messages(archive, read_messages(spark, dirty_data))
    assert_same_rows(archive.read(), before)
    assert {
        row.payload for row in spark.read.parquet(f"{archive.path}/rejected").collect()
    } == set(MALFORMED_PAYLOADS)


def test_default_work_dir_is_under_shared_checkpoint_dir(spark):
    assert Path(storage.resolve_work_dir(spark, None)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").write_text("")
    with storage.scratch_folder(spark, str(tmp_path)) as scratch_dir:
        storage.write_note(spark, f"{scratch_dir}/note", "text")
        assert storage.read_text_file(spark, f"{scratch_dir}/note") == "text"
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]

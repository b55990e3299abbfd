"""Tests that a restarted job emits each row exactly once or fails with a clear error."""

import json
import os
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pytest
from pyspark import SparkContext

from roadpulse.session import temporary_settings
from roadpulse.sources import storage
from roadpulse.streaming import feedback, ingest, monitors, online_features, scoring
from roadpulse.streaming.feeds import Recorded
from tests.compare import assert_same_rows, run_sql, to_arrow
from tests.streams import predictions_by_slot, delete_last_commit, last_committed_batch
from tests.tables import Producer, slot, write_tables
from tests.test_jobs_match_sql import SQL_BY_JOB, name_of


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_ingest_quarantine,
        ingest.stream_unpaired_messages,
        scoring.stream_forecast_restart,
        online_features.stream_features_idle_reset,
        feedback.stream_forecast_errors,
        monitors.stream_silent_nodes,
    ],
    ids=name_of,
)
def test_recorded_feed_resumes_with_new_data_and_different_parallelism(
    spark, data, producer, work, monkeypatch, job
):
    producer.report(range(20))
    producer.report(range(4, 20, 8), node_id=2, topics=["speed"])
    assert_same_rows(job(spark, data, work), run_sql(data, SQL_BY_JOB[job]))

    producer.report(range(20, 40))
    producer.report(range(20, 40, 8), node_id=2, topics=["speed"])
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_same_rows(job(spark, data, work), run_sql(data, SQL_BY_JOB[job]))


def test_unpaired_message_is_matched_from_file_with_old_mtime(
    spark, data, producer, work
):
    producer.report([0], topics=["speed"])
    assert ingest.stream_unpaired_messages(spark, data, work).count() == 1
    producer.report([0], topics=["volume"], at=slot(2))
    os.utime(*Path(data, "volume_messages.parquet").glob("sent-*"), (10**9, 10**9))
    assert ingest.stream_unpaired_messages(spark, data, work).count() == 0


def test_each_delivery_is_one_micro_batch_of_both_topics(spark, data, producer, work):
    producer.report(range(9))
    cutoffs = [slot(number).replace(tzinfo=UTC) for number in (1, 1.1, 7)]
    ingest.stream_ingest_quarantine(spark, data, work, Recorded(cut_at=cutoffs))
    assert dict(
        spark.read.parquet(f"{work}/ingest/landed").groupBy("batch").count().collect()
    ) == {0: 2, 2: 12, 3: 4}


def test_crash_during_staging_causes_no_data_loss_or_duplicates(
    spark, data, producer, work, monkeypatch
):
    original_write_note = storage.write_note
    feed = Recorded(deliveries=2)

    def crash_on_last_delivery(session, path: str, text: str) -> None:
        is_last = '"staged": 4' in text
        original_write_note(session, path, text[:10] if is_last else text)
        if is_last:
            raise InterruptedError

    producer.report(range(4))
    ingest.stream_ingest_quarantine(spark, data, work, feed)
    producer.report(range(4, 9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_note", crash_on_last_delivery)
        ingest.stream_ingest_quarantine(spark, data, work, feed)
    assert [
        row.n_messages
        for row in ingest.stream_ingest_quarantine(spark, data, work, feed).collect()
    ] == [9, 9]


def test_resume_rejects_different_feed_or_modified_history(spark, data, producer, work):
    producer.report(range(5, 10))
    ingest.stream_ingest_quarantine(spark, data, work)
    for feed in (Recorded(deliveries=2), producer.feed()):
        with pytest.raises(ValueError, match="cannot resume"):
            ingest.stream_ingest_quarantine(spark, data, work, feed)

    producer.report([0])
    with pytest.raises(ValueError, match="arrived before"):
        ingest.stream_ingest_quarantine(spark, data, work)
    Path(data, "speed_messages.parquet", "part-0.parquet").unlink()
    with pytest.raises(ValueError, match="changed or removed"):
        ingest.stream_ingest_quarantine(spark, data, work)


@pytest.mark.parametrize(
    "job", [ingest.stream_enriched_events, ingest.stream_dedupe_messages], ids=name_of
)
def test_clock_moving_backwards_does_not_affect_results(
    spark, data, producer, work, job
):
    producer.report(range(5), topics=["speed"])
    job(spark, data, work, producer.feed())
    producer.report(range(5), at=slot(6))
    job(spark, data, work, producer.feed())

    (query_dir,) = Path(work).iterdir()
    offsets_file = (
        query_dir / "checkpoint" / "offsets" / str(last_committed_batch(query_dir))
    )
    version, metadata, *source_offsets = offsets_file.read_text().split("\n")
    backdated_metadata = json.loads(metadata) | {
        "batchTimestampMs": json.loads(metadata)["batchTimestampMs"] - 3_600_000
    }
    offsets_file.write_text(
        "\n".join([version, json.dumps(backdated_metadata), *source_offsets])
    )
    offsets_file.with_name(f".{offsets_file.name}.crc").unlink()
    delete_last_commit(query_dir)
    assert_same_rows(
        job(spark, data, work, producer.feed()), run_sql(data, SQL_BY_JOB[job])
    )


def test_from_latest_reads_new_messages_regardless_of_timestamp(spark, tmp_path, work):
    data = write_tables(tmp_path / "a folder+name with 100% odd signs")
    producer = Producer(data)
    feed = replace(producer.feed(), from_latest=True)
    producer.report([0, 1], at=slot(9))
    assert ingest.stream_enriched_events(spark, data, work, feed).isEmpty()
    producer.report([2], at=slot(9))
    producer.report([3], at=slot(4))
    events = to_arrow(ingest.stream_enriched_events(spark, data, work, feed))
    assert sorted(events["event_ts"].to_pylist()) == [slot(2), slot(3)]


def test_job_started_from_latest_reads_messages_sent_during_downtime(
    spark, data, producer, work
):
    def run_job() -> list:
        first_start = slot(10).replace(tzinfo=UTC)
        return list(
            predictions_by_slot(
                scoring.stream_start_from_latest(
                    spark, data, work, Recorded(), first_start=first_start
                )
            )
        )

    producer.report(range(24))
    assert run_job() == [slot(22), slot(23)]
    producer.report([24])
    assert run_job() == [slot(22), slot(23), slot(24)]

"""Check that job results are unchanged when executor data is lost between steps."""

import pytest

from roadpulse.plans import forecasts
from roadpulse.sources import storage
from roadpulse.streaming import ingest, online_features
from tests.compare import assert_same_rows, run_sql
from tests.test_jobs_match_sql import SQL_BY_JOB


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks. In local mode the driver is the only executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.combine_horizon_forecasts,
        ingest.stream_ingest_quarantine,
        online_features.stream_online_features,
    ],
)
def test_job_tolerates_executor_loss_after_every_write(
    spark, dirty_data, monkeypatch, job
):
    original_write, write_calls = storage.write, []

    def write_then_lose_executor(*args) -> None:
        original_write(*args)
        write_calls.append(args)
        simulate_executor_loss(spark)

    for module in (storage, forecasts):
        monkeypatch.setattr(module, "write", write_then_lose_executor)
    assert_same_rows(job(spark, dirty_data), run_sql(dirty_data, SQL_BY_JOB[job]))
    assert len(write_calls) > 1

"""Forecast and checkpoint helpers for streaming job tests."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import to_pandas


def expected_probe_prediction(speed_history: list[float]) -> float:
    """Return the expected `HISTORY_PROBE_MODELS` prediction for a speed history ordered oldest first."""
    return pytest.approx(
        10_000 * speed_history[-1]
        + 100 * speed_history[-6]
        + sum(speed_history[-12:]) / 12,
        abs=1e-6,
    )


def predictions_by_slot(forecasts_df) -> dict[datetime, float]:
    return to_pandas(forecasts_df, "ts_now").pred_speed_5m.to_dict()


def last_committed_batch(job_dir: Path) -> int:
    return max(
        int(path.name) for path in (job_dir / "checkpoint" / "commits").glob("[0-9]*")
    )


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a micro-batch but before committing it."""
    batch_id = last_committed_batch(job_dir)
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink()

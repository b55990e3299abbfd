from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.screening import Screen, rebatch_by_bucket


def measure_pass_rate(screen, cosine, n_pairs=4000):
    bases = np.linalg.qr(np.random.default_rng(2).standard_normal((n_pairs, 64, 2)))[0]
    unit_vectors = np.stack(
        [bases[..., 0], bases @ [cosine, np.sqrt(1 - cosine**2)]], axis=1
    ).reshape(-1, 64)
    row_indices, _ = screen.groups(
        pa.record_batch(
            {"bucket": np.arange(len(unit_vectors)) // 2}
            | screen.sketches(unit_vectors)
        )
    )
    return len(row_indices) / len(unit_vectors)


def test_screen_meets_target_recall_at_threshold_and_rejects_dissimilar_pairs():
    screen = Screen.plan(64, 0.95, miss_rate=0.1, random=np.random.default_rng(1))
    assert 0.9 <= measure_pass_rate(screen, 0.95) < 0.96
    assert measure_pass_rate(screen, 1.0) == 1
    assert measure_pass_rate(screen, 0.2) == 0


def test_splits_bucket_into_connected_components():
    columns = {
        "bucket": [-5, -5, -5, -5, -5, -5, 7, 8, 8],
        "sketch_low": [0b00, -1, 0b11, 0xFF00, -2, 0b01, 0, 0, 0],
        "sketch_high": [0, 0, 0, 0, 0, 0, 0, 0, 0b11],
    }
    row_indices, group_ids = Screen(np.empty((128, 1)), max_differences=1).groups(
        pa.record_batch(columns)
    )
    assert dict(zip(row_indices, group_ids, strict=True)) == {
        0: 0,
        2: 0,
        5: 0,
        1: 1,
        4: 1,
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9), st.integers(1, 6))
def test_only_oversized_buckets_are_split_across_batches(
    buckets, batch_rows, max_bucket_rows
):
    buckets, bucket_sizes = sorted(buckets), Counter(buckets)
    lanes = pa.array([1 if bucket == 3 else None for bucket in buckets], pa.int16())
    table = pa.table({"bucket": pa.array(buckets, pa.int64()), "lane": lanes})
    output_counts = Counter()
    for batch, is_oversized in rebatch_by_bucket(
        table.to_batches(batch_rows), max_bucket_rows
    ):
        for bucket, n_rows in Counter(batch["bucket"].to_pylist()).items():
            assert is_oversized == (
                bucket_sizes[bucket] > max_bucket_rows or bucket == 3
            )
            assert is_oversized or n_rows == bucket_sizes[bucket]
            output_counts[bucket] += n_rows
    assert output_counts == bucket_sizes

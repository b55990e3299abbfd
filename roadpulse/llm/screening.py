"""Split hash buckets using compact sketches to avoid fetching unrelated vectors for exact comparison.

A sketch holds the signs of 128 random projections. Each bit differs between two sketches with probability
angle / pi (Charikar, 2002), so similar vectors have a small Hamming distance. This makes false positives in a
bucket cheap to reject, which allows coarser buckets and therefore far fewer hash tables.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from roadpulse.llm.components import local_components

SKETCH_WORDS = ("sketch_low", "sketch_high")

# Larger buckets are oversized: they skip screening and all their rows go to the exact comparison.
MAX_SCREENED_ROWS = 1024


@dataclass(frozen=True)
class Screen:
    """Prefilter that accepts pairs whose sketches along `directions` differ in at most `max_differences` bits."""

    directions: np.ndarray
    max_differences: int

    @classmethod
    def plan(
        cls,
        dimension: int,
        min_cosine: float,
        miss_rate: float,
        random: np.random.Generator,
    ) -> "Screen":
        """Build the strictest screen with a false negative rate of at most `miss_rate` at exactly `min_cosine`."""
        n = 64 * len(SKETCH_WORDS)
        p_flip = math.acos(min_cosine) / math.pi
        tail_probs = accumulate(
            math.comb(n, k) * p_flip**k * (1 - p_flip) ** (n - k)
            for k in range(n, 0, -1)
        )
        return cls(
            random.standard_normal((n, dimension)),
            sum(prob > miss_rate for prob in tail_probs),
        )

    def sketches(self, unit_vectors: np.ndarray) -> dict[str, np.ndarray]:
        words = np.packbits(unit_vectors @ self.directions.T > 0, axis=1).view(np.int64)
        return dict(zip(SKETCH_WORDS, words.T, strict=True))

    def groups(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with a sketch match in their bucket, and their bucket-local component ids.

        `batch` must contain complete buckets, sorted by `bucket`, with the columns returned by `sketches`.
        """
        buckets = batch["bucket"].to_numpy()
        words = [batch[name].to_numpy().view(np.uint64) for name in SKETCH_WORDS]
        left, pairs = np.arange(len(buckets)), [np.empty((2, 0), np.int64)]
        n_following = np.searchsorted(buckets, buckets, "right") - left - 1
        for step in range(1, n_following.max(initial=0) + 1):
            left = left[n_following[left] >= step]
            distances = sum(
                np.bitwise_count(word[left] ^ word[step:][left]) for word in words
            )
            matches = left[distances <= self.max_differences]
            pairs.append((matches, matches + step))
        rows, roots = local_components(*np.concatenate(pairs, axis=1))
        return rows, roots - np.searchsorted(buckets, buckets[roots])


def rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Rebatch a stream sorted by `bucket`, yielding `(batch, is_oversized)` pairs.

    A bucket counts as oversized if it has more than `max_rows` rows or a non-null `lane`. Its rows are yielded as
    they arrive. Other buckets are never split across batches, and at most `max_rows` rows are buffered.
    """
    buffered, last_oversized = [], np.empty(0, np.int64)
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        buckets = rows["bucket"].to_numpy()
        sizes = np.searchsorted(buckets, buckets, "right") - np.searchsorted(
            buckets, buckets
        )
        is_oversized = (
            (sizes > max_rows)
            | np.isin(buckets, last_oversized)
            | np.asarray(rows["lane"].is_valid())
        )
        is_last = buckets == buckets[-1]
        buffered, last_oversized = [rows.filter(~is_oversized & is_last)], buckets[
            is_oversized
        ][-1:]
        yield rows.filter(is_oversized), True
        yield rows.filter(~is_oversized & ~is_last), False
    yield from ((rows, False) for rows in buffered)

"""Sufficient statistics for fitting linear models.

A linear model and its squared error depend on the data only through the count, the means and the centred sums
of products. These are computed for all horizons in a single pass, after which each fit is a small matrix problem.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from roadpulse.learning.pairs import has_all_features
from roadpulse.schemas import FEATURES, label_name

_PARTIAL_SCHEMA = "horizon bigint, part bigint, count bigint, mean array<double>, scatter array<array<double>>"


@dataclass(frozen=True)
class Moments:
    """Count, means and scatter matrix (centred sums of products) of the features, followed by the label."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute moments from a matrix with one row per variable. A constant variable has a scatter of exactly 0."""
        centred = values - values[:, :1]
        offset = centred.mean(axis=1)
        centred -= offset[:, None]
        return cls(values.shape[1], values[:, 0] + offset, centred @ centred.T)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets using the pairwise update of Chan, Golub and LeVeque (1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        other_fraction = other.count / count
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * self.count * other_fraction
        )
        return Moments(count, self.mean + delta * other_fraction, scatter)

    def sums_of_products(self) -> np.ndarray:
        """Return the uncentred sums of products (Gram matrix), with the constant 1 as variable 0."""
        mean = np.append(1.0, self.mean)
        return np.pad(self.scatter, (1, 0)) + self.count * np.outer(mean, mean)

    def to_record(self) -> dict:
        return {
            "count": self.count,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_record(cls, record: Mapping) -> "Moments":
        return cls(
            record["count"], np.array(record["mean"]), np.array(record["scatter"])
        )


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a matrix with one row for each of `columns`, converting nulls to NaN."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], dtype=float
    )


def _merge_moments_by_key(
    keyed_moments: Iterable[tuple[tuple[int, int], Moments]],
) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[int, int], Moments] = {}
    for key, moments in keyed_moments:
        totals[key] = totals[key] + moments if key in totals else moments
    if totals:
        yield pa.RecordBatch.from_pylist(
            [
                {"horizon": horizon, "part": part, **total.to_record()}
                for (horizon, part), total in totals.items()
            ]
        )


def _collect_moments(
    df: DataFrame, horizons: Sequence[int]
) -> dict[tuple[int, int], Moments]:
    """Collect moments grouped by horizon and `part_<horizon>`, which defaults to 0 if `df` lacks that column.

    Each task pre-aggregates its rows into one small matrix per key, and a second stage merges the partial results.
    """

    def iter_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], Moments]]:
        for batch in batches:
            values = as_matrix(batch, [*FEATURES, label_name(horizons[0])])
            for horizon in horizons:
                values[-1] = as_matrix(batch, [label_name(horizon)])
                part_col = f"part_{horizon}"
                parts = (
                    as_matrix(batch, [part_col])[0]
                    if part_col in batch.column_names
                    else np.zeros(len(batch))
                )
                parts[np.isnan(values[-1])] = np.nan
                for part in np.unique(parts[~np.isnan(parts)]):
                    yield (horizon, int(part)), Moments.of(
                        values.compress(parts == part, axis=1)
                    )

    def iter_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], Moments]]:
        for batch in batches:
            for record in batch.to_pylist():
                yield (record["horizon"], record["part"]), Moments.from_record(record)

    totals_df = (
        df.mapInArrow(
            lambda batches: _merge_moments_by_key(iter_batch_moments(batches)),
            _PARTIAL_SCHEMA,
        )
        .repartition("horizon", "part")
        .mapInArrow(
            lambda batches: _merge_moments_by_key(iter_partial_moments(batches)),
            _PARTIAL_SCHEMA,
        )
    )
    return {
        (row.horizon, row.part): Moments.from_record(row) for row in totals_df.collect()
    }


def moments_by_part(
    labelled_df: DataFrame, horizons: Sequence[int], part_fn: Callable[[int], Column]
) -> dict[tuple[int, int], Moments]:
    """Compute the moments of the training pairs, grouped by horizon and part.

    `part_fn(horizon)` returns a low-cardinality integer grouping key, such as a day or a train/test indicator.
    Pairs with a null key are excluded.
    """
    part_cols = (part_fn(horizon).alias(f"part_{horizon}") for horizon in horizons)
    return _collect_moments(
        labelled_df.filter(has_all_features()).select(
            *FEATURES, *map(label_name, horizons), *part_cols
        ),
        horizons,
    )


def pair_moments(labelled_df: DataFrame, horizons: Sequence[int]) -> dict[int, Moments]:
    """Compute the moments for each horizon that has training pairs."""
    totals = _collect_moments(
        labelled_df.filter(has_all_features()).selectExpr(
            *FEATURES, *map(label_name, horizons)
        ),
        horizons,
    )
    return {
        horizon: totals[horizon, 0] for horizon in horizons if (horizon, 0) in totals
    }

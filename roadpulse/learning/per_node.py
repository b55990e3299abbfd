"""Fit a separate 5-minute forecast model for each node."""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.learning.linear import LinearModel, fit_ridge
from roadpulse.learning.moments import Moments, as_matrix
from roadpulse.schemas import ATTRIBUTES, FEATURES, weight_name

# Attributes are constant within a node, so per-node models do not use them.
NODE_FEATURES = tuple(name for name in FEATURES if name not in ATTRIBUTES)

_FITS_PER_BATCH = 1024


def _iter_node_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    """Yield `(node_id, moments)` for each run of consecutive rows with the same node id within a batch."""
    for batch in filter(len, batches):
        node_ids = batch["node_id"].to_numpy()
        values = as_matrix(batch, [*FEATURES, "label"])
        boundaries = np.flatnonzero(node_ids[1:] != node_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries, len(node_ids)]):
            yield int(node_ids[start]), Moments.of(values[:, start:end])


def fit_per_node(
    pairs_df: DataFrame, pooled_model: LinearModel, min_pairs: int
) -> DataFrame:
    """Fit a ridge model for each node with at least `min_pairs` pairs, reporting its RMSE and that of `pooled_model`.

    Pairs stream through each task sorted by node, so a task holds one batch and one node's moments at a time.
    """
    value_cols = [
        "intercept",
        *map(weight_name, NODE_FEATURES),
        "train_rmse",
        "pooled_rmse",
    ]

    def fit_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for node_id, partials in groupby(
            _iter_node_moments(batches), key=itemgetter(0)
        ):
            moments = reduce(add, map(itemgetter(1), partials))
            if moments.count < min_pairs:
                continue
            model = fit_ridge(moments)
            values = [
                model.intercept,
                *map(model.weights.get, NODE_FEATURES),
                model.rmse(moments),
                pooled_model.rmse(moments),
            ]
            records.append(
                {
                    "node_id": node_id,
                    "n_pairs": moments.count,
                    **dict(zip(value_cols, values)),
                }
            )
            if len(records) == _FITS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records = []
        if records:
            yield pa.RecordBatch.from_pylist(records)

    sorted_df = (
        pairs_df.select("node_id", *FEATURES, "label")
        .repartition("node_id")
        .sortWithinPartitions("node_id")
    )
    schema = ", ".join(
        ["node_id bigint", "n_pairs bigint", *(f"{name} double" for name in value_cols)]
    )
    return sorted_df.mapInArrow(fit_nodes, schema)

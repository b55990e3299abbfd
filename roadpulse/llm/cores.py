"""Detect dense clusters of embeddings (cores) whose pairs can skip the exact similarity check.

Two vectors within half the threshold angle of the same centre always match. The vectors within that radius form
the centre's core, and the number of edges inside a core follows from its size. A near-duplicate cluster that covers
much of a table therefore has linear rather than quadratic cost. Similarly, a vector can only match a core member if
it is within 1.5 times the threshold angle of the centre, in which case it is said to border that core.

Sampling is only used to choose the centres. Every vector is compared with them, and all remaining pairs go through
the regular similarity search.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct

from roadpulse.functions.numbers import deterministic_random
from roadpulse.llm.vectors import lengths, to_unit_vectors

# With these values, a cluster gets a centre if it contains about 1 in 500 vectors, regardless of table size.
MAX_SAMPLE_ROWS = 4096
MIN_SAMPLED_MEMBERS = 8

# Prevents floating-point error from assigning a vector to a core when it lies just outside the boundary.
_MARGIN = 1e-9


def _core_cosine_threshold(min_cosine: float) -> float:
    return math.sqrt((1 + min_cosine) / 2) + _MARGIN


def find_centres(
    vectors_df: DataFrame,
    n_vectors: int,
    dimension: int,
    min_cosine: float,
    min_size: int,
) -> np.ndarray:
    """Return unit centroids of near-duplicate clusters with about `min_size` or more vectors, largest first."""
    sample_rate = min(
        MAX_SAMPLE_ROWS / max(n_vectors, 1), MIN_SAMPLED_MEMBERS / min_size
    )
    with_random_df = vectors_df.select(
        "embedding", deterministic_random("embedding").alias("draw")
    )
    sample = with_random_df.filter(col("draw") < sample_rate).toArrow().sort_by("draw")
    unit_vectors = to_unit_vectors(sample["embedding"].combine_chunks(), dimension)
    is_similar = np.vstack(
        [
            block @ unit_vectors.T >= min_cosine
            for block in np.array_split(unit_vectors, 16)
        ]
    )
    is_unassigned = np.ones(len(unit_vectors), bool)
    centres = []
    for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
        cluster_mask = is_similar[row] & is_unassigned
        if cluster_mask.sum() >= MIN_SAMPLED_MEMBERS:
            vector_sum = unit_vectors[cluster_mask].sum(axis=0)
            centres.append(vector_sum / lengths(vector_sum))
            is_unassigned &= ~cluster_mask
    return np.reshape(centres, (-1, dimension))


def _border_cosine_threshold(min_cosine: float) -> float:
    return math.cos(1.5 * math.acos(min_cosine)) - _MARGIN


def assign_core(embedding: Column, centres: np.ndarray, min_cosine: float) -> Column:
    """Return the first `core` containing a valid vector (null if none) and whether it `borders` any other core."""
    result_schema = "struct<core int, borders boolean>"
    if not len(centres):
        return struct(lit(None), lit(False)).cast(result_schema)

    @arrow_udf(result_schema)
    def assign_core_udf(vectors: pa.Array) -> pa.Array:
        cosines = to_unit_vectors(vectors, centres.shape[1]) @ centres.T
        is_in_core = cosines >= _core_cosine_threshold(min_cosine)
        has_core = is_in_core.any(axis=1)
        core_ids = pa.array(is_in_core.argmax(axis=1), pa.int32(), mask=~has_core)
        borders_other_core = (cosines >= _border_cosine_threshold(min_cosine)).sum(
            axis=1
        ) > has_core
        return pa.StructArray.from_arrays(
            [core_ids, borders_other_core], ["core", "borders"]
        )

    return assign_core_udf(embedding)

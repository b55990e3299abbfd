"""Approximate nearest neighbour search using LSH with collision counting (Huang et al., 2015).

The index stores one sorted array per random projection of the unit vectors. A query defines a window centred on
its own projection in each array, and a vector counts one collision for every window that contains it. Widening
the windows replaces rehashing with coarser buckets (virtual rehashing). Exact cosine similarity is computed only
for vectors that reach the collision threshold.

Candidates are hash-partitioned into segments and queries into blocks. A task indexes one segment and searches it
for one block, which bounds memory and avoids a broadcast. Segments are searched in waves of increasing size, and
each query's top scores carry over to the next wave. Most segments contain none of a query's neighbours; there,
those scores limit the window width, and only vectors that match or exceed one of them are emitted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roadpulse.llm.arrays import flatten_lists, concat_ranges
from roadpulse.llm.frames import materialise
from roadpulse.llm.vectors import (
    as_matrix,
    lengths,
    deduplicate_vectors_by_id,
    infer_dimension,
)
from roadpulse.operators.ranking import top_n_per_group
from roadpulse.session import get_shuffle_parallelism
from roadpulse.sources.local import create_local_df
from roadpulse.sources.storage import scratch_folder

# Half-width of a query window, as a multiple of the search radius.
WINDOW_RADIUS_FACTOR = 1.2
INITIAL_RADIUS = 0.125
RADIUS_GROWTH = 2.0

# Each wave multiplies the cumulative number of searched segments by this factor.
WAVE_GROWTH = 8

# Larger segments reduce query replication. Once there are `_TARGET_SEGMENTS` segments, their size therefore scales
# with the table, until a segment's vector components and projections total `MAX_SEGMENT_VALUES`.
MIN_SEGMENT_ROWS = 8192
MAX_SEGMENT_VALUES = 2**23
_TARGET_SEGMENTS = 64

# Approximate cost of fetching one window entry, relative to checking one position against a window's bounds.
_FETCH_COST = 32

_TASKS_PER_CORE = 8
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. More projections mean fewer exact comparisons; `miss_rate` bounds the false negative rate."""

    n_projections: int = 96
    miss_rate: float = 0.03
    seed: int = 42

    def collision_threshold(self) -> int:
        """Return the highest threshold that misses a vector at the search radius with probability <= `miss_rate`."""
        n = self.n_projections
        p_collision = math.erf(WINDOW_RADIUS_FACTOR / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, count) * p_collision**count * (1 - p_collision) ** (n - count)
            for count in range(n)
        )
        return sum(probability <= self.miss_rate for probability in cdf)


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(0, 2 - 2 * cosine))


class CollisionIndex:
    """Index of the sorted random projections of one segment's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._lengths = lengths(vectors)
        self._threshold = config.collision_threshold()
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (config.n_projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T / self._lengths
        order = np.argsort(projected, axis=1)
        # Offset and concatenate the projections into one sorted array so a single binary search finds all windows.
        self._extent = 2 * lengths(self._directions).max() + 1
        self._origins = 2 * self._extent * np.arange(config.n_projections)
        self._line = (
            np.take_along_axis(projected, order, axis=1) + self._origins[:, None]
        ).ravel()
        self._rows = order.astype(np.min_scalar_type(len(ids))).ravel()
        self._places = np.empty(order.shape, self._rows.dtype)
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def collisions(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Count the query windows that contain each vector at the given search radius."""
        centres = self._directions @ query / lengths(query) + self._origins
        half_width = min(WINDOW_RADIUS_FACTOR * radius, self._extent)
        low, high = np.searchsorted(
            self._line, [centres - half_width, centres + half_width]
        )
        if (high - low).sum() * _FETCH_COST <= self._places.size:
            return np.bincount(
                self._rows[concat_ranges(low, high - low)], minlength=len(self._ids)
            )
        window = np.stack([low - len(self._ids) * np.arange(len(low)), high - low])
        start, width = window.astype(self._places.dtype)[..., None]
        # Unsigned subtraction wraps around on underflow, so one comparison checks both window bounds.
        in_window = self._places - start < width
        return in_window.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(low)))

    def verified(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None = None,
        known: Sequence[float] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the search radius until it covers `k` vectors. Return the id and score of every verified vector.

        `known` holds cosine similarities from other segments, which count towards `k`.
        """
        is_pending = self._ids != exclude_id
        verified_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        kth_distance = _cosine_to_euclidean(_kth_largest(np.asarray(known), k))
        radius = (
            max(INITIAL_RADIUS, kth_distance / RADIUS_GROWTH)
            if math.isfinite(kth_distance)
            else INITIAL_RADIUS
        )
        while is_pending.any():
            candidate_rows = np.flatnonzero(
                is_pending & (self.collisions(query, radius) >= self._threshold)
            )
            is_pending[candidate_rows] = False
            # Unlike a matrix product, a row-wise sum gives identical vectors the same score regardless of position.
            new_scores = (self._vectors[candidate_rows] * query).sum(axis=1) / (
                self._lengths[candidate_rows] * lengths(query)
            )
            verified_rows = np.append(verified_rows, candidate_rows)
            scores = np.append(scores, new_scores)
            kth_distance = _cosine_to_euclidean(
                _kth_largest(np.append(known, scores), k)
            )
            if kth_distance <= radius:
                break
            radius = min(kth_distance, RADIUS_GROWTH * radius)
        return self._ids[verified_rows], scores

    def nearest(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None = None,
        known: Sequence[float] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` verified vectors, excluding any that score below the `k`-th best `known` score."""
        ids, scores = self.verified(query, k, exclude_id, known)
        eligible = np.flatnonzero(scores >= _kth_largest(np.append(known, scores), k))
        top_k = eligible[np.lexsort((ids[eligible], -scores[eligible]))[:k]]
        return ids[top_k], scores[top_k]


def default_segment_rows(
    n_candidates: int, dimension: int, config: SearchConfig
) -> int:
    max_rows = MAX_SEGMENT_VALUES // (dimension + config.n_projections)
    return max(
        1, min(max_rows, max(MIN_SEGMENT_ROWS, n_candidates // _TARGET_SEGMENTS))
    )


def plan_waves(n_segments: int) -> list[range]:
    """Return the range of segment ids to search in each wave."""
    boundaries = [0]
    while boundaries[-1] < n_segments:
        boundaries.append(min(n_segments, WAVE_GROWTH * max(1, boundaries[-1])))
    return [range(start, stop) for start, stop in pairwise(boundaries)]


def _with_hash_partition(vectors: DataFrame, name: str, n_partitions: int) -> DataFrame:
    return vectors.withColumn(
        name, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    )


def _search_wave(
    segments: DataFrame,
    wave: range,
    blocks: DataFrame,
    n_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply `search_fn` to each tile, or (segment, block) pair, in the wave."""
    segments = segments.filter(col("segment").between(wave[0], wave[-1]))
    segments = segments.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    blocks = blocks.withColumn(
        "segment", explode(sequence(lit(wave[0]), lit(wave[-1])))
    )
    # Tiles are small but compute-heavy, so distribute them evenly and prevent Spark from coalescing them by size.
    n_tasks = min(
        len(wave) * n_blocks,
        _TASKS_PER_CORE * get_shuffle_parallelism(segments.sparkSession),
    )
    task_id = (
        (col("segment").cast("bigint") * n_blocks + col("block")) % n_tasks
    ).cast("int")
    grouped_segments, grouped_blocks = (
        df.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "segment", "block")
        for df in (segments, blocks)
    )
    return grouped_segments.cogroup(grouped_blocks).applyInArrow(
        search_fn, _RESULT_SCHEMA
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    config: SearchConfig = SearchConfig(),
    segment_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Find each query's approximate top `k` candidates by cosine similarity, or all of them if there are fewer.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact
    cosine similarity in double precision. Ties are broken by ascending id. Every candidate is indexed, and each true
    neighbour is found with probability at least 1 - `config.miss_rate`, regardless of table, segment or block size.
    `block_rows` defaults to twice the segment size.

    Vectors are dropped if they are null or zero, contain null or non-finite components, differ from the candidates'
    most common dimension or have a null id. Rows are deduplicated by id, keeping the smallest valid vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    dimension = infer_dimension(candidates)

    def unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["vec_id"].to_numpy(), as_matrix(
            table["embedding"].combine_chunks(), dimension
        )

    def search_tile(segment: pa.Table, block: pa.Table) -> pa.Table:
        index = CollisionIndex(*unpack_vectors(segment), config)
        flat_scores, offsets = flatten_lists(block["known"].combine_chunks())
        known_by_query = np.split(flat_scores.to_numpy(), offsets[1:])[:-1]
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, query, known in zip(
            *unpack_vectors(block), known_by_query, strict=True
        ):
            ids, scores = index.nearest(
                query, k, query_id if skip_own_id else None, known
            )
            results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )

    with scratch_folder(spark) as scratch_dir:
        queries = materialise(
            deduplicate_vectors_by_id(queries, dimension).dropna(), scratch_dir
        )
        candidates = materialise(
            deduplicate_vectors_by_id(candidates, dimension).dropna(), scratch_dir
        )
        n_candidates = candidates.count()
        segment_rows = segment_rows or default_segment_rows(
            n_candidates, dimension, config
        )
        n_segments = n_candidates // segment_rows + 1
        n_blocks = queries.count() // (block_rows or 2 * segment_rows) + 1
        segments = _with_hash_partition(candidates, "segment", n_segments)
        blocks = _with_hash_partition(queries, "block", n_blocks)
        top_k = create_local_df(spark, [], _RESULT_SCHEMA)
        for wave in plan_waves(n_segments):
            known_scores = top_k.groupBy(col("query_id").alias("vec_id")).agg(
                collect_list("score").alias("known")
            )
            matches = _search_wave(
                segments,
                wave,
                blocks.join(known_scores, "vec_id", "left"),
                n_blocks,
                search_tile,
            )
            merged = top_n_per_group(
                top_k.drop("rank_no").unionByName(matches),
                ["query_id"],
                [desc("score"), "vec_id"],
                k,
            )
            top_k = materialise(merged, scratch_dir if wave.stop < n_segments else None)
    return top_k.selectExpr("query_id", "rank_no as rank", "vec_id", "score")

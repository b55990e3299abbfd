import numpy as np
import pytest

from roadpulse.llm import neighbours
from roadpulse.llm.neighbours import (
    CollisionIndex,
    SearchConfig,
    nearest_neighbours,
    default_segment_rows,
    plan_waves,
)
from roadpulse.llm.queries import embedding_neighbours
from tests.llm.helpers import (
    pairwise_cosine_similarity,
    make_embeddings_df,
    load_sample_vectors,
    with_conflicting_columns,
)


def compute_recall(rows, vectors, query_ids):
    """Return recall@5 against brute-force search, asserting that scores are exact and ranked in descending order."""
    exact_scores = pairwise_cosine_similarity(vectors)
    np.fill_diagonal(exact_scores, -2)
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in rows], abs=1e-14
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    return np.mean(
        [row.vec_id in np.argsort(-exact_scores[row.query_id])[:5] for row in rows]
    )


@pytest.mark.parametrize("segment_rows", [1100, 40])
def test_recall_across_multiple_segments_blocks_and_waves(spark, segment_rows):
    vectors = np.random.default_rng(1).standard_normal((3000, 48)).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        segment_rows=segment_rows,
        block_rows=60,
    )
    assert compute_recall(neighbours_df.collect(), vectors, range(0, 3000, 20)) >= 0.95


def test_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((200, 64)), 20, axis=0
    ) + 0.3 * rng.standard_normal((4000, 64))
    index = CollisionIndex(np.arange(4000), vectors, SearchConfig())
    assert (
        max(
            len(index.verified(vectors[query_id], 5, query_id)[0])
            for query_id in range(0, 4000, 100)
        )
        < 40
    )


@pytest.mark.parametrize("n_vectors", [1, 255, 256, 700])
def test_window_lookup_and_full_scan_give_same_collision_counts(monkeypatch, n_vectors):
    vectors = np.random.default_rng(3).standard_normal((n_vectors + 1, 8))
    index = CollisionIndex(
        np.arange(n_vectors), vectors[1:], SearchConfig(n_projections=300)
    )

    def count_collisions(fetch_cost):
        monkeypatch.setattr(neighbours, "_FETCH_COST", fetch_cost)
        return [
            index.collisions(vectors[0], radius).tolist()
            for radius in (0, 0.01, 0.3, 1, 100)
        ]

    assert count_collisions(0) == count_collisions(10**9)
    assert count_collisions(0)[-1] == [300] * n_vectors


def test_known_scores_prune_segment_without_better_neighbours():
    vectors = np.random.default_rng(4).standard_normal((4001, 64))
    index = CollisionIndex(np.arange(4000), vectors[1:], SearchConfig())
    known_scores = [0.8] * 5
    assert (
        len(index.verified(vectors[0], 5, known=known_scores)[0])
        < 10
        < 400
        < len(index.verified(vectors[0], 5)[0])
    )
    assert not len(index.nearest(vectors[0], 5, known=known_scores)[0])
    assert len(index.nearest(vectors[0], 5, known=known_scores[:3])[0]) == 2


def test_breaks_ties_by_smallest_id_across_waves(spark):
    embeddings_df = make_embeddings_df(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(400)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id in (2, 399)"), embeddings_df, segment_rows=5
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [
        0,
        1,
        3,
        4,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("n_segments", "n_waves"), [(1, 1), (8, 1), (9, 2), (64, 2), (100_000, 6)]
)
def test_plan_waves_covers_each_segment_once_with_expected_wave_count(
    n_segments, n_waves
):
    assert [segment for wave in plan_waves(n_segments) for segment in wave] == list(
        range(n_segments)
    )
    assert len(plan_waves(n_segments)) == n_waves


@pytest.mark.parametrize("dimension", [2, 64, 4096])
def test_default_segment_size_stays_within_memory_limit(dimension):
    sizes = [
        default_segment_rows(n_candidates, dimension, SearchConfig())
        for n_candidates in (0, 10**6, 10**12)
    ]
    assert (
        sizes == sorted(sizes)
        and 0 < sizes[-1] * dimension <= neighbours.MAX_SEGMENT_VALUES
    )


def test_handles_ties_few_candidates_invalid_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (1, [-1e30, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "segment",
        "block",
        "score",
        "rank",
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 or vec_id >= 10"),
        embeddings_df,
        segment_rows=1,
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 0.6),
        (0, 2, 3, 0.6),
        (0, 3, 1, -1.0),
    ]
    assert nearest_neighbours(
        embeddings_df.filter("vec_id = 0"), embeddings_df, k=1, skip_own_id=False
    ).collect() == [(0, 1, 0, 1.0)]


def test_handles_empty_inputs(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).count()
        == nearest_neighbours(single_row_df, empty_df).count()
        == 0
    )


def test_report_meets_recall_target(spark, sample_data):
    vectors = load_sample_vectors(spark, sample_data)
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_data).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )

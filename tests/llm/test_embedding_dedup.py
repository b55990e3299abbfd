from collections import Counter

import numpy as np
import pytest

from roadpulse.llm import cores, embedding_dedup
from roadpulse.llm.embedding_dedup import HashTables, embedding_components
from roadpulse.llm.queries import embedding_near_duplicates
from tests.llm.helpers import (
    pairwise_cosine_similarity,
    make_embeddings_df,
    load_sample_vectors,
    reference_connected_components,
    with_conflicting_columns,
)


def brute_force_dedup(vectors):
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]


@pytest.mark.parametrize(
    ("sample_rows", "screened_rows"), [(0, 1024), (4096, 1024), (4096, 12)]
)
def test_duplicates_chains_and_multi_tile_cluster_match_brute_force(
    spark, monkeypatch, sample_rows, screened_rows
):
    monkeypatch.setattr(cores, "MAX_SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(embedding_dedup, "MAX_SCREENED_ROWS", screened_rows)
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((300, 32))
    near_threshold = base_vectors[:100] + 0.33 * rng.standard_normal((100, 32))
    cluster = base_vectors[100] + rng.uniform(
        0.05, 0.25, (200, 1)
    ) * rng.standard_normal((200, 32))
    chain = [
        np.cos(angle) * base_vectors[101] + np.sin(angle) * base_vectors[102]
        for angle in np.arange(0, 3, 0.2)
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, near_threshold, cluster, chain, [cluster[0]] * 150])
    ).astype(np.float32)
    components_df = embedding_components(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        miss_rate=1e-7,
        page_size=16,
    )
    assert sorted(components_df.collect()) == brute_force_dedup(vectors)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    member_counts = []

    def spy_tiles(*args):
        member_counts.append(
            original_tiles(*args).selectExpr("sum(size(members))").first()[0] or 0
        )
        return original_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    vectors = np.random.default_rng(6).standard_normal((6000, 32))
    vectors[:5000] = 1 + 0.07 * vectors[:5000]
    components_df = embedding_components(
        make_embeddings_df(spark, enumerate(vectors.tolist())), page_size=16
    )
    expected = [
        (n, 4999, 0, n == 0) if n < 5000 else (n, 0, n, True) for n in range(6000)
    ]
    assert sorted(components_df.collect()) == expected
    assert member_counts[0] < len(vectors)


@pytest.mark.parametrize("n_vectors", [1000, 10**9])
def test_collision_rate_at_threshold_matches_target_recall(n_vectors):
    hash_tables = HashTables.plan(n_vectors, 64, 0.95, miss_rate=0.05, seed=1)
    bases = np.linalg.qr(np.random.default_rng(2).standard_normal((1500, 64, 2)))[0]
    pair = bases[..., 0], bases @ [0.95, np.sqrt(1 - 0.95**2)]
    left, right = (
        hash_tables.buckets(unit_vectors, len(hash_tables)) for unit_vectors in pair
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(0.95, abs=0.025)


def test_handles_invalid_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 2.0])] * 2,
        (20, None),
        (None, [1.0, 2.0]),
        (21, [1e30, 2e30]),
    ]
    components_df = embedding_components(
        with_conflicting_columns(
            make_embeddings_df(spark, rows), "node", "salt", "n_links", "kept"
        )
    )
    singletons = [(n, 0, n, True) for n in (*range(2 * len(invalid_vectors)), None)]
    assert Counter(components_df.collect()) == Counter(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_handles_empty_input(spark):
    assert embedding_components(make_embeddings_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample_data):
    vectors = load_sample_vectors(spark, sample_data)
    assert sorted(
        embedding_near_duplicates(spark, sample_data).collect()
    ) == brute_force_dedup(vectors)

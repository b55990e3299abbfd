from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, translate

from roadpulse.llm.pigeonhole import (
    ProbePlan,
    bit_matrix,
    choose_partition_count,
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from roadpulse.llm.queries import read_table, simhash_near_duplicates
from roadpulse.llm.simhash import (
    fingerprint,
    deduplicate_by_component,
    simhash_components,
)
from roadpulse.sources.local import create_local_df
from tests.llm.helpers import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_fingerprints(documents_df):
    """Compute reference SimHash fingerprints by doc_id in Spark SQL, whose xxhash64 is XXH64 with seed 42."""
    lowercase_text = translate(
        coalesce("text", lit("")),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    words_df = documents_df.withColumn(
        "words", regexp_extract_all(lowercase_text, lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    hashes_expr = "transform(sequence(1, greatest(1, size(words) - 3)), i -> xxhash64(array_join(slice(words, i, 4), ' ')))"
    return {
        doc_id: sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in shingle_hashes)
            > len(shingle_hashes)
        )
        for doc_id, shingle_hashes in words_df.selectExpr(
            "doc_id", f"if(size(words) = 0, array(), {hashes_expr})"
        ).collect()
    }


def make_fingerprints_df(spark, fingerprints):
    return create_local_df(
        spark, [[value] for value in fingerprints.tolist()], "fingerprint bigint"
    )


def flip_random_bits(rng, fingerprints, flip_probability):
    flip_masks = np.packbits(
        rng.random((len(fingerprints), 64)) < flip_probability,
        axis=1,
        bitorder="little",
    )
    return fingerprints ^ flip_masks.view(np.int64).ravel()


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B\x0bc\x0cd",
        "a b c d e",
        "É\xa0é\x1cx y\0z",
        "x y " * 9,
        generate_text(1, 3000),
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    actual = documents_df.select("doc_id", fingerprint(col("text"))).collect()
    assert {
        doc_id: value % 2**64 for doc_id, value in actual
    } == reference_fingerprints(documents_df)


def test_allocate_thresholds_finds_minimum_cost_allocation():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    allocated_units = allocate_thresholds(costs) + 1
    allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for column in range(50):
        assert tuple(allocated_units[:, column]) == min(
            allocations,
            key=lambda allocation: costs[[0, 1, 2], allocation, column].sum(),
        )


def test_bit_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(n, 4) for n in (0, 10**8, 10**9, 10**11)] == [
        3,
        3,
        2,
        2,
    ]


def test_correlated_bits_share_a_partition():
    bits = bit_matrix(
        np.random.default_rng(1).integers(-(2**63), 2**63, 2000)
    ).astype(np.int64)
    bits[:, [9, 30, 63]] = bits[:, [2]]
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64)) and list(
        map(len, partitions)
    ) == [22, 21, 21]
    assert {2, 9, 30, 63} <= set(partitions[0])


def test_skewed_bit_partition_is_not_probed(spark):
    fingerprints = np.random.default_rng(2).integers(0, 2**42, 20_000)
    plan = ProbePlan.fit(make_fingerprints_df(spark, fingerprints), 4, 3)
    assert sorted(plan.partitions[0]) == list(range(42, 64))
    assert {
        tuple(sorted(column)) for column in plan.thresholds(fingerprints).T.tolist()
    } == {(-1, 1, 2)}


@pytest.mark.parametrize(("max_distance", "n_partitions"), [(4, 3), (3, 2), (7, 5)])
def test_hamming_edges_preserve_components_with_skewed_buckets(
    spark, work, max_distance, n_partitions
):
    rng = np.random.default_rng(3)
    base_fingerprints = rng.integers(-(2**63), 2**63, 400)
    cluster = flip_random_bits(
        rng,
        np.full(500, base_fingerprints[0]),
        np.where(np.arange(64) % 3, 0.002, 0.25),
    )
    fingerprints = np.unique(
        np.concatenate(
            [base_fingerprints, flip_random_bits(rng, base_fingerprints, 0.07), cluster]
        )
    )
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected = reference_connected_components(
        fingerprints.tolist(),
        fingerprints[np.argwhere(distances <= max_distance)].tolist(),
    )
    edges_df = find_hamming_edges(
        make_fingerprints_df(spark, fingerprints),
        max_distance,
        n_partitions,
        work,
        page_size=32,
    )
    assert (
        reference_connected_components(fingerprints.tolist(), edges_df.collect())
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 80_000)
    short_text = generate_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (4, long_text),
        (3, f"{long_text} and more"),
        (5, short_text),
        (5, short_text),
    ]
    rows += [
        (None, short_text.upper()),
        (None, generate_text(3, 50)),
        (6, generate_text(4, 50)),
        (6, generate_text(5, 50)),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "document",
        "fingerprint",
        "row",
        "kept",
        "rank_no",
        "salt",
    )
    components_df = simhash_components(documents_df)
    expected = [
        (1, 1),
        (2, 1),
        (4, 3),
        (3, 3),
        (5, 5),
        (5, 5),
        (None, 5),
        (None, None),
        (6, 6),
        (6, 6),
    ]
    assert Counter(components_df.select("doc_id", "component_id").collect()) == Counter(
        expected
    )
    deduplicated_df = deduplicate_by_component(documents_df, components_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[n] for n in (0, 3, 4, 7, 8, 9)
    )


def test_handles_empty_input(spark):
    assert simhash_components(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample_data):
    fingerprints = reference_fingerprints(read_table(spark, sample_data, "documents"))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert edges and sorted(
        simhash_near_duplicates(spark, sample_data).collect()
    ) == sorted(expected)


def test_corpus_sized_tables_are_not_broadcast(spark, sample_data, written_plans):
    components_df = simhash_near_duplicates(spark, sample_data)
    assert any("Join" in plan for plan in written_plans)
    assert not any(
        "Broadcast" in plan
        for plan in (*written_plans, get_physical_plan(components_df))
    )

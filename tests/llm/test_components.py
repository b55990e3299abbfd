import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadpulse.llm.components import connected_components, local_components
from roadpulse.sources.local import create_local_df
from tests.llm.helpers import reference_connected_components


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_local_components_match_reference_implementation(edges):
    nodes, roots = local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots, strict=True)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_connected_components_handles_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2**63 - 1, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )

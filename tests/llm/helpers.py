"""Test DataFrame builders and reference implementations. All texts, URLs and vectors in these tests are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpulse.llm.queries import read_table
from roadpulse.sources.local import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, EMBEDDINGS_SCHEMA)


def load_sample_vectors(spark: SparkSession, data_dir: str) -> np.ndarray:
    return np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in col_names})


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ro vi de pu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )

"""Validate embedding tables (`vec_id`, `embedding`) and convert their vectors to NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import mode, size

# Spark orders NaN above infinity.
_VALID_VECTOR_PREDICATE = "forall(embedding, x -> (abs(x) < double('inf')) is true) and exists(embedding, x -> x != 0)"


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension among valid vectors (the smallest on a tie), or 1 if there are none."""
    return (
        embeddings.filter(_VALID_VECTOR_PREDICATE)
        .agg(mode(size("embedding"), deterministic=True))
        .first()[0]
        or 1
    )


def nullify_invalid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return every row's `vec_id` and `embedding`, with invalid embeddings set to null.

    A valid vector has a non-null id and `dimension` finite components, at least one of them nonzero.
    """
    embedding_expr = f"if(vec_id is not null and size(embedding) = {dimension} and {_VALID_VECTOR_PREDICATE}, embedding, null)"
    return embeddings.selectExpr(
        "bigint(vec_id) as vec_id", f"{embedding_expr} as embedding"
    )


def deduplicate_vectors_by_id(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return one row per `vec_id`, including null, with its lexicographically smallest valid vector, or null."""
    return (
        nullify_invalid_vectors(embeddings, dimension)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled exactly by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=-1))


def to_unit_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    matrix = as_matrix(vectors, dimension)
    return matrix / lengths(matrix)[:, None]

"""Find near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance. Each hash projects a vector onto
a random Gaussian direction and quantises the result into cells. Several hashes form the bucket key of one table.
Vectors that share a bucket in any table get an exact cosine check, unless the sketch prefilter rules them out; see
`screening`.

Candidate pairs are never materialised as rows. Identical vectors are hashed once, only ids and sketches are shuffled
into buckets, and large buckets are verified in tiles of bounded size that each return one row per vector. Pairs
within the core of a large near-duplicate cluster skip verification; see `cores`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadpulse.functions.numbers import deterministic_random
from roadpulse.llm.arrays import flatten_lists, iter_slices
from roadpulse.llm.components import connected_components, local_components
from roadpulse.llm.cores import assign_core, find_centres
from roadpulse.llm.frames import (
    broadcast_model,
    explode_salts,
    salt,
    materialise,
    hash_128,
    with_group_aggregates,
)
from roadpulse.llm.screening import (
    MAX_SCREENED_ROWS,
    SKETCH_WORDS,
    Screen,
    rebatch_by_bucket,
)
from roadpulse.llm.vectors import (
    to_unit_vectors,
    nullify_invalid_vectors,
    infer_dimension,
)
from roadpulse.sources.storage import scratch_folder

# Cell width as a multiple of the maximum match distance. This value roughly minimises the number of tables.
CELL_WIDTH = 5.0

# Buckets are sized so that a vector collides with about this many unrelated vectors per table, or with this fraction
# of all vectors, whichever is smaller. Unrelated vectors are assumed to be orthogonal.
FALSE_POSITIVES_PER_TABLE = 64
MAX_FALSE_POSITIVE_RATE = 0.01

# Fraction of the miss rate budgeted to the sketch prefilter. The hash tables get the rest.
PREFILTER_MISS_FRACTION = 0.1

# Maximum number of skewed buckets to salt across tasks, which bounds the broadcast size. Any remaining bucket holds
# at most 1 / MAX_SKEWED_BUCKETS of all entries.
MAX_SKEWED_BUCKETS = 100_000
_SKEW_SAMPLE_THRESHOLD = 32

# The low bits of a bucket id encode its table index.
MAX_TABLES = 4096

_VALUES_PER_SLICE = 2**21
_LABELS = ["node", "core", "borders"]
_LABEL_TYPES = "node bigint, core int, borders boolean"


def _collision_probability(width: float, distance: float) -> float:
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


@dataclass(frozen=True)
class HashTables:
    """LSH projections in cell-width units, with one `directions` row and one `shifts` value per hash per table."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    screen: Screen

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        dimension: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "HashTables":
        """Choose enough hashes to keep buckets small and enough tables to meet `miss_rate` at the cosine threshold."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-6)
        width = CELL_WIDTH * radius
        p_similar = _collision_probability(width, radius)
        p_unrelated = _collision_probability(width, math.sqrt(2))
        n_hashes = math.ceil(
            math.log(
                min(
                    FALSE_POSITIVES_PER_TABLE / max(n_vectors, 1),
                    MAX_FALSE_POSITIVE_RATE,
                ),
                p_unrelated,
            )
        )
        n_tables = math.ceil(
            math.log((1 - PREFILTER_MISS_FRACTION) * miss_rate)
            / math.log1p(-(p_similar**n_hashes))
        )
        if n_tables > MAX_TABLES:
            raise ValueError(
                f"a cosine of {min_cosine} would take {n_tables} tables; raise it or the miss rate"
            )
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((n_tables * n_hashes, dimension)) / width,
            rng.random(n_tables * n_hashes),
            rng.integers(2**63, size=n_hashes),
            Screen.plan(
                dimension, min_cosine, PREFILTER_MISS_FRACTION * miss_rate, rng
            ),
        )

    @property
    def dimension(self) -> int:
        return self.directions.shape[1]

    def __len__(self) -> int:
        return len(self.shifts) // len(self.multipliers)

    def buckets(self, unit_vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each unit vector's bucket ids in the first `n_tables` tables."""
        hash_slice = slice(n_tables * len(self.multipliers))
        cells = np.floor(
            unit_vectors @ self.directions[hash_slice].T + self.shifts[hash_slice]
        ).astype(np.int64)
        combined_hashes = (
            cells.reshape(len(unit_vectors), n_tables, len(self.multipliers))
            @ self.multipliers
        )
        return combined_hashes & -MAX_TABLES | np.arange(n_tables)


def _bucket_entries(vectors_df: DataFrame, tables_bc: Broadcast) -> DataFrame:
    """Return one row per vector and hash table, with its `node`, `core`, `borders`, sketch and `bucket`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = tables_bc.value
        chunk_size = max(1, _VALUES_PER_SLICE // max(tables.directions.shape))
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            unit_vectors = to_unit_vectors(chunk["embedding"], tables.dimension)
            metadata = pa.record_batch(
                {name: chunk[name] for name in _LABELS}
                | tables.screen.sketches(unit_vectors)
            )
            replicated = metadata.take(np.repeat(np.arange(len(chunk)), len(tables)))
            yield replicated.append_column(
                "bucket", pa.array(tables.buckets(unit_vectors, len(tables)).ravel())
            )

    bigint_fields = ", ".join(f"{name} bigint" for name in (*SKETCH_WORDS, "bucket"))
    return vectors_df.select(*_LABELS, "embedding").mapInArrow(
        hash_batches, f"{_LABEL_TYPES}, {bigint_fields}"
    )


def _find_skewed_buckets(
    vectors_df: DataFrame, n_entries: int, tables_bc: Broadcast
) -> DataFrame:
    """Use a sample to find each `bucket` that is too large for one task, and flag it with `is_spread`."""
    skew_threshold = max(MAX_SCREENED_ROWS, n_entries // MAX_SKEWED_BUCKETS)
    sample_df = _bucket_entries(
        vectors_df.filter(
            deterministic_random("node") < _SKEW_SAMPLE_THRESHOLD / skew_threshold
        ),
        tables_bc,
    )
    counts_df = (
        sample_df.groupBy("bucket")
        .count()
        .filter(col("count") >= _SKEW_SAMPLE_THRESHOLD)
    )
    return (
        counts_df.orderBy(desc("count"), "bucket")
        .limit(MAX_SKEWED_BUCKETS)
        .selectExpr("bucket", "true as is_spread")
    )


def _prefilter_entries(
    entries_df: DataFrame, skewed_df: DataFrame, tables_bc: Broadcast
) -> DataFrame:
    """Keep entries that may have a match in their bucket. Each candidate group becomes a bucket in the same table."""
    max_rows = MAX_SCREENED_ROWS

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, is_oversized in rebatch_by_bucket(batches, max_rows):
            candidate_indices, group_ids = (
                (np.arange(len(batch)), 0)
                if is_oversized
                else tables_bc.value.screen.groups(batch)
            )
            buckets = (
                batch["bucket"].to_numpy()[candidate_indices] + group_ids * MAX_TABLES
            )
            yield batch.select(_LABELS).take(candidate_indices).append_column(
                "bucket", pa.array(buckets)
            )

    skew_salt = when(col("is_spread"), salt("node"))
    salted_df = (
        entries_df.join(broadcast(skewed_df), "bucket", "left")
        .withColumn("lane", skew_salt)
        .drop("is_spread")
    )
    sorted_df = salted_df.repartition("bucket", "lane").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(prefilter_batches, f"{_LABEL_TYPES}, bucket bigint")


def _get_candidate_members(entries_df: DataFrame) -> DataFrame:
    """Return each `node` to verify per `bucket`, with the candidate count (`size`) and `core_size` of its `main_core`.

    Buckets with identical members are deduplicated, keeping the one from the earliest table. Core members are
    included only if some member of the bucket borders a core.
    """
    salted_df = entries_df.withColumn("salt", salt("node"))
    core_stats_df = salted_df.groupBy("bucket", "core").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("digest"),
        F.max("borders").alias("borders"),
        collect_set("salt").alias("salts"),
    )
    bucket_stats_df = core_stats_df.groupBy("bucket").agg(
        expr(
            "if(max(borders), sum(size), sum(size) filter (where core is null)) as size"
        ),
        F.min("least").alias("least"),
        bit_xor("digest").alias("digest"),
        expr(
            "if(max(borders), max(struct(size, core)) filter (where core is not null), null) as main"
        ),
        array_distinct(flatten(collect_list("salts"))).alias("salts"),
    )
    first_bucket = min_by(
        struct("bucket", "main", "salts"), pmod("bucket", lit(MAX_TABLES))
    ).alias("first")
    candidates_df = (
        bucket_stats_df.filter("size > 1 and size is distinct from main.size")
        .groupBy("size", "least", "digest")
        .agg(first_bucket)
    )
    candidates_df = candidates_df.selectExpr(
        "first.bucket",
        "first.salts",
        "size",
        "first.main.core as main_core",
        "first.main.size as core_size",
    )
    members_df = salted_df.join(
        explode_salts(candidates_df), ["bucket", "salt"]
    ).filter("core is null or main_core is not null")
    return members_df.select("node", "bucket", "size", "main_core", "core_size")


def _tiles(members: DataFrame, page_size: int) -> DataFrame:
    """Hash-partition each bucket into pages of about `page_size` vectors and build one tile per pair of pages.

    Vectors in the bucket's main core go to separate, negatively numbered pages that are never paired with each other.
    """
    core_size = zeroifnull("core_size")
    is_in_main_core = col("core") == col("main_core")
    n_core_pages = ceil(core_size / page_size)
    n_pages = ceil((col("size") - core_size) / page_size)
    node_hash = xxhash64("node")
    page = when(is_in_main_core, -1 - pmod(node_hash, n_core_pages)).otherwise(
        pmod(node_hash, n_pages)
    )
    paired_pages = sequence(
        when(is_in_main_core, 0).otherwise(-n_core_pages), n_pages - 1
    )
    paired_df = members.withColumn("page", page).withColumn(
        "other", explode(paired_pages)
    )
    paired_df = paired_df.withColumns(
        {"low_page": least("page", "other"), "high_page": greatest("page", "other")}
    )
    tile_keys = ["bucket", "low_page", "high_page"]
    member = struct("node", "copies", "page", "core", "embedding")
    return (
        paired_df.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list(member).alias("members"))
    )


def _deduplicate_edges(
    tables: HashTables, table_index: int, unit_vectors: np.ndarray, is_edge: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the edges whose endpoints share no bucket in an earlier table, so that each edge is counted once."""
    left, right = np.nonzero(is_edge)
    for earlier_buckets in tables.buckets(unit_vectors, table_index).T:
        is_new = earlier_buckets[left] != earlier_buckets[right]
        left, right = left[is_new], right[is_new]
        if not len(left):
            break
    return left, right


def _verify_tiles(
    tiles: pa.RecordBatch, tables: HashTables, min_cosine: float
) -> pa.RecordBatch:
    """Run the exact cosine check on each tile and return each matched member's new edge count and tile-local root."""
    members, offsets = flatten_lists(tiles["members"])
    nodes, copy_counts, pages = (
        members.field(name).to_numpy() for name in ("node", "copies", "page")
    )
    # A null core becomes NaN here, which compares unequal to every value, including itself.
    core_ids = members.field("core").to_numpy(zero_copy_only=False)
    unit_vectors = to_unit_vectors(members.field("embedding"), tables.dimension)
    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for tile, (start, stop) in zip(
        tiles.drop_columns("members").to_pylist(), pairwise(offsets), strict=True
    ):
        tile_slice = slice(start, stop)
        order_keys = (
            nodes[tile_slice]
            if tile["low_page"] == tile["high_page"]
            else pages[tile_slice]
        )
        is_edge = (
            unit_vectors[tile_slice] @ unit_vectors[tile_slice].T >= min_cosine
        ) & (order_keys[:, None] < order_keys)
        if is_edge.any():
            is_edge &= core_ids[tile_slice, None] != core_ids[tile_slice]
            endpoints = _deduplicate_edges(
                tables, tile["bucket"] % MAX_TABLES, unit_vectors[tile_slice], is_edge
            )
            left, right = (start + indices for indices in endpoints)
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            matched_indices, root_indices = local_components(left, right)
            roots[matched_indices] = nodes[root_indices]
    return pa.record_batch({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _summarise_edges(
    vectors_df: DataFrame,
    n_vectors: int,
    tables: HashTables,
    min_cosine: float,
    page_size: int,
    scratch_dir: str,
) -> DataFrame:
    """Return (`node`, `root`) edges whose `n_links` sum to each node's number of matches with non-identical vectors."""
    tables_bc = broadcast_model(vectors_df.sparkSession, tables)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = (
                batch["members"].value_lengths().to_numpy() * tables_bc.value.dimension
            )
            for batch_slice in iter_slices(tile_sizes, _VALUES_PER_SLICE):
                yield _verify_tiles(batch[batch_slice], tables_bc.value, min_cosine)

    skewed_df = materialise(
        _find_skewed_buckets(vectors_df, n_vectors * len(tables), tables_bc),
        scratch_dir,
    )
    entries_df = materialise(
        _prefilter_entries(
            _bucket_entries(vectors_df, tables_bc), skewed_df, tables_bc
        ),
        scratch_dir,
    )
    tiles_df = _tiles(
        materialise(_get_candidate_members(entries_df), scratch_dir).join(
            vectors_df, "node"
        ),
        page_size,
    )
    core_members_df = vectors_df.filter("core is not null")
    core_edges_df = with_group_aggregates(
        core_members_df, ["core"], "node", root=F.min("node"), total=F.sum("copies")
    )
    verified_df = tiles_df.mapInArrow(
        verify_batches, "node bigint, root bigint, n_links bigint"
    )
    return verified_df.unionByName(
        core_edges_df.selectExpr("node", "root", "total - copies as n_links")
    )


def embedding_components(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 0.001,
    page_size: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Group vectors into connected components of pairs with cosine similarity of at least `min_cosine`.

    Returns `vec_id`, `n_links` (the number of direct matches), `component_id` (the smallest id in the component) and
    `kept` (true for the vector with that id). Similarity is computed in double precision, with no false positives.
    A pair exactly at the threshold is missed with probability `miss_rate`, regardless of table size. More similar
    pairs are missed far less often, and identical vectors are never missed.

    Vectors that are null or zero, contain null or non-finite values, differ from the most common dimension or have a
    null id match nothing and are kept. Rows with the same id are deduplicated to one valid vector, chosen by hash.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("the cosine and the miss rate must lie between 0 and 1")
    dimension = infer_dimension(embeddings_df)
    digest = when(isnotnull("embedding"), hash_128("embedding"))
    vectors_df = nullify_invalid_vectors(embeddings_df, dimension).withColumn(
        "digest", digest
    )
    id_digests_df = materialise(
        vectors_df.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    ).withColumn("salt", salt("vec_id"))
    with scratch_folder(embeddings_df.sparkSession) as scratch_dir:
        digest_aggs = (
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            collect_set("salt").alias("salts"),
        )
        vector_lookup_df = vectors_df.drop("vec_id").dropDuplicates(["digest"])
        distinct_df = materialise(
            id_digests_df.groupBy("digest")
            .agg(*digest_aggs)
            .join(vector_lookup_df, "digest"),
            scratch_dir,
        )
        n_distinct = distinct_df.count()
        tables = HashTables.plan(n_distinct, dimension, min_cosine, miss_rate, seed)
        centres = find_centres(
            distinct_df, n_distinct, dimension, min_cosine, min_size=page_size
        )
        core_assignment = assign_core(col("embedding"), centres, min_cosine)
        with_cores_df = distinct_df.withColumn("place", core_assignment).select(
            "node", "copies", "embedding", "place.*"
        )
        edges_df = materialise(
            _summarise_edges(
                with_cores_df, n_distinct, tables, min_cosine, page_size, scratch_dir
            ),
            scratch_dir,
        )
        roots_df = connected_components(edges_df.select("node", "root"))
        degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components_df = (
            distinct_df.join(degrees_df, "node", "left")
            .join(roots_df, "node", "left")
            .select(
                "digest",
                "salts",
                (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
                coalesce("root", "node").alias("component_id"),
            )
        )
        components_df = explode_salts(materialise(components_df))
    return id_digests_df.join(components_df, ["digest", "salt"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(component_id, vec_id) as component_id",
        "coalesce(component_id = vec_id, true) as kept",
    )

"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, struct

from roadpulse.llm.components import connected_components
from roadpulse.llm.frames import (
    MAX_LONG,
    document_key,
    explode_salts,
    salt,
    with_merge_join_hint,
    materialise,
    with_group_aggregates,
)
from roadpulse.llm.pigeonhole import FINGERPRINT_BITS, bit_matrix, find_hamming_edges
from roadpulse.operators.ranking import top_n_per_group
from roadpulse.sources.storage import scratch_folder

HASH_SEED = 42

_SHINGLES_PER_SLICE = 2**15
_SPACE = ord(" ")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    normalised = b" ".join(text.lower().split())
    if not normalised:
        return 0
    bounds = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalised, np.uint8) == _SPACE),
            [len(normalised)],
        ]
    )
    width = min(shingle_words, len(bounds) - 1)
    starts = bounds[:-width] + 1
    stops = bounds[width:]
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(starts), _SHINGLES_PER_SLICE):
        chunk = slice(offset, offset + _SHINGLES_PER_SLICE)
        spans = zip(starts[chunk].tolist(), stops[chunk].tolist(), strict=True)
        hashes = np.array(
            [digest(normalised[start:stop], HASH_SEED) for start, stop in spans],
            np.uint64,
        )
        bit_counts += bit_matrix(hashes).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts), bitorder="little"),
        "little",
        signed=True,
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer, or 0 if it is null or has no words.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of `shingle_words` words (or
    the whole text, if shorter) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than
    half of the hashes, counting duplicates, so ties resolve to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_partitions: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    For each input row, returns `doc_id`, `fingerprint`, `component_id` (the smallest id in the component), `kept`
    (true for that document) and `document` (a key derived from the id and text). Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search. `n_partitions` only affects performance and
    defaults to the lowest-cost value.

    Null, empty and whitespace-only texts have fingerprint 0 and are linked normally. Duplicate rows get identical
    results. Null ids sort last, and different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input produces an empty result.
    """
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    members = materialise(
        documents.select("doc_id", document_key(MAX_LONG).alias("document"), simhash)
    )
    members = members.withColumn("salt", salt("document"))
    with scratch_folder(documents.sparkSession) as scratch:
        representatives = members.groupBy("fingerprint").agg(
            F.min(struct("document", "doc_id")).alias("first"),
            collect_set("salt").alias("salts"),
        )
        nodes = materialise(representatives, scratch)
        roots = connected_components(
            find_hamming_edges(
                nodes.select("fingerprint"), max_distance, n_partitions, scratch
            )
        )
        labelled = nodes.join(
            with_merge_join_hint(roots), col("fingerprint") == col("node"), "left"
        )
        labelled = labelled.withColumn("root", coalesce("root", "fingerprint"))
        groups = with_group_aggregates(
            labelled, ["root"], "fingerprint", keeper=F.min("first")
        )
        groups = explode_salts(
            materialise(groups.select("fingerprint", "salts", "keeper"))
        )
    return members.join(
        with_merge_join_hint(groups), ["fingerprint", "salt"]
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "keeper.doc_id as component_id",
        "document = keeper.document as kept",
        "document",
    )


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row for each document marked `kept` by `simhash_components`, preserving all columns."""
    keyed = documents.select(
        document_key(MAX_LONG).alias("document"), struct("*").alias("row")
    )
    representatives = keyed.join(
        with_merge_join_hint(components.filter("kept")), "document", "left_semi"
    )
    return top_n_per_group(representatives, ["document"], ["document"], 1).select(
        "row.*"
    )

"""Pack documents into training sequences so that adjacent documents are similar.

Each document's hashed bag of words is projected into a low-dimensional space, where its position on a Hilbert
curve serves as the sort key. Documents are range-partitioned on that key into ranges of similar size. Each task
sorts and tokenises one range, then splits the token stream into sequences. Texts are therefore shuffled once and
tokenised once, and only the last sequence of a range can be partially filled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from roadpulse.functions.numbers import deterministic_random
from roadpulse.llm.arrays import (
    to_binary_array,
    flatten_lists,
    map_texts,
    parent_indices,
    iter_text_slices,
)
from roadpulse.llm.frames import broadcast_model, sanitised_text
from roadpulse.llm.hilbert import hilbert_keys
from roadpulse.llm.tokens import TokenEncoder

# Range boundaries are estimated from about this many sampled positions per range, up to roughly 30 MB in total.
# A corpus that would exceed `MAX_RANGES` gets larger ranges instead.
SAMPLES_PER_RANGE = 32
MAX_RANGES = 65_536

# Larger tokenisation batches have a higher proportion of repeated words. This size uses about 150 MB of memory.
_BYTES_PER_ENCODING = 10 * 2**20

_FEATURE_BITS = 16
_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over `dimensions` random projections, each quantised into 2 ** `bits` cells."""

    dimensions: int = 5
    bits: int = 8
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.dimensions * self.bits <= 48:
            raise ValueError("the curve must have 1 to 48 bits in all")

    def positions(self, texts: pa.Array, tie_breakers: np.ndarray) -> np.ndarray:
        """Return each text's Hilbert key, salted with low tie-breaker bits so duplicates can span multiple ranges."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, 2**_FEATURE_BITS)
        )
        projections = (
            map_texts(lambda chunk: _project_texts(chunk, directions), texts)
            .flatten()
            .to_numpy()
        )
        # A unit vector's projections are standard normal; approximate their CDF with tanh.
        quantiles = 0.5 + 0.5 * np.tanh(0.85 * projections.reshape(-1, self.dimensions))
        cells = np.minimum(quantiles * 2**self.bits, 2**self.bits - 1).astype(np.int64)
        salt_bits = 63 - self.dimensions * self.bits
        return hilbert_keys(cells, self.bits) << salt_bits | tie_breakers % 2**salt_bits


def _project_texts(texts: pa.Array, directions: np.ndarray) -> pa.Array:
    """Project each text's L2-normalised hashed bag of words, weighted by sublinear term frequency, 1 + log(count)."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    encoded = words.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        categorize=False,
    )
    features = (hashes % 2**_FEATURE_BITS).astype(np.int64)[encoded.indices.to_numpy()]
    entries, counts = np.unique(
        parent_indices(offsets) << _FEATURE_BITS | features, return_counts=True
    )
    text_idx = entries >> _FEATURE_BITS
    feature_idx = entries % 2**_FEATURE_BITS
    weights = 1 + np.log(counts)
    norms = np.sqrt(np.bincount(text_idx, weights**2, len(texts))).clip(1)
    projections = [
        np.bincount(text_idx, weights * direction[feature_idx], len(texts)) / norms
        for direction in directions
    ]
    return pa.FixedSizeListArray.from_arrays(
        np.column_stack(projections).ravel(), len(directions)
    )


def _curve_position(curve: HilbertCurve, boundaries: np.ndarray) -> Column:
    """Return a struct column with each document's curve `position` and the id of its `range` given `boundaries`."""

    @arrow_udf("struct<position bigint, range int>")
    def locate_on_curve(texts: pa.Array, tie_breakers: pa.Array) -> pa.Array:
        positions = curve.positions(texts, tie_breakers.to_numpy())
        range_ids = np.searchsorted(boundaries, positions).astype(np.int32)
        return pa.StructArray.from_arrays([positions, range_ids], ["position", "range"])

    return locate_on_curve("text", xxhash64("doc_id", "text"))


def _cuts(documents: DataFrame, curve: HilbertCurve, range_bytes: int) -> np.ndarray:
    """Compute partition boundaries that split the curve into ranges of about `range_bytes` of text.

    Spark's built-in range partitioning would project every text twice, balance rows instead of bytes, and choose
    different boundaries on each run. Instead, take a hash-based, size-weighted sample before projecting.
    """
    doc_bytes = octet_length("text") + 1
    total_bytes = documents.agg(F.sum(doc_bytes)).first()[0] or 0
    n_ranges = min(MAX_RANGES, total_bytes // range_bytes + 1)
    no_boundaries = np.empty(0, np.int64)
    if n_ranges == 1:
        return no_boundaries
    bytes_per_sample = total_bytes / (SAMPLES_PER_RANGE * n_ranges)
    sampled_docs = documents.where(
        deterministic_random("text", "doc_id") * bytes_per_sample < doc_bytes
    )
    weight = greatest(doc_bytes, lit(bytes_per_sample)).alias("weight")
    sample = (
        sampled_docs.select(
            _curve_position(curve, no_boundaries)["position"].alias("position"), weight
        )
        .toArrow()
        .sort_by("position")
    )
    cumulative_bytes = np.cumsum(sample["weight"].to_numpy())
    range_ids = np.ceil(cumulative_bytes / cumulative_bytes.max(initial=1) * n_ranges)
    return np.unique(sample["position"].to_numpy()[np.flatnonzero(np.diff(range_ids))])


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, range_offset: int, sequence_length: int
) -> dict:
    """Split `ids` at document and sequence boundaries. `range_offset` counts the preceding tokens in the range."""
    boundaries = np.union1d(
        offsets, np.arange(-range_offset % sequence_length, len(ids), sequence_length)
    )
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    sequence_ids, sequence_offsets = np.divmod(
        range_offset + boundaries[:-1], sequence_length
    )
    return {
        "doc_id": doc_idx,
        "start": boundaries[:-1] - offsets[doc_idx],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(offsets)[doc_idx],
        "sequence_id": sequence_ids,
        "offset": sequence_offsets,
        "ids": to_binary_array(ids.astype("<u4", copy=False), boundaries).cast(
            pa.binary()
        ),
    }


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    eos_id: int,
    sequence_length: int = 2048,
    curve: HilbertCurve = HilbertCurve(),
    range_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenise each `text` without truncation, append `eos_id`, and pack the tokens into sequences in curve order.

    Returns one row per document piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and `ids` as little-endian 32-bit integers. Sequence ids increase along
    the curve, with gaps between ranges. The result is independent of input row order and partitioning.

    Null or empty text yields only `eos_id`, and long texts span as many sequences as needed. Ties on the curve are
    broken by a hash of id and text. Every row is packed, including duplicates and rows with a null id. Other
    columns are ignored, and empty input yields an empty result.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder_bc = broadcast_model(documents.sparkSession, encoder)

    def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_offset = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], _BYTES_PER_ENCODING)
        ):
            ids, offsets = encoder_bc.value.encode(rows["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            pieces = _split_into_pieces(ids, offsets, range_offset, sequence_length)
            pieces["doc_id"] = rows["doc_id"].take(pieces["doc_id"])
            pieces["sequence_id"] += rows["range"][0].as_py() << 32
            range_offset += len(ids)
            yield pa.record_batch(pieces)

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitised_text().alias("text")
    )
    boundaries = _cuts(texts, curve, range_bytes)
    keyed_docs = texts.withColumn("place", _curve_position(curve, boundaries)).select(
        "doc_id", "text", "place.position", "place.range"
    )
    sorted_docs = keyed_docs.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("position", "doc_id", "text")
    return sorted_docs.drop("position").mapInArrow(pack_range, _PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: padded `ids` and per-piece `doc_ids` and `lengths`."""
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, _ID_BYTES * sequence_length, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )

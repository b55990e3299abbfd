"""SentencePiece BPE encoding and decoding with deterministic BPE-dropout (Provilkov et al., 2020).

BPE keeps a priority queue of candidate merges between adjacent symbols and repeatedly applies the best one. Here,
a hash of the seed, document, position and piece determines whether each dequeued merge is dropped. For a given
seed, every occurrence of a word is therefore segmented independently, and the result is reproducible across
clusters and task retries. Every segmentation decodes to the original text.
"""

import sys
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_code_points,
    flatten_lists,
    map_texts,
    lengths_to_offsets,
)
from roadpulse.llm.frames import broadcast_model, unique_column_name, sanitised_text

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_PROBE_TEXT = "  The quick  brown ﬁsh,\tinternationalization 12\n漢字 ａ 𝄞 "

# Approximate number of characters per merge window. Keeps the working arrays from growing with text length.
WINDOW_SIZE = 2**18
_LOOKAHEAD = 1024

# Words are bucketed by symbol count and merged in vectorised batches, using arrays of these widths.
_WIDTHS = (4, 8, 12, 16, 32, 64)
_SLOT_BITS = 6
_NO_MERGE = 2**30
_DELETED = -1

_UINT64_MASK = 2**64 - 1


def hash_merge(key, position, piece_id):
    """Hash a document key and a merge to 64 bits with SplitMix64. Accepts integers or uint64 arrays."""
    mixed = (key + (position << 32 | piece_id) * 0x9E3779B97F4A7C15) & _UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    return (mixed ^ mixed >> 27) * 0x94D049BB133111EB & _UINT64_MASK


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no normalisation, so any text can round-trip.

    `pairs` indexes the id pairs that can be adjacent within a piece. For each pair, `merged` holds the resulting
    piece id and `priority` the merge priority. Both arrays end with a sentinel entry for pairs not in the index.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self.size = len(processor)
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        surfaces[self.unknown] = _UNKNOWN_SURFACE.encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )

        self.character_ids = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        splits = set()
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
            splits.update(
                pairwise(piece), ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            )
        splits = sorted(
            (left, right) for left, right in splits if left in vocab and right in vocab
        )
        self.pairs = pd.Index(
            [vocab[left] * self.size + vocab[right] for left, right in splits], np.int64
        )
        self.merged = np.array(
            [*(vocab.get(left + right, _DELETED) for left, right in splits), _DELETED],
            np.int32,
        )
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1]
        self.priority = np.where(
            self.merged == _DELETED, _NO_MERGE, ranks[self.merged] << _SLOT_BITS
        ).astype(np.int32)

        ids = self.encode(pa.array([_PROBE_TEXT]), pa.array([0]), 0.0)
        if (
            ids[0].as_py() != processor.encode(_PROBE_TEXT)
            or self.decode(ids)[0].as_py() != _PROBE_TEXT.encode()
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves text as it is"
            )

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) * self.size + right)

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable id pair to its (priority, piece id), for scalar lookups."""
        entries = zip(
            self.pairs.tolist(),
            self.priority[:-1].tolist(),
            self.merged[:-1].tolist(),
            strict=True,
        )
        return {
            divmod(pair, self.size): (priority, piece_id)
            for pair, priority, piece_id in entries
            if piece_id != _DELETED
        }

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.Array:
        """Encode each text to piece ids. As in SentencePiece, non-empty texts are prefixed with a space."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        code_points, offsets = flatten_code_points(prefixed)
        seeds = keys.to_numpy().view(np.uint64)
        id_chunks = [np.empty(0, np.int32)]
        id_offsets = np.zeros_like(offsets)
        for window in self._windows(code_points):
            window_offsets = offsets - window.start
            symbols = _MergeState(
                self, code_points[window], window_offsets, seeds, dropout
            ).run()
            ids, n_ids_before = self._with_byte_fallback(
                symbols, code_points[window], window_offsets
            )
            id_chunks.append(ids)
            id_offsets += n_ids_before
        return to_list_array(np.concatenate(id_chunks), id_offsets)

    def _windows(self, code_points: np.ndarray) -> Iterator[slice]:
        """Yield slices of about `WINDOW_SIZE` characters, each extended to a boundary that no piece can span."""
        start, cursor = 0, WINDOW_SIZE
        while cursor < len(code_points):
            symbols = self.character_ids[code_points[cursor - 1 : cursor + _LOOKAHEAD]]
            if len(
                boundaries := np.flatnonzero(
                    self.find_pairs(symbols[:-1], symbols[1:]) < 0
                )
            ):
                stop = cursor + int(boundaries[0])
                yield slice(start, stop)
                start, cursor = stop, stop + WINDOW_SIZE
            else:
                cursor += _LOOKAHEAD
        if start < len(code_points):
            yield slice(start, len(code_points))

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return the remaining ids, with unknown characters encoded as bytes, and the id count before each offset."""
        active_positions = np.flatnonzero(symbols != _DELETED)
        ids = symbols[active_positions]
        counts = np.ones(len(active_positions), np.int64)
        unknown_chars = code_points[symbols == self.unknown]
        counts[ids == self.unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, counts)
        unknown_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(unknown_bytes, np.uint8)]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(active_positions, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by `encode`."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(self.unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= self.size), self.unknown, ids)
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        decoded = to_binary_array(data, piece_offsets[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )


class _MergeState:
    """Doubly linked list of the symbols in a window. Each symbol is stored at the position of its first character.

    No piece spans a character pair missing from `pairs`, so such pairs delimit words that are merged independently.
    `offsets` holds the start of each text, which may fall before or after the current window.
    """

    def __init__(
        self,
        model: PieceModel,
        code_points: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._offsets = offsets
        self._keys = keys
        self._skip_below = round(dropout * 2**32)
        self._symbols = model.character_ids[code_points]
        self._next = np.arange(1, len(code_points) + 2)
        self._previous = np.arange(-1, len(code_points))
        self._pair = model.find_pairs(self._symbols, np.roll(self._symbols, -1))
        self._pair[np.minimum(offsets[offsets > 0], len(code_points)) - 1] = -1

    def run(self) -> np.ndarray:
        stops = np.flatnonzero(self._pair < 0) + 1
        lengths = np.diff(stops, prepend=0)
        starts = stops - lengths
        for prev_width, width in pairwise((1, *_WIDTHS)):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_side_by_side(starts[in_bucket], stops[in_bucket], width)
        for word in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(int(starts[word]), int(stops[word]))
        return self._symbols

    def _is_taken(self, key, position, piece_id):
        return hash_merge(key, position, piece_id) >> 32 >= self._skip_below

    def _join(self, left, piece_id):
        """Merge the symbol at `left` and the next into `piece_id`. Return the deleted position and its successor."""
        right = self._next[left]
        successor = self._next[right]
        self._symbols[left], self._symbols[right] = piece_id, _DELETED
        self._next[left], self._previous[successor] = successor, left
        return right, successor

    def _merge_side_by_side(
        self, starts: np.ndarray, stops: np.ndarray, width: int
    ) -> None:
        """Merge words as a batch. Each word's queue is a column with a slot per position, popped once per step."""
        model = self._model
        slots = np.arange(width, dtype=np.int32)[:, None]
        text_idx = np.searchsorted(self._offsets, starts, "right") - 1
        keys = self._keys[text_idx]
        text_starts = self._offsets[text_idx]
        queues = (
            model.priority[self._pair[np.minimum(starts + slots, stops - 1)]] | slots
        )

        def enqueue_merges(words: np.ndarray, left: np.ndarray) -> None:
            self._pair[left] = pair = model.find_pairs(
                self._symbols[left], self._symbols[self._next[left]]
            )
            slot = left - starts[words]
            queues[slot, words] = model.priority[pair] | slot

        while len(words := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            slot = best[words] % 2**_SLOT_BITS
            queues[slot, words] = _NO_MERGE
            left = starts[words] + slot
            piece_ids = model.merged[self._pair[left]]
            should_merge = self._is_taken(
                keys[words],
                (left - text_starts[words]).view(np.uint64),
                piece_ids.astype(np.uint64),
            )
            words, left = words[should_merge], left[should_merge]
            right, successor = self._join(left, piece_ids[should_merge])
            word_starts = starts[words]
            queues[right - word_starts, words] = _NO_MERGE
            has_next = np.flatnonzero(successor < stops[words])
            has_previous = np.flatnonzero(left > word_starts)
            enqueue_merges(words[has_next], left[has_next])
            enqueue_merges(words[has_previous], self._previous[left[has_previous]])

    def _merge_by_heap(self, start: int, stop: int) -> None:
        """Apply the same merges to a long word using a heap, since rescanning its queue would take quadratic time."""
        text_idx = np.searchsorted(self._offsets, start, "right") - 1
        key = int(self._keys[text_idx])
        position = start - int(self._offsets[text_idx])
        merges = self._model.merges
        symbols = [*self._symbols[start:stop].tolist(), _DELETED]
        heap = []
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols) - 1))

        def enqueue_merge(left: int, right: int) -> None:
            if merge := merges.get((symbols[left], symbols[right])):
                heappush(
                    heap, (merge[0], left, merge[1], symbols[left], symbols[right])
                )

        for left in range(len(symbols) - 1):
            enqueue_merge(left, left + 1)
        while heap:
            _, left, piece_id, *pair = heappop(heap)
            right = next_idx[left]
            if [symbols[left], symbols[right]] == pair and self._is_taken(
                key, position + left, piece_id
            ):
                successor = next_idx[right]
                symbols[left], symbols[right], next_idx[left], prev_idx[successor] = (
                    piece_id,
                    _DELETED,
                    successor,
                    left,
                )
                enqueue_merge(left, successor)
                enqueue_merge(prev_idx[left], left)
        self._symbols[start:stop] = symbols[:-1]


def encode_pieces(
    documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add `ids`, the piece ids of the full `text`, and `lossless`, whether they decode back to the original text.

    Each merge is dropped with probability `dropout`. At 0 the ids match SentencePiece's output, except that a
    literal "▁" is encoded as bytes, since it would otherwise decode as a space. Dropout is determined by `seed`
    and `doc_id`, so use a different seed for each epoch. Merges of equal priority are applied left to right.

    Null text yields null ids and empty text an empty list. `lossless` is false only for invalid UTF-8. A null
    `doc_id` is treated like any other value, and duplicate rows get identical ids. Existing `ids` and `lossless`
    columns are overwritten and all others pass through. Empty input yields an empty result. No shuffle is needed.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model_bc = broadcast_model(documents.sparkSession, model)

    def encode_slice(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = model_bc.value.encode(texts, keys, dropout)
        is_restored = pc.equal(
            model_bc.value.decode(ids), texts.cast(pa.large_binary())
        )
        return pa.StructArray.from_arrays([ids, is_restored], ["ids", "is_restored"])

    @arrow_udf("struct<ids array<int>, is_restored boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return map_texts(encode_slice, texts, keys, limit=2**20)

    temp_col = unique_column_name(documents, "encoded")
    key = xxhash64(lit(seed).cast("bigint"), col("doc_id").cast("bigint"))
    output_columns = {
        "ids": when(isnotnull("text"), col(temp_col)["ids"]),
        "lossless": col(temp_col)["is_restored"]
        & coalesce(is_valid_utf8("text"), lit(True)),
    }
    return (
        documents.withColumn(temp_col, encode(sanitised_text(), key))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace `text` by decoding `ids`, regardless of their segmentation. Other columns pass through.

    A null list yields null text and an empty list empty text. Control ids are skipped, null or out-of-vocabulary
    ids decode to " ⁇ ", and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = broadcast_model(encoded.sparkSession, model)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model_bc.value.decode(id_lists).cast(pa.binary())

    return encoded.withColumn(
        "text", when(isnotnull("ids"), make_valid_utf8(decode("ids").cast("string")))
    )

"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    iter_text_slices,
)

# The tokenizer uses on the order of a hundred bytes of memory per input byte in a call.
_BYTES_PER_CALL = 2**14

# The byte-level pre-tokenizer always splits before a space or newline that follows a non-whitespace character,
# and before any of these punctuation marks that follows a letter.
_BLANKS, _MARKS = " \n", ".,;:!?"


def _is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))[data]


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for a byte-level BPE with standard pre-tokenization and no added tokens that span word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    spans_boundary = (
        set(token["content"]) & set(_BLANKS + _MARKS)
        or token["lstrip"]
        or token["rstrip"]
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and not any(spans_boundary)
    )


class TokenEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer supports it, each distinct word in a batch is encoded only once. This is several times
    faster and uses little memory, even for very long texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(
            json.loads(self._tokenizer.to_str())
        )
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        # Lookup table of possible whitespace, indexed by the last two bytes of a character.
        self._may_be_blank = np.zeros((256, 256), bool)
        for suffix in (
            chr(code_point).encode()[-2:]
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        ):
            self._may_be_blank[(..., *suffix)] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            ids, offsets = flatten_lists(
                pa.array(
                    (encoding.ids for encoding in encodings), pa.list_(pa.uint32())
                )
            )
            return ids.to_numpy(), offsets
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._sure_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, boundaries)
            .cast(pa.large_string())
            .dictionary_encode()
        )
        ids, id_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), id_offsets[np.searchsorted(boundaries, text_offsets)]

    def _sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are guaranteed to be token boundaries."""
        candidates = 1 + np.flatnonzero(data[1:] <= max((_BLANKS + _MARKS).encode()))
        current, prev, prev2 = (
            data.take(candidates - lag, mode="clip") for lag in range(3)
        )
        starts_whitespace = (
            _is_any_of(current, _BLANKS) & ~self._may_be_blank[prev2, prev]
        )
        mask = np.zeros(len(data) + 1, bool)
        mask[candidates] = starts_whitespace | _is_any_of(current, _MARKS) & _is_any_of(
            prev, string.ascii_letters
        )
        return mask

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, using token byte lengths to split the tokenizer's flat output by word."""
        id_chunks = [np.empty(0, np.uint32)]
        for chunk in iter_text_slices(words, _BYTES_PER_CALL):
            # To reduce per-string overhead, leave words concatenated where the tokenizer will split them anyway.
            data, offsets = flatten_bytes(words[chunk])
            strings = to_binary_array(
                data, offsets[~self._sure_cuts(data)[offsets]]
            ).cast(pa.large_string())
            batch = [strings.to_numpy(zero_copy_only=False).tolist()]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )

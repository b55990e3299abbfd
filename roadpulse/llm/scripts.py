"""Unicode script ranges and script-aware word segmentation."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadpulse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
)

# Inclusive code point ranges of each script's Unicode blocks. Letters outside these ranges are classed as "Other".
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
    "Other": [],
}
SCRIPTS = tuple(SCRIPT_RANGES)

_MARK, _NO_LETTER = len(SCRIPTS), len(SCRIPTS) + 1


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts.

    Text i contains words `offsets[i]:offsets[i + 1]`. `start` is a word's code point offset within its text, and
    `spelling` is its dictionary index. `letters` and `letter_offsets` store the dictionary of lowercased words.
    """

    offsets: np.ndarray
    start: np.ndarray
    length: np.ndarray
    spelling: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray
    spelling_script: np.ndarray

    def __len__(self) -> int:
        return len(self.spelling)

    def part(self, word_slice: slice) -> "Words":
        """Return a contiguous slice of the words, dropping unused dictionary entries."""
        if len(self.spelling[word_slice]) == len(self):
            return self
        used_ids, spelling = np.unique(self.spelling[word_slice], return_inverse=True)
        n_letters = self.letter_offsets[used_ids + 1] - self.letter_offsets[used_ids]
        return Words(
            np.clip(self.offsets - word_slice.start, 0, len(spelling)),
            self.start[word_slice],
            self.length[word_slice],
            spelling,
            self.letters[concat_ranges(self.letter_offsets[used_ids], n_letters)],
            lengths_to_offsets(n_letters),
            self.spelling_script[used_ids],
        )


class WordSplitter:
    """Splits text into words: runs of letters in the same script, including their combining marks."""

    def __init__(self):
        characters = list(map(chr, range(sys.maxunicode + 1)))
        category = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._script = np.full(len(characters), SCRIPTS.index("Other"), np.uint8)
        for script, blocks in enumerate(SCRIPT_RANGES.values()):
            for first, last in blocks:
                self._script[first : last + 1] = script
        self._script[category != "L"] = _NO_LETTER
        self._script[category == "M"] = _MARK

    def split(self, texts: pa.Array) -> Words:
        code_points, text_offsets = flatten_code_points(texts)
        script = np.append(self._script[code_points], np.uint8(_NO_LETTER))
        is_run_start = np.append(
            True, (script[1:] != script[:-1]) & (script[1:] != _MARK)
        )
        is_run_start[text_offsets] = True
        boundaries = np.flatnonzero(is_run_start)
        is_continuation = (
            script[boundaries[1:]] == script[boundaries[:-1]]
        ) & ~np.isin(boundaries[1:], text_offsets)
        boundaries = boundaries[np.append(True, ~is_continuation)]

        is_word = script[boundaries[:-1]] < _MARK
        run_length = np.diff(boundaries)
        start = boundaries[:-1][is_word]
        length = run_length[is_word]
        offsets = np.searchsorted(start, text_offsets)
        words = to_binary_array(
            self._lower[code_points[np.repeat(is_word, run_length)]],
            lengths_to_offsets(length),
        )
        encoded = words.dictionary_encode()
        data, byte_offsets = flatten_bytes(encoded.dictionary)
        letters = data.view(np.uint32)
        letter_offsets = byte_offsets // 4
        return Words(
            offsets,
            start - np.repeat(text_offsets[:-1], np.diff(offsets)),
            length,
            encoded.indices.to_numpy(),
            letters,
            letter_offsets,
            self._script[letters[letter_offsets[:-1]]],
        )

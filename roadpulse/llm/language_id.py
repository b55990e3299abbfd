"""Language identification for texts that may mix languages.

Each word's script determines its candidate languages. Candidates are scored with naive Bayes over the word's
character n-grams, and Viterbi decoding with a language-switch penalty segments the text into spans.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
)

from roadpulse.functions.numbers import deterministic_random
from roadpulse.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    map_texts,
    parent_indices,
    iter_text_slices,
)
from roadpulse.llm.frames import (
    broadcast_model,
    unique_column_name,
    sum_counts,
    sanitised_text,
)
from roadpulse.llm.scripts import SCRIPTS, Words, WordSplitter
from roadpulse.llm.viterbi import viterbi_decode

UNDETERMINED_LANGUAGE = "und"

# The model stores one weight per language and hashed feature, so these limits cap its size at 128 MB.
FEATURE_BITS = 17
MAX_LANGUAGES = 256

# A language is considered to use a script if it accounts for at least this fraction of its training letters.
MIN_SCRIPT_FRACTION = 0.01

# Both in nats: the maximum penalty one word can give a candidate language, and the cost of switching language.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 15.0

# Maximum number of word scores computed per block, regardless of text length or number of languages.
SCORES_PER_BLOCK = 2**22

_N_FEATURES = 2**FEATURE_BITS
_MAX_NGRAM_ORDER = 3
_SMOOTHING = 0.02
_EXCLUDED_SCORE = -1e6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start int, end int, lang string>>>"


def _extract_features(words: Words) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the hashed n-grams of each order, their offsets and a whole-word feature for each distinct word."""
    padding = _MAX_NGRAM_ORDER - 1
    offsets = words.letter_offsets + padding * np.arange(len(words.letter_offsets))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[
        np.arange(len(words.letters)) + padding * parent_indices(words.letter_offsets)
    ] = words.letters
    hashes, rolling_hash = [], np.uint64(0)
    for lag in range(_MAX_NGRAM_ORDER):
        rolling_hash = (
            rolling_hash + np.roll(padded, lag) + np.uint64(1)
        ) * _HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> np.uint64(29)
        hashes.append(rolling_hash)
    hashes.append(np.add.reduceat(rolling_hash, offsets[:-1]) * _HASH_MULTIPLIER)
    *ngrams, word_features = (
        (values >> np.uint64(64 - FEATURE_BITS)).view(np.int64) for values in hashes
    )
    return ngrams, offsets, word_features


def _count_features(words: Words) -> np.ndarray:
    """Return the feature counts concatenated with the letter counts per script."""
    ngrams, offsets, word_features = _extract_features(words)
    word_counts = np.bincount(words.spelling)
    ngram_counts = np.repeat(word_counts, np.diff(offsets))
    feature_counts = np.bincount(word_features, word_counts, _N_FEATURES) + sum(
        np.bincount(ids, ngram_counts, _N_FEATURES) for ids in ngrams
    )
    letter_counts = np.bincount(
        words.spelling_script, word_counts * np.diff(words.letter_offsets), len(SCRIPTS)
    )
    return np.concatenate([feature_counts, letter_counts]).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a row per language in `weights` (feature log probabilities) and `writes` (script mask)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray
    splitter: WordSplitter

    @classmethod
    def from_counts(
        cls, languages: tuple[str, ...], counts: np.ndarray, splitter: WordSplitter
    ) -> "LanguageModel":
        """Build a model, smoothing towards the mean so that unseen features do not favour low-resource languages."""
        feature_counts, letter_counts = np.split(
            counts.astype(np.float32), [_N_FEATURES], axis=1
        )
        feature_probs = feature_counts / feature_counts.sum(axis=1, keepdims=True).clip(
            1
        )
        background_probs = (
            feature_probs.sum(axis=0) / max(len(languages), 1) + 0.01 / _N_FEATURES
        )
        uses_script = letter_counts > MIN_SCRIPT_FRACTION * letter_counts.sum(
            axis=1, keepdims=True
        )
        return cls(
            languages,
            np.log(feature_probs + _SMOOTHING * background_probs),
            uses_script,
            splitter,
        )

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a score per language and word, normalised so that each word's best language scores 0."""
        ngrams, offsets, word_features = _extract_features(words)
        # N-grams of different orders overlap, so average them to avoid overcounting evidence.
        scores = np.stack(
            [
                np.add.reduceat(
                    sum(map(weights.take, ngrams)) / _MAX_NGRAM_ORDER, offsets[:-1]
                )
                + weights.take(word_features)
                for weights in self.weights
            ]
        )
        is_candidate = self.writes.take(words.spelling_script, axis=1)
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate,
            np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE),
            _EXCLUDED_SCORE,
        )
        return np.where(is_candidate.any(axis=0), scores, 0).take(
            words.spelling, axis=1
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return the predicted language, its score and the language spans for each text."""
        words = self.splitter.split(texts)
        language_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        block_size = SCORES_PER_BLOCK // len(self.languages)
        text_indices = parent_indices(words.offsets)
        blocks = [
            slice(start, start + block_size)
            for start in range(0, len(words), block_size)
        ]
        score_block = lru_cache(maxsize=1)(
            lambda block: self.word_scores(words.part(block))
        )
        labels = viterbi_decode(map(score_block, blocks), words.offsets, switch_penalty)

        shape = len(texts), len(self.languages)
        letter_counts = np.bincount(
            text_indices * shape[1] + labels, words.length, shape[0] * shape[1]
        ).reshape(shape)
        dominant_labels = letter_counts.argmax(axis=1)
        n_letters = letter_counts.sum(axis=1)
        is_dominant = (labels == dominant_labels[text_indices]) & self.writes.any(
            axis=0
        )[words.spelling_script][words.spelling]
        dominant_fraction = np.bincount(
            text_indices, words.length * is_dominant, len(texts)
        ) / n_letters.clip(1)
        log_likelihoods = np.zeros(shape[::-1])
        for block in reversed(blocks):
            log_likelihoods += [
                np.bincount(text_indices[block], row * is_dominant[block], len(texts))
                for row in score_block(block)
            ]
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        confidence = likelihoods[
            dominant_labels, np.arange(len(texts))
        ] / likelihoods.sum(axis=0)

        span_keys = text_indices * shape[1] + labels
        first_words = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last_words = np.flatnonzero(np.diff(span_keys, append=-1))
        starts = words.start[first_words].astype(np.int32)
        ends = (words.start + words.length)[last_words].astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [starts, ends, language_names.take(labels[first_words])],
            ["start", "end", "lang"],
        )
        predictions = language_names.take(
            np.where(n_letters > 0, dominant_labels, len(self.languages))
        )
        columns = [
            predictions,
            dominant_fraction * confidence,
            to_list_array(spans, np.searchsorted(first_words, words.offsets)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 4000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows where either is null or the label is "und".

    Samples about `texts_per_language` full texts per language, or uses all of them if a language has fewer.
    Sampling is based on a hash of `doc_id` and the text, so the model does not depend on row order.
    """
    valid_df = labelled_df.filter(
        isnotnull("text") & (col("lang") != UNDETERMINED_LANGUAGE)
    )
    text_counts = dict(
        valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(text_counts)
    splitter = WordSplitter()
    shape = len(languages), _N_FEATURES + len(SCRIPTS)
    if not languages:
        return LanguageModel.from_counts((), np.zeros(shape), splitter)
    splitter_bc = broadcast_model(labelled_df.sparkSession, splitter)

    def count_batch_features(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts):
                counts[languages.index(language)] += _count_features(
                    splitter_bc.value.split(texts[text_slice])
                )
        return counts.ravel()

    sample_rates = map_from_arrays(
        lit(list(text_counts)),
        lit([texts_per_language / n_texts for n_texts in text_counts.values()]),
    )
    sample_df = valid_df.filter(
        deterministic_random("doc_id", "text") <= sample_rates[col("lang")]
    )
    counts = sum_counts(
        sample_df.select("lang", sanitised_text().alias("text")),
        count_batch_features,
        shape[0] * shape[1],
    )
    return LanguageModel.from_counts(tuple(languages), counts.reshape(shape), splitter)


def identify_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score` to each row, based only on its full `text` and without a shuffle.

    Each span has a `lang` and zero-based code point offsets `start` (inclusive) and `end` (exclusive). `lang_pred` is
    the language whose spans contain the most letters, with ties broken by name. `score`, from 0 to 1, is that
    language's fraction of the letters times its probability given those words. Words in a script that no language
    uses are merged into the surrounding span and lower the score.

    Texts that are null, empty or contain no letters are labelled "und" with score 0, as are all texts if the model
    has no languages. Duplicate rows get identical results. Other columns pass through unless they share a name with
    an output column, and empty input returns an empty result.
    """
    if model.languages:
        model_bc = broadcast_model(documents_df.sparkSession, model)
        max_slice_bytes = SLICE_BYTES * 8 // max(8, len(model.languages))

        @arrow_udf(_RESULT_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return map_texts(
                lambda chunk: model_bc.value.label(chunk, switch_penalty),
                texts,
                limit=max_slice_bytes,
            )

        prediction = predict_udf(sanitised_text())
    else:
        prediction = struct(lit(UNDETERMINED_LANGUAGE), lit(0.0), array()).cast(
            _RESULT_SCHEMA
        )
    prediction_col = unique_column_name(documents_df, "labelled")
    output_columns = {
        name: col(prediction_col)[name] for name in ("lang_pred", "score", "spans")
    }
    return (
        documents_df.withColumn(prediction_col, prediction)
        .withColumns(output_columns)
        .drop(prediction_col)
    )

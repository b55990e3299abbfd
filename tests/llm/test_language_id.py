import tracemalloc
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import language_id
from roadpulse.llm.arrays import lengths_to_offsets
from roadpulse.llm.language_id import fit_language_model, identify_languages
from roadpulse.llm.queries import (
    document_languages,
    fit_on_training_split,
    is_held_out,
    read_table,
)
from roadpulse.llm.scripts import SCRIPTS, WordSplitter
from roadpulse.llm.viterbi import viterbi_decode
from roadpulse.sources.local import create_local_df
from tests.llm.helpers import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ei ber tz ö",
    "cc": "ка ло ми не су та",
}


def generate_language_text(language, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[language])


def labelled(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, 80, n + 1), language)
        for n in range(60)
        for language in SYLLABLES
    ]
    rows += [
        (None, None, "zz"),
        (None, generate_language_text("aa", 5), None),
        (1, "", "aa"),
        (2, "123", "yy"),
        (3, generate_language_text("aa", 5), "und"),
    ]
    return fit_language_model(
        with_conflicting_columns(labelled(spark, rows), "count"), texts_per_language=30
    )


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_viterbi_finds_optimal_path(block_size):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    labels = viterbi_decode(
        np.split(scores, range(block_size, offsets[-1], block_size), axis=1),
        offsets,
        2.0,
    )

    def score_path(path, start):
        return scores[path, range(start, start + len(path))].sum() - 2 * sum(
            a != b for a, b in pairwise(path)
        )

    for start, stop in pairwise(offsets):
        paths = product(range(3), repeat=stop - start)
        assert score_path(labels[start:stop], start) == max(
            score_path(path, start) for path in paths
        )


def test_words_split_at_script_and_text_boundaries_but_not_combining_marks():
    texts = ["Abcабв 12e\u0301te\u0301", "\u0301x हिन्दी", "", "abc"]
    words = WordSplitter().split(pa.array(texts))
    assert words.offsets.tolist() == [0, 3, 5, 5, 6]
    assert list(zip(words.start, words.length, strict=True)) == [
        (0, 3),
        (3, 3),
        (9, 5),
        (1, 1),
        (3, 6),
        (0, 3),
    ]
    assert words.spelling[0] == words.spelling[5]
    assert [SCRIPTS[n] for n in words.spelling_script] == [
        "Latin",
        "Cyrillic",
        "Latin",
        "Latin",
        "Devanagari",
    ]


def test_splits_mixed_language_text_into_spans_and_ignores_isolated_word(spark, model):
    parts = [
        generate_language_text("aa", 60),
        generate_language_text("bb", 15),
        "ми",
        generate_language_text("aa", 10),
    ]
    rows = [
        (0, ". ".join(parts)),
        (
            1,
            f"{generate_language_text('aa', 20)} schung {generate_language_text('aa', 20)}",
        ),
    ]
    result_df = identify_languages(make_documents_df(spark, rows), model)
    mixed_row, isolated_word_row = sorted(result_df.collect())
    assert [
        (mixed_row.text[span.start : span.end], span.lang) for span in mixed_row.spans
    ] == list(zip(parts, ["aa", "bb", "cc", "aa"], strict=True))
    assert mixed_row.lang_pred == "aa" and 0.6 < mixed_row.score < 0.9
    assert (isolated_word_row.spans, isolated_word_row.score) == (
        [(0, len(isolated_word_row.text), "aa")],
        1,
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("words_per_block", [1, 7, 100])
def test_block_size_does_not_affect_spans_or_scores(
    monkeypatch, model, words_per_block
):
    mixed_text = " ".join(
        generate_language_text(language, n, n)
        for n in (30, 2, 9, 1, 4)
        for language in ("aa", "bb", "aa", "cc")
    )
    texts = pa.array(
        [mixed_text, "", generate_language_text("bb", 1), "漢字 12", mixed_text[200:]]
    )
    expected = model.label(texts, language_id.SWITCH_PENALTY).to_pylist()
    monkeypatch.setattr(
        language_id, "SCORES_PER_BLOCK", words_per_block * len(model.languages)
    )
    actual = model.label(texts, language_id.SWITCH_PENALTY).to_pylist()
    assert actual == [row | {"score": pytest.approx(row["score"])} for row in expected]


def test_long_text_does_not_materialize_full_score_matrix(monkeypatch, model):
    monkeypatch.setattr(language_id, "SCORES_PER_BLOCK", 2**16)
    tiled_arrays = {
        name: np.tile(getattr(model, name), (60, 1)) for name in ("weights", "writes")
    }
    large_model = replace(model, languages=model.languages * 60, **tiled_arrays)
    n_words = 15_000
    texts = pa.array([generate_language_text("bb", n_words)])
    tracemalloc.start()
    try:
        assert (
            large_model.label(texts, language_id.SWITCH_PENALTY)[0]["lang_pred"].as_py()
            == "bb"
        )
        assert tracemalloc.get_traced_memory()[1] < 2 * n_words * len(
            large_model.languages
        )
    finally:
        tracemalloc.stop()


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        "12 !? \u0301",
        generate_language_text("bb", 100_000),
        "漢字",
        "x" * 300_000,
        generate_language_text("cc", 1),
        generate_language_text("cc", 1),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "labelled", "score"
    ).coalesce(1)
    rows = identify_languages(documents_df, model).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert [(row.lang_pred, row.score) for row in rows[3:5]] == [("bb", 1), ("aa", 0)]
    assert (
        rows[5].lang_pred in ("aa", "bb")
        and rows[6] == rows[7]
        and rows[6].lang_pred == "cc"
    )
    assert {row.labelled for row in rows} == {"mine"}
    assert (
        identify_languages(make_documents_df(spark, [(1, "42")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    untrained_model = fit_language_model(labelled(spark, []))
    assert identify_languages(
        make_documents_df(spark, [(1, "word")]), untrained_model
    ).collect() == [(1, "word", "und", 0, [])]


def test_held_out_labels_are_excluded_from_training(spark):
    labelled_df = labelled(
        spark, [(n, generate_language_text("aa", 5, n), f"own-{n}") for n in range(12)]
    )
    held_out_labels = {row.lang for row in labelled_df.filter(is_held_out()).collect()}
    assert (
        held_out_labels
        and set(fit_on_training_split(labelled_df).languages)
        == {f"own-{n}" for n in range(12)} - held_out_labels
    )


def test_held_out_accuracy(spark, sample_data):
    rows = (
        document_languages(spark, sample_data)
        .join(read_table(spark, sample_data, "documents"), "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95
    assert all(0 <= row.score <= 1 for row in rows)

from collections import Counter

import pytest

from corpus_pipeline import STAGES, drop_near_duplicates, keep_identified_languages, run
from roadpulse.llm.frames import materialise
from roadpulse.llm.queries import read_table
from roadpulse.session import temporary_settings
from roadpulse.sources import storage
from roadpulse.sources.local import create_local_df
from tests.llm.helpers import get_physical_plan, generate_text, with_conflicting_columns
from tests.test_executor_loss import simulate_executor_loss

FOOTER = generate_text(100, 8)


def make_corpus_df(spark, docs, lang="aa"):
    rows = [(doc_id, text, lang, None, None) for doc_id, text in docs]
    return create_local_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def iter_stage_outputs(spark, docs_df):
    for _, stage in STAGES:
        docs_df = materialise(stage(spark, docs_df, ""))
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark):
    clean_docs = [(n, generate_text(n, 120)) for n in range(10)]
    docs_with_footer = [(n, f"{generate_text(n, 120)}\n{FOOTER}") for n in (10, 11, 12)]
    long_text = generate_text(20, 30_000)
    duplicate_docs = [
        (20, long_text),
        (21, f"{long_text} kalo"),
        clean_docs[0],
        (None, clean_docs[1][1]),
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *clean_docs,
            *docs_with_footer,
            *duplicate_docs,
            (30, None),
            (31, ""),
            (32, "12 34"),
            (33, "漢字"),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df,
        "score",
        "lang_pred",
        "row",
        "document",
        "kept",
        "n_lines",
        "ids",
        "doc.id",
    )
    language_filtered_df, line_deduped_df, doc_deduped_df, packed_df = (
        iter_stage_outputs(spark, docs_df)
    )

    assert (
        language_filtered_df.columns
        == line_deduped_df.columns
        == doc_deduped_df.columns
        == docs_df.columns
    )
    assert Counter(row[:2] for row in language_filtered_df.collect()) == Counter(
        [*clean_docs, *docs_with_footer, *duplicate_docs]
    )
    footer_deduped_docs = [
        (10, generate_text(10, 120)),
        (11, generate_text(11, 120)),
        docs_with_footer[2],
    ]
    assert Counter(row[:2] for row in line_deduped_df.collect()) == Counter(
        [*clean_docs, *footer_deduped_docs, *duplicate_docs]
    )
    assert sorted(doc_deduped_df.collect()) == [
        (doc_id, text, "aa", None, len(text), *["mine"] * 8)
        for doc_id, text in [*clean_docs, *footer_deduped_docs, duplicate_docs[0]]
    ]
    assert {chunk.doc_id for chunk in packed_df.collect()} == {*range(13), 20}


def test_language_filter_keeps_all_texts_with_letters_when_unlabelled(spark):
    docs_df = make_corpus_df(spark, [(1, "word"), (2, "42"), (3, None)], lang=None)
    assert [
        row.doc_id for row in keep_identified_languages(spark, docs_df, "").collect()
    ] == [1]


def test_all_stages_handle_empty_input(spark):
    assert [
        df.count() for df in iter_stage_outputs(spark, make_corpus_df(spark, []))
    ] == [0] * len(STAGES)


def test_pipeline_retains_most_documents_and_tolerates_executor_loss(
    spark, sample_data, monkeypatch
):
    baseline_chunks = sorted(run(spark, sample_data).collect())
    original_write = storage.write
    n_packed = sum(chunk.start == 0 for chunk in baseline_chunks)
    assert n_packed / read_table(
        spark, sample_data, "documents"
    ).count() == pytest.approx(0.9, abs=0.07)

    def write_then_simulate_executor_loss(*args) -> None:
        original_write(*args)
        simulate_executor_loss(spark)

    monkeypatch.setattr(storage, "write", write_then_simulate_executor_loss)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert sorted(run(spark, sample_data).collect()) == baseline_chunks


def test_drop_near_duplicates_does_not_broadcast_probes_or_retained_documents(
    spark, written_plans
):
    deduped_df = drop_near_duplicates(
        spark,
        materialise(
            make_corpus_df(spark, [(n, generate_text(n % 5, 40)) for n in range(10)])
        ),
        "",
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(5))
    probe_plan = next(plan for plan in written_plans if "n_index_pages" in plan)
    assert "Broadcast" not in probe_plan
    assert all(
        "SortMergeJoin" in line
        for line in get_physical_plan(deduped_df).splitlines()
        if "LeftSemi" in line
    )

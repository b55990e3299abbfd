"""Tests for quote-based reply linking. All messages are synthetic."""

import pytest

from roadpulse.llm import quotations
from roadpulse.llm.quotations import build_chat_records, link_replies
from roadpulse.sources.local import create_local_df
from tests.llm.helpers import (
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)

QUESTION = "Which bridge is closed this week?"
ANSWER = "The north bridge is closed until Friday."


def make_messages_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "message_id bigint, topic string, sent int, role string, text string",
    )


def linked_texts(spark, *texts):
    rows = link_replies(
        make_messages_df(
            spark, [(n, "roads", n, "user", text) for n, text in enumerate(texts)]
        )
    ).collect()
    return sorted(rows, key=lambda row: row.message_id)


def test_builds_ordered_conversations_from_nested_rewrapped_and_trimmed_quotes(spark):
    rows = linked_texts(
        spark,
        f"Hello all. {QUESTION}\nI drive there daily",
        f"On Monday, Kim wrote:\r\n> which BRIDGE is\r\n> closed  this week?\r\n\r\n{ANSWER}",
        f"Thanks, 3 > 2.\n\n> > {QUESTION}\n>{ANSWER}",
        "> I drive there daily\nSo do I.\n>> Nobody ever wrote this sentence.\nTruly.",
        f"> The message with this line was lost.\n  >>{ANSWER}\nAgreed.",
    )
    assert [
        (row.conversation_id, row.turn, row.parent_id, row.quote_depth) for row in rows
    ] == [
        (0, 0, None, None),
        (0, 1, 0, 1),
        (0, 2, 1, 1),
        (3, 0, 0, 1),
        (4, 0, 1, 2),
    ]
    assert [row.text for row in rows[1:]] == [
        ANSWER,
        "Thanks, 3 > 2.",
        "So do I.\nTruly.",
        "Agreed.",
    ]


def test_signatures_short_quotes_and_later_messages_do_not_cause_false_links(spark):
    signature = "Sent from my telephone, please excuse all of the typing errors."
    rows = linked_texts(
        spark,
        f"> {ANSWER}\nEarly.",
        f"{QUESTION}\n{signature}",
        f"Yes.\n{signature}",
        f"{ANSWER}\n{signature}",
        f"> {QUESTION}\n> {signature}\nNo idea.",
        "> Yes.\nNo.",
    )
    assert [row.parent_id for row in rows] == [None, None, None, None, 1, None]


@pytest.mark.parametrize("rows_per_period", [3, 10**9])
def test_quote_with_multiple_sources_links_to_latest_preceding_source(
    spark, monkeypatch, rows_per_period
):
    monkeypatch.setattr(quotations, "ROWS_PER_PERIOD", rows_per_period)
    source_ids = {5, 6, 40, 41, 42, 150}
    rows = linked_texts(
        spark,
        *(
            f"> {QUESTION}\n{QUESTION if n in source_ids else 'No idea.'}"
            for n in range(200)
        ),
    )
    expected = [
        max((source_id for source_id in source_ids if source_id < n), default=None)
        for n in range(200)
    ]
    assert [row.parent_id for row in rows] == expected


def test_duplicate_rows_do_not_reduce_vote_weight(spark):
    rows = [*[(1, None, 1, "user", ANSWER)] * 5, (2, None, 2, "user", QUESTION)]
    linked_df = link_replies(
        make_messages_df(
            spark, [*rows, (3, None, 3, "user", f"> {QUESTION}\n\n> {ANSWER}\nThanks.")]
        )
    )
    assert dict(linked_df.select("message_id", "parent_id").collect()) == {
        1: None,
        2: None,
        3: 1,
    }


def test_handles_long_reply_chain_and_frequently_quoted_large_message(spark):
    chain = [
        generate_text(0, 8),
        *(f"> {generate_text(n - 1, 8)}\n{generate_text(n, 8)}" for n in range(1, 21)),
    ]
    long_text = f"{generate_text(99, 12)}\n" * 20_000 + QUESTION
    quoted = "".join(f"> {line}\n" for line in long_text.split("\n"))
    texts = [
        *chain,
        long_text,
        f"{quoted}Too long.",
        *(f"> {QUESTION}\nReply {n}" for n in range(300)),
    ]
    linked_df = link_replies(
        make_messages_df(
            spark, [(n, None, n, "user", text) for n, text in enumerate(texts)]
        ).repartition(4)
    )
    records = {
        (row.conversation_id, row.part): row
        for row in build_chat_records(linked_df, turns_per_record=16).collect()
    }
    assert (
        records[0, 0].message_ids == list(range(16))
        and records[0, 0].replies_to is None
    )
    assert (
        records[0, 1].messages == [("user", generate_text(n, 8)) for n in range(16, 21)]
        and records[0, 1].replies_to == 15
    )
    assert [message.content for message in records[21, 0].messages] == [
        long_text,
        "Too long.",
    ]
    assert [records[n, 0].replies_to for n in range(23, 323)] == [21] * 300
    assert not uses_python_worker(linked_df)


def test_handles_nulls_ties_duplicates_topics_and_conflicting_columns(spark):
    reply = f"> {QUESTION}\n{ANSWER}"
    rows = [
        (1, "roads", 5, None, QUESTION),
        (1, "roads", 5, None, QUESTION),
        (3, "roads", 5, "user", reply),
        (2, "roads", 5, "user", reply),
        (None, "roads", None, "user", f"> {ANSWER}"),
        (4, "rails", 6, "user", reply),
        (5, None, 7, "user", None),
        (5, None, 8, "user", ""),
    ]
    linked_df = link_replies(
        with_conflicting_columns(
            make_messages_df(spark, rows),
            "message",
            "turn",
            "depth",
            "parent",
            "opener",
            "marked",
        )
    )
    result_df = linked_df.orderBy("message_id").select(
        "message_id", "conversation_id", "turn", "parent_id", "text"
    )
    assert result_df.collect() == [
        (None, 3, 1, 3, ""),
        (1, 1, 0, None, QUESTION),
        (2, 1, 1, 1, ANSWER),
        (3, 3, 0, 1, ANSWER),
        (4, 4, 0, None, ANSWER),
        *[(5, 5, 0, None, "")] * 2,
    ]


def test_handles_empty_input(spark):
    assert build_chat_records(link_replies(make_messages_df(spark, []))).count() == 0

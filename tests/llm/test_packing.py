import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpulse.llm.hilbert import hilbert_keys
from roadpulse.llm.packing import pack_documents, build_padded_sequences
from roadpulse.llm.queries import (
    TOKENIZER_FILE,
    packing_layout,
    read_table,
    tokenizer_path,
)
from roadpulse.llm.tokens import TokenEncoder
from tests.llm.helpers import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

ENCODER = TokenEncoder(tokenizer_path(TOKENIZER_FILE))
REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))

FRAGMENTS = st.sampled_from(
    [*"  \n\xa0\u2003\x85.,", "\n\n", "'s", "word", "é", "12", "<|endoftext|>"]
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpack_sequences(chunks, sequence_length):
    """Return (doc_id, token_ids) in sequence order, asserting that chunks are contiguous and documents are complete."""
    documents = []
    for _, sequence in groupby(
        sorted(chunks, key=lambda c: (c.sequence_id, c.offset)), lambda c: c.sequence_id
    ):
        next_offset = 0
        for chunk in sequence:
            if chunk.start == 0:
                documents.append((chunk.doc_id, [], chunk.doc_tokens))
            assert (chunk.doc_id, chunk.start, chunk.offset) == (
                documents[-1][0],
                len(documents[-1][1]),
                next_offset,
            )
            documents[-1][1].extend(np.frombuffer(chunk.ids, "<u4").tolist())
            next_offset += chunk.length
            assert len(chunk.ids) == 4 * chunk.length > 0
        assert next_offset <= sequence_length
    assert all(len(token_ids) == n_tokens for _, token_ids, n_tokens in documents)
    return [(doc_id, tuple(token_ids)) for doc_id, token_ids, _ in documents]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=20).map("".join), max_size=4
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    token_ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    token_ids, offsets = TokenEncoder(path).encode(pa.array(["Two  WORDS", ""]))
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(path).encode("Two  WORDS", add_special_tokens=False).ids
    )
    assert offsets.tolist() == [0, len(token_ids), len(token_ids)]


def test_packs_similar_documents_together_regardless_of_partitioning(spark):
    topic_syllables = ["ka lo", "mi ne", "su ta", "ro vi", "de pu"]
    documents_df = make_documents_df(
        spark, [(n, generate_text(n, 200, topic_syllables[n % 5])) for n in range(300)]
    )
    packed_df = pack_documents(documents_df, ENCODER, 1, 256, range_bytes=80_000)
    chunks = packed_df.collect()
    assert (
        np.mean(
            [a[0] % 5 == b[0] % 5 for a, b in pairwise(unpack_sequences(chunks, 256))]
        )
        > 0.9
    )
    chunks_per_range = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(chunks_per_range) >= 4 and max(chunks_per_range.values()) < 2 * min(
        chunks_per_range.values()
    )
    assert packed_df.groupBy("sequence_id").sum("length").filter(
        "`sum(length)` < 256"
    ).count() <= len(chunks_per_range)
    assert sorted(chunks) == sorted(
        pack_documents(
            documents_df.repartition(7), ENCODER, 1, 256, range_bytes=80_000
        ).collect()
    )
    assert (
        get_physical_plan(
            pack_documents(documents_df, ENCODER, 1, 256, range_bytes=80_000)
        ).count("Exchange")
        == 1
    )


def test_handles_edge_case_rows_many_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "same"),
        (3, "same"),
        (4, generate_text(1, 40_000)),
    ]
    rows += [(n, generate_text(2, 100)) for n in range(10, 400)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "place", "range", "position", "ids"
    )
    chunks = pack_documents(documents_df, ENCODER, 9, 64, range_bytes=50_000).collect()
    assert Counter(unpack_sequences(chunks, 64)) == Counter(
        (doc_id, (*reference_token_ids(text), 9)) for doc_id, text in rows
    )
    assert (
        len({chunk.sequence_id >> 32 for chunk in chunks if (chunk.doc_id or 0) >= 10})
        >= 3
    )
    assert pack_documents(make_documents_df(spark, []), ENCODER, 1).collect() == []


def test_sequences_are_padded(spark):
    packed_df = pack_documents(
        make_documents_df(spark, [(7, "one two three four five")]), ENCODER, 1, 4
    )
    rows = sorted(build_padded_sequences(packed_df, 300, 4).collect())
    padded_ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    assert padded_ids.tolist() == [
        *reference_token_ids("one two three four five"),
        1,
        300,
        300,
    ]
    assert [(row.doc_ids, row.lengths) for row in rows] == [([7], [4]), ([7], [2])]


def test_report_covers_every_token(spark, sample_data):
    token_ids_by_doc = {
        row.doc_id: [*reference_token_ids(row.text), 1]
        for row in read_table(spark, sample_data, "documents").collect()
    }
    chunks = packing_layout(spark, sample_data).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
            )
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 2048 * (len({chunk.sequence_id for chunk in chunks}) - 1)
    )

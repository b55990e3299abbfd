import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from roadpulse.llm.queries import document_shards, read_table
from roadpulse.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.helpers import (
    make_documents_df,
    uses_python_worker,
    with_conflicting_columns,
)

N_KEYS = 40_000


def count_shard_transitions(spark, old_layout, new_layout):
    return Counter(
        map(
            tuple,
            spark.range(N_KEYS)
            .select(shard_for_key("id", old_layout), shard_for_key("id", new_layout))
            .collect(),
        )
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(5, "a", "x", 1),
        Shard(1, "a", "x", 3),
        Shard(9, "a", "y", 2),
        Shard(2, "b", "x", 4),
    ]
    layout.append(Shard(3, "drained", "x", 0))
    key_fractions = {
        shard: n / N_KEYS
        for (shard, _), n in count_shard_transitions(
            spark, layout, layout[::-1]
        ).items()
    }
    assert key_fractions == pytest.approx({5: 0.1, 1: 0.3, 9: 0.2, 2: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = {
        pair: n
        for pair, n in count_shard_transitions(
            spark, build_uniform_layout(16), build_uniform_layout(17)
        ).items()
        if pair[0] != pair[1]
    }
    assert set(moves) == {(shard, 16) for shard in range(16)}
    assert sum(moves.values()) == pytest.approx(N_KEYS / 17, rel=0.1)


def test_increasing_weight_moves_rows_only_to_reweighted_subtrees(spark):
    old_layout = build_uniform_layout(16)
    new_layout = [
        replace(shard, weight=3.0) if shard.number == 5 else shard
        for shard in old_layout
    ]
    moves = [
        (old_layout[old].path, old_layout[new].path)
        for old, new in count_shard_transitions(spark, old_layout, new_layout)
        if old != new
    ]
    assert moves
    for old, new in moves:
        depth = next(depth for depth in (1, 2, 3) if old[:depth] != new[:depth])
        assert new[:depth] == old_layout[5].path[:depth]


def test_assigns_unique_slots_to_null_and_duplicate_keys_and_preserves_other_columns(
    spark,
):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "long " * 100_000),
        *((key, "x") for key in range(3, 200)),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "First_Slot", "count", "shard", "slot"
    )
    sharded_df = assign_shards(
        documents_df, build_uniform_layout(3), tie_break=["text"]
    )
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.block, row.First_Slot, row["count"]) for row in actual} == {
        ("mine",) * 3
    }
    assert len({(row.doc_id, row.shard) for row in actual}) == 200
    assert_contiguous_slots(actual)
    assert Counter(actual) == Counter(
        assign_shards(
            documents_df.repartition(7), build_uniform_layout(3), tie_break=["text"]
        ).collect()
    )
    assert not uses_python_worker(sharded_df)


def test_handles_empty_input_and_rejects_invalid_layouts(spark):
    assert (
        assign_shards(make_documents_df(spark, []), build_uniform_layout(4)).count()
        == 0
    )
    for layout in (
        [],
        [Shard(0, "a", "x", -1)],
        [Shard(0, "a", "x"), Shard(0, "b", "x")],
    ):
        with pytest.raises(ValueError):
            shard_for_key("doc_id", layout)


def test_written_shards_are_in_slot_order(spark, work):
    write_shards(assign_shards(spark.range(300), build_uniform_layout(2), "id"), work)
    rows = (
        spark.read.parquet(f"{work}/shard=1")
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(len(rows))) and len(rows) > 100


def test_slots_for_duplicate_ids_are_independent_of_row_order(spark, work):
    rows = [(key, f"text {n}") for key in (None, 7) for n in range(50)]
    reports = []
    for data_dir, ordered_rows in (
        (f"{work}/forwards", rows),
        (f"{work}/backwards", rows[::-1]),
    ):
        make_documents_df(spark, ordered_rows).coalesce(1).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        reports.append(document_shards(spark, data_dir).collect())
    assert Counter(reports[0]) == Counter(reports[1])
    assert_contiguous_slots(reports[0])


def test_report_covers_every_document(spark, sample_data):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_data, "documents").collect()
    }
    actual = document_shards(spark, sample_data).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(row.grown_shard in (row.shard, 16) for row in actual)
    assert_contiguous_slots(actual)

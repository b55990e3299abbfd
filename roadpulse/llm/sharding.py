"""Shard rows using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored using a hash of the row's key and the child's name. The best score wins, so
each child is selected with probability proportional to its subtree weight (Weil et al., 2006). Scores are
independent of other children. When weights change, a row can therefore only leave a subtree that lost weight or
enter one that gained weight; rows never move between subtrees whose weights are unchanged.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from roadpulse.llm.frames import unique_column_name

# Approximate total number of blocks used to assign slots, with at least one block per shard.
SLOT_BLOCKS = 65_536


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Set its weight to zero to drain it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    If an added shard starts a new region, rows move only to that shard. Otherwise, the rows that move to its
    region and rack are also distributed across the existing shards there.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes grouped by parent. `target` indexes the next level, or is a leaf's shard number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "weights must be finite and not negative, and one at least must be positive"
        )
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        subtree_weights = defaultdict(list)
        for shard in layout:
            if shard.weight:
                subtree_weights[shard.path[:depth]].append(shard.weight)
        targets = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(subtree_weights)
        }
        level = [[] for _ in parents]
        for path, weights in subtree_weights.items():
            child = {
                "name": json.dumps(path),
                "weight": math.fsum(weights),
                "target": targets[path],
            }
            level[parents[path[:-1]]].append(child)
        levels.append(level)
        parents = targets
    return levels


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null is treated as a regular key."""

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2.0**52
        return struct(
            (-ln(uniform) / child["weight"]).alias("wait"),
            child["target"].alias("target"),
        )

    node = lit(0)
    for level in _build_tree_levels(layout):
        children = from_json(
            lit(json.dumps(level)),
            "array<array<struct<name string, weight double, target int>>>",
        )
        node = array_min(transform(children[node], score_child))["target"]
    return node


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `shard`, determined only by the key and layout, and `slot`, a contiguous zero-based index in the shard.

    Slots are ordered by a hash of the key and `tie_break` columns, giving a deterministic shuffle. The hash range
    is split into blocks. Rows are numbered per block, so the per-shard running total only processes block counts.

    No rows are dropped. Rows with the same key, including null, share a shard and get distinct slots, in arbitrary
    order if they also tie on `tie_break`. Other columns pass through unchanged, except that existing `shard` and
    `slot` columns are overwritten. Empty input produces an empty result.
    """
    block = unique_column_name(df, "block")
    first_slot = unique_column_name(df, "first_slot")
    sort_hash = xxhash64(key, *tie_break)
    shard = shard_for_key(key, layout)
    block_bits = max(1, (SLOT_BLOCKS // len(layout)).bit_length() - 1)
    sharded = df.withColumns(
        {"shard": shard, block: shiftright(sort_hash, 64 - block_bits)}
    )

    cumsum = F.sum("count").over(Window.partitionBy("shard").orderBy(block))
    offsets = (
        sharded.groupBy("shard", block)
        .count()
        .select("shard", block, (cumsum - col("count")).alias(first_slot))
    )
    rank = row_number().over(
        Window.partitionBy("shard", block).orderBy(sort_hash, key, *tie_break)
    )
    numbered = sharded.join(broadcast(offsets), ["shard", block]).withColumn(
        "slot", col(first_slot) + rank - 1
    )
    return numbered.drop(block, first_slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)

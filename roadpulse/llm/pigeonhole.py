"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
distance - (m - 1). For any such allocation, two fingerprints within the distance are within the threshold in at
least one partition. Thresholds are allocated per fingerprint, so sparse regions are probed with a large radius and
dense regions with a small one, or not at all. Grouping correlated bits into the same partition amplifies this skew.

Estimates affect only performance; there are no false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, expr

from roadpulse.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from roadpulse.llm.components import local_components
from roadpulse.llm.frames import (
    broadcast_model,
    with_merge_join_hint,
    materialise,
    sum_counts,
    with_group_aggregates,
)

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 16

# A bucket's fingerprints and its probes are each collected into pages of about this size.
PAGE_SIZE = 1024

_ROWS_PER_SLICE = 2**20


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bit positions from each value and pack them into the low bits."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the cheaper of two partitions (fewer candidates) and three (fewer probes).

    At a distance of 4, two partitions are cheaper from about 500 million fingerprints.
    """

    def estimate_uniform_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        n_probes = sum(
            math.comb(width, unit // n_partitions) for unit in range(max_distance + 1)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min((2, 3), key=estimate_uniform_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_values: int, n_partitions: int
) -> list[list[int]]:
    """Greedily group correlated bits into partitions of near-equal size.

    Each partition starts with the most correlated unassigned bit and repeatedly adds the bit most correlated with
    its members. `cooccurrence[i, j]` counts the values in which both bits are set. Constant bits behave alike, so
    they are treated as fully correlated with each other.
    """
    joint_prob = cooccurrence / max(n_values, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(0))
    correlation = np.abs(covariance) / np.outer(stddev, stddev).clip(1e-12) + np.outer(
        stddev == 0, stddev == 0
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for n_remaining in range(n_partitions, 0, -1):
        size = math.ceil(len(unassigned) / n_remaining)
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < size:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def _distance_distribution(counts: np.ndarray, max_distance: int) -> np.ndarray:
    """Given a bit pattern histogram, return the fraction of values at each exact distance from each pattern."""
    patterns = np.arange(len(counts))
    distribution = np.zeros((max_distance + 1, len(counts)))
    distribution[0] = counts / max(counts.sum(), 1)
    for bit in range(len(counts).bit_length() - 1):
        distribution[1:] += distribution[:-1, patterns ^ 1 << bit]
    return distribution


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid allocation, as a threshold per partition and fingerprint.

    `costs[p, u, f]` is the cost of threshold u - 1 in partition p for fingerprint f. An allocation is valid if its
    units u sum to exactly the maximum u. Solved by dynamic programming over the partitions.
    """
    n_partitions, n_choices, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        totals = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_choices)
        ]
        backpointers.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])
    units = np.full((n_partitions, n_fingerprints), n_choices - 1)
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = backpointers[partition - 1][
            units[0], np.arange(n_fingerprints)
        ]
        units[0] -= units[partition]
    return units - 1


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each partition, split into two halves, and the `_distance_distribution` of each half."""

    max_distance: int
    n_fingerprints: int
    halves: list[list[int]]
    shares: list[np.ndarray]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
    ) -> "ProbePlan":
        """Fit a plan in two passes over the fingerprints, each of which collects a fixed-size table of counts."""

        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
            return (bits.T @ bits).astype(np.int64).ravel()

        n_fingerprints = fingerprints.count()
        n_partitions = n_partitions or choose_partition_count(
            n_fingerprints, max_distance
        )
        cooccurrence = sum_counts(
            fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        partitions = group_correlated_bits(cooccurrence, n_fingerprints, n_partitions)
        halves = [
            half
            for bits in partitions
            for half in (bits[: len(bits) // 2], bits[len(bits) // 2 :])
        ]
        offsets = lengths_to_offsets(np.array([2 ** len(half) for half in halves]))

        def count_patterns(batch: pa.RecordBatch) -> np.ndarray:
            values = batch["fingerprint"].to_numpy()
            return np.concatenate(
                [
                    np.bincount(_extract_bits(values, half), minlength=2 ** len(half))
                    for half in halves
                ]
            )

        histograms = np.split(
            sum_counts(fingerprints, count_patterns, offsets[-1]), offsets[1:-1]
        )
        distributions = [
            _distance_distribution(counts, max_distance) for counts in histograms
        ]
        return cls(max_distance, n_fingerprints, halves, distributions)

    @property
    def partitions(self) -> list[list[int]]:
        return [
            low + high
            for low, high in zip(self.halves[::2], self.halves[1::2], strict=True)
        ]

    def buckets(self, values: np.ndarray) -> np.ndarray:
        """Return a bucket key per partition and value: the partition index followed by the value's extracted bits."""
        return np.stack(
            [
                partition << 32 | _extract_bits(values, bits)
                for partition, bits in enumerate(self.partitions)
            ]
        )

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Choose thresholds that minimise probe plus candidate cost, assuming a partition's halves are independent."""
        distributions = [
            table[:, _extract_bits(values, half)]
            for half, table in zip(self.halves, self.shares, strict=True)
        ]
        marginal_costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(values))
        )
        for partition, bits in enumerate(self.partitions):
            low, high = distributions[2 * partition : 2 * partition + 2]
            for distance in range(self.max_distance + 1):
                n_candidates = self.n_fingerprints * (
                    low[: distance + 1] * high[distance::-1]
                ).sum(axis=0)
                marginal_costs[partition, distance + 1] = (
                    PROBE_COST * math.comb(len(bits), distance) + n_candidates
                )
        return allocate_thresholds(marginal_costs.cumsum(axis=1))

    def probes(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probes as parallel arrays of bucket keys and the values that probe them."""
        for bits, buckets, thresholds in zip(
            self.partitions, self.buckets(values), self.thresholds(values), strict=True
        ):
            for distance in range(min(len(bits), thresholds.max(initial=-1)) + 1):
                masks = [
                    sum(1 << bit for bit in flipped)
                    for flipped in combinations(range(len(bits)), distance)
                ]
                probe_rows = np.flatnonzero(thresholds >= distance)
                for chunk in np.array_split(
                    probe_rows, len(probe_rows) * len(masks) // _ROWS_PER_SLICE + 1
                ):
                    yield (buckets[chunk, None] ^ np.array(masks)).ravel(), np.repeat(
                        values[chunk], len(masks)
                    )


def _index_entries(fingerprints: DataFrame, plan_bc: Broadcast) -> DataFrame:
    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in plan_bc.value.buckets(batch["fingerprint"].to_numpy()):
                yield pa.record_batch(
                    {"bucket": buckets, "fingerprint": batch["fingerprint"]}
                )

    return fingerprints.mapInArrow(
        generate_entries, "bucket bigint, fingerprint bigint"
    )


def _probe_entries(fingerprints: DataFrame, plan_bc: Broadcast) -> DataFrame:
    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, values in plan_bc.value.probes(
                batch["fingerprint"].to_numpy()
            ):
                yield pa.record_batch({"bucket": buckets, "fingerprint": values})

    return fingerprints.mapInArrow(
        generate_entries, "bucket bigint, fingerprint bigint"
    )


def _paginate_buckets(
    entries: DataFrame, page_size: int, *passthrough_cols: str
) -> DataFrame:
    """Split each bucket's `fingerprints` into `n_pages` bounded lists. Page 0 always exists and holds the minimum."""
    n_pages = ceil(count("*") / page_size)
    with_stats = with_group_aggregates(
        entries, ["bucket"], "fingerprint", n_pages=n_pages, least=F.min("fingerprint")
    )
    page = expr(
        "if(fingerprint = least, 0, pmod(xxhash64(fingerprint), n_pages)) as page"
    )
    pages = with_stats.groupBy("bucket", page, "n_pages", "least", *passthrough_cols)
    return pages.agg(collect_list("fingerprint").alias("fingerprints"))


def _verify_tiles(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's probes with its members and emit one edge per non-root match, to its component's root."""
    (probes, probe_offsets), (members, member_offsets) = (
        flatten_lists(tiles[name]) for name in ("probes", "members")
    )
    tile_idx = parent_indices(probe_offsets)
    n_members = np.diff(member_offsets)[tile_idx]
    left = np.repeat(probes.to_numpy(), n_members)
    right = members.to_numpy()[concat_ranges(member_offsets[tile_idx], n_members)]
    is_edge = (np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance) & (
        left > right
    )
    nodes, roots = local_components(left[is_edge], right[is_edge])
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None,
    scratch_dir: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return (`node`, `root`) edges that form the same connected components as all pairs within `max_distance`.

    `fingerprints` must be a materialised table with distinct values in its `fingerprint` column. Each pair is found
    by the probes of its larger fingerprint, so a probe is pruned if its bucket contains no smaller value.
    Intermediate tables are written to `scratch_dir`.
    """
    if (
        n_partitions not in (None, *range(2, FINGERPRINT_BITS // 2 + 1))
        or not 0 <= max_distance < FINGERPRINT_BITS
    ):
        raise ValueError(
            f"take 2 to {FINGERPRINT_BITS // 2} partitions and a distance of 0 to {FINGERPRINT_BITS - 1} bits"
        )
    plan_bc = broadcast_model(
        fingerprints.sparkSession,
        ProbePlan.fit(fingerprints, max_distance, n_partitions),
    )
    index = materialise(
        _paginate_buckets(_index_entries(fingerprints, plan_bc), page_size), scratch_dir
    )
    bucket_stats = with_merge_join_hint(
        index.filter("page = 0").selectExpr(
            "bucket", "n_pages as n_index_pages", "least"
        )
    )
    matched_probes = (
        _probe_entries(fingerprints, plan_bc)
        .join(bucket_stats, "bucket")
        .filter("least < fingerprint")
        .drop("least")
    )
    probe_pages = _paginate_buckets(
        materialise(matched_probes, scratch_dir), page_size, "n_index_pages"
    ).selectExpr(
        "bucket",
        "explode(sequence(0, n_index_pages - 1)) as page",
        "fingerprints as probes",
    )
    tiles = probe_pages.join(
        with_merge_join_hint(index), ["bucket", "page"]
    ).selectExpr("probes", "fingerprints as members")

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pairs = (
                batch["probes"].value_lengths().to_numpy()
                * batch["members"].value_lengths().to_numpy()
            )
            yield from (
                _verify_tiles(batch[chunk], max_distance)
                for chunk in iter_slices(n_pairs, _ROWS_PER_SLICE)
            )

    return tiles.mapInArrow(verify_batches, "node bigint, root bigint")

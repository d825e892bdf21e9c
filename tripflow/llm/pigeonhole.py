"""Hamming distance search over 64-bit values using the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum
to distance - m + 1. Any two values within the distance are then within the threshold on at least
one part (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per
value to minimise cost, which avoids probing parts that would produce many candidates.
"""

from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import Columns, changes, expand_ranges, map_chunks, map_groups
from tripflow.llm.documents import index_range
from tripflow.operators.graphs import find_component_roots
from tripflow.scratch import Materializer

Bits = tuple[int, ...]

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 16
_PAIRS_PER_BATCH = 2**20


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _build_mask(bits: Bits) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _project_bits(values: np.ndarray, bits: Bits) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flips) for flips in range(radius + 1))


@cache
def _build_flip_masks(part: Bits, radius: int) -> np.ndarray:
    bit_subsets = (
        bits for count in range(radius + 1) for bits in combinations(part, count)
    )
    return np.fromiter(map(_build_mask, bit_subsets), np.int64)


def _split_part(part: Bits) -> list[Bits]:
    """Split a part into slices narrow enough for a histogram."""
    slices = np.array_split(part, -(-len(part) // _HISTOGRAM_BITS))
    return [tuple(bits.tolist()) for bits in slices]


def part_count(num_values: int, distance: int) -> int:
    """Return the lowest-cost number of parts for `num_values` uniformly distributed values."""

    def estimate_cost(num_parts: int) -> float:
        width = 64 // num_parts
        radii = ((distance + 1 + index) // num_parts - 1 for index in range(num_parts))
        num_probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return num_probes * (_PROBE_COST + num_values / 2**width)

    return min(range(1, max(distance, 1) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_values: int, num_parts: int
) -> list[Bits]:
    """Build equal-width parts by greedily adding the unassigned bit most correlated with the part.

    `cooccurrence[i, j]` counts the values with both bits i and j set. Concentrating skew in a few
    parts keeps the others selective, and those get the high thresholds.
    """
    mean = np.diag(cooccurrence) / num_values
    stddev = np.sqrt(mean * (1 - mean))
    covariance = np.abs(cooccurrence / num_values - np.outer(mean, mean))
    correlation = covariance / np.maximum(np.outer(stddev, stddev), 1e-12)
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(64)), []
    for index in range(num_parts):
        group: list[int] = []
        while len(group) < (64 + index) // num_parts:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per part and value by dynamic programming over the parts.

    `costs[part, threshold + 1, value]` covers thresholds from -1 up to the distance.
    """
    num_parts, num_levels, num_values = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, num_parts):
        total_costs = np.full((num_levels, num_levels, num_values), np.inf)
        for level in range(num_levels):
            total_costs[level, level:] = (
                costs[part, level] + min_costs[: num_levels - level]
            )
        min_costs = total_costs.min(axis=0)
        choices.append(total_costs.argmin(axis=0))
    remaining = np.full(num_values, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_values)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """A bit partitioning and the histograms used to estimate search costs.

    `shares[bits][d, pattern]` is the fraction of values at distance d from `pattern` on that slice.
    """

    distance: int
    values: int
    parts: list[Bits]
    shares: dict[Bits, np.ndarray]

    def costs(self, values: np.ndarray, part: Bits) -> np.ndarray:
        """Estimate candidate count plus probe cost for each threshold (from -1) and value."""
        num_levels = self.distance + 1
        pmf, *other_pmfs = (
            self.shares[bits][:, _project_bits(values, bits)]
            for bits in _split_part(part)
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [
                    (pmf[: total + 1] * other_pmf[total::-1]).sum(axis=0)
                    for total in range(num_levels)
                ]
            )
        probe_counts = np.array(
            [
                float(_hamming_ball_size(len(part), radius))
                for radius in range(num_levels)
            ]
        )
        costs = self.values * pmf.cumsum(axis=0) + _PROBE_COST * probe_counts[:, None]
        return np.vstack([np.zeros(len(values)), costs])

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            np.array([self.costs(values, part) for part in self.parts])
        )

    def entries(self, values: np.ndarray) -> Columns:
        """Return index and probe entries as (bucket, value, is_probe) columns.

        Each value is indexed once per part and probes every bucket within its threshold.
        """
        entries = []
        for part, thresholds in zip(self.parts, self.thresholds(values)):
            other_bits = ~_build_mask(part)
            entries.append((values | other_bits, values, np.zeros(len(values), bool)))
            for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                queries = values[thresholds == radius]
                flip_masks = _build_flip_masks(part, radius)
                buckets = (queries[:, None] ^ flip_masks | other_bits).ravel()
                entries.append(
                    (
                        buckets,
                        queries.repeat(len(flip_masks)),
                        np.ones(len(buckets), bool),
                    )
                )
        return [np.concatenate(column) for column in zip(*entries)]


def plan_search(values: DataFrame, count: int, distance: int) -> SearchPlan:
    """Build a search plan from all `count` rows of `value`. Plan size does not grow with the data."""

    def count_bit_pairs(chunk: pa.RecordBatch) -> Columns:
        bits = to_bits(chunk["value"].to_numpy()).astype(float)
        return [np.arange(64 * 64), (bits.T @ bits).ravel()]

    pair_counts = map_chunks(values, count_bit_pairs, "pair int, n double", chunks=iter)
    cooccurrence = (
        pair_counts.groupBy("pair").sum("n").toArrow().sort_by("pair")[1].to_numpy()
    )
    parts = group_correlated_bits(
        cooccurrence.reshape(64, 64), count, part_count(count, distance)
    )

    slices = [bits for part in parts for bits in _split_part(part)]
    masked = F.array(
        *(F.col("value").bitwiseAND(int(_build_mask(bits))) for bits in slices)
    )
    pattern_counts = (
        values.select(F.posexplode(masked)).groupBy("pos", "col").count().toArrow()
    )
    slice_ids, patterns, frequencies = (
        column.to_numpy() for column in pattern_counts.columns
    )
    histograms = {}
    for slice_id, bits in enumerate(slices):
        histogram = np.zeros((distance + 1, 2 ** len(bits)), np.float32)
        histogram[0, _project_bits(patterns[slice_ids == slice_id], bits)] = (
            frequencies[slice_ids == slice_id] / count
        )
        for position in range(len(bits)):
            histogram[1:] += histogram[
                :-1, np.arange(histogram.shape[1]) ^ 1 << position
            ]
        histograms[bits] = histogram
    return SearchPlan(distance, count, parts, histograms)


def find_hamming_edges(
    values: DataFrame, distance: int, tile_rows: int, store: Materializer
) -> DataFrame:
    """Return edges (`one`, `other`) between the materialized, distinct bigints in `value`.

    The edges form the same connected components as all pairs within Hamming distance `distance`,
    but each task emits only a spanning forest of the pairs it verifies.
    """
    count = values.count()
    if not count:
        return values.select(F.col("value").alias("one"), F.col("value").alias("other"))
    broadcast_plan = values.sparkSession.sparkContext.broadcast(
        plan_search(values, count, distance)
    )
    entries = map_chunks(
        values,
        lambda chunk: broadcast_plan.value.entries(chunk["value"].to_numpy()),
        "bucket long, value long, is_probe boolean",
        chunks=iter,
    )
    tiles = _assign_tiles(entries, tile_rows, store)
    return map_groups(
        tiles,
        "tile",
        partial(_verify_candidates, distance),
        "one long, other long",
        2**13,
    )


def _assign_tiles(entries: DataFrame, tile_rows: int, store: Materializer) -> DataFrame:
    """Split skewed buckets into blocks. Each `tile` pairs one probe block with one index block."""
    is_probe = F.col("is_probe")
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).cast("int").alias("probing"),
        F.ceil(F.count_if(~is_probe) / tile_rows).cast("int").alias("filed"),
    )
    skewed_buckets = store(block_counts.filter(F.greatest("probing", "filed") > 1))
    num_probe_blocks, num_index_blocks = (
        F.coalesce(side, F.lit(1)) for side in ("probing", "filed")
    )
    blocks = entries.join(skewed_buckets, "bucket", "left").select(
        *entries.columns,
        F.pmod(
            F.hash("value"),
            F.when(is_probe, num_probe_blocks).otherwise(num_index_blocks),
        ).alias("own"),
        F.explode(
            index_range(F.when(is_probe, num_index_blocks).otherwise(num_probe_blocks))
        ).alias("facing"),
    )
    tile = F.when(is_probe, F.xxhash64("bucket", "own", "facing")).otherwise(
        F.xxhash64("bucket", "facing", "own")
    )
    return blocks.select(tile.alias("tile"), "value", "is_probe")


def _verify_candidates(distance: int, chunk: pa.RecordBatch) -> Columns:
    """Compare probes with the indexed values in their tile and link matches to their component root."""
    tiles = chunk["tile"].to_numpy()
    is_probe = chunk["is_probe"].to_numpy(zero_copy_only=False)
    values, nodes = np.unique(chunk["value"].to_numpy(), return_inverse=True)
    probe_nodes = nodes[is_probe]
    indexed_nodes = nodes[~is_probe]
    starts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "left")
    counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts

    roots = np.arange(len(values))
    batch_starts = np.flatnonzero(changes(np.cumsum(counts) // _PAIRS_PER_BATCH))
    for batch in (
        slice(*bounds) for bounds in pairwise([*batch_starts, len(probe_nodes)])
    ):
        src = probe_nodes[batch].repeat(counts[batch])
        dst = indexed_nodes[expand_ranges(starts[batch], counts[batch])]
        is_match = (
            np.bitwise_count((values[src] ^ values[dst]).view(np.uint64)) <= distance
        )
        roots = find_component_roots(
            roots[src[is_match]], roots[dst[is_match]], len(values)
        )[roots]
    is_non_root = values != values[roots]
    return [values[is_non_root], values[roots[is_non_root]]]

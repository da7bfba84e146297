"""Links between 64-bit fingerprints that differ in few bits, by the general pigeonhole principle.

Cut the bits into ``m`` partitions and give them thresholds, each -1 or more, that add up to
``d - m + 1``. Two fingerprints within ``d`` bits are then within the threshold in some partition
(Qin et al., 2018). Each fingerprint picks the thresholds that promise it the least work, probes all
values within them, and verifies what it finds. Estimates steer only the cost: no link is lost.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelwright.distribution.partitioning import lookup_join
from reelwright.llm.arrays import iter_bounded_slices, sizes_to_offsets, concat_ranges
from reelwright.llm.components import union_components
from reelwright.sources.folders import materialize

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_HISTOGRAM_BITS = 12
_CANDIDATES_PER_BATCH = 1 << 20
_PROBES_PER_BATCH = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    partitions: int | None = None,
    tile_rows: int = 8192,
) -> DataFrame:
    """Links (``node``, ``root``) that connect exactly what pairs within ``max_distance`` connect.

    ``fingerprints`` has distinct values in ``fingerprint`` and is read several times. The number of
    ``partitions`` is by default the cheapest for their count. Buckets are cut into tiles of about
    ``tile_rows`` entries and as many probes at most, and a tile reports a spanning forest of its
    verified pairs, so a dense group of near copies yields neither a large task nor all its pairs.
    """
    plan = fit_probe_plan(fingerprints, max_distance, partitions)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.entries_and_probes(batch["fingerprint"].to_numpy())

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, max_distance)

    cells = 1 + 2 * plan.expected_rows // tile_rows
    rows = fingerprints.select("fingerprint").mapInArrow(
        keys, "key bigint, fingerprint bigint, is_probe boolean"
    )
    tiles = _assign_tiles(
        rows.withColumn("cell", pmod(xxhash64("key"), lit(cells))), tile_rows
    )
    grouped = tiles.groupBy("cell", "entry_band", "probe_band")
    return grouped.applyInArrow(verify, "node bigint, root bigint")


@dataclass(frozen=True)
class BitPartition:
    """Some bit positions, and how the fingerprints are spread over them.

    The positions are cut into ``pieces``. ``shares[p][d, v]`` is the share of all fingerprints
    that differ from the value ``v`` in exactly ``d`` bits of piece ``p``.
    """

    pieces: Sequence[np.ndarray]
    shares: Sequence[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        """The value of each of the partition's bits."""
        return np.int64(1) << np.concatenate(self.pieces)

    def flips(self, threshold: int) -> np.ndarray:
        """Every set of at most ``threshold`` of the bits, as a mask."""
        bits = self.bits.tolist()
        masks = [
            sum(some)
            for size in range(threshold + 1)
            for some in combinations(bits, size)
        ]
        return np.array(masks, np.int64)

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """The share of candidates by threshold and fingerprint, taking pieces as independent."""
        exact = np.zeros((len(self.shares[0]), len(fingerprints)))
        exact[0] = 1
        for piece, shares in zip(self.pieces, self.shares, strict=True):
            own = shares[:, _extract_bits(fingerprints, piece)]
            exact = np.stack(
                [(exact[: d + 1] * own[d::-1]).sum(0) for d in range(len(exact))]
            )
        return exact.cumsum(0)


@dataclass(frozen=True)
class ProbePlan:
    """What a task needs to index and probe fingerprints. Its size does not depend on ``count``."""

    partitions: Sequence[BitPartition]
    max_distance: int
    count: int

    @property
    def expected_rows(self) -> int:
        """How many entries and probes all fingerprints give if thresholds are about even."""
        parts = len(self.partitions)
        return self.count * (parts + _count_uniform_probes(parts, self.max_distance))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """The cheapest valid thresholds, by partition and fingerprint."""
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for cost, partition in zip(costs, self.partitions, strict=True):
            probes = [
                [_hamming_ball_size(len(partition.bits), d)]
                for d in range(self.max_distance + 1)
            ]
            candidates = self.count * partition.share_within(fingerprints)
            cost[1:] = candidates + _PROBE_COST * np.array(probes, float)
        return find_min_cost_allocation(costs) - 1

    def entries_and_probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Each fingerprint under its own key in every partition, and under the keys it probes."""
        for partition, thresholds in zip(
            self.partitions, self.thresholds(fingerprints)
        ):
            keys = fingerprints | ~np.bitwise_or.reduce(partition.bits)
            yield _build_key_batch(keys, fingerprints, False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flips = partition.flips(threshold)
                chosen = np.flatnonzero(thresholds == threshold)
                for some in np.array_split(
                    chosen, 1 + chosen.size * flips.size // _PROBES_PER_BATCH
                ):
                    probed = (keys[some, None] ^ flips).ravel()
                    yield _build_key_batch(
                        probed, np.repeat(fingerprints[some], len(flips)), True
                    )


def fit_probe_plan(
    fingerprints: DataFrame, max_distance: int, partitions: int | None
) -> ProbePlan:
    """Group the bits and build the estimator's tables, in a pass over all fingerprints each."""
    count = fingerprints.count()
    together = _aggregate_counts(fingerprints, _count_bit_cooccurrences).reshape(
        FINGERPRINT_BITS, FINGERPRINT_BITS
    ) / max(count, 1)
    groups = group_correlated_bits(
        together, partitions or _choose_partition_count(count, max_distance)
    )
    cut = [
        np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        for group in groups
    ]
    pieces = [piece for group in cut for piece in group]

    def histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, piece), minlength=1 << len(piece))
                for piece in pieces
            ]
        )

    ends = sizes_to_offsets([1 << len(piece) for piece in pieces])[1:]
    spreads = iter(
        np.split(_aggregate_counts(fingerprints, histograms) / max(count, 1), ends)
    )
    fitted = [
        BitPartition(
            group, [_sum_by_distance(next(spreads), max_distance) for _ in group]
        )
        for group in cut
    ]
    return ProbePlan(fitted, max_distance, count)


def group_correlated_bits(together: np.ndarray, partitions: int) -> list[np.ndarray]:
    """Partitions of near equal width, each grown by the bits most correlated with its own.

    ``together[i, j]`` is the share of fingerprints in which bits ``i`` and ``j`` are both set.
    """
    mean = np.diag(together)
    deviation = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    likeness = np.abs(together - np.outer(mean, mean)) / np.outer(deviation, deviation)
    free, groups = list(range(FINGERPRINT_BITS)), []
    for part in range(partitions):
        group = []
        for _ in range((FINGERPRINT_BITS + part) // partitions):
            pull = likeness[np.ix_(free, group or free)].sum(1)
            group.append(free.pop(pull.argmax()))
        groups.append(np.array(group))
    return groups


def find_min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """Share out all units among the parts at the least total cost, by dynamic programming.

    ``costs[p, u, i]`` is what it costs item ``i`` to give part ``p`` exactly ``u`` units, and the
    highest ``u`` is the number of units. The result holds the units by part and item.
    """
    parts, choices, items = costs.shape
    best, picks = costs[0], []
    for cost in costs[1:]:
        options = [cost[: total + 1] + best[total::-1] for total in range(choices)]
        picks.append(np.stack([option.argmin(0) for option in options]))
        best = np.stack([option.min(0) for option in options])
    units = np.full((parts, items), choices - 1)
    for part in range(parts - 1, 0, -1):
        units[part] = picks[part - 1][units[0], np.arange(items)]
        units[0] -= units[part]
    return units


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Wider partitions need more probes, but each probe meets fewer unrelated fingerprints."""

    def cost(parts: int) -> float:
        return _count_uniform_probes(parts, max_distance) * (
            _PROBE_COST + count / 2 ** (FINGERPRINT_BITS / parts)
        )

    return min(range(2, max(2, max_distance) + 1), key=cost)


def _count_uniform_probes(parts: int, max_distance: int) -> int:
    thresholds = [(max_distance + 1 + part) // parts - 1 for part in range(parts)]
    return sum(
        _hamming_ball_size(FINGERPRINT_BITS // parts, threshold)
        for threshold in thresholds
    )


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))


def _extract_bits(fingerprints: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> positions) & 1) @ (1 << np.arange(len(positions)))


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = ((fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _sum_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distance and value, the histogram's total over the values that far from it."""
    totals = np.zeros((max_distance + 1, len(histogram)))
    totals[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        totals[1:] += totals[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return totals


def _aggregate_counts(
    fingerprints: DataFrame, tally: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Add up a tally of fixed length over all fingerprints."""
    nothing = np.zeros(0, np.int64)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (tally(batch["fingerprint"].to_numpy()) for batch in batches),
            tally(nothing),
        )
        places = np.flatnonzero(counts)
        yield pa.record_batch({"place": places, "count": counts[places]})

    tallies = fingerprints.select("fingerprint").mapInArrow(
        of_partition, "place long, count long"
    )
    found = tallies.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    total = tally(nothing)
    total[found["place"].to_numpy()] = found["count"].to_numpy()
    return total


def _build_key_batch(
    keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": keys,
            "fingerprint": fingerprints,
            "is_probe": np.full(len(keys), is_probe),
        }
    )


def _assign_tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Cut a crowded cell's entries and probes into bands, so that every two bands meet once."""
    is_probe = col("is_probe")
    bands = rows.groupBy("cell").agg(
        ceil(count_if(~is_probe) / tile_rows).alias("entry_bands"),
        ceil(count_if(is_probe) / tile_rows).alias("probe_bands"),
    )
    crowded = materialize(bands.filter(greatest("entry_bands", "probe_bands") > 1))

    def band(total: str, is_own_side: Column) -> Column:
        many = greatest(total, lit(1))
        own = array(pmod(xxhash64("fingerprint", "key"), many))
        return explode(when(is_own_side, own).otherwise(sequence(lit(0), many - 1)))

    return (
        lookup_join(rows, crowded, "cell", "left")
        .withColumn("entry_band", band("entry_bands", ~is_probe))
        .withColumn("probe_band", band("probe_bands", is_probe))
        .drop("entry_bands", "probe_bands")
    )


def _verify_candidates(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the entries under its key, and link what is near to its root."""
    keys = tile["key"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    values, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    by_key = np.argsort(keys[~is_probe])
    entry_keys = keys[~is_probe][by_key]
    entries = nodes[~is_probe][by_key]
    probes = nodes[is_probe]
    first = np.searchsorted(entry_keys, keys[is_probe])
    found = np.searchsorted(entry_keys, keys[is_probe], side="right") - first
    roots = np.arange(len(values))
    for some in iter_bounded_slices(found, _CANDIDATES_PER_BATCH):
        left = np.repeat(probes[some], found[some])
        right = entries[concat_ranges(first[some], found[some])]
        near = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_components(roots, left[near], right[near])
    linked = values[roots] != values
    return pa.table({"node": values[linked], "root": values[roots[linked]]})

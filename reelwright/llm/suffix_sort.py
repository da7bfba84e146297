"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over groups of suffixes.

Multikey quicksort orders suffixes by their first few bytes. Suffixes that are still tied usually
share a much longer prefix, so they are sorted with blind tries, which skip that prefix in one step.
"""

import numpy as np

from reelwright.llm.arrays import find_equal_runs, sizes_to_offsets, concat_ranges

WORD_BYTES = 8
SHALLOW_BYTES = 16


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, preserving sort order."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def word_offsets(start: int, end: int) -> list[int]:
    """Return the offsets of words covering bytes ``[start, end)`` without reading past ``end``."""
    return [min(offset, end - WORD_BYTES) for offset in range(start, end, WORD_BYTES)]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, group_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive groups of the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes, and ``depth`` must be at least
    :data:`SHALLOW_BYTES`. Returns the suffix array and a mask of the entries whose first ``depth``
    bytes match the previous entry in their group.
    """
    words = to_uint64_words(data)
    suffixes = starts.copy()
    matches_prev = np.zeros(len(starts), bool)
    tied_starts, tied_sizes = _multikey_quicksort(words, suffixes, group_sizes)
    tied_starts, tied_sizes = _blind_trie_sort(
        data, words, suffixes, tied_starts, tied_sizes, depth
    )
    matches_prev[concat_ranges(tied_starts + 1, tied_sizes - 1)] = True
    return suffixes, matches_prev


def _multikey_quicksort(
    words: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort in place to the shallow depth and return the start and size of each tied group.

    Each iteration partitions every active group three ways around a random pivot word. Only the
    partition equal to the pivot advances to the next word.
    """
    rng = np.random.default_rng(0)
    members, starts, depths = (
        suffixes.copy(),
        sizes_to_offsets(sizes)[:-1],
        np.zeros_like(sizes),
    )
    tied_starts, tied_sizes = [], []
    while True:
        is_active = (sizes > 1) & (depths < SHALLOW_BYTES)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        is_tied = ~is_active & (sizes > 1)
        in_active_group = np.repeat(is_active, sizes)
        suffixes[concat_ranges(starts[finished], sizes[finished])] = members.compress(
            ~in_active_group
        )
        tied_starts.append(starts.compress(is_tied))
        tied_sizes.append(sizes.compress(is_tied))
        members = members.compress(in_active_group)
        starts, sizes, depths = (
            values.compress(is_active) for values in (starts, sizes, depths)
        )
        if not len(members):
            return np.concatenate(tied_starts), np.concatenate(tied_sizes)

        keys = words[members + np.repeat(depths, sizes)]
        offsets = sizes_to_offsets(sizes)[:-1]
        pivot_indices = (rng.random(len(sizes)) * sizes).astype(np.int64)
        pivots = np.repeat(keys[offsets + pivot_indices], sizes)
        partition_masks = keys < pivots, keys == pivots, keys > pivots
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in partition_masks[:2]
        )
        members = np.concatenate([members.compress(mask) for mask in partition_masks])
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        depths = np.concatenate([depths, depths + WORD_BYTES, depths])
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])


def _blind_trie_sort(
    data: np.ndarray,
    words: np.ndarray,
    suffixes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the tied groups in place to the full depth and return the groups that remain equal.

    Each group is the root of a blind trie, and all tries are expanded one level per iteration. A
    node is a range of the suffix array and stores only its skip value: the offset at which its
    suffixes first differ. Children are ordered by the byte at that offset, which sorts the leaves.
    """
    equal_starts = [starts[:0]]
    equal_sizes = [sizes[:0]]
    while len(starts):
        prefix_lengths = _common_prefix_lengths(
            words, suffixes[concat_ranges(starts, sizes)], sizes, depth
        )
        is_branch = prefix_lengths < depth
        equal_starts.append(starts[~is_branch])
        equal_sizes.append(sizes[~is_branch])
        starts = starts[is_branch]
        sizes = sizes[is_branch]
        prefix_lengths = prefix_lengths[is_branch]

        positions = concat_ranges(starts, sizes)
        members = suffixes[positions]
        node_ids = np.repeat(np.arange(len(sizes)), sizes)
        child_keys = node_ids << 8 | data[members + prefix_lengths[node_ids]]
        order = np.argsort(child_keys)
        suffixes[positions] = members[order]
        run_starts, sizes = find_equal_runs(child_keys[order])
        starts = positions[run_starts[sizes > 1]]
        sizes = sizes[sizes > 1]
    return np.concatenate(equal_starts), np.concatenate(equal_sizes)


def _common_prefix_lengths(
    words: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each tied group's longest common prefix length in bytes, capped at ``depth``."""
    offsets = sizes_to_offsets(sizes)[:-1]
    prefix_lengths = np.full(len(sizes), depth)
    for offset in reversed(word_offsets(SHALLOW_BYTES, depth)):
        current_words = words[offset:][suffixes]
        diff_bits = current_words ^ np.roll(current_words, 1)
        diff_bits[offsets] = 0
        group_diff_bits = np.bitwise_or.reduceat(diff_bits, offsets)
        mismatched_groups = np.flatnonzero(group_diff_bits != 0)
        diff_bytes = (
            group_diff_bits[mismatched_groups]
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, WORD_BYTES)
        )
        prefix_lengths[mismatched_groups] = offset + (diff_bytes != 0).argmax(1)
    return prefix_lengths

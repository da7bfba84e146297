"""Split a block of texts into excerpts that can be searched independently for duplicate substrings.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum
hash of its half-length substrings, so equal windows have equal anchors regardless of position. An
*excerpt* is a run of consecutive windows that share an anchor, together with the bytes they cover.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.arrays import (
    build_binary_array,
    find_equal_runs,
    flatten_text_bytes,
    sizes_to_offsets,
    concat_ranges,
    replace_columns,
    splitmix64,
)
from reelwright.llm.suffix_sort import WORD_BYTES, word_offsets, to_uint64_words

# Sentinel for ``twin``: the excerpt does not reuse the result of another excerpt in its block.
NO_DUPLICATE = -1

_MAX_WINDOWS_PER_RUN = 64
_WINDOWS_PER_BATCH = 1 << 15


class WindowRuns(NamedTuple):
    """Start offset within the block, window count and anchor for each run of windows."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bits: int
) -> WindowRuns:
    """Group the ``window_size``-byte windows of the texts delimited by ``offsets`` into runs."""
    is_run_start = np.zeros(len(data) + 1, bool)
    run_hashes = [np.zeros(0, np.uint64)]
    limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_run_start[offsets] = is_run_start[limits] = True
    for start in range(0, len(data), _WINDOWS_PER_BATCH):
        min_hashes = _window_min_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size], window_size
        )
        batch_mask = is_run_start[start : start + len(min_hashes)]
        batch_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
        run_hashes.append(min_hashes[:-1].compress(batch_mask[:-1]))
    bounds = np.flatnonzero(is_run_start)
    first = bounds.searchsorted(offsets[:-1])
    end = bounds.searchsorted(limits)
    valid_runs = concat_ranges(first, end - first)
    starts = bounds[valid_runs]
    window_counts = np.diff(bounds)[valid_runs]
    anchors = (
        splitmix64(np.concatenate(run_hashes)[valid_runs]) >> (64 - anchor_bits)
    ).view(np.int64)

    # Split long runs, since periodic text can keep the same anchor indefinitely.
    chunk_counts = -(-window_counts // _MAX_WINDOWS_PER_RUN)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_WINDOWS_PER_RUN
    )
    window_counts = np.minimum(
        np.repeat(window_counts, chunk_counts) - chunk_offsets, _MAX_WINDOWS_PER_RUN
    )
    return WindowRuns(
        np.repeat(starts, chunk_counts) + chunk_offsets,
        window_counts,
        np.repeat(anchors, chunk_counts),
    )


def extract_excerpts(
    block_id: int,
    data: np.ndarray,
    runs: WindowRuns,
    doc_ids: np.ndarray,
    window_size: int,
) -> pa.Table:
    """Build one excerpt per run, keyed by anchor. ``doc_ids`` holds each run's document id."""
    return pa.table(
        {
            "key": runs.anchors,
            "doc_id": doc_ids,
            "block": np.full(len(doc_ids), block_id),
            "start": runs.starts.astype(np.int32),
            "windows": runs.windows.astype(np.int8),
            "settled": np.zeros(len(doc_ids), bool),
            "twin": np.full(len(doc_ids), NO_DUPLICATE, np.int32),
            "text": _extract_substrings(
                data, runs.starts, runs.windows + window_size - 1
            ),
        }
    )


def explode_windows(excerpts: pa.Table, window_size: int) -> pa.Table:
    """Explode excerpts into one excerpt per window, keyed by a hash of the whole window."""
    data, offsets = flatten_text_bytes(excerpts["text"].combine_chunks())
    window_counts = excerpts["windows"].to_numpy()
    positions = concat_ranges(offsets[:-1], window_counts)
    words = to_uint64_words(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in word_offsets(0, window_size):
        hashes = splitmix64(hashes + words[positions + offset])
    return replace_columns(
        excerpts.drop_columns("text").take(
            np.repeat(np.arange(len(window_counts)), window_counts)
        ),
        key=(hashes >> 1).view(np.int64),
        start=concat_ranges(excerpts["start"].to_numpy(), window_counts).astype(
            np.int32
        ),
        windows=np.ones(len(positions), np.int8),
        text=_extract_substrings(data, positions, np.full(len(positions), window_size)),
    )


def settle_equal_excerpts(excerpts: pa.Table) -> pa.Table:
    """Mark exact duplicates of an earlier excerpt as ``settled`` and clear their unneeded text.

    A copy in a later document is a confirmed duplicate. A copy in the same document and block
    stores the first occurrence's start offset in ``twin`` and reuses its result.
    """
    codes = excerpts["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_resolved = excerpts["settled"].to_numpy().copy()
    duplicate_of = excerpts["twin"].to_numpy().copy()
    doc_ids, block_ids, starts = (
        excerpts[name].to_numpy() for name in ("doc_id", "block", "start")
    )
    rows = np.flatnonzero((np.bincount(codes)[codes] > 1) & ~is_resolved)
    rows = rows[np.lexsort((starts[rows], block_ids[rows], doc_ids[rows], codes[rows]))]
    group_starts, group_sizes = find_equal_runs(codes[rows])
    first_rows = np.repeat(rows[group_starts], group_sizes)
    in_later_doc = doc_ids[rows] > doc_ids[first_rows]
    is_local_duplicate = (
        ~in_later_doc
        & (block_ids[rows] == block_ids[first_rows])
        & (rows != first_rows)
    )
    is_resolved[rows[in_later_doc | is_local_duplicate]] = True
    duplicate_of[rows[is_local_duplicate]] = starts[first_rows[is_local_duplicate]]
    texts = pc.if_else(is_resolved, pa.scalar(b""), excerpts["text"])
    return replace_columns(excerpts, settled=is_resolved, twin=duplicate_of, text=texts)


def _window_min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash per window for the first batch of ``data``, plus one lookahead window."""
    num_windows = min(len(data), _WINDOWS_PER_BATCH) + 1
    word_hashes = splitmix64(
        to_uint64_words(np.pad(data, (0, num_windows + window_size - len(data))))
    )
    anchor_bytes = window_size // (2 * WORD_BYTES) * WORD_BYTES
    num_candidates = window_size - anchor_bytes + 1
    min_hashes = np.zeros(num_windows + num_candidates - 1, np.uint64)
    for offset in word_offsets(0, anchor_bytes):
        min_hashes += word_hashes[offset : offset + len(min_hashes)]
        min_hashes *= 0x9E3779B97F4A7C15
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    max_size = int(sizes.max(initial=1))
    rows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_size)), max_size
    )[starts]
    return build_binary_array(
        sizes_to_offsets(sizes), rows[np.arange(max_size) < sizes[:, None]]
    )

"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# What a row costs beyond its text, so that a block of empty texts is bounded too.
ROW_BYTES = 64


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each run of equal neighbours."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each run of set flags."""
    starts, sizes = find_equal_runs(flags)
    return starts[flags[starts]], sizes[flags[starts]]


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of the items, each of a total size below ``limit`` plus its last item."""
    starts, _ = find_equal_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes in which every bit depends on every bit of the value (SplitMix64)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and their offsets. Null counts as empty."""
    values = texts.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Lists that are cut from ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Byte strings that are cut from ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def replace_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """``table`` with the given columns, in place of any of the same names."""
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[list[str]]:
    """Regroup batches of UTF-8 bytes into blocks of whole texts of about ``block_bytes``.

    Null counts as empty. Invalid bytes become surrogates, from which they can be restored.
    """
    block, size = [], 0
    for batch in batches:
        for value in batch:
            text = value.as_py() or b""
            block.append(text.decode(errors="surrogateescape"))
            size += len(text) + ROW_BYTES
            if size >= block_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


class Words(NamedTuple):
    """Texts as numbers of words. Text ``i`` is ``numbers[offsets[i]:offsets[i + 1]]``."""

    distinct: list[str]
    numbers: np.ndarray
    offsets: np.ndarray


def factorize_words(texts: Sequence[str], split: Callable[[str], list[str]]) -> Words:
    """Split a block of texts, so that a word is worked on once however often it occurs."""
    known = defaultdict(count().__next__)
    numbers = [
        np.fromiter(map(known.__getitem__, split(text)), np.int32) for text in texts
    ]
    return Words(
        list(known),
        np.concatenate(numbers),
        sizes_to_offsets([len(text) for text in numbers]),
    )

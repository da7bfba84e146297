"""Vectorized byte-level BPE encoding and decoding.

Each task processes the corpus in blocks and stores a block's distinct words as one linked list of
symbols. An inverted index maps each mergeable token pair to the positions where it occurs. Merges
are applied in rank order, each to all its positions at once, and only the pairs adjacent to a merge
are looked up again. No shuffle is required.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelwright.llm.arrays import (
    iter_bounded_slices,
    find_equal_runs,
    build_list_array,
    factorize_words,
    sizes_to_offsets,
    iter_text_blocks,
)
from reelwright.llm.batches import limit_arrow_batch_size
from reelwright.llm.columns import text_bytes
from reelwright.llm.word_splits import make_word_splitter

# Pre-tokenization regex that byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 << 20

# Sentinel that is not a valid token id and sorts after every rank.
_NO_RANK = np.iinfo(np.int32).max
_TOKENS_PER_BATCH = 1 << 18


def encode_documents(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``token_ids`` column. Null and empty texts produce an empty array.

    ``ranks`` maps each token to its id, which is also its merge rank. There are no special tokens.
    Tokens depend only on the text, so null ``doc_id`` values and duplicate rows are allowed.
    """
    return limit_arrow_batch_size(documents).withColumn(
        "token_ids", encode(text_bytes(), ranks)
    )


def encode(
    text: Column,
    ranks: Mapping[bytes, int],
    split_pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Encode UTF-8 bytes as token ids. ``block_bytes`` trades task memory for speed."""
    merges = MergeTable(ranks)
    split = make_word_splitter(split_pattern)

    def encode_block(texts: list[str]) -> Iterator[pa.Array]:
        distinct_words, word_ids, offsets = factorize_words(texts, split)
        distinct_words = [
            word.encode(errors="surrogateescape") for word in distinct_words
        ]
        tokens_by_word = BatchMerger(merges, distinct_words).run()
        for chunk in iter_bounded_slices(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            tokens = tokens_by_word.take(word_ids[bounds[0] : bounds[-1]])
            yield build_list_array(
                tokens.offsets.to_numpy()[bounds - bounds[0]], tokens.values
            )

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, block_bytes):
            yield from encode_block(texts)

    return token_ids(text)


def decode(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes; return null if the array is null or has a null or unknown id."""
    decoder = Decoder(ranks)

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in iter_bounded_slices(
                _list_lengths(id_lists), _TOKENS_PER_BATCH
            ):
                yield decoder.spell(id_lists[chunk])

    return decoded(token_ids)


class Decoder:
    """Lookup table from token id to token bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, with the null handling described in :func:`decode`."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        decoded_bytes = pc.binary_join(
            build_list_array(sizes_to_offsets(_list_lengths(id_lists)), tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded_bytes, None)


class MergeTable:
    """Lookup table from each mergeable token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        rows = sorted(
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        left, right, self._merged = np.array(
            [*rows, (_NO_RANK, _NO_RANK, _NO_RANK)], np.int32
        ).T
        self._pairs = _pair_key(left, right)
        # Rank inversions: tokens that can merge into a token with a lower rank than their own.
        self.inverted = {
            *left[left > self._merged].tolist(),
            *right[right > self._merged].tolist(),
        }

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` if it is not mergeable."""
        keys = _pair_key(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], _NO_RANK)


class BatchMerger:
    """Applies BPE merges to a batch of words stored as one separator-delimited list of symbols.

    The result is equivalent to merging each word independently, lowest rank first with ties broken
    left to right. A word that is already in the vocabulary is emitted as a single token.
    """

    def __init__(self, merges: MergeTable, words: Sequence[bytes]):
        word_ranks = np.array(
            [merges.ranks.get(word, _NO_RANK) for word in words], np.int32
        )
        initial_bytes = [word[:1] if word in merges.ranks else word for word in words]
        self.merges = merges
        self.separators = sizes_to_offsets([len(word) + 1 for word in initial_bytes])
        self.symbols = merges.byte_ids[
            np.frombuffer(b" ".join([b"", *initial_bytes, b""]), np.uint8)
        ]
        self.symbols[self.separators] = _NO_RANK
        self.symbols[self.separators[:-1][word_ranks != _NO_RANK] + 1] = word_ranks[
            word_ranks != _NO_RANK
        ]
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Current rank of the pair starting at each position, used to detect stale index entries.
        self.due = np.full(len(positions), _NO_RANK, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.waiting_ranks: list[int] = []
        for chunk in np.array_split(
            positions[:-1], 1 + len(positions) // _TOKENS_PER_BATCH
        ):
            self._enter(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.waiting_ranks:
            rank = heapq.heappop(self.waiting_ranks)
            candidates = np.concatenate(self.index.pop(rank))
            positions = self._without_overlaps(
                np.sort(candidates[self.due[candidates] == rank])
            )
            if len(positions) > 1 and rank in self.merges.inverted:
                positions = self._until_overtaken(positions, rank, candidates)
            if len(positions):
                self._merge(positions, rank)
        is_token = self.symbols != _NO_RANK
        offsets = np.cumsum(is_token, dtype=np.int32)[self.separators]
        return build_list_array(offsets, self.symbols[is_token])

    def _enter(self, positions: np.ndarray) -> None:
        """Look up the pairs that start at ``positions`` and index the mergeable ones."""
        ranks = self.merges.rank(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.due[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
        ranks, positions = ranks[order], positions[order]
        starts, sizes = find_equal_runs(ranks)
        for rank, start, size in zip(
            ranks[starts].tolist(), starts.tolist(), sizes.tolist()
        ):
            self._list(rank, positions[start : start + size])

    def _list(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            self.index[rank] = []
            heapq.heappush(self.waiting_ranks, rank)
        self.index[rank].append(positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each run of overlapping pairs such as "aaaa"."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _until_overtaken(
        self, positions: np.ndarray, rank: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Defer a word's remaining merges once one of its merges creates a pair of lower rank."""
        token = np.full(len(positions), rank)
        next_positions = self.after[self.after[positions]]
        follows_merge = np.append(False, next_positions[:-1] == positions[1:])
        left = np.where(follows_merge, token, self.symbols[self.before[positions]])
        right = self.symbols[next_positions]
        new_ranks = np.minimum(
            self.merges.rank(left, token), self.merges.rank(token, right)
        )
        if new_ranks.min() > rank:
            return positions
        word_ids = self.separators.searchsorted(positions)
        last_preempted_word = np.maximum.accumulate(
            np.where(new_ranks < rank, word_ids, -1)
        )
        self._list(rank, candidates)
        return positions[np.append(True, last_preempted_word[:-1] != word_ids[1:])]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions] = rank
        self.symbols[right_positions] = self.due[right_positions] = _NO_RANK
        self.after[positions], self.before[next_positions] = next_positions, positions
        prev_positions = self.before[positions]
        is_new = np.append(True, prev_positions[1:] != positions[:-1])
        self._enter(np.concatenate([prev_positions[is_new], positions]))


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()

"""Count greedy WordPiece tokens in linear time without materializing them (Song et al., 2021).

The vocabulary is stored as a trie. When no edge matches the next character, the node's failure link
points to where matching resumes after popping the longest matching pieces off the consumed text.
Each node stores the number of pieces popped, so no backtracking is needed.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelwright.llm.arrays import factorize_words, sizes_to_offsets, iter_text_blocks
from reelwright.llm.columns import text_bytes
from reelwright.llm.vocabularies import WordPieces

# Split on whitespace; each punctuation mark, symbol or Han character is a separate word.
WORD_PATTERN = r"[^\s\p{P}\p{S}\p{Han}]+|\S"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_ROOT, _CONTINUATION_ROOT, _DEAD = 0, 1, -1
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class LongestMatchAutomaton:
    """A trie storing each node's edges, failure link and number of pieces popped on failure."""

    edges: list[dict[str, int]]
    failures: list[int]
    pops: list[int]

    def count(self, word: str) -> int:
        """Count the longest-match-first pieces in ``word``; return 0 if it cannot be tokenized."""
        edges = self.edges
        failures = self.failures
        pops = self.pops
        node, num_pieces = _WORD_ROOT, 0
        for character in word:
            while character not in edges[node]:
                num_pieces += pops[node]
                if (node := failures[node]) == _DEAD:
                    return 0
            node = edges[node][character]
        while node != _CONTINUATION_ROOT:
            num_pieces += pops[node]
            if (node := failures[node]) == _DEAD:
                return 0
        return num_pieces


def build_automaton(vocabulary: WordPieces) -> LongestMatchAutomaton:
    """Build the trie, then compute its failure links and pop counts breadth-first.

    An empty initial piece (a bare word-start marker) is used when no other initial piece matches.
    """
    edges, terminal_nodes = [{}, {}], set()
    for root, pieces in zip((_WORD_ROOT, _CONTINUATION_ROOT), vocabulary, strict=True):
        for piece in pieces:
            node = root
            for character in piece:
                node = edges[node].setdefault(character, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.add(node)
    failures = [_DEAD] * len(edges)
    pops = [0] * len(edges)
    for node in terminal_nodes - {_CONTINUATION_ROOT}:
        failures[node], pops[node] = _CONTINUATION_ROOT, 1

    # Failure links point into the continuation trie at the same depth or shallower, so visit its
    # nodes first on each level.
    queue = deque([_CONTINUATION_ROOT, _WORD_ROOT])
    while queue:
        parent = queue.popleft()
        for character, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                continue
            fallback = failures[parent]
            pop_count = pops[parent]
            while fallback != _DEAD and character not in edges[fallback]:
                fallback, pop_count = failures[fallback], pop_count + pops[fallback]
            if fallback != _DEAD:
                failures[node], pops[node] = edges[fallback][character], pop_count
    return LongestMatchAutomaton(edges, failures, pops)


def token_counts(
    text: Column, vocabulary: WordPieces, word_pattern: str = WORD_PATTERN
) -> Column:
    """Return a struct of :data:`COUNT_COLUMNS` for a column of UTF-8 bytes."""
    automaton = build_automaton(vocabulary)
    pattern = regex.compile(word_pattern)

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            words = factorize_words(texts, pattern.findall)
            piece_counts = np.fromiter(map(automaton.count, words.distinct), np.int32)[
                words.numbers
            ]
            known_counts = np.diff(sizes_to_offsets(piece_counts)[words.offsets])
            unknown_counts = np.diff(sizes_to_offsets(piece_counts == 0)[words.offsets])
            columns = [
                np.diff(words.offsets),
                known_counts + unknown_counts,
                unknown_counts,
            ]
            yield pa.StructArray.from_arrays(columns, COUNT_COLUMNS)

    return compute_counts(text)


def count_tokens(
    documents: DataFrame, vocabulary: WordPieces, word_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token, which is included in ``n_tokens``.
    Matching is case-sensitive, with no limit on word length. Null and empty texts have no tokens.
    Rows are processed independently, so ids may be null or duplicated.
    """
    counts = token_counts(text_bytes(), vocabulary, word_pattern)
    return documents.withColumns({name: counts[name] for name in COUNT_COLUMNS})

"""Brute-force reference implementations of the operators, shared by several tests."""

from itertools import groupby

import tiktoken
import xxhash

from reelwright.llm.byte_bpe import SPLIT_PATTERN


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over 3-word shingles."""
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_hamming_components(
    fingerprints: list[int], max_distance: int = 3
) -> dict[int, frozenset]:
    """Map each unsigned fingerprint to its connected component by comparing all pairs."""
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left in list(components):
        for right in list(components):
            if (left ^ right).bit_count() <= max_distance and right not in components[
                left
            ]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicates(documents: list[tuple]) -> list[tuple]:
    """Return (id, unsigned fingerprint, component id) for each (id, text)."""
    rows = [(doc_id, simhash(text)) for doc_id, text in documents]
    components = find_hamming_components([fingerprint for _, fingerprint in rows])
    component_ids = {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        component_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, component_ids.get(components[fingerprint]))
        for doc_id, fingerprint in rows
    ]


def repeats(documents: list[tuple], length: int = 50) -> list[tuple]:
    """Return the id, duplicate spans as (start, size) and remaining bytes for each (id, text)."""
    rows = [
        (doc_id, (doc_id is None, doc_id or 0), (t or "").encode())
        for doc_id, t in documents
    ]
    first_seen = {}
    for _, sort_key, data in sorted(rows, key=lambda row: row[1]):
        for offset in range(len(data) - length + 1):
            first_seen.setdefault(data[offset : offset + length], sort_key)
    results = []
    for doc_id, sort_key, data in rows:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_seen[data[offset : offset + length]] < sort_key:
                mask[offset : offset + length] = b"\1" * length
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), mask.__getitem__)
            if is_dup
        ]
        remaining = bytes(byte for byte, is_dup in zip(data, mask) if not is_dup)
        results.append((doc_id, [(run[0], len(run)) for run in runs], remaining))
    return results


def byte_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder from the given merge ranks."""
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

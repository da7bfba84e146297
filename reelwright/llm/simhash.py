"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
)

from reelwright.distribution.partitioning import broadcast_if_small, lookup_join
from reelwright.distribution.ranking import top_n_per_group
from reelwright.llm.columns import text_bytes
from reelwright.llm.components import find_component_roots
from reelwright.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from reelwright.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and text is split on ASCII whitespace. Every sequence of
    ``shingle_words`` consecutive words is a shingle, including duplicates; shorter text forms a
    single shingle. Returns 0 for text with no words.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts
    have fingerprint 0 and are matched like any other. Rows with a null id can connect other rows
    but never supply the component id, so a component with only such rows has a null id.
    """
    members_df, components_df = _group_near_duplicates(
        documents, shingle_words, max_distance
    )
    labels_df = components_df.filter(col("rows") > 1).select(
        "root", col("first.doc_id").alias("name")
    )
    return lookup_join(members_df, materialize(labels_df), "root", "left").select(
        "doc_id", "fingerprint", coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken deterministically
    by row content. Text is only shuffled if the set of rows to drop is too large to broadcast.
    """
    members_df, components_df = _group_near_duplicates(
        documents, shingle_words, max_distance
    )
    canonical_df = components_df.select("first.identity", lit(True).alias("stays"))
    counts_df = (
        members_df.groupBy("identity").count().join(canonical_df, "identity", "left")
    )
    duplicates_df = materialize(counts_df.filter(isnull("stays") | (col("count") > 1)))
    rows_df = documents.select(
        struct("*").alias("row"), _row_identity().alias("identity")
    )
    result_df = rows_df.join(
        broadcast_if_small(duplicates_df.select("identity")), "identity", "left_anti"
    )

    # A canonical row may itself have exact duplicates, so add back a single copy.
    repeated_keys_df = duplicates_df.filter("stays").select("identity")
    if not repeated_keys_df.isEmpty():
        copies_df = rows_df.join(
            broadcast_if_small(repeated_keys_df), "identity", "left_semi"
        )
        deduped_df = top_n_per_group(
            copies_df, ["identity"], [to_json(col("row").dropFields("text"))], 1
        )
        result_df = result_df.unionByName(deduped_df.select(result_df.columns))
    return result_df.select("row.*")


def _row_identity() -> Column:
    """Build a key that distinguishes rows by id and text, even if ids are null or duplicated."""
    digest = unhex(md5(text_bytes()))
    return concat(digest, concat_ws("", col("doc_id").cast("string")).cast("binary"))


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Group near-duplicates into connected components and return ``(members, components)``.

    Members hold each row's id, identity, fingerprint and ``root``. Components hold each root's
    canonical row (``first``) and row count (``rows``).
    """
    row = struct(
        isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        _row_identity().alias("identity"),
    )
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    rows_df = materialize(documents.select(fingerprint, row.alias("row")))
    # Deduplicate fingerprints first, so exact copies add no work to the similarity search.
    by_fingerprint = rows_df.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min("row").alias("first"), count("*").alias("rows"))
    )
    roots_df = find_component_roots(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, roots_df, "fingerprint", "left")
        return joined_df.withColumn("root", coalesce("root", "fingerprint"))

    by_root = with_root(distinct_df).groupBy("root")
    components_df = materialize(
        by_root.agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    )
    return (
        with_root(rows_df.select("row.doc_id", "row.identity", "fingerprint")),
        components_df,
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])

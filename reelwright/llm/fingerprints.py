"""Document fingerprints as bottom-k sketches (Broder, 1997), in built-in functions only.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles. The
sketch of a union is the bottom ``k`` of its parts' sketches, so parts can be sketched apart. A
sketch shorter than ``k`` holds every shingle. Estimates have a standard error of about
``1 / sqrt(k)``, and all functions must be given the same ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelwright.distribution.ranking import top_n_per_group
from reelwright.llm.columns import eval_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1
_SHINGLES_PER_PART = 4096


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, whose words are lower-cased and end at white space.

    A text with fewer than ``shingle_words`` words is one shingle; a null or blank one has none. A
    long text is sketched in overlapping parts, which are merged.
    """
    tokens = split(lower(coalesce(text.cast("string"), lit(""))), r"[\h\v]")
    word_hashes = transform(array_remove(tokens, ""), lambda word: xxhash64(word))

    def of_words(words: Column) -> Column:
        last = greatest(size(words) - shingle_words + 1, lit(1))

        def shingle_hash(start: Column) -> Column:
            return shiftrightunsigned(xxhash64(F.slice(words, start, shingle_words)), 1)

        def add_part(so_far: Column, first: Column) -> Column:
            starts = sequence(first, least(first + _SHINGLES_PER_PART - 1, last))
            return merge_sketches(so_far, transform(starts, shingle_hash), k)

        empty = array().cast("array<bigint>")
        parts = sequence(lit(1), last, lit(_SHINGLES_PER_PART))
        return when(size(words) > 0, aggregate(parts, empty, add_part)).otherwise(empty)

    return eval_once(word_hashes, of_words)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of both."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of either's shingles that both have; 1 if neither has any."""
    return eval_once(
        least(_sketch_threshold(left, k), _sketch_threshold(right, k)),
        lambda horizon: _overlap_fraction(
            left, right, array_union(left, right), horizon
        ),
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if it has none.

    It is null if ``whole`` is so much larger that its sketch reaches no shingle of ``part``.
    """
    return eval_once(
        _sketch_threshold(whole, k),
        lambda horizon: _overlap_fraction(part, whole, part, horizon),
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The number of distinct shingles: exact below ``k``, else the unbiased estimate."""
    estimate = (k - 1) * (float(_MAX_HASH) / _sketch_threshold(hashes, k))
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(estimate)


def to_hex(hashes: Column) -> Column:
    """A sketch as text, with 16 lower-case hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and ``n_shingles`` to every row, without a shuffle.

    They depend on the text alone, so ids may be null and rows may repeat. A null text counts as
    empty, and has an empty sketch.
    """
    sketched = documents.withColumn("sketch", sketch(col("text"), k, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches_by_key(
    sketched: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One merged ``sketch`` per group, such as the chapters of a book or the pages of a site.

    A group's hashes meet only after each task has kept its ``k`` smallest, so it may have any size.
    """
    hashes = sketched.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    smallest = top_n_per_group(hashes.distinct(), ["key"], [asc_nulls_last("hash")], k)
    merged = smallest.groupBy("key").agg(
        sort_array(collect_set("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """The hash up to which a sketch holds all shingles."""
    return coalesce(get(hashes, k - 1), lit(_MAX_HASH))


def _overlap_fraction(
    left: Column, right: Column, among: Column, horizon: Column
) -> Column:
    sampled = size(F.filter(among, lambda value: value <= horizon))
    share = try_divide(size(array_intersect(left, right)), sampled)
    return coalesce(share, when(size(among) == 0, 1.0))

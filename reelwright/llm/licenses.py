"""Licence detection by canonical digest, using only built-in Spark functions.

Each text is normalized to remove differences in spelling, formatting and copyright holder. The
SHA-256 of this canonical form is then looked up among the digests of known licences.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from reelwright.distribution.partitioning import lookup_join
from reelwright.llm.license_texts import LICENSE_DIGESTS, list_license_variants
from reelwright.sources.folders import materialize

# Maps spellings and word stems that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}\n\r]"

# A wrapped clause may begin with "copyright notice", so a copyright symbol, year or placeholder
# must follow, except in a text's first line.
_COPYRIGHT_PATTERN = (
    r"(?:copyright[:\h]*(?:\(c\)|[©\d<\[{])|©|\(c\)\h*(?:\d{4}|copyright\b)).*"
)
_ITEM_NUMBER_PATTERN = r"\d{1,2}[.)]\h"
_IGNORED_PREFIX_PATTERN = rf"(?m)^(?:\Acopyright\h.*|{_NON_ALNUM_PATTERN}*?(?:{_COPYRIGHT_PATTERN}|{_ITEM_NUMBER_PATTERN}))"
_RIGHTS_RESERVED = "allrightsreserved"
_DISCLAIMER = "innoeventshall"

# The canonical text before and after each place where a licence may name its copyright holder.
_HOLDER_DELIMITERS = [
    ("neitherthenameof", "northenamesof"),
    ("softwareisprovidedby", "asisandany"),
    (_DISCLAIMER, "beliablefor"),
]
_MAX_HOLDER_LENGTH = 80


def canonicalize_lines(text: Column) -> Column:
    """Split a text into lower-case, alphanumeric-only lines with normalized spelling.

    Copyright lines, list item numbers and lines left empty are dropped.
    """
    lowercased = lower(coalesce(text.cast("string"), lit("")))
    normalized = regexp_replace(lowercased, _IGNORED_PREFIX_PATTERN, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    alphanumeric = regexp_replace(normalized, f"{_NON_ALNUM_PATTERN}+", "")
    return array_remove(split(alphanumeric, r"[\n\r]"), "")


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the ``license`` and ``text`` of common short licences and one-line notices."""
    identifiers, texts = zip(*list_license_variants(), strict=True)
    return spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license`` and ``text`` from a folder with one file per licence, e.g. ``MIT.txt``."""
    files = spark.read.text(folder, wholetext=True)
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(identifier.alias("license"), col("value").alias("text"))


def license_digests(licenses: DataFrame) -> DataFrame:
    """Return one ``license`` per ``digest``: the first by name, or null if the text is empty."""
    canonical = licenses.select(
        "license", canonicalize_lines(col("text")).alias("lines")
    )
    by_digest = canonical.groupBy(_hash_license_text(_concat_lines(col("lines"))))
    return by_digest.agg(
        F.min(when(size("lines") > 0, col("license"))).alias("license")
    )


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return the :func:`license_digests` of the built-in texts and of common long licences."""
    precomputed = pa.table(
        {"digest": list(LICENSE_DIGESTS), "license": list(LICENSE_DIGESTS.values())}
    )
    return license_digests(builtin_licenses(spark)).unionByName(
        spark.createDataFrame(precomputed)
    )


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each full text, and each of its lines, against ``licenses`` or the built-in ones.

    The result has ``doc_id``, the ``digest`` of the full canonical text, the ``license`` matching
    the full text (or null), and the sorted ``notices`` matching individual lines. Any change of
    wording other than the holder's name prevents a match. A null text is treated as empty and
    matches nothing. Each input row produces one output row, including duplicates and rows with a
    null id. Only digests are shuffled, and duplicate rows are grouped only with those from the same
    input partition.
    """
    spark = documents.sparkSession
    known_digests = materialize(
        builtin_digests(spark) if licenses is None else license_digests(licenses)
    )
    lines = col("lines")
    version = xxhash64("text", spark_partition_id()).alias("version")
    canonical = documents.select(
        "doc_id", version, canonicalize_lines(col("text")).alias("lines")
    )
    candidates = posexplode(array_prepend(lines, _concat_lines(lines))).alias(
        "place", "wording"
    )
    digests = canonical.select("doc_id", "version", candidates).select(
        "doc_id", "version", "place", _hash_license_text(col("wording"))
    )
    is_full_text = col("place") == 0
    matches = lookup_join(digests, known_digests, "digest", "left")
    by_document = (
        matches.filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.max(when(is_full_text, struct("digest", "license"))).alias("entire"),
            sort_array(collect_set(when(~is_full_text, col("license")))).alias(
                "notices"
            ),
            count_if(is_full_text).cast("int").alias("repeats"),
        )
    )
    exploded_doc_id = explode(array_repeat("doc_id", col("repeats"))).alias("doc_id")
    return by_document.select(
        exploded_doc_id, "entire.digest", "entire.license", "notices"
    )


def _concat_lines(lines: Column) -> Column:
    """Concatenate lines, dropping "all rights reserved" as copyright text if there are several."""
    filtered = when(size(lines) > 1, array_remove(lines, _RIGHTS_RESERVED)).otherwise(
        lines
    )
    return array_join(filtered, "")


def _hash_license_text(text: Column) -> Column:
    """Return a canonical text's SHA-256, omitting the holder's name if it disclaims liability."""
    without_holder = text
    for prefix, suffix in _HOLDER_DELIMITERS:
        holder_pattern = f"{prefix}.{{1,{_MAX_HOLDER_LENGTH}}}?{suffix}"
        without_holder = regexp_replace(without_holder, holder_pattern, prefix + suffix)
    hash_input = when(text.contains(_DISCLAIMER), without_holder).otherwise(text)
    return sha2(hash_input, 256).alias("digest")

"""General text expressions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    concat,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    translate,
)

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_start(text: Column | str) -> Column:
    """Remove leading whitespace. Unlike :func:`strip`, this does not scan the whole string."""
    return ltrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fold_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents by normalizing to NFD and dropping non-spacing marks."""

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return lower(regexp_replace(decompose(text), r"\p{Mn}+", ""))


def wildcard_to_regex(pattern: Column | str) -> Column:
    """Convert a LIKE-style ``pattern`` to a regex that finds it anywhere in a string.

    ``%`` matches any sequence of characters and ``_`` matches one. Segments between ``%`` signs
    become atomic groups that commit to their leftmost match, which prevents catastrophic
    backtracking on patterns with many wildcards.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = regexp_replace(translate(escaped, "_", "."), "%+", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))

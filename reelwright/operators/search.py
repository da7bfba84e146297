"""Batch title search over a table of keywords.

To avoid a cross join of keywords and titles, titles are indexed by n-grams of up to three
characters. Each keyword is joined to the titles that contain its rarest n-gram, and only those
candidates are tested against the full pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc_nulls_first,
    col,
    concat,
    contains,
    desc,
    explode,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    split,
    transform,
    when,
)

from reelwright.distribution.partitioning import (
    broadcast_if_small,
    repartition_if_small,
)
from reelwright.distribution.ranking import top_n_per_group
from reelwright.functions.text import fold_accents, strip, wildcard_to_regex
from reelwright.session import run_concurrently
from reelwright.sources.folders import materialize

MAX_RESULTS = 20
_NGRAM_LENGTH = 3
_MAX_CANDIDATE_NGRAMS = 16


def search_titles(
    keywords: DataFrame,
    movies_view: DataFrame,
    limit: int = MAX_RESULTS,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return the most rated movies whose titles contain each distinct, stripped ``keyword``.

    Matching is case-insensitive. In a keyword, ``%`` matches any sequence of characters and ``_``
    matches exactly one. Returns ``keyword``, ``rank_pos`` and the columns of ``movies_view``.
    Blank keywords return no rows.
    """
    normalize = fold_accents if ignore_accents else lower
    valid_keywords = keywords.select(strip("keyword").alias("keyword")).filter(
        col("keyword") != ""
    )
    patterns, catalog = run_concurrently(
        movies_view.sparkSession,
        lambda: materialize(
            valid_keywords.distinct().withColumn("pattern", normalize("keyword"))
        ),
        lambda: materialize(
            movies_view.filter(isnotnull("title")).withColumn(
                "text", normalize("title")
            )
        ),
    )
    titles = catalog.select("movie_id", "num_ratings", "text")
    # Deduplicate patterns so keywords that are equal after case or accent folding are matched once.
    candidate_ngrams = _with_ngrams(patterns.select("pattern").distinct())
    title_ngrams = [
        _extract_ngrams("text", ".", lit(length)) for length in range(_NGRAM_LENGTH + 1)
    ]
    ngram_index = materialize(
        repartition_if_small(titles)
        .select(
            "movie_id", explode(array_distinct(concat(*title_ngrams))).alias("gram")
        )
        .join(candidate_ngrams.select("gram").distinct(), "gram", "left_semi")
    )
    is_match = when(isnull("regex"), contains("text", "pattern")).otherwise(
        regexp_like("text", "regex")
    )
    matches = (
        _select_rarest_ngram(candidate_ngrams, ngram_index)
        .join(broadcast_if_small(ngram_index), "gram")
        .join(broadcast_if_small(titles), "movie_id")
        .filter(is_match)
        .select("pattern", "movie_id", "num_ratings")
    )
    top_matches = top_n_per_group(
        matches, ["pattern"], [desc("num_ratings"), "movie_id"], limit
    )
    results = patterns.join(top_matches.drop("num_ratings"), "pattern").join(
        catalog, "movie_id"
    )
    return results.select("keyword", "rank_pos", *movies_view.columns)


def _with_ngrams(patterns: DataFrame) -> DataFrame:
    """Explode each pattern into a capped number of its longest n-grams.

    Wildcard-only patterns get an empty ``gram``. Any single n-gram retrieves all matches, so
    considering more candidates could only save a little work.
    """
    max_literal_length = array_max(transform(split("pattern", "[%_]"), F.length))
    ngrams = _extract_ngrams(
        "pattern", "[^%_]", least(max_literal_length, lit(_NGRAM_LENGTH))
    )
    candidate_ngrams = F.slice(array_distinct(ngrams), 1, _MAX_CANDIDATE_NGRAMS)
    return patterns.withColumn("gram", explode(candidate_ngrams))


def _select_rarest_ngram(
    candidate_ngrams: DataFrame, ngram_index: DataFrame
) -> DataFrame:
    """Select each pattern's n-gram found in the fewest titles, plus a regex if it has wildcards."""
    ngram_counts = candidate_ngrams.join(
        ngram_index.groupBy("gram").count(), "gram", "left"
    )
    rarest = top_n_per_group(
        ngram_counts, ["pattern"], [asc_nulls_first("count"), "gram"], 1
    )
    regex = when(col("pattern").rlike("[%_]"), wildcard_to_regex("pattern"))
    return rarest.select("pattern", "gram", regex.alias("regex"))


def _extract_ngrams(text_col: str, char_regex: str, length: Column) -> Column:
    """Extract all overlapping n-grams of ``length`` characters that each match ``char_regex``."""
    lookahead_regex = format_string("(?s)(?=(%s{%d})).?", lit(char_regex), length)
    return regexp_extract_all(text_col, lookahead_regex)

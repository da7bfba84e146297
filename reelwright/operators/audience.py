"""Approximate audience metrics using sketches, which merge map-side regardless of data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from reelwright.distribution.partitioning import lookup_join
from reelwright.functions.times import utc_date
from reelwright.functions.titles import parse_genres
from reelwright.operators.ratings import complete_ratings, count_rows_per_id

PERCENTILES = (10, 25, 50, 75, 90, 99)

# HyperLogLog precision (log2 of the bucket count): standard errors of about 1.1% and 0.8%.
_MOVIE_SKETCH_BITS = 13
_GENRE_SKETCH_BITS = 14

# A quantile's rank error is at most the population size divided by this value.
_QUANTILE_ACCURACY = 10_000


def estimate_movie_audience(ratings: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user count for each movie."""
    approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", _MOVIE_SKETCH_BITS))
    by_movie = complete_ratings(ratings).groupBy("movie_id")
    return by_movie.agg(
        count("*").alias("num_ratings"), approx_users.alias("approx_users")
    )


def build_genre_year_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and a mergeable HyperLogLog sketch of users per genre and year."""
    genres = movies.select("movie_id", explode(parse_genres("genres")).alias("genre"))
    with_year = complete_ratings(ratings).withColumn(
        "year", year(utc_date(col("rated_at")))
    )
    return (
        lookup_join(with_year.filter(isnotnull("year")), genres, "movie_id")
        .groupBy("year", "genre")
        .agg(
            count("*").alias("num_ratings"),
            hll_sketch_agg("user_id", _GENRE_SKETCH_BITS).alias("raters"),
        )
        .select("genre", "year", "num_ratings", "raters")
    )


def estimate_genre_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre, by year and 'all', from :func:`build_genre_year_sketches`."""
    periods = array(col("year").cast("string"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("genre", "period")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users"),
        )
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per movie."""
    fractions = [percentile / 100 for percentile in percentiles]
    activity = count_rows_per_id(complete_ratings(ratings))
    summary = activity.groupBy("kind").agg(
        count("*").alias("population"),
        percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    exploded = summary.select(
        "*", explode(percentile_map).alias("percentile", "num_ratings")
    )
    return exploded.select("kind", "percentile", "population", "num_ratings")

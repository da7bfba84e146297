"""User preferences (genre weights and seen movies) from stored ratings or rating events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    negative,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelwright.distribution.partitioning import broadcast_if_small, lookup_join
from reelwright.distribution.ranking import top_n_per_group
from reelwright.functions.titles import parse_genres
from reelwright.operators.ratings import complete_ratings, liked_ratings
from reelwright.sources.folders import materialize

LIKE_THRESHOLD = 3.5
NEUTRAL_RATING = 3.0
NUM_FAVOURITE_GENRES = 3

PROFILE_SCHEMA = (
    "user_id bigint, num_events bigint, seen array<bigint>, genres array<string>, "
    "weights array<double>"
)


def explode_genres(movies: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per movie and ``genre``, with any extra catalog columns requested."""
    return movies.select(
        "movie_id", explode(parse_genres("genres")).alias("genre"), *extra_columns
    )


def rating_weight() -> Column:
    """Return the weight a rating adds to each genre of its movie, or null below the like threshold.

    Weights only increase: repeated ratings count again and low ratings subtract nothing.
    """
    return when(col("rating") >= LIKE_THRESHOLD, col("rating") - NEUTRAL_RATING)


def compute_genre_increments(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the ``weight`` that each liked rating adds to each ``genre`` of its movie."""
    likes = liked_ratings(ratings, LIKE_THRESHOLD).withColumn("weight", rating_weight())
    return lookup_join(likes, explode_genres(movies), "movie_id")


def sum_genre_weights(increments: DataFrame) -> DataFrame:
    """Sum the weight increments per user and genre."""
    return increments.groupBy("user_id", "genre").agg(F.sum("weight").alias("weight"))


def compute_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank each user's genres by weight, then name, and flag the top three as favourites."""
    rank_window = Window.partitionBy("user_id").orderBy(desc("weight"), "genre")
    return (
        sum_genre_weights(compute_genre_increments(ratings, movies))
        .withColumn("genre_rank", row_number().over(rank_window))
        .withColumn("favourite", col("genre_rank") <= NUM_FAVOURITE_GENRES)
    )


def collect_ranked_genres(weight: Column) -> Column:
    """Aggregate each ``genre`` with a non-null ``weight``, by descending weight and then name."""
    entry = struct(negative(weight).alias("order"), "genre", weight.alias("weight"))
    return sort_array(collect_list(when(weight.isNotNull(), entry)))


def list_catalog_genres(movies: DataFrame) -> list[str]:
    """Return the catalog's distinct genre names in sorted order."""
    return sorted(
        row.genre for row in explode_genres(movies).select("genre").distinct().collect()
    )


def build_user_profiles(
    ratings: DataFrame,
    movies: DataFrame,
    genre_slots: Sequence[str | None] | None = None,
    **extra_aggregates: Column,
) -> DataFrame:
    """Aggregate each user's rating count, seen movies, ranked genres and ``extra_aggregates``.

    Streaming allows only one aggregation, so each genre gets its own sum within it. ``genre_slots``
    fixes the order of these sums, with ``None`` reserving a slot for a future genre. Profile size
    grows with the number of distinct movies, not the number of ratings.
    """
    genre_slots = (
        list_catalog_genres(movies) + [None] if genre_slots is None else genre_slots
    )
    genre_names = lit(list(genre_slots)).cast("array<string>")
    slot_positions = transform(
        parse_genres("genres"), lambda genre: array_position(genre_names, genre)
    )
    catalog = movies.select("movie_id", slot_positions.alias("places"))
    events = lookup_join(complete_ratings(ratings), catalog, "movie_id", "left")
    sum_exprs = [
        f"sum(gain) FILTER (WHERE array_contains(places, {n + 1}))"
        for n in range(len(genre_slots))
    ]
    user_totals = (
        events.withColumn("gain", rating_weight())
        .groupBy("user_id")
        .agg(
            count("*").alias("num_events"),
            collect_set("movie_id").alias("seen"),
            expr(f"array({', '.join(sum_exprs)})").alias("sums"),
            *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
        )
    )

    def build_genre_entry(genre: Column, weight: Column) -> Column:
        entry = struct(
            (-weight).alias("order"), genre.alias("genre"), weight.alias("weight")
        )
        return when(weight.isNotNull(), entry)

    ranked_genres = sort_array(
        array_compact(zip_with(genre_names, "sums", build_genre_entry))
    )
    return user_totals.withColumn("ranked", ranked_genres).select(
        "user_id",
        "num_events",
        sort_array("seen").alias("seen"),
        col("ranked.genre").alias("genres"),
        col("ranked.weight").alias("weights"),
        *extra_aggregates,
    )


def personalize_trending(
    ratings: DataFrame, trending: DataFrame, movies: DataFrame, limit: int = 12
) -> DataFrame:
    """Return each user's top unseen trending movies from their favourite genres."""
    trending_movies = trending.select(
        "movie_id",
        col("rank_pos").alias("trend_rank"),
        col("score").alias("trend_score"),
    )
    trending_movies = broadcast_if_small(
        materialize(trending_movies.join(explode_genres(movies), "movie_id"))
    )
    seen = (
        ratings.join(trending_movies, "movie_id", "left_semi")
        .select("user_id", "movie_id")
        .distinct()
    )
    candidates = (
        compute_genre_affinity(ratings, movies)
        .filter("favourite")
        .join(trending_movies, "genre")
        .groupBy("user_id", "movie_id", "trend_rank", "trend_score")
        .agg(F.sum("weight").alias("affinity"))
        .join(seen, ["user_id", "movie_id"], "left_anti")
    )
    top_movies = top_n_per_group(
        candidates, ["user_id"], [desc("affinity"), "trend_rank"], limit
    )
    return top_movies.select(
        "user_id", "rank_pos", "movie_id", "affinity", "trend_score"
    )

"""Per-movie rating statistics and popularity rankings.

Ratings are first reduced to one row per movie using map-side aggregation, so hot movies cause no
skew and every downstream step runs on catalog-sized data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    substring,
    trunc,
)

from reelwright.distribution.partitioning import broadcast_if_small
from reelwright.distribution.ranking import top_n_per_group, top_n_rows
from reelwright.functions.times import utc_date
from reelwright.functions.titles import extract_year, parse_genres
from reelwright.sources.folders import checkpoint

MIN_RATING_COUNT = 1000
POPULAR_LENGTH = 100
GENRE_LIST_LENGTH = 12


def rating_totals(ratings: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count and sum each movie's ratings, including duplicates and rows with a null ``user_id``."""
    valid_ratings = ratings.filter(isnotnull("movie_id") & isnotnull("rating"))
    return valid_ratings.groupBy("movie_id", *group_keys).agg(
        count("*").alias("num_ratings"), F.sum("rating").alias("rating_sum")
    )


def mean_rating() -> Column:
    """Return the unrounded mean rating for a row of :func:`rating_totals`."""
    return col("rating_sum") / col("num_ratings")


def avg_rating() -> Column:
    """Return the mean rating used for display and ranking, rounded half up to three decimals."""
    return F.round(mean_rating(), 3).alias("avg_rating")


def weighted_rating(
    num_ratings: Column, mean: Column, floor: int, prior: Column
) -> Column:
    """Return the Bayesian average: ``mean`` shrunk towards ``prior`` by ``floor`` pseudo-ratings."""
    return (
        num_ratings / (num_ratings + floor) * mean
        + floor / (num_ratings + floor) * prior
    )


def movies_view(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every catalog movie with its year, plus mean rating and count (both zero if unrated)."""
    return movies.join(totals, "movie_id", "left").select(
        "movie_id",
        "title",
        "genres",
        extract_year("title").alias("year"),
        coalesce(avg_rating(), lit(0.0)).alias("avg_rating"),
        coalesce("num_ratings", lit(0)).alias("num_ratings"),
        "poster_url",
    )


def weighted_ratings(totals: DataFrame, floor: int = MIN_RATING_COUNT) -> DataFrame:
    """Compute each rated movie's weighted rating and flag those with at least ``floor`` ratings.

    The prior is the mean of the per-movie means, so movies count equally regardless of rating count.
    """
    prior = totals.agg(avg(mean_rating())).scalar()
    num_ratings = col("num_ratings")
    return totals.select(
        "movie_id", num_ratings, avg_rating(), prior.alias("prior")
    ).withColumns(
        {
            "weighted": weighted_rating(
                num_ratings, col("avg_rating"), floor, col("prior")
            ),
            "eligible": num_ratings >= floor,
        }
    )


def eligible_movies(totals: DataFrame, floor: int = MIN_RATING_COUNT) -> DataFrame:
    """Return the ids of movies with at least ``floor`` ratings."""
    return totals.filter(col("num_ratings") >= floor).select("movie_id")


def popular_movies(
    movies: DataFrame,
    totals: DataFrame,
    floor: int = MIN_RATING_COUNT,
    limit: int = POPULAR_LENGTH,
) -> DataFrame:
    """Return the top catalog movies by weighted rating, among those with at least ``floor`` ratings."""
    top_movies = top_n_rows(
        _popular_candidates(movies, totals, floor), _popularity_order(), limit
    )
    return top_movies.select(
        "rank_pos", "movie_id", "title", "avg_rating", "num_ratings", "poster_url"
    )


def popular_by_genre(
    movies: DataFrame,
    totals: DataFrame,
    floor: int = MIN_RATING_COUNT,
    limit: int = GENRE_LIST_LENGTH,
) -> DataFrame:
    """Like :func:`popular_movies`, but ranked within each genre. All genres share the same prior."""
    genre_candidates = _popular_candidates(movies, totals, floor).withColumn(
        "genre", explode(parse_genres("genres"))
    )
    top_movies = top_n_per_group(
        genre_candidates, ["genre"], _popularity_order(), limit
    )
    return top_movies.select(
        "genre", "rank_pos", "movie_id", "title", "num_ratings", "weighted"
    )


def most_rated(movie_stats: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most-rated movies of a :func:`movies_view`; empty if ``limit`` is below 1."""
    return top_n_rows(movie_stats, [desc("num_ratings"), "movie_id"], max(limit, 0))


def popular_history(
    ratings: DataFrame,
    movies: DataFrame,
    floor: int = MIN_RATING_COUNT,
    limit: int = POPULAR_LENGTH,
) -> DataFrame:
    """Compute a month-end snapshot of :func:`popular_movies` for each month that has ratings.

    Running totals are stored only for months in which a movie was rated. The prior is derived from
    those monthly deltas, and only movies with at least ``floor`` ratings are forward-filled.
    """
    with_month = ratings.withColumn("month", trunc(utc_date(col("rated_at")), "month"))
    monthly_totals = rating_totals(with_month.filter(isnotnull("month")), "month")
    movie_window = Window.partitionBy("movie_id").orderBy("month")
    running_totals = monthly_totals.select(
        "movie_id",
        "month",
        lead("month").over(movie_window).alias("next_change"),
        F.sum("num_ratings").over(movie_window).alias("num_ratings"),
        F.sum("rating_sum").over(movie_window).alias("rating_sum"),
    ).withColumn("mean_before", lag(mean_rating()).over(movie_window))
    running_totals = checkpoint(running_totals)

    # One row per calendar month, so the unpartitioned window and the array are both small.
    month_window = Window.orderBy("month")
    monthly_deltas = running_totals.groupBy("month").agg(
        F.sum(mean_rating() - coalesce("mean_before", lit(0.0))).alias("shift"),
        count_if(isnull("mean_before")).alias("newcomers"),
    )
    prior = F.sum("shift").over(month_window) / F.sum("newcomers").over(month_window)
    priors = monthly_deltas.select(struct("month", prior.alias("prior")).alias("at"))
    priors_array = priors.agg(collect_list("at")).scalar()

    def is_in_effective_range(snapshot: Column) -> Column:
        before_next_change = isnull("next_change") | (
            snapshot.month < col("next_change")
        )
        return (snapshot.month >= col("month")) & before_next_change

    num_ratings = col("num_ratings")
    monthly_scores = (
        running_totals.filter(num_ratings >= floor)
        .join(broadcast_if_small(movies.select("movie_id")), "movie_id")
        .withColumn("calendar", priors_array)
        .select(
            "movie_id",
            avg_rating(),
            num_ratings,
            inline(F.filter("calendar", is_in_effective_range)),
        )
        .withColumn(
            "weighted",
            weighted_rating(num_ratings, col("avg_rating"), floor, col("prior")),
        )
    )
    year_month = substring(col("month").cast("string"), 1, 7).alias("month")
    top_movies = top_n_per_group(monthly_scores, ["month"], _popularity_order(), limit)
    return top_movies.select(
        year_month, "rank_pos", "movie_id", "avg_rating", "num_ratings"
    )


def _popular_candidates(movies: DataFrame, totals: DataFrame, floor: int) -> DataFrame:
    eligible = weighted_ratings(totals, floor).filter("eligible")
    return eligible.join(movies, "movie_id")


def _popularity_order() -> list[Column]:
    return [desc("weighted"), asc("movie_id")]

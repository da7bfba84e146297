"""The catalog view, popularity rankings, title search and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwright.jobs.reports import build_reports
from reelwright.operators import popularity, reports
from reelwright.operators.pages import search_keywords
from reelwright.operators.posters import MOST_RATED_TARGETS
from reelwright.operators.search import search_titles
from reelwright.plans.sql_parts import MOVIE_GENRES, RATING_DATE, rounded, stripped
from reelwright.plans.workspace import create_scratch_store
from reelwright.sources.tables import read_table, table_path


def rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and sum, from which all popularity metrics are derived."""
    return popularity.rating_totals(read_table(spark, data_dir, "ratings"))


RATING_TOTALS_SQL = """
SELECT movie_id, count(*) AS num_ratings, sum(rating) AS rating_sum
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""


def movies_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog movie with its year, average rating and rating count."""
    movies = read_table(spark, data_dir, "movies")
    return popularity.movies_view(movies, rating_totals(spark, data_dir))


MOVIES_VIEW_SQL = rf"""
SELECT movie_id, title, genres,
       try_cast(regexp_extract(title, '\(([0-9]{{4}})\)', 1) AS INT) AS year,
       coalesce({rounded("rating_sum / num_ratings", 3)}, 0) AS avg_rating,
       coalesce(num_ratings, 0) AS num_ratings, poster_url
FROM movies LEFT JOIN ({RATING_TOTALS_SQL}) USING (movie_id)
"""


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's weighted rating and its prior, for use in other rankings."""
    return popularity.weighted_ratings(rating_totals(spark, data_dir))


_WEIGHTED_RATING_EXPR = "num_ratings / (num_ratings + 1000) * avg_rating + 1000 / (num_ratings + 1000) * prior"

WEIGHTED_RATINGS_SQL = f"""
SELECT *, {_WEIGHTED_RATING_EXPR} AS weighted, num_ratings >= 1000 AS eligible
FROM (SELECT movie_id, num_ratings, {rounded("rating_sum / num_ratings", 3)} AS avg_rating,
             avg(rating_sum / num_ratings) OVER () AS prior
      FROM ({RATING_TOTALS_SQL}))
"""


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by weighted rating, for users with no recommendations yet."""
    movies = read_table(spark, data_dir, "movies")
    return popularity.popular_movies(movies, rating_totals(spark, data_dir))


POPULAR_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY weighted DESC, movie_id)::INT AS rank_pos,
       movie_id, title, avg_rating, num_ratings, poster_url
FROM ({WEIGHTED_RATINGS_SQL}) JOIN movies USING (movie_id)
WHERE eligible QUALIFY rank_pos <= 100
"""


def popular_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 movies per genre by weighted rating, for cold-start recommendations."""
    movies = read_table(spark, data_dir, "movies")
    return popularity.popular_by_genre(movies, rating_totals(spark, data_dir))


POPULAR_BY_GENRE_SQL = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY weighted DESC, movie_id)::INT AS rank_pos,
       movie_id, title, num_ratings, weighted
FROM ({WEIGHTED_RATINGS_SQL}) JOIN movies USING (movie_id) JOIN ({MOVIE_GENRES}) USING (movie_id)
WHERE eligible QUALIFY rank_pos <= 12
"""


def popular_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity ranking as of the end of each month."""
    ratings = read_table(spark, data_dir, "ratings")
    return popularity.popular_history(ratings, read_table(spark, data_dir, "movies"))


POPULAR_HISTORY_SQL = f"""
WITH monthly AS (
    SELECT movie_id, strftime({RATING_DATE}, '%Y-%m') AS month, count(*) AS n, sum(rating) AS total
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
), so_far AS (
    SELECT months.month, movie_id, sum(n)::BIGINT AS num_ratings, sum(total) / sum(n) AS mean
    FROM (SELECT DISTINCT month FROM monthly) months JOIN monthly ON monthly.month <= months.month
    GROUP BY ALL
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY {_WEIGHTED_RATING_EXPR} DESC, movie_id)::INT AS rank_pos,
       movie_id, avg_rating, num_ratings
FROM (SELECT *, {rounded("mean", 3)} AS avg_rating, avg(mean) OVER (PARTITION BY month) AS prior
      FROM so_far) JOIN movies USING (movie_id)
WHERE num_ratings >= 1000 QUALIFY rank_pos <= 100
"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3,000 most rated catalog movies, which are the likeliest search results."""
    top_movies = popularity.most_rated(movies_view(spark, data_dir), MOST_RATED_TARGETS)
    return top_movies.select("rank_pos", "movie_id", "title", "num_ratings")


MOST_RATED_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY num_ratings DESC, movie_id)::INT AS rank_pos,
       movie_id, title, num_ratings
FROM ({MOVIES_VIEW_SQL}) QUALIFY rank_pos <= 3000
"""


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated matches for each logged title search, ignoring case."""
    return search_titles(
        _read_search_keywords(spark, data_dir),
        movies_view(spark, data_dir).drop("year"),
    )


def _search_sql(normalize_template: str, columns: str) -> str:
    return f"""
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY num_ratings DESC, movie_id)::INT
           AS rank_pos,
       {columns}
FROM (SELECT DISTINCT keyword, {normalize_template.format("keyword")} AS pattern
      FROM (SELECT {stripped("keyword")} AS keyword FROM page_requests WHERE route = '/search'))
JOIN (SELECT *, {normalize_template.format("title")} AS folded FROM ({MOVIES_VIEW_SQL}))
  ON folded LIKE '%' || pattern || '%'
WHERE keyword <> '' QUALIFY rank_pos <= 20
"""


SEARCH_MOVIES_SQL = _search_sql(
    "lower({})", "movie_id, title, genres, avg_rating, num_ratings, poster_url"
)


def search_ignoring_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`search_movies`, but ignoring accents too, as a database collation would."""
    titles = movies_view(spark, data_dir).select("movie_id", "title", "num_ratings")
    return search_titles(
        _read_search_keywords(spark, data_dir), titles, ignore_accents=True
    )


SEARCH_IGNORING_ACCENTS_SQL = _search_sql(
    "lower(strip_accents({}))", "movie_id, title, num_ratings"
)


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and movies for the home page, without training a model."""
    ratings = read_table(spark, data_dir, "ratings")
    return reports.dataset_totals(ratings, read_table(spark, data_dir, "movies"))


DATASET_TOTALS_SQL = """
SELECT count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
       (SELECT count(*) FROM movies) AS num_movies
FROM ratings
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return reports.rating_histogram(read_table(spark, data_dir, "ratings"))


RATING_HISTOGRAM_SQL = """
SELECT row_number() OVER (ORDER BY rating)::INT AS rank_pos, rating, count(*) AS num_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 genres by total rating count."""
    return reports.top_genres(movies_view(spark, data_dir))


TOP_GENRES_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(num_ratings) DESC, genre)::INT AS rank_pos,
       genre, sum(num_ratings)::BIGINT AS num_ratings
FROM ({RATING_TOTALS_SQL}) JOIN ({MOVIE_GENRES}) USING (movie_id)
GROUP BY genre QUALIFY rank_pos <= 15
"""


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three report datasets and return their union as a table of labels and amounts."""
    store = create_scratch_store(spark)
    build_reports(
        table_path(data_dir, "ratings"), table_path(data_dir, "movies"), store
    )

    def read_report(name: str, amount_col: str, **label_cols: str) -> DataFrame:
        return store.read(f"{name}_report").select(
            lit(name).alias("report"),
            "rank_pos",
            *[col(column).alias(label) for label, column in label_cols.items()],
            col(amount_col).cast("double").alias("amount"),
        )

    return (
        read_report("genres", "num_ratings", label="genre")
        .unionByName(read_report("popular", "avg_rating", label="title"))
        .unionByName(
            read_report("ratings", "num_ratings", rating="rating"),
            allowMissingColumns=True,
        )
        .select("report", "rank_pos", "rating", "label", "amount")
    )


REPORTS_SQL = f"""
SELECT 'ratings' AS report, rank_pos, rating, NULL AS label, num_ratings::DOUBLE AS amount
FROM ({RATING_HISTOGRAM_SQL})
UNION ALL SELECT 'genres', rank_pos, NULL, genre, num_ratings FROM ({TOP_GENRES_SQL})
UNION ALL SELECT 'popular', rank_pos, NULL, title, avg_rating FROM ({POPULAR_MOVIES_SQL})
          WHERE rank_pos <= 15
"""


def _read_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_keywords(read_table(spark, data_dir, "page_requests"))

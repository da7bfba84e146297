"""Ingestion, auditing, sampling and aggregation of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.jobs import ingest
from reelwright.operators import audience, co_likes, ratings
from reelwright.plans.sql_parts import COMPLETE_RATINGS, RATING_DATE
from reelwright.plans.workspace import create_scratch_store
from reelwright.sources.csv_files import read_ratings, write_ratings
from reelwright.sources.folders import join_path, scratch_folder
from reelwright.sources.tables import read_table


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw rating lines into a lake and return each flagged as accepted or quarantined."""
    lake = create_scratch_store(spark)
    ingest.ingest_rating_lines(read_table(spark, data_dir, "rating_lines"), lake)
    accepted = (
        ingest.accepted_ratings_table(lake).read().withColumn("accepted", lit(True))
    )
    rejected = ingest.quarantine_table(lake).read().withColumn("accepted", lit(False))
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "accepted", *ratings.RATING_COLUMNS)


PARSED_LINES_SQL = r"""
SELECT line_id, accepted,
       CASE WHEN accepted THEN fields[1]::BIGINT END AS user_id,
       CASE WHEN accepted THEN fields[2]::BIGINT END AS movie_id,
       CASE WHEN accepted THEN fields[3]::DOUBLE END AS rating,
       CASE WHEN accepted THEN nullif(fields[4], '')::BIGINT END AS rated_at
FROM (SELECT line_id,
             [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')]
                 AS fields,
             len(fields) = 4 AND fields[1] ~ '^\d{1,18}$' AND fields[2] ~ '^\d{1,18}$'
                 AND fields[3] ~ '^-?\d+(\.\d+)?$' AND fields[4] ~ '^\d{0,18}$' AS accepted
      FROM rating_lines WHERE line NOT IN ('', 'userId,movieId,rating,timestamp'))
"""


def merge_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rating lines and return the latest rating per user and movie."""
    lines = read_table(spark, data_dir, "rating_lines")
    lake = create_scratch_store(spark)
    return ingest.merge_rating_lines(
        lines, read_table(spark, data_dir, "ratings"), lake
    )


MERGED_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(is_new) OVER pair THEN 'inserted' WHEN is_new THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT *, false AS is_new FROM ({COMPLETE_RATINGS})
      UNION ALL
      SELECT user_id, movie_id, rating, rated_at, true FROM ({PARSED_LINES_SQL}) WHERE accepted)
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, is_new DESC, rating DESC) = 1
"""


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, off-scale, unknown-movie and duplicate ratings per year."""
    movies = read_table(spark, data_dir, "movies")
    return ratings.audit_ratings(read_table(spark, data_dir, "ratings"), movies)


RATINGS_AUDIT_SQL = f"""
SELECT coalesce(year({RATING_DATE}), 0)::INT AS year, count(*) AS num_rows,
       count(*) FILTER (NOT has_ids OR rating IS NULL) AS incomplete,
       count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
       count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
       count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) AS copies,
       count(*) FILTER (has_ids) - count(DISTINCT (user_id, movie_id)) FILTER (has_ids)
           AS repeated_pairs
FROM (SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AS has_ids FROM ratings) GROUP BY 1
"""


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first 20,000 users by ID for a limited recommendation run."""
    return ratings.sample_users(read_table(spark, data_dir, "ratings"))


SAMPLED_USERS_SQL = """
SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL ORDER BY user_id LIMIT 20000
"""


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 300,000 ratings to CSV for a trial run and read them back."""
    path = join_path(scratch_folder(spark), "ratings.csv")
    write_ratings(ratings.sample_ratings(read_table(spark, data_dir, "ratings")), path)
    return read_ratings(spark, path)


SAMPLED_RATINGS_SQL = """
SELECT * FROM ratings
ORDER BY user_id NULLS LAST, movie_id NULLS LAST, rated_at NULLS LAST, rating NULLS LAST
LIMIT 300000
"""


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating using a deterministic 80/20 train/test split."""
    return ratings.with_split_label(read_table(spark, data_dir, "ratings"))


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top 20 co-liked movies, ranked by how many users like both."""
    return co_likes.find_co_liked_movies(read_table(spark, data_dir, "ratings"))


CO_LIKED_MOVIES_SQL = f"""
WITH likes AS (SELECT DISTINCT user_id, movie_id FROM ({COMPLETE_RATINGS}) WHERE rating >= 4)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY common_users DESC, other_id)::INT
           AS rank_pos,
       other_id, common_users, common_users / fans AS confidence
FROM (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common_users
      FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
JOIN (SELECT movie_id, count(*) AS fans FROM likes GROUP BY ALL) USING (movie_id)
QUALIFY rank_pos <= 20
"""


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per movie; repeat ratings do not inflate the count."""
    return audience.estimate_movie_audience(read_table(spark, data_dir, "ratings"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre, by year and overall, from stored sketches."""
    store = create_scratch_store(spark)
    movies = read_table(spark, data_dir, "movies")
    sketches = audience.build_genre_year_sketches(
        read_table(spark, data_dir, "ratings"), movies
    )
    store.replace("genre_year_sketches", sketches)
    return audience.estimate_genre_audience(store.read("genre_year_sketches"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ratings per user and per movie, for choosing minimum thresholds."""
    return audience.estimate_activity_quantiles(read_table(spark, data_dir, "ratings"))

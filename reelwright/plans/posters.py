"""Poster links, lookups and enrichment, with the service stubbed by recorded responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from reelwright.jobs import ingest
from reelwright.jobs.posters import enrich_posters, run_lookups
from reelwright.operators import posters
from reelwright.operators.ratings import user_history
from reelwright.operators.reports import history_counts
from reelwright.plans.batch import USER_HISTORY_SQL, write_catalog_views
from reelwright.plans.catalog import MOST_RATED_MOVIES_SQL, POPULAR_MOVIES_SQL
from reelwright.plans.sql_parts import json_field, json_object, stripped
from reelwright.plans.workspace import create_scratch_store
from reelwright.sources.folders import checkpoint, scratch_folder
from reelwright.sources.poster_service import PosterService, recorded_service
from reelwright.sources.tables import read_table, table_path


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the links into a lake table with one poster-service id per movie, and return it."""
    lake = create_scratch_store(spark)
    return ingest.ingest_links(table_path(data_dir, "movie_links"), lake)


SERVICE_IDS_SQL = f"""
SELECT movie_id, arg_max(tmdb_id, line_no) AS tmdb_id
FROM (SELECT movie_id, line_no, {stripped("tmdb_id")} AS tmdb_id FROM movie_links)
WHERE tmdb_id <> '' GROUP BY movie_id
"""


def poster_todo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that pages will display, flagging those that need a poster lookup."""
    store = write_catalog_views(spark, data_dir)
    return posters.poster_todo(
        store.read("movies"),
        store.read("popular_movies"),
        read_table(spark, data_dir, "batch_lists"),
        read_table(spark, data_dir, "movie_links"),
    )


POSTER_TODO_SQL = f"""
SELECT movie_id,
       movie_id IN (SELECT movie_id FROM batch_lists) AS recommended,
       movie_id IN (SELECT movie_id FROM ({POPULAR_MOVIES_SQL})) AS popular,
       movie_id IN (SELECT movie_id FROM ({MOST_RATED_MOVIES_SQL})) AS most_rated,
       tmdb_id, coalesce(poster_url <> '', false) AS held,
       tmdb_id IS NOT NULL AND NOT held AS todo, tmdb_id IS NOT NULL AS todo_forced
FROM (SELECT movie_id FROM batch_lists
      UNION SELECT movie_id FROM ({POPULAR_MOVIES_SQL})
      UNION SELECT movie_id FROM ({MOST_RATED_MOVIES_SQL}))
LEFT JOIN ({SERVICE_IDS_SQL}) USING (movie_id) LEFT JOIN movies USING (movie_id)
"""


def poster_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every linked movie with retries, store the outcomes, and return them by movie."""
    service_ids = posters.service_ids(read_table(spark, data_dir, "movie_links"))
    outcomes = run_lookups(
        service_ids, _build_poster_service(spark, data_dir), scratch_folder(spark)
    )
    return service_ids.join(outcomes, "tmdb_id").select(
        "movie_id", "tmdb_id", "outcome", "tries", "wait_seconds", posters.poster_url()
    )


POSTER_LOOKUPS_SQL = f"""
WITH replies AS (
    SELECT tmdb_id, status, retry_after, {json_object("body")} AS details,
           row_number() OVER (PARTITION BY tmdb_id ORDER BY reply_id) AS try_no
    FROM poster_replies
), tries AS (
    SELECT movie_id, tmdb_id, try_no, {json_field("details", "poster_path", "VARCHAR")} AS path,
           CASE WHEN status = 404 THEN 'not_found'
                WHEN status = 200 AND path <> '' THEN 'found'
                WHEN status = 200 AND details IS NOT NULL THEN 'no_poster' END AS ending,
           CASE WHEN ending IS NOT NULL THEN 0 WHEN status = 429 THEN coalesce(retry_after, 1) + 1
                ELSE 0.5 END AS pause
    FROM ({SERVICE_IDS_SQL}) CROSS JOIN range(1, 4) AS numbers(try_no)
    LEFT JOIN replies USING (tmdb_id, try_no)
    QUALIFY try_no <= coalesce(min(try_no) FILTER (ending NOTNULL) OVER (PARTITION BY movie_id), 3)
)
SELECT movie_id, tmdb_id, coalesce(max(ending), 'gave_up') AS outcome, count(*)::INT AS tries,
       sum(pause)::DOUBLE AS wait_seconds,
       'https://img.example/t/p/w342' || max(path) FILTER (ending = 'found') AS poster_url
FROM tries GROUP BY ALL
"""


def poster_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the movies view with missing posters and return each movie's resulting poster URL."""
    store = write_catalog_views(spark, data_dir)
    service = _build_poster_service(spark, data_dir)
    links_path, lists_path = (
        table_path(data_dir, name) for name in ("movie_links", "batch_lists")
    )
    new_posters, _ = enrich_posters(
        store, links_path, service, scratch_folder(spark), lists_path=lists_path
    )
    fetched = new_posters.select("movie_id", lit(True).alias("fetched"))
    catalog = store.read("movies").select("movie_id", "poster_url")
    return catalog.join(fetched, "movie_id", "left").fillna(False, ["fetched"])


_NEW_POSTERS = f"""
SELECT movie_id, poster_url AS new_url
FROM ({POSTER_TODO_SQL}) JOIN ({POSTER_LOOKUPS_SQL}) USING (movie_id)
WHERE todo AND outcome = 'found'
"""

ENRICHED_POSTERS_SQL = f"""
SELECT movie_id, coalesce(new_url, poster_url) AS poster_url, new_url IS NOT NULL AS fetched
FROM movies LEFT JOIN ({_NEW_POSTERS}) USING (movie_id)
"""


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics on how well the poster and history jobs cover what pages need."""
    targets = checkpoint(poster_todo(spark, data_dir))
    requested = targets.filter("todo")
    outcomes = run_lookups(
        requested, _build_poster_service(spark, data_dir), scratch_folder(spark)
    )
    movies, batch_lists = (
        read_table(spark, data_dir, name) for name in ("movies", "batch_lists")
    )
    history_metrics = history_counts(
        user_history(read_table(spark, data_dir, "ratings"), batch_lists)
    )
    poster_metrics = posters.poster_counts(movies, targets, requested, outcomes)
    coverage = poster_metrics.withColumn(
        "history", history_metrics.select(struct("*")).scalar()
    )
    return coverage.select(*poster_metrics.columns, "history.*")


ENRICHMENT_COVERAGE_SQL = f"""
SELECT posters_needed, posters_held, posters_requested, posters_found, history_rows, history_users
FROM (SELECT count(*) AS posters_needed, count(*) FILTER (todo) AS posters_requested
      FROM ({POSTER_TODO_SQL})),
     (SELECT count(*) AS posters_held FROM movies WHERE poster_url <> ''),
     (SELECT count(*) AS posters_found FROM ({_NEW_POSTERS})),
     (SELECT count(*) AS history_rows, count(DISTINCT user_id) AS history_users
      FROM ({USER_HISTORY_SQL}))
"""


def _build_poster_service(spark: SparkSession, data_dir: str) -> PosterService:
    return recorded_service(read_table(spark, data_dir, "poster_replies"))

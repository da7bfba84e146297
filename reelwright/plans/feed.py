"""Change feed decoding, catalog matching and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from reelwright.operators import feed
from reelwright.operators.pages import with_posters
from reelwright.plans.sql_parts import (
    WHITESPACE_PATTERN,
    epoch_seconds,
    json_field,
    json_object,
    stripped,
)
from reelwright.plans.trends import trending_list_sql
from reelwright.plans.workspace import run_once_options, read_repartitioned_stream
from reelwright.sources.folders import scratch_folder
from reelwright.sources.tables import read_table, stream_table
from reelwright.sources.topics import FolderTopic
from reelwright.streaming import producers, trending


def decode_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed lines into typed change records."""
    return feed.decode_feed(read_table(spark, data_dir, "feed_lines"))


CHANGE_RECORDS_SQL = f"""
SELECT line_id, {epoch_seconds("received_at")} AS received_sec,
       {json_field("body", "wiki", "VARCHAR")} AS wiki,
       {json_field("body", "namespace", "BIGINT")} AS namespace,
       {json_field("body", "type", "VARCHAR")} AS change_type,
       {json_field("body", "title", "VARCHAR")} AS title,
       {json_field("body", "user", "VARCHAR")} AS editor,
       coalesce(wiki = 'enwiki' AND namespace = 0 AND change_type IN ('edit', 'new'), false)
           AS relevant
FROM (SELECT *, {stripped("line")} AS bare, {stripped("bare[6:]")} AS rest,
             {json_object("rest")} AS body
      FROM feed_lines)
WHERE starts_with(bare, 'data:') AND body IS NOT NULL
"""


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalog by normalized title, keeping one movie per key."""
    return feed.build_title_index(read_table(spark, data_dir, "movies"))


def _title_key_sql(title_expr: str) -> str:
    without_year = stripped(
        rf"regexp_replace({stripped(title_expr)}, '\(\d{{4}}\)$', '')"
    )
    article_pattern = rf"(?is)^(.*),{WHITESPACE_PATTERN}+(The|A|An|La|Le|Les|Il|El|Die|Das|Der|Une|Un)$"
    article_first = rf"regexp_replace({without_year}, '{article_pattern}', '\2 \1')"
    return f"trim(regexp_replace(lower({article_first}), '[^a-z0-9]+', ' ', 'g'))"


TITLE_INDEX_SQL = f"""
SELECT {_title_key_sql("title")} AS title_key, min(movie_id) AS movie_id,
       arg_min(title, movie_id) AS title, count(*) AS num_movies
FROM movies WHERE title_key <> '' GROUP BY title_key
"""


def match_feed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived page edits that match a catalog movie."""
    return feed.matched_edits(_read_feed_with_movies(spark, data_dir))


def _page_key_sql(title_expr: str) -> str:
    for qualifier in (r"\((\d{4} )?film\)", r"\((\d{4} )?(American |British )?film\)"):
        title_expr = f"regexp_replace({stripped(title_expr)}, '(?i){qualifier}$', '')"
    return _title_key_sql(title_expr)


MATCHED_EDITS_SQL = f"""
SELECT line_id, received_sec, movie_id, known.title, records.title AS wiki_title, editor
FROM ({CHANGE_RECORDS_SQL}) records
JOIN ({TITLE_INDEX_SQL}) known ON title_key = {_page_key_sql("records.title")} WHERE relevant
"""


def unmatched_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edited film pages with no catalog match, due to missing movies or matching gaps."""
    return feed.unmatched_film_pages(_read_feed_with_movies(spark, data_dir))


UNMATCHED_PAGES_SQL = f"""
SELECT {stripped("title")} AS page_title, count(*) AS edits, count(DISTINCT editor) AS editors,
       max(received_sec) AS last_sec
FROM ({CHANGE_RECORDS_SQL}) ANTI JOIN ({MATCHED_EDITS_SQL}) USING (line_id)
WHERE relevant AND page_title ILIKE '%film)' GROUP BY page_title
"""


def feed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the line count at each stage from raw feed to trending window."""
    return feed.feed_funnel(
        read_table(spark, data_dir, "feed_lines"), title_index(spark, data_dir)
    )


FEED_FUNNEL_SQL = f"""
WITH matches AS (SELECT max(received_sec) OVER () - received_sec AS age FROM ({MATCHED_EDITS_SQL}))
SELECT (SELECT count(*) FROM feed_lines) AS num_lines, count(*) AS seen,
       count(*) FILTER (relevant) AS relevant, (SELECT count(*) FROM matches) AS matched,
       (SELECT count(*) FROM matches WHERE age <= 21600) AS in_window
FROM ({CHANGE_RECORDS_SQL})
"""


def feed_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to a topic as trend messages, then read them back and parse the payloads."""
    topic = FolderTopic(scratch_folder(spark))
    lines = read_repartitioned_stream(spark, data_dir, "feed_lines")
    movies = read_table(spark, data_dir, "movies")
    producers.start_feed_to_topic(lines, movies, topic, run_once_options(spark)).wait()
    payload_schema = "movieId bigint, title string, wiki_title string, wiki_user string, timestamp bigint"
    return (
        topic.read(spark)
        .withColumn("body", from_json("payload", payload_schema))
        .select("message_key", "payload", "body.*")
        .withColumnsRenamed({"movieId": "movie_id", "timestamp": "sent_at"})
    )


TREND_MESSAGES_SQL = f"""
SELECT movie_id::VARCHAR AS message_key,
       json_object('movieId', movie_id, 'title', title, 'event_type', 'trending',
                   'source', 'wikipedia', 'wiki_title', wiki_title, 'wiki_user', editor,
                   'timestamp', received_sec)::VARCHAR AS payload,
       movie_id, title, wiki_title, editor AS wiki_user, received_sec AS sent_at
FROM ({MATCHED_EDITS_SQL})
"""


def feed_trending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed directly into the trending list and return the final list with posters."""
    target = trending.trending_table(spark, scratch_folder(spark))
    lines = stream_table(spark, data_dir, "feed_lines")
    movies = read_table(spark, data_dir, "movies")
    trending.start_feed_trending(lines, movies, target, run_once_options(spark)).wait()
    return with_posters(target.read().drop("updated_at"), movies)


_FEED_EVENTS = f"SELECT *, line_id AS message_id FROM ({MATCHED_EDITS_SQL})"

FEED_TRENDING_SQL = f"""
SELECT rank_pos, movie_id, movies.title, score, nullif(poster_url, '') AS poster_url
FROM ({trending_list_sql(_FEED_EVENTS)}) JOIN movies USING (movie_id)
"""


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in constant memory and return pages with about 0.5% or more of all edits."""
    target = trending.hot_pages_table(spark, scratch_folder(spark))
    lines = read_repartitioned_stream(spark, data_dir, "feed_lines")
    trending.start_hot_pages(lines, target, run_once_options(spark)).wait()
    return target.read()


def _read_feed_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.look_up_titles(
        decode_change_feed(spark, data_dir), title_index(spark, data_dir)
    )

"""Parse the Wikipedia change feed and match page edits to the movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    substr,
    unix_seconds,
    when,
)

from reelwright.distribution.partitioning import lookup_join, repartition_if_small
from reelwright.functions.json_objects import parse_json_object_once
from reelwright.functions.text import strip, strip_start
from reelwright.functions.titles import normalize_page_title, normalize_title
from reelwright.operators.trends import WINDOW_SECONDS, filter_latest_window
from reelwright.sources.folders import checkpoint

WIKI = "enwiki"
_ARTICLE_NAMESPACE = 0
_EDIT_TYPES = ("edit", "new")
_DATA_PREFIX = "data:"

RECORD_FIELDS = {
    "wiki": "string",
    "namespace": "bigint",
    "type": "string",
    "title": "string",
    "user": "string",
}


def decode_feed(lines: DataFrame, wiki: str = WIKI) -> DataFrame:
    """Parse each ``data:`` line containing a JSON object into a change record; skip other lines.

    ``relevant`` flags article edits and creations in ``wiki``.
    """
    record = col("record")
    payload = strip(substr("line", lit(len(_DATA_PREFIX) + 1)))
    is_relevant = (
        (record.wiki == wiki)
        & (record.namespace == _ARTICLE_NAMESPACE)
        & record.type.isin(*_EDIT_TYPES)
    )
    return (
        repartition_if_small(lines)
        .withColumn("line", strip_start("line"))
        .filter(col("line").startswith(_DATA_PREFIX))
        .withColumn("record", parse_json_object_once(payload, RECORD_FIELDS))
        .filter(record.isNotNull())
        .select(
            "line_id",
            unix_seconds("received_at").alias("received_sec"),
            "record.wiki",
            "record.namespace",
            record.type.alias("change_type"),
            "record.title",
            record.user.alias("editor"),
            coalesce(is_relevant, lit(False)).alias("relevant"),
        )
    )


def build_title_index(movies: DataFrame) -> DataFrame:
    """Index movies by normalized title, keeping the lowest id when keys collide (e.g. remakes)."""
    return (
        movies.withColumn("title_key", normalize_title("title"))
        .filter(col("title_key") != "")
        .groupBy("title_key")
        .agg(
            F.min("movie_id").alias("movie_id"),
            min_by("title", "movie_id").alias("title"),
            count("*").alias("num_movies"),
        )
    )


def look_up_titles(records: DataFrame, title_index: DataFrame) -> DataFrame:
    """Add the catalog's ``movie_id`` and ``title`` to relevant records; null if unmatched.

    The original page title is renamed to ``wiki_title``.
    """
    join_key = when(col("relevant"), normalize_page_title("wiki_title")).otherwise("")
    keyed_records = records.withColumnRenamed("title", "wiki_title").withColumn(
        "title_key", join_key
    )
    movies = title_index.select("title_key", "movie_id", "title")
    return lookup_join(keyed_records, movies, "title_key", "left").drop("title_key")


def matched_edits(enriched_records: DataFrame) -> DataFrame:
    """Return the records from :func:`look_up_titles` that matched a movie."""
    matches = enriched_records.filter(isnotnull("movie_id"))
    return matches.select(
        "line_id", "received_sec", "movie_id", "title", "wiki_title", "editor"
    )


def unmatched_film_pages(enriched_records: DataFrame) -> DataFrame:
    """Return edit counts for pages whose title ends in ``film)`` but has no catalog match."""
    return (
        enriched_records.filter(col("relevant") & isnull("movie_id"))
        .withColumn("page_title", strip("wiki_title"))
        .filter(col("page_title").rlike(r"(?i)film\)\z"))
        .groupBy("page_title")
        .agg(
            count("*").alias("edits"),
            count_distinct("editor").alias("editors"),
            F.max("received_sec").alias("last_sec"),
        )
    )


def feed_funnel(
    lines: DataFrame,
    title_index: DataFrame,
    wiki: str = WIKI,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return one row with the line count at each stage, from raw text to the trending window."""
    counts_per_second = (
        look_up_titles(decode_feed(lines, wiki), title_index)
        .groupBy("received_sec")
        .agg(
            count("*").alias("seen"),
            count_if("relevant").alias("relevant"),
            count("movie_id").alias("matched"),
        )
    )
    counts_per_second = checkpoint(counts_per_second)
    window_counts = filter_latest_window(
        counts_per_second.filter(col("matched") > 0), window_seconds
    )
    totals = counts_per_second.agg(
        *[F.sum(name).alias(name) for name in ("seen", "relevant", "matched")]
    )
    return totals.select(
        lines.agg(count("*")).scalar().alias("num_lines"),
        "*",
        window_counts.agg(F.sum("matched")).scalar().alias("in_window"),
    ).fillna(0)

"""Build the web application's page data for a whole table of users in a single query plan."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from reelwright.distribution.partitioning import KeySet, lookup_join
from reelwright.distribution.ranking import top_n_for_keys, top_n_per_group, top_n_rows
from reelwright.functions.json_objects import to_json_object, finite_or_null
from reelwright.functions.text import null_if_empty
from reelwright.operators.cells import (
    ENTRY_FIELDS,
    TRENDING_ROW_KEY,
    decode_rows,
    filter_user_rows,
)
from reelwright.operators.ratings import HISTORY_LENGTH
from reelwright.operators.reports import stats_summary
from reelwright.operators.trends import TRENDING_LENGTH
from reelwright.schemas import VIEW_SCHEMAS
from reelwright.sources.folders import checkpoint
from reelwright.sources.stores import Store
from reelwright.sources.tables import conform_to_schema

PAGE_ROUTE = "/recommend"
API_ROUTE = "/api/recommend"
SEARCH_ROUTE = "/search"

CARDS_PER_LIST = 20
POPULAR_CARDS = 12
HOME_TRENDING_CARDS = 24


@dataclass(frozen=True)
class Views:
    """The serving views that pages are built from."""

    movies: DataFrame
    popular_movies: DataFrame
    user_recommendations: DataFrame
    stats: DataFrame
    user_history: DataFrame
    speed_rows: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, **views: DataFrame | None) -> "Views":
        """Build from the given views. Missing views default to empty so that pages still render."""
        tables = dict.fromkeys(VIEW_SCHEMAS) | views
        return cls(
            **{
                name: conform_to_schema(spark, df, VIEW_SCHEMAS[name])
                for name, df in tables.items()
            }
        )

    @classmethod
    def load(cls, store: Store, speed_rows: DataFrame | None = None) -> "Views":
        """Load the batch views from ``store`` and add the speed view, if provided."""
        batch_views = {
            name: store.read(name) for name in VIEW_SCHEMAS if name != "speed_rows"
        }
        return cls.of(store.spark, speed_rows=speed_rows, **batch_views)


def user_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the logged requests for ``routes`` that have a non-null ``user_id``."""
    return requests.filter(col("route").isin(*routes) & isnotnull("user_id"))


def requesting_users(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the distinct users who requested any of ``routes``."""
    return user_requests(requests, *routes).select("user_id").distinct()


def search_keywords(requests: DataFrame) -> DataFrame:
    """Return the raw keywords of the logged search requests."""
    return requests.filter(col("route") == SEARCH_ROUTE).select("keyword")


def with_catalog(df: DataFrame, movies: DataFrame, *columns: Column | str) -> DataFrame:
    """Left-join catalog columns on ``movie_id``; they are null for movies not in the catalog."""
    movie_lookup = movies.select("movie_id", *columns)
    joined = lookup_join(df, movie_lookup, "movie_id", "left")
    return joined.select(*df.columns, *movie_lookup.columns[1:])


def with_posters(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``poster_url`` from the catalog; null if missing or empty."""
    return with_catalog(df, movies, null_if_empty("poster_url").alias("poster_url"))


def popular_cards(views: Views, limit: int = POPULAR_CARDS) -> DataFrame:
    """Return the top popular movies with their current catalog posters."""
    top_movies = views.popular_movies.filter(col("rank_pos") <= limit)
    return with_posters(top_movies.drop("poster_url"), views.movies)


def batch_cards(
    views: Views, users: DataFrame | None = None, limit: int = CARDS_PER_LIST
) -> DataFrame:
    """Return each user's top batch recommendations with catalog details and stored ranks, gaps included."""
    entries = _batch_entries(views, _user_key_set(users), limit).drop("slot")
    return with_catalog(
        entries, views.movies, "title", "genres", "avg_rating", "poster_url"
    )


def history_cards(
    views: Views, users: DataFrame | None = None, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each user's top-rated movies with catalog details."""
    history = _filter_by_users(
        views.user_history.filter(col("rank_pos") <= limit), _user_key_set(users)
    )
    return with_catalog(history, views.movies, "title", "genres", "poster_url")


def live_cards(
    views: Views, users: DataFrame | None = None, limit: int = CARDS_PER_LIST
) -> DataFrame:
    """Return each user's top live recommendations from the speed view, with posters."""
    return with_posters(_live_entries(views, _user_key_set(users), limit), views.movies)


def trending_cards(views: Views, limit: int = TRENDING_LENGTH) -> DataFrame:
    """Return the stored trending movies with posters, ranked by score and then stored rank."""
    entries = decode_rows(views.speed_rows.filter(col("row_key") == TRENDING_ROW_KEY))
    top_entries = top_n_rows(
        entries, [coalesce("score", lit(0.0)).desc(), "rank_pos"], limit
    )
    return with_posters(top_entries.select("rank_pos", *ENTRY_FIELDS), views.movies)


def home_page(views: Views) -> DataFrame:
    """Build the home page, one row per section and slot: dataset totals, popular and trending movies."""
    totals = [
        struct(
            lit(slot).alias("slot"),
            lit(name).alias("label"),
            col(name).cast("double").alias("amount"),
        )
        for slot, name in enumerate(["num_movies", "num_users", "num_ratings"], 1)
    ]
    stats = stats_summary(views.stats).select(
        lit("stats").alias("section"), inline(array(*totals))
    )

    def build_section(name: str, cards: DataFrame, amount_col: str) -> DataFrame:
        projected = cards.select(
            lit(name), "rank_pos", "movie_id", "title", amount_col, "poster_url"
        )
        return projected.toDF(
            "section", "slot", "movie_id", "label", "amount", "poster_url"
        )

    return (
        build_section("popular", popular_cards(views), "avg_rating")
        .unionByName(
            build_section(
                "trending", trending_cards(views, HOME_TRENDING_CARDS), "score"
            )
        )
        .unionByName(stats, allowMissingColumns=True)
    )


def recommend_pages(users: DataFrame, views: Views) -> DataFrame:
    """Build the recommendation page for each distinct user, one row per section and slot.

    Users with batch recommendations get the history, batch and live sections. Users without them
    are treated as cold starts and get only the popular movies.
    """
    requested_users = KeySet.of(users, "user_id")
    batch_users = requested_users.keep(
        views.user_recommendations.select("user_id")
    ).distinct()
    warm_flags = batch_users.withColumn("warm", lit(True))
    flagged_users = checkpoint(requested_users.keys.join(warm_flags, "user_id", "left"))
    warm_users = KeySet.of(flagged_users.filter(isnotnull("warm")), "user_id")
    cold_users = flagged_users.filter(isnull("warm"))

    def build_section(
        name: str, df: DataFrame, slot_col: str, score_col: str, title: Column
    ) -> DataFrame:
        projected = df.select(
            "user_id", lit(name), slot_col, "movie_id", score_col, title
        )
        return projected.toDF(
            "user_id", "section", "slot", "movie_id", "score", "stored_title"
        )

    top_movies = views.popular_movies.filter(col("rank_pos") <= POPULAR_CARDS)
    popular_entries = top_movies.agg(
        collect_list(struct("rank_pos", "movie_id", "avg_rating"))
    ).scalar()
    fallback = cold_users.withColumn("shelf", popular_entries).select(
        "user_id", inline("shelf")
    )
    null_title = lit(None).cast("string")
    sections = [
        build_section("popular", fallback, "rank_pos", "avg_rating", null_title),
        build_section(
            "history",
            _filter_by_users(views.user_history, warm_users),
            "rank_pos",
            "rating",
            null_title,
        ),
        build_section(
            "batch", _batch_entries(views, warm_users), "slot", "score", null_title
        ),
        build_section(
            "live", _live_entries(views, warm_users), "rank_pos", "score", col("title")
        ),
    ]
    poster = null_if_empty("poster_url").alias("poster_url")
    title = when(col("section") == "live", col("stored_title")).otherwise(col("title"))
    entries = reduce(DataFrame.unionByName, sections)
    return with_catalog(entries, views.movies, "title", poster).select(
        "user_id",
        "section",
        "slot",
        (col("section") == "popular").alias("cold_start"),
        "movie_id",
        title.alias("title"),
        "score",
        "poster_url",
    )


def recommend_payloads(users: DataFrame, views: Views) -> DataFrame:
    """Build the API response for each distinct user: batch and live lists, each empty if missing."""
    users = checkpoint(users.select("user_id").distinct())

    def collect_per_user(output_col: str, df: DataFrame) -> DataFrame:
        entries = sort_array(collect_list(struct(*df.drop("user_id").columns)))
        return df.groupBy("user_id").agg(entries.alias(output_col))

    cards = batch_cards(views, users).withColumn("score", finite_or_null("score"))
    batch = coalesce("batch", array())
    live = coalesce("live", array())
    realtime = transform(live, lambda entry: entry.dropFields("rank_pos"))
    payload = to_json_object(user_id=col("user_id"), batch=batch, realtime=realtime)
    return (
        users.join(collect_per_user("batch", cards), "user_id", "left")
        .join(
            collect_per_user("live", _live_entries(views, _user_key_set(users))),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            batch["movie_id"].alias("batch_ids"),
            live["movie_id"].alias("live_ids"),
            payload.alias("payload"),
        )
    )


def _user_key_set(users: DataFrame | None) -> KeySet | None:
    return None if users is None else KeySet.of(users, "user_id")


def _batch_entries(
    views: Views, users: KeySet | None, limit: int = CARDS_PER_LIST
) -> DataFrame:
    recommendations = views.user_recommendations.select(
        "user_id", "rank_pos", "movie_id", "score"
    )
    if users is None:
        return top_n_per_group(
            recommendations, ["user_id"], ["rank_pos"], limit, rank="slot"
        )
    return top_n_for_keys(recommendations, users, ["rank_pos"], limit, rank="slot")


def _live_entries(
    views: Views, users: KeySet | None, limit: int = CARDS_PER_LIST
) -> DataFrame:
    entries = decode_rows(_filter_by_users(filter_user_rows(views.speed_rows), users))
    return entries.filter(col("rank_pos") <= limit).select(
        "user_id", "rank_pos", *ENTRY_FIELDS
    )


def _filter_by_users(df: DataFrame, users: KeySet | None) -> DataFrame:
    return df if users is None else users.keep(df)

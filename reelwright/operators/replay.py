"""Replay rating events to reconstruct each user's live list as of each event.

Running totals give the user's genre weights and seen-movie count just before each event. They are
computed over range slices, so a skewed user is spread across many tasks. A movie can only be on the
list the first time the user rates it, and the list length depends only on the favourite genres and
the seen movies. Lists are therefore built once per such state, and the number of states per user is
roughly bounded by the number of movies in the candidate pools.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from reelwright.distribution.partitioning import compute_num_blocks, lookup_join
from reelwright.distribution.running import assign_range_slices, with_preceding_sum
from reelwright.functions.titles import parse_genres
from reelwright.operators.affinity import (
    NUM_FAVOURITE_GENRES,
    rating_weight,
    compute_genre_increments,
    collect_ranked_genres,
)
from reelwright.operators.live_lists import LIST_LENGTH, GenrePools
from reelwright.sources.folders import checkpoint, materialize

EVENTS_PER_SLICE = 500_000
_MIN_EVENTS_PER_TASK = 1_000
_EVENT_COLUMNS = ["message_id", "user_id", "movie_id", "rating"]

# Sentinel that matches no real genre. Its running total counts a user's seen candidate movies.
_SEEN_MARKER = ""


def replay_live_lists(
    events: DataFrame,
    pools: GenrePools,
    length: int = LIST_LENGTH,
    events_per_slice: int = EVENTS_PER_SLICE,
) -> DataFrame:
    """Add the live ``list_length`` and the rated movie's ``rank_pos`` just before each event."""
    events = checkpoint(events.select(_EVENT_COLUMNS))
    by_user_movie = pools.keep_pooled(events).groupBy("user_id", "movie_id")
    first_ratings = checkpoint(
        by_user_movie.agg(F.min("message_id").alias("message_id"))
    )
    new_movies = first_ratings.select("message_id", col("movie_id").alias("new_movie"))
    event_states = _with_state(
        events.join(new_movies, "message_id", "left"), pools, events_per_slice
    )

    # A first-time rating ends a state, so each state has at most one, as its last event.
    # Use that event's weights to rank the list.
    last_event = max_by(
        struct("user_id", "num_seen", "favourites", "new_movie"), "message_id"
    )
    states = checkpoint(
        event_states.groupBy("state")
        .agg(last_event.alias("last"))
        .select("state", "last.*")
    )
    ordered_movie_ids = sort_array(collect_list(struct("message_id", "movie_id")))[
        "movie_id"
    ]
    histories = materialize(
        first_ratings.groupBy("user_id").agg(ordered_movie_ids.alias("history"))
    )
    profiles = lookup_join(states, histories, "user_id", "left").select(
        struct("state", "new_movie").alias("user_id"),
        F.slice(coalesce("history", array()), 1, col("num_seen")).alias("seen"),
        col("favourites.genre").alias("genres"),
        col("favourites.weight").alias("weights"),
    )
    is_rated_movie = col("movie_id") == col("user_id.new_movie")
    list_stats = (
        pools.lists(profiles, length)
        .groupBy("user_id.state")
        .agg(
            count("*").cast("int").alias("list_length"),
            F.min(when(is_rated_movie, col("rank_pos"))).alias("rank_pos"),
        )
    )
    return lookup_join(event_states, materialize(list_stats), "state", "left").select(
        *_EVENT_COLUMNS,
        coalesce("list_length", lit(0)).alias("list_length"),
        when(isnotnull("new_movie"), col("rank_pos")).alias("rank_pos"),
    )


def _with_state(
    events: DataFrame, pools: GenrePools, events_per_slice: int
) -> DataFrame:
    """Add the user's ``favourites`` and ``num_seen`` before each event, and a ``state`` key."""
    spark = events.sparkSession
    genre = col("genre")
    weight = col("weight")
    events = checkpoint(events)
    num_slices = compute_num_blocks(
        spark, events.count(), events_per_slice, _MIN_EVENTS_PER_TASK
    )
    sliced = assign_range_slices(events, ["user_id", "message_id"], num_slices)
    by_user = compute_genre_increments(events, pools.movies).groupBy("user_id")
    user_genres = materialize(by_user.agg(collect_set(genre).alias("tastes")))
    catalog = pools.movies.select("movie_id", parse_genres("genres").alias("genres"))
    enriched = lookup_join(
        lookup_join(sliced, catalog, "movie_id", "left"), user_genres, "user_id", "left"
    )

    tracked_genre = explode(array_append(coalesce("tastes", array()), _SEEN_MARKER))
    increment = when(genre == _SEEN_MARKER, isnotnull("new_movie").cast("double")).when(
        array_contains("genres", genre), rating_weight()
    )
    increments = (
        enriched.withColumn("genre", tracked_genre)
        .withColumn("added", increment)
        .drop("tastes", "genres")
    )
    running_totals = with_preceding_sum(
        increments, "weight", increments.added, ["user_id", "genre"], ["message_id"]
    )
    ranked_genres = collect_ranked_genres(
        when((genre != _SEEN_MARKER) & (weight > 0), weight)
    )
    event_profiles = running_totals.groupBy(events.columns).agg(
        F.max(when(genre == _SEEN_MARKER, weight)).cast("int").alias("num_seen"),
        F.slice(ranked_genres, 1, NUM_FAVOURITE_GENRES).alias("favourites"),
    )
    state_key = concat_ws("|", "user_id", "num_seen", sort_array("favourites.genre"))
    return checkpoint(event_profiles.withColumn("state", state_key))

"""Streaming jobs that update each user's profile and live list as their ratings arrive.

Profiles are kept in Spark's state store, so a batch's cost scales with the users it updates.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from reelwright.operators.affinity import (
    PROFILE_SCHEMA,
    list_catalog_genres,
    build_user_profiles,
)
from reelwright.operators.events import decode_ratings
from reelwright.operators.live_lists import LIST_LENGTH, GenrePools
from reelwright.sources.folders import checkpoint
from reelwright.sources.versioned import KeyedTable, VersionedTable
from reelwright.streaming.runner import RunningJob, StreamOptions

# Number of genres that can be added to the catalog before a job needs a new checkpoint.
SPARE_GENRE_SLOTS = 32


def profiles_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of user profiles."""
    return KeyedTable(spark, path, PROFILE_SCHEMA, ["user_id"])


def live_lists_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the live lists table: one row per user, so even an empty list replaces the old one."""
    entry_type = "struct<rank_pos: int, movie_id: bigint, title: string, score: double>"
    schema = f"user_id bigint, updated_at bigint, entries array<{entry_type}>"
    return KeyedTable(spark, path, schema, ["user_id"])


def changed_profiles(
    messages: DataFrame, movies: DataFrame, options: StreamOptions
) -> DataFrame:
    """Return a stream that, in update mode, emits the full profile of each user in a batch."""
    slots = _genre_slots(movies, options)
    last_received_at = F.max(unix_seconds("received_at"))
    return build_user_profiles(
        decode_ratings(messages), movies, slots, updated_at=last_received_at
    )


def list_entries(profiles: DataFrame, pools: GenrePools, length: int) -> DataFrame:
    """Build new list entries for the users in ``profiles``.

    Each user also gets a row with a null ``rank_pos`` that holds their ``updated_at``.
    """
    update_times = profiles.select("user_id", "updated_at")
    return pools.lists(profiles, length).unionByName(
        update_times, allowMissingColumns=True
    )


def start_user_profiles(
    messages: DataFrame, movies: DataFrame, target: KeyedTable, options: StreamOptions
) -> RunningJob:
    """Upsert the profiles of the users in each batch into a :func:`profiles_table`."""
    profiles = changed_profiles(messages, checkpoint(movies), options)
    return options.write_stateful(profiles, target.upsert, "update")


def start_live_lists(
    messages: DataFrame,
    movies: DataFrame,
    target: KeyedTable,
    options: StreamOptions,
    length: int = LIST_LENGTH,
) -> RunningJob:
    """Upsert the lists of the users in each batch into a :func:`live_lists_table`.

    Uses a snapshot of the catalog taken when the job starts.
    """
    pools = GenrePools.of(checkpoint(movies))
    entry = when(
        isnotnull("rank_pos"), struct("rank_pos", "movie_id", "title", "score")
    )
    aggregations = [
        F.max("updated_at").alias("updated_at"),
        sort_array(collect_list(entry)).alias("entries"),
    ]

    def process_batch(profiles: DataFrame, tag: str) -> None:
        target.upsert(
            list_entries(profiles, pools, length).groupBy("user_id").agg(*aggregations),
            tag,
        )

    return options.for_each_update(
        changed_profiles(messages, pools.movies, options), process_batch
    )


def _genre_slots(movies: DataFrame, options: StreamOptions) -> list[str | None]:
    """Return the genre assigned to each sum column in the state, or ``None`` for unused slots.

    The state schema is fixed by the first batch, so new genres are assigned to unused slots.
    """
    spark = movies.sparkSession
    table = VersionedTable(
        spark, options.state_path("genres"), "slot bigint, genre string"
    )
    genres = set(list_catalog_genres(movies))
    stored_slots = [row.genre for row in sorted(table.read().collect())]
    capacity = len(stored_slots) or len(genres) + SPARE_GENRE_SLOTS
    assigned_genres = [*filter(None, stored_slots), *sorted(genres - set(stored_slots))]
    if len(assigned_genres) > capacity:
        raise ValueError(
            f"Over {SPARE_GENRE_SLOTS} genres are new; start again from a new checkpoint"
        )
    slots = assigned_genres + [None] * (capacity - len(assigned_genres))
    if slots != stored_slots:
        columns = {"slot": list(range(capacity)), "genre": pa.array(slots, pa.string())}
        table.replace(spark.createDataFrame(pa.table(columns)).coalesce(1))
    return slots

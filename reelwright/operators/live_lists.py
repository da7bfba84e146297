"""Live recommendations: unseen movies from each user's favourite genres.

Each genre has a candidate pool, and a movie's score is the sum of the weights of the favourite
genres whose pools contain it. The score therefore depends only on pool membership, and three
favourites give just seven membership patterns, or tiers. Tiers are computed once per genre
combination; each user then needs only the first few unseen movies of each tier, rather than a row
for each of 1,500 candidates.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from reelwright.distribution.partitioning import (
    broadcast_if_small,
    lookup_join,
    repartition_if_small,
)
from reelwright.distribution.ranking import top_n_per_group
from reelwright.functions.titles import parse_genres
from reelwright.operators.affinity import (
    NUM_FAVOURITE_GENRES,
    rating_weight,
    collect_ranked_genres,
    explode_genres,
)
from reelwright.operators.ratings import complete_ratings
from reelwright.sources.folders import checkpoint, materialize

POOL_SIZE = 500
LIST_LENGTH = 20
SCORE_PLACES = 3

# Each tier is a membership mask: one flag per favourite genre, true if its pool has the tier's movies.
_TIERS = [
    tier for tier in product([True, False], repeat=NUM_FAVOURITE_GENRES) if any(tier)
]
_BYTES_PER_ID = 8


def genre_index(movies: DataFrame, pool_size: int = POOL_SIZE) -> DataFrame:
    """Return each genre's candidate pool: its ``pool_size`` movies with the lowest ids."""
    pools = top_n_per_group(
        explode_genres(movies, "title"), ["genre"], ["movie_id"], pool_size
    )
    return pools.select("genre", "rank_pos", "movie_id", "title")


@dataclass(frozen=True)
class GenrePools:
    """Candidate pools, one sorted ``pool`` per ``genre``, precomputed for reuse across batches."""

    movies: DataFrame
    titles: DataFrame
    pools: DataFrame
    num_genres: int
    pool_size: int

    @classmethod
    def of(cls, movies: DataFrame, pool_size: int = POOL_SIZE) -> "GenrePools":
        """Build the candidate pools from a movie catalog."""
        movie_ids = sort_array(collect_list("movie_id")).alias("pool")
        pools = checkpoint(
            genre_index(movies, pool_size).groupBy("genre").agg(movie_ids)
        )
        titles = broadcast_if_small(movies.select("movie_id", "title"))
        return cls(movies, titles, pools, pools.count(), pool_size)

    def keep_pooled(self, df: DataFrame) -> DataFrame:
        """Filter to movies in any candidate pool. Other seen movies cannot exclude a candidate."""
        candidate_ids = self.pools.select(explode("pool").alias("movie_id"))
        return df.join(
            self._sized(candidate_ids, self.num_genres), "movie_id", "left_semi"
        )

    def lists(self, profiles: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
        """Rank recommendations for each user from their ``seen``, ``genres`` and ``weights`` arrays."""
        favourites = sort_array(
            F.slice(arrays_zip("genres", "weights"), 1, NUM_FAVOURITE_GENRES)
        )
        users = profiles.filter(F.size("genres") > 0).withColumn(
            "favourites", favourites
        )
        users = users.select(
            "user_id", "seen", "favourites.genres", "favourites.weights"
        )

        score_terms = [
            when(get("tier", index), get("weights", index)).otherwise(0.0)
            for index in range(NUM_FAVOURITE_GENRES)
        ]
        # This many candidates is enough to fill the list even after removing every seen movie.
        max_candidates = F.size("seen") + length
        tier_candidates = (
            users.join(self._tiers(users.select("genres").distinct()), "genres")
            .filter(col("outranked_by") < max_candidates)
            .withColumn(
                "members", F.slice("members", 1, max_candidates - col("outranked_by"))
            )
            .select(
                "user_id",
                F.round(sum(score_terms), SCORE_PLACES).alias("score"),
                F.slice(array_except("members", "seen"), 1, length).alias("ids"),
            )
        )
        return (
            tier_candidates.groupBy("user_id")
            .agg(
                sort_array(collect_list(struct("score", "ids")), asc=False).alias(
                    "heads"
                )
            )
            .transform(_merge_top_candidates, length)
            .join(self.titles, "movie_id")
            .select("user_id", "rank_pos", "movie_id", "title", "score")
        )

    def _tiers(self, combinations: DataFrame) -> DataFrame:
        """Return one row per ``genres`` combination and ``tier``, with its sorted ``members``.

        ``outranked_by`` counts the movies that are in all of the tier's pools and at least one
        more, and that therefore score higher regardless of the weights.
        """
        pools = []
        for index in range(NUM_FAVOURITE_GENRES):
            genre_col = f"genre_{index}"
            pool_col = f"pool_{index}"
            lookup = self._sized(self.pools.toDF(genre_col, pool_col), self.num_genres)
            combinations = combinations.withColumn(genre_col, get("genres", index))
            combinations = combinations.join(lookup, genre_col, "left")
            pools.append(coalesce(pool_col, array()))

        def build_tier_struct(tier: tuple[bool, ...]) -> Column:
            included_pools = [
                pool for pool, is_included in zip(pools, tier) if is_included
            ]
            excluded_pools = [
                pool for pool, is_included in zip(pools, tier) if not is_included
            ]
            return struct(
                lit(list(tier)).alias("tier"),
                reduce(array_intersect, included_pools).alias("inside"),
                concat(array(), *excluded_pools).cast("array<bigint>").alias("outside"),
            )

        tiers = (
            combinations.select(
                "genres", inline(array(*map(build_tier_struct, _TIERS)))
            )
            .withColumn("members", array_except("inside", "outside"))
            .withColumn("outranked_by", F.size("inside") - F.size("members"))
            .drop("inside", "outside")
        )
        max_pools = sum(
            size * math.comb(self.num_genres, size)
            for size in range(NUM_FAVOURITE_GENRES + 1)
        )
        return self._sized(tiers, max_pools)

    def _sized(self, lookup: DataFrame, num_pools: int) -> DataFrame:
        return broadcast_if_small(lookup, _BYTES_PER_ID * self.pool_size * num_pools)


def genre_recommendations(
    ratings: DataFrame, pools: GenrePools, length: int = LIST_LENGTH
) -> DataFrame:
    """Compute live recommendations for every user with a liked genre, in one pass over the ratings."""
    catalog = pools.movies.select("movie_id", parse_genres("genres").alias("genres"))
    candidates = pools.keep_pooled(catalog).select(
        "movie_id", col("movie_id").alias("seen")
    )
    movie_lookup = materialize(catalog.join(candidates, "movie_id", "left"))
    # Explode each rating into one row per liked genre, plus a null-genre row to track the seen movie.
    liked_genres = when(rating_weight().isNotNull(), col("genres")).otherwise(array())
    has_genre = isnotnull("genre")
    ranked_genres = collect_ranked_genres(when(has_genre, col("weight")))
    profiles = (
        lookup_join(
            repartition_if_small(complete_ratings(ratings), by="user_id"),
            movie_lookup,
            "movie_id",
        )
        .withColumn(
            "genre", explode(array_append(liked_genres, lit(None).cast("string")))
        )
        .groupBy("user_id", "genre", when(~has_genre, col("seen")).alias("seen"))
        .agg(F.sum(rating_weight()).alias("weight"))
        .groupBy("user_id")
        .agg(collect_list("seen").alias("seen"), ranked_genres.alias("ranked"))
        .select("user_id", "seen", "ranked.genre", "ranked.weight")
    )
    return pools.lists(
        checkpoint(profiles.toDF("user_id", "seen", "genres", "weights")), length
    )


def _merge_top_candidates(users: DataFrame, length: int) -> DataFrame:
    """Merge each user's ``heads`` (highest score first) into ranked rows, breaking ties by movie id."""

    def repeat_score(tier: Column) -> Column:
        return array_repeat(tier.score, F.size(tier.ids))

    def get_ids_for_score(score: Column) -> Column:
        return sort_array(
            flatten(F.filter("heads", lambda tier: tier.score == score)["ids"])
        )

    scores = F.slice(flatten(transform("heads", repeat_score)), 1, length)
    movie_ids = F.slice(
        flatten(transform(array_distinct("scores"), get_ids_for_score)), 1, length
    )
    return (
        users.withColumn("scores", scores)
        .select("user_id", "scores", posexplode(movie_ids).alias("place", "movie_id"))
        .withColumns({"rank_pos": col("place") + 1, "score": get("scores", "place")})
    )
